"""Tests for the ML models: holdout accuracy, data leakage and minimal input."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    recorded_tasks,
    fetch_sql_rows,
    table,
)
from tillworks.models import customers
from tillworks.models.categories import predict_categories
from tillworks.models.history import extract_purchases
from tillworks.models.recommendations import purchase_history, recommend
from tillworks.models.sales_forecast import forecast_daily_sales
from tillworks.queries import models
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import read_cleaned, read_raw_tables

CUTOFF = date(2025, 10, 1)

PURCHASES_SUBQUERY = f"""(
    SELECT customer_id, order_time::DATE AS bought_on, {sql.round_to_cents("total_usd")} AS amount,
        bought_on < '2025-10-01' AS past,
        bought_on BETWEEN '2025-10-01' AND '2025-12-29' AS upcoming
    FROM {sql.CLEAN_ORDERS} WHERE customer_id <> 0 AND total_usd > 0
)"""


@pytest.fixture
def large():
    return data_dir("sf0.1")


def get_purchases_by_customer(folder, comparison_op):
    purchases = defaultdict(set)
    for customer, product in fetch_sql_rows(
        folder,
        f"""SELECT customer_id, product_id FROM {sql.PARSED_ORDERS}
        JOIN shop_order_items USING (order_id)
        WHERE customer_id <> 0 AND product_id IS NOT NULL AND order_time {comparison_op} '2025-07-01'""",
    ):
        purchases[customer].add(product)
    return purchases


def create_purchase_history(spark, purchases):
    schema = "customer_id bigint, order_id bigint, product_id bigint"
    return create_df(
        spark,
        schema,
        [(customer, customer, product) for customer, product in purchases],
    )


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, large):
    scores = models.repeat_purchase_model(spark, large).toPandas()
    n_pos = scores.bought_again.sum()
    n_neg = (~scores.bought_again).sum()
    u_statistic = (
        scores.score.rank()[scores.bought_again].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.8
    assert scores.score.mean() == pytest.approx(scores.bought_again.mean(), abs=0.1)


def test_value_forecast_identifies_top_quintile(spark, large):
    forecast = models.customer_value_forecast(spark, large).toPandas()
    assert forecast.predicted_value.sum() == pytest.approx(
        forecast.actual_value.sum(), rel=0.35
    )
    top_quintile = forecast.nlargest(len(forecast) // 5, "predicted_value")
    assert top_quintile.actual_value.sum() >= 0.52 * forecast.actual_value.sum()


def test_customer_prediction_actuals_match_sql(spark, shop_dir):
    expected = fetch_sql_rows(
        shop_dir,
        f"""SELECT customer_id, count(*) FILTER (past), bool_or(upcoming),
            sum(amount) FILTER (past)::DOUBLE, coalesce(sum(amount) FILTER (upcoming), 0)::DOUBLE
        FROM {PURCHASES_SUBQUERY} GROUP BY 1 HAVING bool_or(past)""",
    )
    scores = models.repeat_purchase_model(spark, shop_dir)
    assert_rows_equal(
        scores.where("score BETWEEN 0 AND 1").drop("score"),
        [row[:3] for row in expected],
    )
    forecast = models.customer_value_forecast(spark, shop_dir)
    forecast = forecast.where("predicted_value BETWEEN 0 AND 1e15").drop(
        "predicted_value"
    )
    assert_rows_equal(forecast, [(row[0], *row[3:]) for row in expected])


@pytest.mark.parametrize(
    "predict", [customers.repeat_purchase_scores, customers.value_forecast]
)
def test_customer_predictions_do_not_leak_future_data(spark, predict):
    purchases = extract_purchases(read_cleaned(spark, data_dir("sf0.001"), "orders"))
    with_future, without_future = (
        {row[0]: row[-1] for row in predict(df, CUTOFF).collect()}
        for df in (purchases, purchases.where(F.col("day") < CUTOFF))
    )
    assert with_future == pytest.approx(without_future, rel=1e-6)


@pytest.mark.parametrize(
    "days",
    [["2025-09-30"], ["2025-01-01"], ["2025-06-01", "2025-08-01"]],
    ids=["no history", "never returned", "always returned"],
)
def test_customer_models_handle_single_customer(spark, days):
    rows = [(1, date.fromisoformat(day), 500) for day in days]
    purchases = create_df(spark, "customer_id bigint, day date, cents bigint", rows)
    assert 0 <= customers.repeat_purchase_scores(purchases, CUTOFF).first().score <= 1
    assert (
        0 <= customers.value_forecast(purchases, CUTOFF).first().predicted_value <= 10
    )
    assert customers.segment_customers(purchases, CUTOFF, starts=1).first().segment == 0


def test_five_segments_explain_most_of_the_variance(spark):
    segments = models.customer_segments(spark, data_dir("sf0.01")).toPandas()
    features = np.log1p(
        segments[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert set(segments.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.32 * (features**2).sum().sum()


def test_segment_rfm_features_match_sql(spark, shop_dir):
    expected = fetch_sql_rows(
        shop_dir,
        f"""SELECT customer_id, DATE '2026-01-01' - max(bought_on), count(*), sum(amount)::DOUBLE
        FROM {PURCHASES_SUBQUERY} WHERE bought_on < '2026-01-01' GROUP BY 1""",
    )
    segments = models.customer_segments(spark, shop_dir)
    assert_rows_equal(
        segments.where("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


def test_sales_forecast_beats_baseline(spark, large):
    forecast = models.daily_sales_forecast(spark, large).toPandas()
    abs_error = (forecast.forecast_sales - forecast.actual_sales).abs().sum()
    assert abs_error < (forecast.baseline_sales - forecast.actual_sales).abs().sum()


def test_sales_forecast_learns_weekly_seasonality_without_leakage(spark):
    day = F.date_add(F.lit(CUTOFF), F.col("id").cast("int"))
    sales = (
        F.when(F.col("id") >= 0, 9999.0)
        .when(F.weekday(day) >= 5, 200.0)
        .otherwise(100.0)
    )
    orders = spark.range(-400, 28).select(
        day.cast("timestamp_ntz").alias("order_time"), sales.alias("total_usd")
    )
    for row in forecast_daily_sales(orders, CUTOFF).collect():
        expected = 200 if row.sales_date.weekday() >= 5 else 100
        assert row.forecast_sales == pytest.approx(expected, rel=0.03)


def test_sales_forecast_beats_baseline_by_20_percent_at_high_volume(spark):
    rng, rows = np.random.default_rng(1), []
    for offset in range(-850, 28):
        day = CUTOFF + timedelta(days=offset)
        yearly_factor = 1 + 0.15 * np.cos(2 * np.pi * day.timetuple().tm_yday / 365)
        weekly_factor = 1.3 if day.weekday() >= 5 else 1.0
        rows.append(
            (
                day,
                int(
                    rng.poisson(
                        400 * 1.2 ** (offset / 365) * yearly_factor * weekly_factor
                    )
                ),
            )
        )
    assert sum(order_count for _, order_count in rows[-28:]) >= 10_000
    orders = (
        create_df(spark, "day date, orders int", rows)
        .select("day", F.explode(F.sequence(F.lit(1), "orders")))
        .select(F.col("day").cast("timestamp_ntz"), 50 * F.exp(F.randn(1)))
    )
    forecast = forecast_daily_sales(
        orders.toDF("order_time", "total_usd"), CUTOFF
    ).toPandas()
    abs_error = (forecast.forecast_sales - forecast.actual_sales).abs().sum()
    assert (
        abs_error <= 0.8 * (forecast.baseline_sales - forecast.actual_sales).abs().sum()
    )


@pytest.mark.parametrize("history", [1, 14])
def test_sales_forecast_uses_same_model_for_short_history(spark, history):
    day = F.date_add(F.lit(CUTOFF), F.col("id").cast("int"))
    sales = F.when(F.weekday(day) >= 5, 200.0).otherwise(100.0)
    orders = spark.range(-history, 0).select(day.cast("timestamp_ntz"), sales)
    rows = forecast_daily_sales(
        orders.toDF("order_time", "total_usd"), CUTOFF
    ).collect()
    assert all(99 < row.forecast_sales < 200 for row in rows)
    peak_days = {row.sales_date.weekday() for row in rows if row.forecast_sales > 150}
    assert peak_days == ({5, 6} if history > 1 else set())


def test_sales_forecast_actuals_and_baseline_match_sql(spark, shop_dir):
    expected = fetch_sql_rows(
        shop_dir,
        f"""
        SELECT d::DATE,
            (SELECT coalesce({sql.TOTAL_SALES}, 0) FROM {sql.CLEAN_ORDERS}
                WHERE order_time::DATE = d)::DOUBLE,
            (SELECT coalesce({sql.TOTAL_SALES}, 0) FROM {sql.CLEAN_ORDERS}
                WHERE order_time::DATE BETWEEN '2025-09-03' AND '2025-09-30')::DOUBLE / 28
        FROM range(DATE '2025-10-01', DATE '2025-10-29', INTERVAL 1 DAY) days(d)
        """,
    )
    forecast = models.daily_sales_forecast(spark, shop_dir)
    assert_rows_equal(
        forecast.where("forecast_sales BETWEEN 0 AND 1e15").drop("forecast_sales"),
        expected,
    )


def test_recommendations_beat_popularity_baseline(spark, large):
    history = get_purchases_by_customer(large, "<")
    holdout = get_purchases_by_customer(large, ">=")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [
            product
            for product in best_sellers[: 10 + len(purchased)]
            if product not in purchased
        ]
        baseline_hits += bool(holdout[customer].intersection(candidates[:10]))
    rows = models.product_recommendations(spark, large).collect()
    assert (
        len({row[0] for row in rows if row.product_id in holdout[row[0]]})
        > baseline_hits
    )


def test_recommends_ten_unpurchased_products_or_all_remaining(spark, shop_dir):
    history = get_purchases_by_customer(shop_dir, "<")
    catalogue = set().union(*history.values())
    recommendations = defaultdict(list)
    for row in sorted(models.product_recommendations(spark, shop_dir).collect()):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(history)
    for customer, purchased in history.items():
        rows, expected_count = recommendations[customer], min(
            10, len(catalogue - purchased)
        )
        assert [row.rec_rank for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (catalogue - purchased))
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommends_remaining_products_to_high_volume_customer(spark):
    purchases = [
        (customer, product) for customer in (1, 2) for product in range(40)
    ] + [(3, 98), (3, 99)]
    recommendations = recommend(
        create_purchase_history(spark, purchases), lane_size=7
    ).where("customer_id = 1")
    assert_rows_equal(
        recommendations.select("rec_rank", "product_id"), [(1, 98), (2, 99)]
    )


def test_candidate_ranking_bounds_task_size_and_shuffles_only_top_n(spark, tmp_path):
    rng = random.Random(4)
    purchases = [
        (customer, product)
        for customer in range(400)
        for product in rng.sample(range(900), 5)
    ]
    recommendations = recommend(
        create_purchase_history(spark, purchases), rows_per_task=500
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert len(recommendations.collect()) == 4_000
    last_shuffle_stage = max(task.stage for task in tasks if task.sent)
    ranking_tasks = [task for task in tasks if task.stage == last_shuffle_stage]
    assert max(task.received for task in ranking_tasks) < 1_500
    assert sum(task.sent for task in ranking_tasks) == 4_000


def test_top_n_recommendations_match_full_catalogue_ranking(spark):
    rng = random.Random(3)
    purchases = {
        (customer, int(rng.expovariate(0.05)))
        for customer in range(80)
        for _ in range(customer % 9)
    }
    history = create_purchase_history(spark, purchases)
    full_ranking = recommend(history, n=len({product for _, product in purchases}))
    assert_rows_equal(recommend(history, n=3), full_ranking.where("rec_rank <= 3"))


def test_recommendations_are_independent_of_lane_size_and_partitioning(
    spark, configure
):
    tables = read_raw_tables(spark, data_dir("sf0.001"), "orders", "order_items")
    history = purchase_history(*tables.values())
    expected = sorted(recommend(history).collect())
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(recommend(history.repartition(5), lane_size=4).collect()) == expected


def test_category_model_meets_holdout_accuracy_threshold(spark, large):
    holdout = (
        models.product_category_model(spark, large)
        .dropna(subset="known_category")
        .toPandas()
    )
    assert len(holdout) >= 1000
    assert (holdout.known_category == holdout.predicted_category).mean() >= 0.75


def test_predicts_category_for_every_product_outside_training_set(spark, shop_dir):
    expected = fetch_sql_rows(
        shop_dir,
        """SELECT product_id,
            min(nullif(nullif(upper(trim(category, ' ')), ''), 'UNKNOWN')) AS known
        FROM shop_products WHERE product_id IS NOT NULL AND name IS NOT NULL
        GROUP BY 1 HAVING known IS NULL OR product_id % 5 = 0""",
    )
    predictions = models.product_category_model(spark, shop_dir).dropna(
        subset="predicted_category"
    )
    assert_rows_equal(predictions.drop("predicted_category"), expected)


def test_holdout_labels_are_excluded_from_training(spark):
    rows = [(1, "Red Mug", "kitchen"), (2, "Red Ball", "toys"), (5, "Mug", "secret")]
    rows.append((6, "ball", ""))
    predictions = predict_categories(
        table(spark, "products", "product_id name category", rows)
    )
    assert_rows_equal(predictions, [(5, "SECRET", "KITCHEN"), (6, None, "TOYS")])


def test_raises_when_model_is_too_large_to_broadcast(spark):
    rows = [(1, "Mug", "kitchen"), (2, "Ball", "toys")]
    with pytest.raises(ValueError, match="2 categories"):
        predict_categories(
            table(spark, "products", "product_id name category", rows), 5, 1 << 25
        )
