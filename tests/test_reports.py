"""Tests for the reports: hand-computed cases and error bounds for approximate results."""

import itertools
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, data_dir, fetch_sql_rows, table
from tillworks.analytics import (
    clickstream,
    customers,
    journeys,
    products,
    retention,
    sales,
)
from tillworks.analytics.attribution import source_attribution
from tillworks.operators.cleaning import CLEANING_SPECS
from tillworks.operators.staging import stage_orders, stage_products
from tillworks.queries import clickstream as clickstream_queries
from tillworks.queries import sql_parts as sql
from tillworks.queries.sales import approx_order_value_quantiles


def create_staged_orders(spark, *rows):
    """Create staged orders from (customer, day, total) tuples."""
    order_rows = [(customer, f"{day} 12:00:00", total) for customer, day, total in rows]
    return stage_orders(
        table(spark, "orders", "customer_id order_time total_usd", order_rows)
    )


def column(df, name):
    return [row[name] for row in df.collect()]


@pytest.fixture(params=["large", "odd", "empty"])
def sketch_dir(request):
    """Return a data directory; the large sample's cardinality makes the sketches approximate."""
    if request.param == "large":
        return data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_growth_and_running_totals_continue_across_missing_months(spark):
    orders = create_staged_orders(
        spark,
        (1, "2025-04-01", 75.0),
        (1, "2025-01-01", 100.0),
        (1, "2025-02-01", 150.0),
    )
    monthly_sales = sales.monthly_sales_growth(orders)
    assert column(monthly_sales, "sales_growth_percentage") == [None, 50.0, -50.0]
    running_totals = sales.running_monthly_sales(monthly_sales)
    assert column(running_totals, "running_total_sales_month") == [100, 250, 325]


def test_growth_from_zero_sales_is_null(spark):
    orders = create_staged_orders(
        spark, (1, "2025-01-01", 0.0), (1, "2025-02-01", 10.0)
    )
    assert column(sales.monthly_sales_growth(orders), "sales_growth_percentage") == [
        None,
        None,
    ]


def test_rolling_average_uses_row_based_window(spark):
    orders = create_staged_orders(
        spark, (1, "2025-01-20", 30.0), (1, "2025-01-01", 10.0)
    )
    assert column(sales.rolling_sales_average(orders), "rolling_7day_avg") == [
        10.0,
        20.0,
    ]
    assert column(sales.daily_sales(orders), "date") == [
        date(2025, 1, 1),
        date(2025, 1, 20),
    ]


def test_december_and_january_are_consecutive(spark):
    days = {
        1: ["2024-12-31", "2025-01-01"],
        2: ["2025-01-31", "2025-03-01"],
        3: ["2025-01-01", "2025-01-31"],
    }
    orders = create_staged_orders(
        spark, *((customer, day, 1.0) for customer in days for day in days[customer])
    )
    assert_rows_equal(retention.consecutive_month_customers(orders), [(1,)])


def test_equal_revenues_tie_despite_floating_point_error(spark):
    totals = [(4, None), (3, 0.1), (2, 0.1), (2, 0.2), (1, 0.3)]
    orders = create_staged_orders(
        spark, *((customer, "2025-01-01", total) for customer, total in totals)
    )
    revenue = customers.customer_revenue(orders)
    assert column(revenue, "customer_id") == [1, 2, 3, 4]
    assert column(customers.top_customers(orders, n=1), "customer_id") == [1]
    assert_rows_equal(
        customers.rank_customers(revenue),
        [(1, 0.3, 1), (2, 0.3, 1), (3, 0.1, 3), (4, None, 4)],
    )


def test_category_revenue_from_line_items_vs_order_totals(spark):
    orders = table(spark, "orders", "order_id total_usd", [(1, 100.0)])
    item_rows = [(1, 1, 1, 20.0), (1, 2, 1, 30.0), (1, 3, 1, 50.0)]
    items = table(
        spark, "order_items", "order_id product_id quantity unit_price_usd", item_rows
    )
    catalogue = table(spark, "products", "product_id category", enumerate("ZXXY"))
    shares = products.category_revenue_share(stage_products(catalogue), items)
    assert shares.collect() == [("X", 50.0, 50.0), ("Y", 50.0, 50.0), ("Z", None, None)]
    assert_rows_equal(
        products.category_order_revenue(orders, items, catalogue),
        [("X", 200), ("Y", 100)],
    )


def test_top_product_groups_by_name_and_returns_all_names_for_unsold_category(spark):
    product_rows = [
        (1, "X", "a"),
        (2, "x ", " a"),
        (3, "X", "b"),
        (4, "Z", "c"),
        (5, "Z", "d"),
    ]
    catalogue = stage_products(
        table(spark, "products", "product_id category name", product_rows)
    )
    item_rows = [(1, 1, 30.0), (2, 1, 30.0), (3, 1, 50.0)]
    items = table(spark, "order_items", "product_id quantity unit_price_usd", item_rows)
    top_products = products.top_product_per_category(catalogue, items)
    assert_rows_equal(top_products, [("X", "a"), ("Z", "c"), ("Z", "d")])


def test_total_includes_sessions_without_device(spark):
    events = table(
        spark, "events", "event_id session_id", enumerate([1, 2, 2, 3, None])
    )
    sessions = table(
        spark, "sessions", "session_id device", [(1, "mobile"), (2, "desktop")]
    )
    sizes = clickstream.session_sizes(events)
    assert_rows_equal(clickstream.bounce_rate(sizes), [(3, 2, 200 / 3)])
    traffic = clickstream.device_traffic(sizes, sessions)
    assert_rows_equal(traffic, [("mobile", 1, 25.0), ("desktop", 2, 50.0)])


def test_page_views_with_null_product_are_ranked_as_product_zero(spark):
    views = [(1, "page_view", None), (2, "page_view", None), (3, "page_view", 5)]
    raw = table(spark, "events", "event_id event_type product_id", views)
    events = CLEANING_SPECS["events"].clean(raw)
    assert clickstream.most_viewed_products(events).collect() == [(0, 2), (5, 1)]


def test_funnel_steps_count_only_in_order(spark):
    view, cart, checkout, purchase = journeys.FUNNEL.values()
    paths = {
        1: [("10:00", purchase), ("10:00", checkout), ("10:00", cart), ("10:00", view)],
        2: [("09:59", cart), ("10:00", view), ("10:01", checkout)],
        3: [("08:00", view), ("09:00", checkout), ("09:30", cart), ("23:00", checkout)],
        4: [("10:00", cart)],
    }
    rows = [
        (s, f"2025-10-01 {time}:00", event_type)
        for s in paths
        for time, event_type in paths[s]
    ]
    events = table(spark, "events", "session_id timestamp event_type", rows)
    assert_rows_equal(journeys.funnel_depths(events), [(1, 4), (2, 1), (3, 3), (4, 0)])


def test_attribution_lookback_window_bounds_are_inclusive(spark):
    session_rows = [
        (1, "2025-10-01 11:59:59", "too early"),
        (1, "2025-10-01 12:00:00", "paid"),
        (1, "2025-10-01 12:00:00", "email"),
        (1, "2025-10-08 12:00:00", "social"),
        (1, "2025-10-08 12:00:01", "too late"),
    ]
    sessions = table(spark, "sessions", "customer_id start_time source", session_rows)
    assert_rows_equal(
        source_attribution(
            create_staged_orders(spark, (1, "2025-10-08", 9.0)), sessions
        ),
        [("first_touch", "email", 1, 9.0), ("last_touch", "social", 1, 9.0)],
    )


def test_browse_rank_matches_brute_force(spark, shop_dir):
    views = fetch_sql_rows(
        shop_dir,
        f"""
        SELECT session_id, product_id FROM {sql.PARSED_EVENTS}
        WHERE event_type = 'page_view' AND product_id <> 0
            AND session_id IS NOT NULL AND event_id IS NOT NULL AND timestamp IS NOT NULL
        ORDER BY session_id, timestamp, event_id, product_id
        """,
    )
    transitions = Counter(
        (src, dst)
        for (s1, src), (s2, dst) in itertools.pairwise(views)
        if s1 == s2 and src != dst
    )
    actual = clickstream_queries.product_browse_rank(spark, shop_dir)
    assert actual.dtypes == [("product_id", "bigint"), ("score", "double")]
    assert_rows_equal(actual, brute_force.compute_pagerank(transitions).items())


def test_session_estimates_are_within_five_percent(spark, sketch_dir):
    exact = fetch_sql_rows(
        sketch_dir,
        f"""
        SELECT grain, CASE WHEN grain = 'day' THEN timestamp::DATE
            WHEN grain = 'month' THEN {sql.month_start("timestamp")} END, count(DISTINCT session_id)
        FROM {sql.CLEAN_EVENTS}, (VALUES ('day'), ('month'), ('all')) grains(grain)
        WHERE session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
        """,
    )
    approx = clickstream_queries.approx_session_counts(spark, sketch_dir).collect()
    assert {row[:2]: row[2] for row in approx} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_approx_most_viewed_finds_all_heavy_hitters_within_error_bounds(
    spark, sketch_dir
):
    exact = dict(
        fetch_sql_rows(
            sketch_dir,
            """SELECT coalesce(product_id, 0), count(event_id) FROM shop_events
            WHERE event_type = 'page_view' GROUP BY 1""",
        )
    )
    total = sum(exact.values())
    approx = clickstream_queries.approx_most_viewed(spark, sketch_dir).collect()
    assert {p for p in exact if exact[p] >= 0.005 * total} <= {
        row.product_id for row in approx
    }
    for product, views, total_views in approx:
        assert exact[product] >= 0.004 * total
        assert abs(views - exact[product]) <= 0.001 * total
        assert total_views == total


def test_order_value_quantiles_are_observed_totals_within_rank_error(spark, sketch_dir):
    totals = dict(
        fetch_sql_rows(
            sketch_dir,
            f"""SELECT {sql.month_start("order_time")}, list(total_usd ORDER BY total_usd)
            FROM {sql.CLEAN_ORDERS} WHERE order_time IS NOT NULL AND total_usd > 0 GROUP BY 1""",
        )
    )
    approx = approx_order_value_quantiles(spark, sketch_dir).collect()
    assert {row[0]: row[1] for row in approx} == {
        month: len(totals[month]) for month in totals
    }
    for month, n, *estimates in approx:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                i for i, total in enumerate(totals[month], start=1) if total == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_quantiles_stay_within_error_bounds_when_month_exceeds_sketch_size(spark):
    n = 200_000
    orders = spark.range(n).select(
        F.lit("2025-01-01").cast("timestamp_ntz").alias("order_time"),
        (F.col("id") * 7919 % n + 1.0).alias("total_usd"),
    )
    estimates = sales.order_value_quantiles(orders).first()[2:]
    assert estimates == pytest.approx((0.5 * n, 0.9 * n, 0.99 * n), abs=0.005 * n)
