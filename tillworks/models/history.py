"""Build point-in-time customer features and labels from purchase history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import is_known_id
from tillworks.functions.money import to_cents
from tillworks.functions.times import day_of
from tillworks.workspace import materialize

YEAR_DAYS = 365
QUARTER_DAYS = 90


def extract_purchases(clean_orders: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``day`` and ``cents`` for each purchase.

    A purchase is an order with a known customer, a positive total and a non-null order time.
    """
    is_purchase = (
        is_known_id("customer_id")
        & (F.col("total_usd") > 0)
        & F.col("order_time").isNotNull()
    )
    return clean_orders.filter(is_purchase).select(
        "customer_id",
        day_of("order_time").alias("day"),
        to_cents("total_usd").alias("cents"),
    )


def build_snapshots(
    purchases: DataFrame, snapshot_dates: Sequence[date], horizon_days: int = 0
) -> DataFrame:
    """Build one row per ``as_of`` date and customer with prior purchases, in a single shuffle.

    ``next_purchases`` and ``next_cents`` cover the ``horizon_days`` starting on that date. All
    other columns use only earlier purchases.
    """
    age_days = F.datediff("as_of", "day")
    is_past = age_days > 0
    in_horizon = age_days.between(1 - horizon_days, 0)
    return (
        purchases.withColumn("as_of", F.explode(F.lit(sorted(set(snapshot_dates)))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(is_past).alias("purchases"),
            F.count_if(is_past & (age_days <= QUARTER_DAYS)).alias(
                "purchases_last_quarter"
            ),
            F.count_if(is_past & (age_days <= YEAR_DAYS)).alias("purchases_last_year"),
            F.min(F.when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.zeroifnull(F.sum(F.when(is_past, F.col("cents")))).alias("cents"),
            F.count_if(in_horizon).alias("next_purchases"),
            F.zeroifnull(F.sum(F.when(in_horizon, F.col("cents")))).alias("next_cents"),
        )
        .filter(F.col("purchases") > 0)
    )


def build_training_and_scoring_sets(
    purchases: DataFrame, as_of: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and the ``as_of`` scoring snapshot, both with ``features``.

    Training uses the latest snapshot with a fully elapsed horizon, plus one from the same season
    of an earlier year. Neither includes purchases on or after ``as_of``, which prevents leakage.
    """
    seasonal_lag = -(-horizon_days // YEAR_DAYS) * YEAR_DAYS
    snapshot_dates = [
        as_of - timedelta(days=lag) for lag in (0, horizon_days, seasonal_lag)
    ]
    count_cols = ("purchases", "purchases_last_quarter", "purchases_last_year")
    features = [F.log1p(name) for name in (*count_cols, "recency_days", "tenure_days")]
    recency_tenure_ratio = F.col("recency_days") / F.col("tenure_days")
    snapshots = with_features(
        materialize(build_snapshots(purchases, snapshot_dates, horizon_days)),
        [*features, recency_tenure_ratio],
    )
    return snapshots.filter(F.col("as_of") < as_of), snapshots.filter(
        F.col("as_of") == as_of
    )


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Assemble numeric expressions into the vector column ``features``."""
    feature_cols = {f"_feature_{i}": feature for i, feature in enumerate(features)}
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)
