"""Monthly customer retention. ``order_time`` must be parsed; undated orders are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import is_known_id, percentage
from tillworks.functions.times import month_from_number, month_number


def consecutive_month_customers(orders: DataFrame) -> DataFrame:
    """Return customers with orders in two consecutive months. Null ids count as one customer."""
    next_months = F.transform("months", lambda month: month + 1)
    return (
        _collect_active_months(orders)
        .filter(F.arrays_overlap("months", next_months))
        .select("customer_id")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    cohort = F.get("months", 0)
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        _collect_active_months(orders.filter(is_known_id("customer_id")))
        .select(cohort.alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            month_from_number("cohort").alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .withColumn("retention_pct", percentage("active_customers", "cohort_size"))
    )


def month_streaks(orders: DataFrame) -> DataFrame:
    """Return each customer's longest streak of consecutive active months, the earliest on ties."""
    # Gaps and islands: the month number minus its array position is constant within a streak.
    streaks = (
        _collect_active_months(orders.filter(is_known_id("customer_id")))
        .select("customer_id", F.posexplode("months").alias("place", "month"))
        .groupBy("customer_id", F.col("month") - F.col("place"))
        .agg(F.count("*").cast("int").alias("length"), F.min("month").alias("start"))
    )
    longest_streak_start = F.min_by("start", F.struct(-F.col("length"), "start"))
    return streaks.groupBy("customer_id").agg(
        F.sum("length").cast("int").alias("active_months"),
        F.max("length").alias("longest_streak"),
        month_from_number(longest_streak_start).alias("streak_start"),
    )


def _collect_active_months(orders: DataFrame) -> DataFrame:
    """Collect each customer's sorted distinct ``months``, bounded at twelve entries per year."""
    months = F.sort_array(F.collect_set(month_number("order_time")))
    return orders.groupBy("customer_id").agg(months.alias("months"))
