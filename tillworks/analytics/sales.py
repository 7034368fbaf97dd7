"""Sales time series. ``orders`` must be staged or cleaned, with ``order_time`` already parsed.

The windows here are unpartitioned, but run over one row per day or month, so their size depends on
the date range rather than order volume. They are row-based: periods without orders are not filled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions.columns import is_known_id
from tillworks.functions.money import to_cents, to_dollars, rounded_percentage
from tillworks.functions.text import normalize_code
from tillworks.functions.times import day_of, month_start
from tillworks.session import ROWS_PER_TASK, estimate_num_partitions
from tillworks.workspace import spill

ROLLING_DAYS = 7


def total_cents() -> Column:
    """Return an aggregate that sums order totals in exact cents; null if all totals are missing."""
    return F.sum(to_cents("total_usd"))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Sum sales by ``sales_year`` and ``sales_month``; undated orders are grouped under null."""
    return (
        orders.groupBy(month_start("order_time").alias("month"))
        .agg(to_dollars(total_cents()).alias("total_sales"))
        .select(
            F.year("month").alias("sales_year"),
            F.month("month").alias("sales_month"),
            "total_sales",
        )
    )


def monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Return monthly sales with the percentage change from the previous month that had orders."""
    current = to_cents("total_sales")
    previous = to_cents("previous_month_sales")
    return (
        monthly_sales(orders)
        .withColumn("previous_month_sales", F.lag("total_sales").over(_month_window()))
        .withColumn(
            "sales_growth_percentage", rounded_percentage(current - previous, previous)
        )
    )


def running_monthly_sales(months: DataFrame) -> DataFrame:
    """Compute a running total of ``monthly_sales`` (or its growth report) with no yearly reset."""
    running_total = to_dollars(F.sum(to_cents("total_sales")).over(_month_window()))
    return months.select(
        "sales_year",
        "sales_month",
        "total_sales",
        running_total.alias("running_total_sales_month"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return ``daily_revenue`` per ``sales_date``; undated orders are grouped under null."""
    return orders.groupBy(day_of("order_time").alias("sales_date")).agg(
        to_dollars(total_cents()).alias("daily_revenue")
    )


def rolling_average(amount_column: str, window_size: int = ROLLING_DAYS) -> Column:
    """Average the last ``window_size`` rows, inclusive. Expects one row per ``sales_date``."""
    window = Window.orderBy(F.asc_nulls_last("sales_date")).rowsBetween(
        1 - window_size, 0
    )
    return F.try_divide(
        F.sum(to_cents(amount_column)).over(window),
        F.count(amount_column).over(window) * 100,
    )


def rolling_sales_average(
    orders: DataFrame, window_size: int = ROLLING_DAYS
) -> DataFrame:
    """Return daily revenue with its average over the last ``window_size`` days that had orders."""
    return daily_revenue(orders).withColumn(
        "rolling_7day_avg", rolling_average("daily_revenue", window_size)
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Return sales per calendar ``date``, oldest first, excluding undated orders."""
    daily_totals = daily_revenue(orders).toDF("date", "daily_sales")
    return daily_totals.dropna(subset="date").orderBy("date")


def sales_breakdown(orders: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Build a cube of orders, exact distinct buyers and sales by month, country, device and source.

    Rolled-up dimensions are null and flagged in the ``rolled_up`` bitmask (8, 4, 2 and 1).

    ``cube`` with a distinct count would shuffle sixteen rows per order. Instead, orders are
    pre-aggregated by customer and dimensions (no more rows per customer than the result has), so
    the sixteen grouping sets are expanded and counted within each customer's partition and only
    their totals are shuffled. The pre-aggregated rows are materialized and counted so that each
    task expands to about ``rows_per_task`` rows regardless of input size.
    """
    dimensions = {
        "sales_month": month_start("order_time"),
        "country": normalize_code("country"),
        "device": F.col("device"),
        "source": F.col("source"),
    }
    grouped_orders = orders.groupBy(
        "customer_id",
        *(expression.alias(name) for name, expression in dimensions.items()),
    )
    pre_aggregated = spill(
        grouped_orders.agg(
            F.count("*").alias("order_count"), total_cents().alias("cents")
        )
    )
    num_partitions = estimate_num_partitions(
        orders.sparkSession, 16 * pre_aggregated.count(), rows_per_task
    )
    grouping_columns = [
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in zip(dimensions, (8, 4, 2, 1))
    ]
    per_customer = (
        pre_aggregated.repartition(num_partitions, "customer_id")
        .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(15))))
        .groupBy("customer_id", "rolled_up", *grouping_columns)
        .agg(F.sum("order_count").alias("order_count"), F.sum("cents").alias("cents"))
    )
    return per_customer.groupBy("rolled_up", *dimensions).agg(
        F.sum("order_count").alias("order_count"),
        F.count_if(is_known_id("customer_id")).alias("buyers"),
        to_dollars(F.sum("cents")).alias("total_sales"),
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive order totals per month.

    Each estimate is an actual order total with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("total_usd", list(quantiles.values()), accuracy)
    return (
        orders.filter(F.col("order_time").isNotNull() & (F.col("total_usd") > 0))
        .groupBy(month_start("order_time").alias("sales_month"))
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _month_window() -> WindowSpec:
    return Window.orderBy(
        F.asc_nulls_last("sales_year"), F.asc_nulls_last("sales_month")
    )
