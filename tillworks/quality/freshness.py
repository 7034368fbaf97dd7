"""Source freshness and late-arriving data metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import percentage
from tillworks.functions.money import to_cents, to_dollars
from tillworks.functions.times import (
    SECONDS_PER_HOUR,
    DateTimeLike,
    day_of,
    micros_between,
    timestamp_literal,
)
from tillworks.operators.cleaning import filter_valid_times
from tillworks.operators.frames import union_with_label
from tillworks.schemas import LOADED_AT


def source_freshness(
    sources: Mapping[str, DataFrame],
    as_of: DateTimeLike,
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
    loaded_at_column: str = LOADED_AT,
) -> DataFrame:
    """Report pass, warn or error for each source based on the age of its latest row at ``as_of``.

    The status changes only when the age exceeds a threshold. An empty source is an error.
    """
    latest_loads = {
        name: df.agg(F.max(loaded_at_column).alias("max_loaded_at"))
        for name, df in sources.items()
    }
    age_hours = micros_between("max_loaded_at", timestamp_literal(as_of)) / (
        SECONDS_PER_HOUR * 1e6
    )
    status = (
        F.when(age_hours.isNull() | (age_hours > error_after_hours), "error")
        .when(age_hours > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return union_with_label("source", latest_loads).withColumns(
        {"age_hours": age_hours, "status": status}
    )


def order_lateness(orders: DataFrame) -> DataFrame:
    """Aggregate raw order rows and sales by ``days_late``, the calendar days from order to load.

    ``loaded_pct`` is the cumulative percentage of rows loaded within that delay. Use it to size an
    incremental table's lookback window and to see how much only a full refresh would pick up.
    """
    days_late = F.datediff(day_of(LOADED_AT), day_of("order_time")).alias("days_late")
    # Both unpartitioned windows process only one row per days_late value.
    cumulative_rows = F.sum("order_rows").over(Window.orderBy("days_late"))
    total_rows = F.sum("order_rows").over(Window.partitionBy())
    return (
        filter_valid_times(orders, "order_time")
        .groupBy(days_late)
        .agg(
            F.count("*").alias("order_rows"),
            to_dollars(F.sum(to_cents("total_usd"))).alias("sales"),
        )
        .withColumn("loaded_pct", percentage(cumulative_rows, total_rows))
    )
