"""As-of join that avoids a cross product of the rows of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, tolerance: int
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, within ``tolerance``.

    ``time`` is an integer column on both sides, and ``right`` has one row per key and time.
    Unmatched left rows are kept, with nulls. Null keys and times never match.

    Both sides are sorted together in time buckets of width ``tolerance``, which splits up hot keys.
    The only earlier right row a bucket can need is the last one of the previous bucket, so that row
    is carried forward.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time)]
    time_bucket = F.floor(F.col(time) / tolerance).alias("_slot")
    bucketed_right = right.dropna(subset=[*keys, time]).select(
        *keys, time_bucket, F.struct(time, *value_cols).alias("_mark")
    )
    carried_forward = bucketed_right.groupBy(
        *keys, (F.col("_slot") + 1).alias("_slot")
    ).agg(F.max("_mark").alias("_mark"))
    candidates = bucketed_right.unionByName(carried_forward).withColumn(
        time, F.col("_mark")[time]
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time, F.col("_mark").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.col("_latest")
    within_tolerance = latest[time] >= F.col(time) - tolerance
    return (
        left.select("*", time_bucket)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_mark", ignorenulls=True).over(running_window))
        .filter(F.col("_mark").isNull())
        .select(
            *left.columns,
            *(F.when(within_tolerance, latest[name]).alias(name) for name in value_cols)
        )
    )
