"""Find the most frequent values of a column in one pass, using a fixed-size sketch."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks k values has a count error of at most 3.5 / k of all rows.
_ERROR_FACTOR = 3.5

# Per-task sketches are merged in this many groups first, so no task has to merge them all.
_MERGE_GROUPS = 256


def heavy_hitters(
    df: DataFrame, item: Column, min_share: float, max_error: float
) -> DataFrame:
    """Find values of a non-null ``item`` whose estimated share of rows is at least ``min_share``.

    Returns ``item``, its count ``estimate`` (off by at most ``max_error`` of all rows) and the
    exact ``total`` row count. The result has at most ``1 / (min_share - max_error)`` rows.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and below min_share.")
    max_results = math.ceil(1 / (min_share - max_error))
    sketch_size = max(math.ceil(_ERROR_FACTOR / max_error), max_results)
    partial_sketches = (
        df.select(
            item.alias("item"), (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no row, as there would be no sketch to read.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("rows").alias("total"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")), "total"
        )
        .withColumnRenamed("count", "estimate")
        .filter(F.col("estimate") >= F.col("total") * min_share)
    )
