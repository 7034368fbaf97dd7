"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    band_bits: int = 24,
) -> DataFrame:
    """Return one row per non-null group with the ``median`` of its non-null integer values.

    ``histogram`` gives the frequency (``weight_col``) of each value (``value_col``). For an even
    count, the two middle values are averaged.

    The built-in median holds all values of a group in one task's memory. Here a coarse histogram,
    with bins ``2 ** band_bits`` wide, locates the median, and only that bin's values are sorted.
    """
    binned = histogram.filter(F.col(value_col).isNotNull()).withColumn(
        "_band", F.shiftright(F.col(value_col).cast("bigint"), band_bits)
    )
    group_window = Window.partitionBy(group_col)
    group_size = F.sum("_rows").over(group_window)
    bins = (
        binned.groupBy(group_col, "_band")
        .agg(F.sum(weight_col).alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_band"))
                - F.col("_rows"),
                "_lower_middle": F.shiftright(group_size + 1, 1),
                "_upper_middle": F.shiftright(group_size + 2, 1),
            }
        )
    )
    contains_median = (F.col("_before") < F.col("_upper_middle")) & (
        F.col("_before") + F.col("_rows") >= F.col("_lower_middle")
    )
    running_window = (
        Window.partitionBy(group_col, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    middle_values = (
        binned.join(bins.filter(contains_median), [group_col, "_band"])
        .withColumns(
            {
                "_before": F.col("_before")
                + F.sum(weight_col).over(running_window)
                - F.col(weight_col),
                "_rows": F.col(weight_col),
            }
        )
        .filter(contains_median)
    )
    return middle_values.groupBy(group_col).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
