"""Global ranks and running totals without a single-partition sort.

The table is range-partitioned by the sort order. Each partition is numbered independently and then
offset by the totals of the preceding partitions. Those totals have one row per shuffle partition,
which bounds both the window over them and their broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.frames import make_struct, explode_structs
from tillworks.session import get_shuffle_partitions
from tillworks.workspace import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add the running sum of each non-null integer in ``totals``; ``lit(1)`` numbers the rows.

    Each also gets a ``<name>_overall`` column with its grand total. ``order`` should be unique,
    since the order of tied rows is nondeterministic.
    """
    partitioned = _range_partition(df, order)
    grand_totals = {
        f"{name}_overall": F.sum(name).over(Window.partitionBy()) for name in totals
    }
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns(
            {f"_before_{name}": _exclusive_prefix_sum(name) for name in totals}
            | grand_totals
        )
        .drop(*totals)
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    ]
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, *running_totals, *grand_totals
    )


def with_rank(df: DataFrame, value_col: str, key: str, name: str) -> DataFrame:
    """Add the rank by ``value_col``, descending with nulls last. Ties share a rank and leave gaps.

    Any number of rows may be tied: the unique ``key`` spreads them over several partitions.
    """
    descending = F.col(value_col).desc_nulls_last()
    partitioned = _range_partition(df, [descending, F.col(key)])
    partition_offset = F.col("_before_slice")
    boundary_ties = [
        make_struct(
            is_first=True, tie=F.col("first")[value_col], start=partition_offset
        ),
        make_struct(
            is_first=False,
            tie=F.col("last")[value_col],
            start=partition_offset + F.col("rows") - F.col("last.rows"),
        ),
    ]
    # A partition's first value may tie with the last value of an earlier one and share its rank.
    offsets = (
        partitioned.groupBy("_slice", value_col)
        .agg(F.count("*").alias("rows"))
        .groupBy("_slice")
        .agg(
            F.sum("rows").alias("rows"),
            F.max(F.struct(value_col)).alias("first"),
            F.min(F.struct(value_col, "rows")).alias("last"),
        )
        .withColumn("_before_slice", _exclusive_prefix_sum("rows"))
        .select("_slice", partition_offset, explode_structs(boundary_ties))
        .withColumn("_before_tie", F.min("start").over(Window.partitionBy("tie")))
        .filter("is_first")
        .select("_slice", partition_offset, "_before_tie")
    )
    local_rank = F.rank().over(Window.partitionBy("_slice").orderBy(descending))
    rank = (
        F.when(local_rank == 1, F.col("_before_tie")).otherwise(partition_offset)
        + local_rank
    )
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, rank.alias(name)
    )


def with_next_row(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a struct with the ``order`` columns of the next row in that order; null for the last."""
    partitioned = _range_partition(df, [F.col(column) for column in order])
    sort_key = F.struct(*order)
    next_partition_starts = (
        partitioned.groupBy("_slice")
        .agg(F.min(sort_key).alias("first"))
        .select(
            "_slice",
            F.lead("first").over(Window.orderBy("_slice")).alias("_after_slice"),
        )
    )
    local_next_row = F.lead(sort_key).over(Window.partitionBy("_slice").orderBy(*order))
    next_row = F.coalesce(local_next_row, "_after_slice").alias(name)
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned.join(F.broadcast(next_partition_starts), "_slice").select(
        *df.columns, next_row
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``.

    Spark limits each group to ``n`` rows per task before the shuffle (for ``n`` up to 1,000 by
    default), so a skewed group is never shuffled to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def _range_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` and materialize it for reuse, as the bounds are randomly sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _exclusive_prefix_sum(column: str) -> Column:
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
