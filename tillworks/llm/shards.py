"""Split documents into contiguous shards of nearly equal byte size using global prefix sums.

Each id range computes a local prefix sum, offset by the totals of the preceding ranges. Only those
totals, one row per range or shard, pass through a single task or a broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.llm.expressions import integer_divide, unpack_row
from tillworks.llm.ranges import range_partition_id
from tillworks.llm.rows import text_or_empty
from tillworks.session import get_shuffle_partitions


def stored_size(overhead: int = 16) -> Column:
    """Return a document's size in bytes: its UTF-8 text plus ``overhead`` for id and framing."""
    return F.octet_length(text_or_empty()).cast("long") + overhead


def assign_shards(docs: DataFrame, num_shards: int, size: ColumnOrName) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard).

    Rows are ordered by ``doc_id``, nulls first, and their cumulative size is split into equal
    intervals. Each row is assigned by its midpoint, so no shard deviates from the target size by
    more than the largest row; a row larger than the target can leave a shard empty. Rows with the
    same id are ordered by a hash of their size, and a null or negative size counts as 0. The rows
    are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_ranges = get_shuffle_partitions(docs.sparkSession)
    size = F.greatest(as_column(size).cast("long"), F.lit(0))
    rows_df = docs.select(
        range_partition_id(docs, num_ranges, F.xxhash64(size)),
        "doc_id",
        size,
        F.struct("*"),
    )
    rows_df = rows_df.toDF("range", "doc_id", "size", "row")

    range_totals_df = rows_df.groupBy("range").agg(F.sum("size").alias("size"))
    range_offsets_df = range_totals_df.select(
        "range",
        _exclusive_prefix_sum("size", Window.orderBy("range")).alias("base"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    range_window = Window.partitionBy("range").orderBy("doc_id", F.xxhash64("size"))
    doubled_midpoint = 2 * (
        F.col("base") + _exclusive_prefix_sum("size", range_window)
    ) + F.col("size")
    shard_id = integer_divide(
        doubled_midpoint.cast("decimal(20)") * num_shards,
        2 * F.greatest("total", F.lit(1)),
    )
    sharded_df = (
        rows_df.repartitionById(num_ranges, "range")
        .join(F.broadcast(range_offsets_df), "range")
        .withColumns(
            {
                "shard": F.least(shard_id, F.lit(num_shards - 1)).cast("int"),
                "place": F.row_number().over(range_window),
            }
        )
    )

    preceding_row_count = _exclusive_prefix_sum(
        "rows", Window.partitionBy("shard").orderBy("range")
    )
    slot_offsets_df = (
        sharded_df.groupBy("range", "shard")
        .agg(F.count("*").alias("rows"), F.min("place").alias("first"))
        .select("range", "shard", (preceding_row_count - F.col("first")).alias("shift"))
    )
    joined_df = sharded_df.join(F.broadcast(slot_offsets_df), ["range", "shard"])
    return unpack_row(
        joined_df, shard=F.col("shard"), slot=F.col("place") + F.col("shift")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by shard."""
    sharded_df = assign_shards(docs, num_shards, stored_size()).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
