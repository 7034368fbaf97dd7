"""Stable range partitioning by ``doc_id``.

``repartitionByRange`` evaluates its entire input to sample it, and picks new boundaries in every
plan. Sampling boundaries once, from the id column only, assigns a row to the same partition on
every pass.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.expressions import integer_divide

_SAMPLED_IDS_PER_RANGE = 400


def range_partition_id(
    docs: DataFrame, num_partitions: int, tie_hash: Column
) -> Column:
    """Return each row's zero-based range partition id, ordered by ``doc_id`` with nulls first.

    Partitions are roughly equal in size. Rows of an id that spans several partitions are
    distributed across them in order of ``tie_hash``, a 64-bit hash.
    """
    key = F.col("doc_id").cast("long")
    sampled_bounds = _sample_range_boundaries(
        docs.select(key.alias("id")), num_partitions
    )
    bounds = [bound for bound in sampled_bounds if bound is not None]
    num_null_bounds = sampled_bounds.count(None)
    bounds_array = F.lit(bounds).cast("array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])

    def count_bounds(compare: Callable[[Column, Column], Column]) -> Column:
        def bisect_step(count: Column, step: Column) -> Column:
            return count + F.when(
                compare(F.get(bounds_array, count + step - 1), key), step
            ).otherwise(0)

        return num_null_bounds + F.aggregate(steps, F.lit(0), bisect_step)

    first_partition = F.when(key.isNull(), 0).otherwise(count_bounds(operator.lt))
    last_partition = count_bounds(operator.le)
    hash_uint32 = F.shiftright(tie_hash, 32) + 2**31
    return first_partition + F.shiftright(
        hash_uint32 * (last_partition - first_partition + 1), 32
    ).cast("int")


def _sample_range_boundaries(ids: DataFrame, num_partitions: int) -> list[int | None]:
    """Estimate the starting ``id`` of every partition but the first from a bounded-size sample."""
    fraction = min(_SAMPLED_IDS_PER_RANGE * num_partitions / max(ids.count(), 1), 1.0)
    # Wrap ids in a struct so that collect_list keeps nulls, which then sort first.
    sorted_ids = F.sort_array(F.collect_list(F.struct("id")))
    sample = (
        ids.sample(fraction, seed=0)
        .agg(sorted_ids.alias("sample"))
        .filter(F.size("sample") > 0)
    )

    def get_lower_bound(partition_id: Column) -> Column:
        index = integer_divide(
            partition_id.cast("long") * F.size("sample"), num_partitions
        )
        return F.get("sample", index.cast("int"))["id"]

    bounds_row = sample.select(
        F.transform(F.sequence(F.lit(0), F.lit(num_partitions - 1)), get_lower_bound)
    ).first()
    return bounds_row[0][1:] if bounds_row else []
