"""Tests for size-balanced sharding, compared with a single-pass reference implementation."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tests.llm.corpus import (
    assert_jvm_only_plan,
    make_edge_case_rows,
    create_documents_df,
    sample,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.ranges import range_partition_id
from tillworks.llm.shards import assign_shards, write_shards


def compute_expected_assignments(rows: list[tuple], num_shards: int) -> list[tuple]:
    """Append the expected shard and slot to each ``(doc_id, size, ...)`` row."""

    def sort_key(row: tuple) -> tuple:
        tie_hash = int.from_bytes(
            xxh64_digest(row[1].to_bytes(8, "little"), 42), signed=True
        )
        return row[0] is not None, row[0] or 0, tie_hash

    total_size = sum(row[1] for row in rows)
    offset = 0
    next_slot = Counter()
    result = []
    for row in sorted(rows, key=sort_key):
        shard = min(
            (2 * offset + row[1]) * num_shards // (2 * total_size), num_shards - 1
        )
        result.append((*row, shard, next_slot[shard]))
        offset += row[1]
        next_slot[shard] += 1
    return result


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_shard_assignment_is_independent_of_partition_count(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rng = random.Random(1)
    ids = [*range(-200, 400), *[77] * 300, *[None] * 40]
    rows = [(doc_id, rng.choice([0, 16, 16, 900, 10**13])) for doc_id in ids]
    sizes_df = create_df(spark, "doc_id long, size long", rows).repartition(4)
    assert_rows_equal(
        assign_shards(sizes_df, 7_000, "size"),
        compute_expected_assignments(rows, 7_000),
    )
    assert_rows_equal(
        assign_shards(sizes_df, 7, "size"), compute_expected_assignments(rows, 7)
    )


def test_skewed_id_is_split_across_range_partitions(spark):
    docs = spark.range(3_000).withColumn("doc_id", F.expr("if(id % 3 = 0, 1500, id)"))
    partition_sizes = (
        docs.groupBy(range_partition_id(docs, 30, F.xxhash64("id"))).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 250


def test_range_partitions_stay_ordered_with_many_null_ids(spark):
    docs = spark.range(30_000).withColumn("doc_id", F.expr("if(id % 3 = 0, null, id)"))
    by_partition = docs.groupBy(range_partition_id(docs, 9, F.xxhash64("id")))
    nulls_first = F.coalesce("doc_id", F.lit(-1))
    rows = sorted(
        by_partition.agg(F.count("*"), F.min(nulls_first), F.max(nulls_first)).collect()
    )
    bounds = [bound for row in rows for bound in row[2:]]
    assert bounds == sorted(bounds)
    assert len(rows) == 9 and max(row[1] for row in rows) < 7_000


def test_write_shards_preserves_edge_case_documents(spark, tmp_path):
    write_shards(
        create_documents_df(spark, make_edge_case_rows()), str(tmp_path / "shards"), 3
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    sized_rows = [
        (doc_id, len((text or "").encode()) + 16, text)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        stored_df.select("doc_id", "text", "shard", "slot", "size"),
        [
            (doc_id, text, shard, slot, "size")
            for doc_id, _, text, shard, slot in compute_expected_assignments(
                sized_rows, 3
            )
        ],
    )


def test_sample_shard_sizes_are_within_one_document_of_target(spark):
    result = queries.shard_assignments(spark, data_dir("sf0.01"))
    assert_jvm_only_plan(result)
    texts = [(doc.doc_id, doc.text.encode()) for doc in sample(spark, scale="sf0.01")]
    rows = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows_equal(
        result, [(*row, None) for row in compute_expected_assignments(rows, 40)]
    )
    shard_sizes = [size for _, size in result.groupBy("shard").sum("size").collect()]
    assert len(shard_sizes) == 40
    assert all(
        abs(size - sum(shard_sizes) / 40) <= max(row[1] for row in rows)
        for size in shard_sizes
    )
