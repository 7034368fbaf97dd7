"""Exact deduplication by inserting full texts into Patricia tries.

Hashes only determine a text's partition; equality is always checked on its bytes. The ``owner`` of
a text is the ID of its canonical document. Intermediate rows have one of three ``kind`` values:

* ``member``: a document, with the owner and copy count of its text within its input task.
* ``claim``: a candidate, i.e. a distinct text from one task with its local owner. Candidates are
  partitioned by length and content hash, so a text with a billion copies is shuffled once per task
  rather than a billion times.
* ``link``: a mapping from a candidate's owner to the owner selected by its partition's trie. A
  candidate that matches no other keeps its owner, so a unique text needs no link.

A trie that exceeds its memory budget spills subtrees to the materialized output as candidates.
These are merged in an additional pass, with a partition count based on their size.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.patricia import PatriciaTrie, Terminal
from tillworks.llm.rows import select_keyed_text, select_kept_rows
from tillworks.llm.tasks import (
    Batches,
    batch_rows_by_size,
    map_batches,
    slice_text_batches,
)
from tillworks.operators.frames import collect_aggregates
from tillworks.operators.skew import salted_join
from tillworks.session import get_shuffle_partitions
from tillworks.workspace import spill

_DEDUP_SCHEMA = "kind string, id long, text_hash long, digest binary, owner long, copies long, text binary"
_CANDIDATE_OVERHEAD_BYTES = 1_000


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_ascii_case: bool = False,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Group documents with identical text and flag the one to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for
    each input row.

    Each group keeps the document with the ``"smallest"`` or ``"largest"`` ID. With
    ``fold_ascii_case``, ASCII letters are lowercased before comparing texts and computing the
    digest. Null and empty texts form one group. A null ID is kept only if its group has no other
    ID. Repeated rows each count towards ``group_size`` and share the same ``kept`` value.
    ``trie_bytes`` limits memory per task and does not affect the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}.")
    # Terminals store the smallest ID. Bitwise NOT reverses the sort order and is its own inverse.
    sort_key = F.bitwise_not if keep == "largest" else F.col
    texts_df = select_keyed_text(docs, binary=True).select(
        sort_key("doc_id").alias("id"), "text_hash", "text"
    )
    pending_df = _apply_dedup_step(
        texts_df,
        partial(_deduplicate_locally, fold=fold_ascii_case, trie_bytes=trie_bytes),
    )

    pass_dfs = []
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    while num_partitions:
        content_hash = F.when(
            F.col("kind") == "claim", F.xxhash64(F.lit(len(pass_dfs)), "digest")
        )
        # Salt members with their input partition ID so that repeated rows do not cause skew.
        partition_key = content_hash.otherwise(
            F.xxhash64(F.spark_partition_id(), "id", "text_hash")
        )
        partitioned_df = pending_df.repartition(
            num_partitions, F.length("text"), partition_key
        )
        pass_dfs.append(
            spill(
                _apply_dedup_step(
                    partitioned_df, partial(_merge_candidates, trie_bytes=trie_bytes)
                )
            )
        )
        pending_df = pass_dfs[-1].filter("kind = 'claim'")
        spilled_bytes = collect_aggregates(
            pending_df,
            size=F.sum(F.length("text").cast("long") + _CANDIDATE_OVERHEAD_BYTES),
        ).size
        num_partitions = -(-2 * (spilled_bytes or 0) // trie_bytes)

    return _resolve_owners(pass_dfs).select(
        sort_key("id").alias("doc_id"),
        sort_key("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("owner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per distinct text. ``options`` are passed to ``find_exact_duplicates``."""
    return select_kept_rows(docs, find_exact_duplicates(docs, **options))


def _apply_dedup_step(df: DataFrame, step) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[list[dict]]:
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        return batch_rows_by_size(step(rows), "text")

    return map_batches(df, process_partition, _DEDUP_SCHEMA)


def _deduplicate_locally(
    docs: Iterable[dict], fold: bool, trie_bytes: int
) -> Iterator[dict]:
    """Deduplicate texts within one input task, yielding candidate and member rows."""

    def flush(current_trie: PatriciaTrie) -> Iterator[dict]:
        for terminal in current_trie.terminals():
            candidate = _make_candidate_row(terminal)
            yield candidate
            member = candidate | {"kind": "member", "text": None}
            for doc_id, text_hash in terminal.entries:
                yield member | {"id": doc_id, "text_hash": text_hash}

    trie = PatriciaTrie()
    for doc in docs:
        text = doc["text"].lower() if fold else doc["text"]
        trie.insert(text, doc["id"], 1, (doc["id"], doc["text_hash"]))
        if trie.size > trie_bytes:
            yield from flush(trie)
            trie = PatriciaTrie()
    yield from flush(trie)


def _merge_candidates(rows: Iterable[dict], trie_bytes: int) -> Iterator[dict]:
    """Merge one partition's candidates into links. Members and spilled subtrees pass through."""
    trie, spill_boundary = PatriciaTrie(), None
    for row in rows:
        if row["kind"] != "claim" or (
            spill_boundary is not None and row["text"] >= spill_boundary
        ):
            yield row
            continue
        trie.insert(row["text"], row["owner"], row["copies"], row["owner"])
        while trie.size > trie_bytes and trie.strings > 1:
            spill_boundary, evicted_terminals = trie.evict_last_subtree()
            yield from _iter_link_rows(evicted_terminals)
            yield from map(_make_candidate_row, evicted_terminals)
    yield from _iter_link_rows(trie.terminals())


def _make_candidate_row(terminal: Terminal) -> dict:
    return {
        "kind": "claim",
        "digest": hashlib.sha256(terminal.text).digest(),
        "owner": terminal.owner,
        "copies": terminal.copies,
        "text": terminal.text,
    }


def _iter_link_rows(terminals: Iterable[Terminal]) -> Iterator[dict]:
    for terminal in terminals:
        if len(terminal.entries) > 1:
            link = _make_candidate_row(terminal) | {"kind": "link", "text": None}
            yield from (link | {"id": owner_id} for owner_id in set(terminal.entries))


def _resolve_owners(pass_dfs: list[DataFrame]) -> DataFrame:
    """Resolve each member's final owner. The join key includes the digest, as IDs may repeat."""
    members_df = pass_dfs[0].filter("kind = 'member'").drop("kind", "text")
    join_key = F.struct("owner", "digest").alias("claim")
    latest = F.coalesce("settled", F.struct("owner", "copies")).alias("latest")
    for pass_df in pass_dfs:
        links_df = pass_df.filter("kind = 'link'").select(
            F.struct(F.col("id").alias("owner"), "digest").alias("claim"),
            F.struct("owner", "copies").alias("settled"),
        )
        members_df = (
            salted_join(members_df.select("*", join_key), links_df, "claim", "left")
            .select("id", "text_hash", "digest", latest)
            .select("id", "text_hash", "digest", "latest.*")
        )
    return members_df
