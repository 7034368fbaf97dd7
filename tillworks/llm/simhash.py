"""Detect near duplicates by the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillworks.llm.components import label_components
from tillworks.llm.hamming_balls import link_within_radius
from tillworks.llm.rows import select_keyed_text, join_lookup, select_kept_rows
from tillworks.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from tillworks.workspace import spill, temporary_spills

_SEED = 42

# Process text in chunks of whole words to bound memory use and the per-chunk bit counts.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned 64-bit SimHash of UTF-8 ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hashes of more than half the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """For each chunk of text, yield the shingles of ``size`` words that end in that chunk."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield zip(*(islice(words, offset, None) for offset in range(size)))
    if is_short and words:
        yield [words]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (signed), ``component_id`` and ``kept`` for
    each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the component, and that document is marked ``kept``; ties are broken by
    the smallest text hash. Null ids sort last, and duplicate rows get the same result. Null, empty
    and blank texts all have fingerprint 0. Fingerprints are deduplicated before the search, so
    exact duplicates add no search cost.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
            }

    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints_df = spill(
        map_batches(select_keyed_text(docs, binary=True), fingerprint_batches, schema)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    representative = F.coalesce("keeper", sort_key)
    return join_lookup(
        fingerprints_df,
        _select_representatives(groups_df, max_distance),
        "fingerprint",
        "left",
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of ``docs`` per component, passing ``options`` to ``find_near_duplicates``."""
    return select_kept_rows(docs, find_near_duplicates(docs, **options))


def _select_representatives(groups_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row component to its representative (``keeper``)."""
    with temporary_spills(groups_df.sparkSession) as temp_spill:
        groups_df = temp_spill(groups_df)
        labels_df = label_components(
            link_within_radius(groups_df.select("fingerprint"), max_distance)
        )
        duplicates_df = temp_spill(
            groups_df.join(
                labels_df.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            )
            .filter("rows > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives_df = temp_spill(
            duplicates_df.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        joined_df = join_lookup(duplicates_df, representatives_df, "component", "inner")
        return spill(joined_df.select("fingerprint", "keeper"))
