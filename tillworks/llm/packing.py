"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Groups of pieces are packed in parallel. Nearly full bins are final; underfull bins are promoted to
the parent group in a tree and repacked there as single items. Packing uses only ids and lengths.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.expressions import unpack_row
from tillworks.llm.rows import select_keyed_text
from tillworks.llm.tasks import (
    Batches,
    Columns,
    get_or_build_cached,
    map_batches,
    map_groups,
    slice_text_batches,
)
from tillworks.llm.tokens import Encoder, broadcast_tokenizer
from tillworks.llm.words import runs
from tillworks.operators.frames import collect_aggregates
from tillworks.workspace import spill

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, bin long, offset long, group long, residual long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields one piece containing only the end
    id. Duplicate rows yield duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ids = get_or_build_cached(Encoder, tokenizer.value).encode(
                batch["text"], end_id
            )
            pieces = runs(np.zeros(len(batch), np.int64), -(-ids.lengths // capacity))
            row_indices = pieces.row_numbers()
            starts = pieces.values * capacity
            bounds = np.append(ids.offsets[row_indices] + starts, len(ids.values))
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pieces.values,
                "start": starts,
                "length": np.diff(bounds),
                "ids": [
                    ids.values[start:end].tobytes()
                    for start, end in zip(bounds, bounds[1:])
                ],
            }

    return map_batches(
        select_keyed_text(docs).drop("text_hash"), tokenize_batches, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    group_size: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Every row, including duplicates, is placed exactly once. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all others are preserved. Each task holds at most roughly
    ``group_size`` items at any level.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must lie between 2 and group_size.")
    indexed = spill(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("length").cast("long"),
            F.struct("*").alias("row"),
        )
    )
    is_valid_length = F.col("length").between(1, capacity)
    counts = collect_aggregates(
        indexed, rows=F.count("*"), fitting=F.count_if(is_valid_length)
    )
    if counts.fitting < counts.rows:
        raise ValueError(f"Every length must lie between 1 and {capacity}.")

    num_groups = counts.rows // group_size + 1
    pack_group = partial(
        _pack_group,
        capacity=capacity,
        nearly_full=nearly_full,
        promoted=group_size // fan_in,
    )
    leaf_group = F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
    levels = [
        map_groups(
            indexed.select("item", "length", leaf_group),
            ["group"],
            pack_group,
            _PLACEMENT_SCHEMA,
        )
    ]
    while num_groups > 1:
        num_groups = -(-num_groups // fan_in)
        levels[-1] = spill(levels[-1])
        underfull = levels[-1].filter(F.col("residual").isNotNull())
        items = underfull.select("bin", "residual", F.col("group") % num_groups)
        levels.append(
            map_groups(
                items.toDF("item", "length", "group"),
                ["group"],
                pack_group,
                _PLACEMENT_SCHEMA,
            )
        )

    packed = indexed.join(_resolve_placements(levels), "item")
    return unpack_row(packed, sequence_id=F.col("bin"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    for index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack_group(
    items: pa.Table, capacity: int, nearly_full: float, promoted: int
) -> Columns:
    """Pack one group by best-fit decreasing; set ``residual`` on each promoted bin's first item.

    At most ``promoted`` bins are promoted, emptiest first, which bounds the parent group's size
    even if no two items fit together. Finalizing the rest costs little: two bins can merge only if
    one is at most half full, and best fit leaves at most one such bin per group.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit(lengths.tolist(), capacity)
    bin_loads = np.bincount(bins, lengths, len(ids)).astype(np.int64)
    underfull = np.flatnonzero((bin_loads > 0) & (bin_loads < nearly_full * capacity))
    is_final = np.ones(len(ids), bool)
    is_final[underfull[np.argsort(bin_loads[underfull], kind="stable")[:promoted]]] = (
        False
    )
    return {
        "item": ids,
        "bin": ids[bins],
        "offset": offsets,
        "group": items["group"],
        "residual": pa.array(bin_loads, mask=is_final),
    }


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by propagating placements down from the root."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )
    return placements
