"""Meet-in-the-middle Hamming distance self-join for 64-bit fingerprints.

Two fingerprints within a given radius share a bit-flipped variant at most half the radius from
each. Every fingerprint therefore emits all variants within half the radius (2,081 for a radius of
4), the variants are shuffled, and collisions become edges.

The shuffle key is a variant's bit prefix. All variants of a fingerprint with the same key are
shuffled as one row and expanded by the receiving task: with a 10-bit key, 56 rows represent all
2,081 variants. Hot keys are split by extending the prefix until they are within the variant limit.
"""

from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import join_lookup
from tillworks.llm.tasks import Columns, map_groups
from tillworks.llm.words import distinct, run_start_mask
from tillworks.operators.frames import union_all
from tillworks.session import get_shuffle_partitions
from tillworks.workspace import spill, temporary_spills

_BITS = 64
_MIN_KEY_BITS = 6
_BITS_PER_SPLIT = 8


def link_within_radius(
    fingerprints: DataFrame, radius: int, max_variants_per_key: int = 2_000_000
) -> DataFrame:
    """Return distinct edges (``src``, ``dst``) between the distinct ``fingerprint`` values.

    Every edge has a Hamming distance of at most ``radius``, and any two fingerprints within that
    distance are in the same connected component. Fingerprints that collide on a variant are linked
    as a star graph rather than pairwise.
    """
    half_radius = (radius + 1) // 2
    num_variants = fingerprints.count() * _hamming_ball_size(_BITS, half_radius)
    step_bits = min(
        max((3 * num_variants // max_variants_per_key).bit_length(), _MIN_KEY_BITS),
        _BITS // 2,
    )
    rows = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("key"),
        F.lit(half_radius).alias("flips_left"),
    )
    keyed_dfs, key_bits = [], 0
    with temporary_spills(rows.sparkSession) as materialize:
        while True:
            rows, key_bits = (
                _extend_key(rows, key_bits, step_bits, half_radius),
                key_bits + step_bits,
            )
            ball_sizes = F.lit(
                [
                    _hamming_ball_size(_BITS - key_bits, flips)
                    for flips in range(half_radius + 1)
                ]
            )
            variant_counts = rows.groupBy("key").agg(
                F.sum(ball_sizes[F.col("flips_left")]).alias("variants")
            )
            hot_keys = materialize(
                variant_counts.filter(F.col("variants") > max_variants_per_key).select(
                    "key"
                )
            )
            if key_bits == _BITS or hot_keys.isEmpty():
                break
            keyed_dfs.append(join_lookup(rows, hot_keys, "key", "left_anti"))
            rows = materialize(join_lookup(rows, hot_keys, "key", "left_semi"))
            step_bits = min(_BITS_PER_SPLIT, _BITS - key_bits)

        # The rows are small but expensive to process, so their partitions must not be coalesced.
        key_cols = ["key_bits", "key"]
        partitioned = union_all([*keyed_dfs, rows]).repartition(
            get_shuffle_partitions(rows.sparkSession), *key_cols
        )
        edges = map_groups(
            partitioned,
            key_cols,
            partial(_link_shared_variants, radius=radius),
            "src long, dst long",
        )
        return spill(edges.distinct())


def _extend_key(
    rows: DataFrame, key_bits: int, step_bits: int, half_radius: int
) -> DataFrame:
    """Extend the key by ``step_bits`` bits, emitting one row per flip mask within ``flips_left``."""
    next_bits = F.shiftrightunsigned(
        "fingerprint", _BITS - key_bits - step_bits
    ).bitwiseAND(2**step_bits - 1)
    flip_masks = F.array(
        *(
            F.lit(_hamming_ball_masks(step_bits, flips).tolist()).cast("array<long>")
            for flips in range(half_radius + 1)
        )
    )
    return rows.withColumn("flip", F.explode(flip_masks[F.col("flips_left")])).select(
        "fingerprint",
        F.lit(key_bits + step_bits).alias("key_bits"),
        F.shiftleft("key", step_bits)
        .bitwiseOR(next_bits.bitwiseXOR(F.col("flip")))
        .alias("key"),
        (F.col("flips_left") - F.bit_count("flip")).alias("flips_left"),
    )


def _link_shared_variants(rows: pa.Table, radius: int) -> Columns:
    """Expand the variants for one key and return edges between fingerprints that share a variant.

    The hub of each star is the fingerprint closest to the variant. With an odd radius, some
    colliding pairs exceed the radius by one bit. Dropping them preserves connectivity: a true pair
    also collides on a variant where one of the two, and hence the hub, is within the radius of all
    the others.
    """
    suffix_bits = _BITS - rows["key_bits"][0].as_py()
    fingerprints = rows["fingerprint"].to_numpy()
    flips_left = rows["flips_left"].to_numpy()
    suffixes = fingerprints.view(np.uint64) & np.uint64(2**suffix_bits - 1)
    variant_chunks, row_id_chunks = [], []
    for flips in distinct(flips_left).tolist():
        indices = np.flatnonzero(flips_left == flips).astype(np.int32)
        masks = _hamming_ball_masks(suffix_bits, flips)
        variant_chunks.append((suffixes[indices, None] ^ masks).ravel())
        row_id_chunks.append(np.repeat(indices, len(masks)))
    variants, row_ids = _filter_shared_variants(
        np.concatenate(variant_chunks), np.concatenate(row_id_chunks)
    )

    unused_flips = flips_left[row_ids] - np.bitwise_count(variants ^ suffixes[row_ids])
    order = np.lexsort((fingerprints[row_ids], -unused_flips, variants))
    row_ids = row_ids[order].astype(np.int64)
    is_hub = run_start_mask(variants[order])
    hub = row_ids[is_hub][np.cumsum(is_hub) - 1]
    hub, spoke = np.divmod(
        distinct((hub * len(fingerprints) + row_ids)[~is_hub]), len(fingerprints)
    )
    src, dst = fingerprints[hub], fingerprints[spoke]
    within_radius = np.bitwise_count((src ^ dst).view(np.uint64)) <= radius
    return {
        "src": np.minimum(src, dst)[within_radius],
        "dst": np.maximum(src, dst)[within_radius],
    }


def _filter_shared_variants(
    variants: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variants that occur more than once, with their source row ids."""
    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    shared_indices = order[~(is_run_start & np.append(is_run_start[1:], True))]
    return variants[shared_indices], row_ids[shared_indices]


@cache
def _hamming_ball_masks(bits: int, flips: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with at most ``flips`` bits set."""
    position_sets = (
        positions
        for n in range(flips + 1)
        for positions in combinations(range(bits), n)
    )
    return np.array(
        [sum(1 << pos for pos in positions) for positions in position_sets], np.uint64
    )


def _hamming_ball_size(bits: int, flips: int) -> int:
    return sum(comb(bits, n) for n in range(flips + 1))
