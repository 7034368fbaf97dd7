"""Tests for SimHash near-duplicate detection, compared with a brute-force pairwise reference."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    sample,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.components import label_components
from tillworks.llm.hamming_balls import link_within_radius
from tillworks.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprint,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_within_radius(fingerprints, radius: int) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            p
            for p in combinations(set(fingerprints), 2)
            if hamming_distance(*p) <= radius
        ),
    )


def compute_expected_rows(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    clusters = cluster_within_radius([fp for _, fp in doc_fingerprints], 4)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in clusters[fingerprint] and i is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (spark_hash,) = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()
    assert to_signed_int64(compute_fingerprint(b"A  b\tc", 4)) == spark_hash


def test_bit_counts_do_not_overflow_on_long_text():
    assert compute_fingerprint(b"a " * 140_000, 4) == compute_fingerprint(b"a a a a", 4)


@pytest.mark.parametrize("words", range(7))
def test_shingles_span_long_whitespace_runs(words):
    text = (" " * 70_000).join("abcdef"[:words])
    assert compute_fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "variants_per_key"), [(0, 10**6), (3, 10**6), (4, 10**6), (4, 20_000)]
)
def test_link_within_radius_matches_brute_force_clusters(
    spark, radius, variants_per_key
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for centre in centres * 4 + centres[:1] * 200
    }
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    edges = link_within_radius(fingerprints_df, radius, variants_per_key).collect()
    assert len(set(edges)) == len(edges)
    assert all(0 < hamming_distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_within_radius(
        fingerprints, radius
    )


def test_components_are_merged_across_blocks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(nodes[150:]),
        *((999, 1_000 + n) for n in range(99)),
    ]
    labels = label_components(
        create_df(spark, "src long, dst long", edges), 40
    ).collect()
    expected_components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in labels) == sorted(expected_components)
    assert len({component for _, component in labels}) == 3
    assert all(component in expected_components[node] for node, component in labels)


def test_sample_groups_match_brute_force_reference(spark):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir("sf0.001")),
        [
            (i, f"{fp:016x}", component_id)
            for i, fp, component_id in compute_expected_rows(sample(spark))
        ],
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    near_duplicates = [
        (100 + n, f"{generate_text(0, 2_000)} {generate_text(n, 2)}") for n in range(6)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        (None, generate_text(11, 30)),
        (None, generate_text(11, 30).upper()),
    ]
    docs = create_documents_df(spark, rows)
    expected = compute_expected_rows(rows)
    actual_df = find_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(
        actual_df,
        [(i, to_signed_int64(fp), component_id) for i, fp, component_id in expected],
    )
    assert len({fp for _, fp, component_id in expected if component_id == 100}) > 1

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([-(2**63), 1, 4, 5, 6, 7, 7, 100, None, None]),
    )
