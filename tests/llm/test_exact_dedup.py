"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, create_documents_df, generate_text
from tests.support import assert_rows_equal, data_dir
from tillworks.llm import exact_dedup, queries, rows
from tillworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillworks.llm.patricia import PatriciaTrie
from tillworks.workspace import spill


def make_rows_with_duplicates() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *(generate_text(n, 12) for n in range(80)),
        *["Hot É"] * 40,
        "hot É",
        "hot é",
        "Hot",
        "Hot É ",
    ]
    return [*make_edge_case_rows(), *((100 + n, rng.choice(texts)) for n in range(900))]


def compute_expected_rows(docs: list[tuple], select_id, fold: bool) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        encoded = (text or "").encode()
        groups[encoded.lower() if fold else encoded].append(doc_id)
    return [
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for canonical_id in [select_id((i for i in ids if i is not None), default=None)]
        for doc_id in ids
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\x00", max_size=6).map(str.encode)))
def test_trie_counts_strings_and_evicts_largest_keys_first(texts):
    trie = PatriciaTrie()
    for index, text in reversed(list(enumerate(texts))):
        trie.insert(text, index, 1, None)
    all_evicted = []
    while trie.strings > 1:
        prefix, evicted = trie.evict_last_subtree()
        assert all(terminal.text.startswith(prefix) for terminal in evicted)
        assert all(terminal.text < prefix for terminal in trie.terminals())
        all_evicted += evicted
    assert trie.size == sum(terminal.size for terminal in trie.terminals())
    assert sorted(
        (t.text, t.owner, t.copies) for t in [*all_evicted, *trie.terminals()]
    ) == sorted(
        (text, texts.index(text), count) for text, count in Counter(texts).items()
    )


@pytest.mark.parametrize(
    ("keep", "pick", "fold"), [("smallest", min, False), ("largest", max, True)]
)
def test_duplicate_groups_and_canonical_ids_match_reference(spark, keep, pick, fold):
    groups_df = find_exact_duplicates(
        create_documents_df(spark, make_rows_with_duplicates()), keep, fold
    )
    assert_rows_equal(
        groups_df.drop("text_hash"),
        compute_expected_rows(make_rows_with_duplicates(), pick, fold),
    )


def test_deduplicates_spilled_subtrees_in_later_passes(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    spill_calls = []
    monkeypatch.setattr(
        exact_dedup, "spill", lambda df: spill_calls.append(df) or spill(df)
    )
    groups_df = find_exact_duplicates(
        create_documents_df(spark, make_rows_with_duplicates()), trie_bytes=20_000
    )
    assert_rows_equal(
        groups_df.drop("text_hash"),
        compute_expected_rows(make_rows_with_duplicates(), min, False),
    )
    assert len(spill_calls) > 1


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_keeps_exactly_one_row_per_text(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", broadcast_rows)
    input_rows = make_edge_case_rows()
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, input_rows), keep="largest", fold_ascii_case=True
    )
    assert_rows_equal(
        deduplicated_df,
        create_documents_df(
            spark, [input_rows[n] for n in (1, 2, 3, 4, 5, 6, 8, 9, 12)]
        ),
    )


def test_sample_groups_match_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    assert_rows_equal(
        queries.exact_duplicate_groups(spark, data_dir("sf0.01")),
        connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall(),
    )
