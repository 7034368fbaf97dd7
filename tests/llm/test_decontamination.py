"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    sample,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.bm25 import FULL_SCORE, BlockMaxIndex
from tillworks.llm.decontamination import (
    LeakCriteria,
    _build_matchers,
    drop_contaminated,
    find_leaks,
    split_off_answers,
)
from tillworks.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    lookup_indices,
    split_words,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 30), generate_text(102, 20)),
    (2, generate_text(103, 400), "B"),
    (3, "Which river is longest?", None),
    (3, "Which river is longest?", None),
    (None, generate_text(104, 20), ""),
    (5, None, None),
]
VERIFIED_COLUMNS = [
    "item_id",
    "question_overlap",
    "answer_overlap",
    "question_leaked",
    "answer_leaked",
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, question string, answer string", rows)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
@pytest.mark.parametrize("share", [0.05, 0.45, 0.95])
def test_index_search_matches_brute_force_bm25(block_size, share):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % 80 for _ in range(150)]
    query_terms = [
        set((rng.zipf(1.2, rng.integers(0, 90)) % 80).tolist()) for _ in range(120)
    ]
    idf = rng.uniform(0.1, 5, 80)

    def score(entry: np.ndarray, terms: set) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / 12)
        weights = {
            t: idf[t] * n * 2.2 / (n + length_norm)
            for t, n in Counter(entry.tolist()).items()
        }
        return sum(weights[term] for term in terms & set(weights)) / sum(
            weights.values()
        )

    entry_terms = RaggedArray(
        np.concatenate(entries), lengths_to_offsets(list(map(len, entries)))
    )
    query_ids, term_ids = np.array(
        [(q, term) for q, terms in enumerate(query_terms) for term in terms]
    ).T
    hits = BlockMaxIndex(entry_terms, idf, 12, block_size).search(
        query_ids, term_ids, int(share * FULL_SCORE)
    )
    scores = {
        (q, e): score(x, y)
        for q, y in enumerate(query_terms)
        for e, x in enumerate(entries)
    }
    expected = {pair: value for pair, value in scores.items() if value >= share}
    assert len(hits) == len(expected) > 0
    actual = {(q, e): scaled_score / FULL_SCORE for q, e, scaled_score in hits.tolist()}
    assert actual == pytest.approx(expected, abs=1e-5)


def test_detects_item_at_any_document_offset(spark):
    leak = " ".join(BENCHMARK_ITEMS[0][1:])
    rows = [
        (n, f"{generate_text(n, n)} {leak} {generate_text(-n, n % 3 * 40)}")
        for n in [*range(70), 30_000]
    ]
    leaks_df = find_leaks(create_documents_df(spark, rows), items(spark)).drop(
        "text_hash"
    )
    assert_rows_equal(leaks_df, [(n, 1, 1.0, 1.0, 1.0, True, True) for n, _ in rows])


@pytest.mark.parametrize("words_per_index", [10**6, 150])
def test_verifies_questions_and_answers_separately(spark, words_per_index):
    _, question, answer = BENCHMARK_ITEMS[0]
    words = f"{question} {answer}".split()
    texts = [
        ",\n".join(words).upper(),
        " ".join([*words[:14], "changed", *words[15:]]),
        question,
        answer,
        " ".join(sorted(words)),
        " ".join(words[:8]),
        BENCHMARK_ITEMS[1][1],
        "so which river is longest",
        "B which river",
        BENCHMARK_ITEMS[4][1],
    ]
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(n, 50)} {text} end") for n, text in enumerate(texts)],
    )
    leaks_df = find_leaks(docs, items(spark), words_per_index=words_per_index)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "question_leaked", "answer_leaked"),
        [
            (0, 1, True, True),
            (1, 1, True, True),
            (2, 1, True, False),
            (3, 1, False, True),
            (6, 2, True, False),
            (7, 3, True, False),
            (9, None, True, False),
        ],
    )


def test_detects_short_question_or_answer_in_isolation(spark):
    rows = [
        (1, make_numbered_words("q", 0, 13), make_numbered_words("a", 0, 19)),
        (2, make_numbered_words("r", 0, 19), make_numbered_words("b", 0, 13)),
    ]
    split_question = f"{make_numbered_words('q', 0, 5)} {generate_text(1, 200)} {make_numbered_words('q', 8, 13)}"
    texts = [
        rows[0][1],
        rows[1][2],
        make_numbered_words("q", 0, 7),
        split_question,
        make_numbered_words("q", 0, 6),
    ]
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(n, 50)} {text} end") for n, text in enumerate(texts)],
    )
    leaks_df = find_leaks(docs, items(spark, rows))
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "question_leaked", "answer_leaked"),
        [
            (0, 1, True, False),
            (1, 2, False, True),
            (2, 1, True, False),
            (3, 1, True, False),
        ],
    )
    assert_rows_equal(leaks_df.filter("score = 1").select("doc_id"), [(0,), (1,)])
    assert_rows_equal(
        drop_contaminated(docs, items(spark, rows)).select("doc_id"), [(4,)]
    )


def test_detects_long_verbatim_match_regardless_of_item_length(spark):
    benchmark_df = items(
        spark,
        [(1, make_numbered_words("w", 0, 400), make_numbered_words("w", 400, 500))],
    )
    leak_spans = [
        (100, 299),
        (30, 55),
        (0, 13),
        (387, 412),
        (400, 413),
        (487, 500),
        (394, 407),
    ]
    spans = [*leak_spans, (100, 112), (394, 406)]
    texts = [make_numbered_words("w", *span) for span in spans]
    texts.append(
        f"{make_numbered_words('w', 0, 12)} changed {make_numbered_words('w', 13, 25)}"
    )
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(n, 50)} {text} end") for n, text in enumerate(texts)],
    )
    expected_flags = [(True, False)] * 4 + [(False, True)] * 2 + [(True, True)]
    assert_rows_equal(
        find_leaks(docs, benchmark_df).select(
            "doc_id", "question_leaked", "answer_leaked"
        ),
        [(n, *flags) for n, flags in enumerate(expected_flags)],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df).select("doc_id"), [(7,), (8,), (9,)]
    )


@pytest.mark.parametrize(
    "criteria",
    [
        LeakCriteria(),
        LeakCriteria(entry_words=4, min_overlap=0.2),
        LeakCriteria(run_words=2, min_overlap=0.9),
    ],
)
def test_leaks_match_brute_force_verification(spark, criteria):
    rng = random.Random(1)
    lengths = [
        (q, a) for q in (0, 1, 3, 13, 19, 40, 150) for a in (0, 1, 6, 13, 19, 70)
    ]
    rows = [
        (
            n,
            f"{generate_text(0, n % 3 * 4)} {generate_text(200 + n, q)}",
            generate_text(300 + n, a, rng.choice([4, 3_000])),
        )
        for n, (q, a) in enumerate(lengths)
    ] + [(99, generate_text(98, 13), generate_text(99, 19))]
    texts = ["", rows[-1][1], rows[-1][2]]
    for _, question, answer in rows * 8:
        words = f"{question} {answer}".split()
        starts = [rng.randint(0, len(words)) for _ in range(rng.randint(1, 12))]
        excerpts = [
            " ".join(words[start : start + rng.choice([5, 5, 7, 20])])
            for start in starts
        ]
        texts.append(
            f" {make_numbered_words('gap', 0, rng.choice([0, 1, 70]))} ".join(excerpts)
        )

    matcher = _build_matchers(items(spark, rows), criteria, 10**6)[0].value
    vocabulary, words = split_words(pa.array(texts))
    term_ids = lookup_indices(vocabulary, matcher._vocabulary)
    expected = []
    for n in range(len(texts)):
        doc_terms, ngram_cache = term_ids[words.row(n)], {}
        results = (
            matcher._verify(i, doc_terms, ngram_cache)
            for i in range(len(matcher._item_ids))
        )
        expected += [(n, *map(leak.get, VERIFIED_COLUMNS)) for leak in results if leak]

    docs = create_documents_df(spark, enumerate(texts))
    leaks_df = find_leaks(docs, items(spark, rows), criteria)
    assert len(expected) > 100
    assert_rows_equal(leaks_df.select("doc_id", *VERIFIED_COLUMNS), expected)
    assert_rows_equal(
        find_leaks(docs, items(spark, rows), criteria, words_per_index=1_500), leaks_df
    )


def test_rejects_zero_min_overlap():
    with pytest.raises(ValueError, match="min_overlap"):
        LeakCriteria(min_overlap=0)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_rows = [
        (7, BENCHMARK_ITEMS[1][1]),
        (7, BENCHMARK_ITEMS[1][1]),
        (None, BENCHMARK_ITEMS[4][1]),
    ]
    docs = create_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    clean_df = drop_contaminated(docs, items(spark), words_per_index=300)
    assert_rows_equal(clean_df, create_documents_df(spark, make_edge_case_rows()))
    assert_rows_equal(drop_contaminated(docs, items(spark, [])), docs)


def test_splits_off_last_sentence_as_answer(spark):
    texts = ["One. Two? Three.", "Only one.", "Why?\n42 \n", None]
    split_df = split_off_answers(
        create_df(spark, "item_id long, text string", enumerate(texts))
    )
    expected = [
        ("One. Two? ", "Three."),
        ("Only one.", ""),
        ("Why?\n", "42 \n"),
        ("", ""),
    ]
    assert [row[1:] for row in sorted(split_df.collect())] == expected


def test_sample_leaks_match_substring_search(spark):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^_\W]+', text.lower()))} "

    benchmark = [
        (i, normalize(text)) for i, text in sample(spark, "benchmark", "sf0.01")
    ]
    texts = [(doc.doc_id, normalize(doc.text)) for doc in sample(spark, scale="sf0.01")]
    expected = [(d, i) for d, text in texts for i, item in benchmark if item in text]
    leaks_df = queries.benchmark_leaks(spark, data_dir("sf0.01"))
    assert expected
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected)
