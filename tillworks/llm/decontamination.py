"""Detect benchmark contamination in training documents.

Questions and answers are indexed with BM25, using word n-grams as terms. Each passage of each
document is a query that retrieves all items meeting a score threshold. Each candidate is then
verified against the whole document by measuring the verbatim overlap of its question and answer.
The threshold is derived from the verification criteria, so the result is the same as verifying
every item against every document. The corpus is never shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.bm25 import FULL_SCORE, BlockMaxIndex
from tillworks.llm.rows import (
    ROW_KEY_COLUMNS,
    select_keyed_text,
    valid_utf8_text,
    text_or_empty,
)
from tillworks.llm.tasks import (
    Batches,
    Columns,
    drop_rows_by_text,
    map_batches,
    slice_text_batches,
)
from tillworks.llm.words import (
    RaggedArray,
    distinct,
    lengths_to_offsets,
    lookup_indices,
    runs,
    split_words,
)
from tillworks.operators.frames import collect_aggregates, union_all
from tillworks.workspace import spill

WORDS_PER_INDEX = 1_000_000

_ITEMS_SCHEMA = "item_id long, question array<string>, answer array<string>"
_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, score double, question_overlap double, "
    "answer_overlap double, question_leaked boolean, answer_leaked boolean"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for detecting a leak. Word matching ignores case and punctuation.

    ``entry_words``: maximum n-grams per index entry. Questions and answers are indexed separately,
    in evenly sized chunks. Passages are twice this long and overlap by half, so a chunk at any
    position fits in one passage. This affects scores, but not which leaks are found.
    ``run_words``: n-gram size, capped at the item's length. A word of an item is covered if it is
    part of an n-gram that also occurs in the document.
    ``min_overlap``: fraction of covered words at which a question or answer counts as leaked. Must
    be positive.
    ``min_words``: a question or answer with fewer words counts only if the whole item has leaked.
    ``quote_words``: number of consecutive covered words that marks a question or answer of any
    length as leaked. If they span both fields and the item is not otherwise flagged, both count as
    leaked.
    """

    entry_words: int = 32
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 13
    quote_words: int = 13

    def __post_init__(self) -> None:
        if self.min_overlap <= 0:
            raise ValueError(
                "min_overlap must be over 0, or every text would leak every item"
            )


def split_off_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer; with multiple sentences, the last is the answer."""
    pattern = r"(?s)^(.*(?:[.?!:]\s|\n))\s*(\S.*)$"
    text = text_or_empty()
    question = F.when(
        text.rlike(pattern), F.regexp_extract(text, pattern, 1)
    ).otherwise(text)
    answer = F.regexp_extract(text, pattern, 2)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a benchmark item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``. The output has ``doc_id``,
    ``text_hash``, ``item_id``, the best passage's ``score``, and an ``_overlap`` (null if the field
    has no words) and a ``_leaked`` column each for question and answer. Documents and items without
    words never match, and items are deduplicated. The score is the BM25 score of a chunk of the
    item, as a fraction of that chunk's maximum.

    Indexes are broadcast, so each holds only about ``words_per_index`` words. A larger benchmark is
    sharded across several indexes, each requiring one corpus scan. The shards use global
    statistics, so sharding does not affect the result.
    """

    def scan_corpus(matcher: Broadcast) -> DataFrame:
        return map_batches(
            select_keyed_text(docs),
            lambda batches: map(matcher.value.match, slice_text_batches(batches)),
            _LEAKS_SCHEMA,
        )

    return union_all(
        map(scan_corpus, _build_matchers(items, criteria, words_per_index))
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would flag."""

    def drop_matches(df: DataFrame, matcher: Broadcast) -> DataFrame:
        return drop_rows_by_text(
            df, valid_utf8_text(), lambda texts: matcher.value.has_leak(texts)
        )

    # Materialize the remaining rows between indexes so that no task has to hold every index.
    *earlier_matchers, last_matcher = _build_matchers(items, criteria, words_per_index)
    for matcher in earlier_matchers:
        docs = spill(drop_matches(docs, matcher))
    return drop_matches(docs, last_matcher)


def _build_matchers(
    items: DataFrame, criteria: LeakCriteria, words_per_index: int
) -> list[Broadcast]:
    texts_df = items.select(
        F.col("item_id").cast("long"),
        *(
            F.make_valid_utf8(text_or_empty(field)).alias(field)
            for field in ("question", "answer")
        ),
    )
    parsed_df = spill(
        map_batches(texts_df, _parse_items, _ITEMS_SCHEMA)
        .select(
            "item_id", F.concat("question", "answer").alias("words"), F.size("question")
        )
        .toDF("item_id", "words", "question_words")
        .filter(F.size("words") > 0)
        .distinct()
    )
    parsed_df = parsed_df.withColumns(_build_ngram_columns(criteria.run_words))
    totals = collect_aggregates(
        parsed_df,
        n_items=F.count("*"),
        words=F.zeroifnull(F.sum(F.size("words"))),
        runs=F.zeroifnull(F.sum(F.size("runs"))),
        entries=F.sum(
            sum(F.ceil(F.get("sections", i) / criteria.entry_words) for i in range(3))
        ),
    )
    num_indexes = totals.words // words_per_index + 1
    parsed_df = parsed_df.withColumn(
        "index", F.pmod(F.xxhash64("item_id", "words"), F.lit(num_indexes))
    )
    idf = F.log1p((totals.n_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    terms_df = (
        parsed_df.select("index", F.explode(F.array_distinct("runs")).alias("run"))
        .groupBy("run")
        .agg(idf.alias("idf"), F.collect_set("index").alias("indexes"))
    )

    def broadcast_matcher(index_id: int) -> Broadcast:
        matcher = _BenchmarkMatcher(
            parsed_df.filter(F.col("index") == index_id).toArrow(),
            terms_df.filter(F.array_contains("indexes", index_id))
            .select("run", "idf")
            .toArrow(),
            totals.runs / (totals.entries or 1),
            criteria,
        )
        return items.sparkSession.sparkContext.broadcast(matcher)

    return [broadcast_matcher(index_id) for index_id in range(num_indexes)]


def _build_ngram_columns(ngram_size: int) -> dict[str, Column]:
    """Build the columns ``runs``, an item's n-gram hashes, and ``sections``, its n-gram counts
    within the question, across the question/answer boundary, and within the answer."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(ngram_size))
        )

    num_words = F.size("words")
    num_question_words = F.col("question_words")
    total_count, question_count, answer_count = (
        F.greatest(length - F.least(num_words, F.lit(ngram_size)) + 1, F.lit(0))
        for length in (num_words, num_question_words, num_words - num_question_words)
    )
    return {
        "runs": F.transform(F.sequence(F.lit(0), total_count - 1), hash_ngram),
        "sections": F.array(
            question_count, total_count - question_count - answer_count, answer_count
        ),
    }


def _parse_items(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        columns = {"item_id": batch["item_id"]}
        for field in ("question", "answer"):
            vocabulary, words = split_words(batch[field])
            columns[field] = pa.ListArray.from_arrays(
                words.offsets, vocabulary.take(words.values)
            )
        yield columns


class _NgramTrie:
    """A trie of n-grams (rows of word IDs), stored as one sorted edge array per depth."""

    def __init__(self, ngrams: RaggedArray, term_ids: np.ndarray):
        self._levels = []
        ngram_ids = np.arange(len(term_ids))
        nodes = np.zeros(len(term_ids), np.int64)
        for depth in range(ngrams.lengths.max(initial=0)):
            word_ids = ngrams.values[ngrams.offsets[ngram_ids] + depth]
            edges, nodes = np.unique(self._edge(nodes, word_ids), return_inverse=True)
            is_terminal = ngrams.lengths[ngram_ids] == depth + 1
            term_by_node = np.full(len(edges), -1, np.int32)
            term_by_node[nodes[is_terminal]] = term_ids[ngram_ids[is_terminal]]
            self._levels.append((edges, term_by_node))
            ngram_ids = ngram_ids[~is_terminal]
            nodes = nodes[~is_terminal]

    def find(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, position, term) row per n-gram match. Unknown words must have ID -1."""
        # Append an unknown word to each text so that n-grams cannot span two texts.
        word_ids = np.insert(texts.values, texts.offsets[1:], -1)
        starts = lengths_to_offsets(texts.lengths + 1)
        positions = np.flatnonzero(word_ids >= 0)
        nodes = np.zeros_like(positions)
        matches = [np.empty((0, 3), np.int64)]
        for depth, (edges, term_by_node) in enumerate(self._levels):
            target_edges = self._edge(nodes, word_ids[positions + depth])
            nodes = np.searchsorted(edges, target_edges)
            has_edge = edges.take(nodes, mode="clip") == target_edges
            positions = positions[has_edge]
            nodes = nodes[has_edge]
            is_terminal = term_by_node[nodes] >= 0
            rows = np.searchsorted(starts, positions[is_terminal], side="right") - 1
            matches.append(
                np.column_stack(
                    [
                        rows,
                        positions[is_terminal] - starts[rows],
                        term_by_node[nodes[is_terminal]],
                    ]
                )
            )
        return np.concatenate(matches)

    @staticmethod
    def _edge(nodes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return (nodes << 32) + word_ids


class _BenchmarkMatcher:
    """Matches documents against the benchmark items of one BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        mean_length: float,
        criteria: LeakCriteria,
    ):
        terms = terms.sort_by("run")
        words = items["words"].combine_chunks()
        self._criteria = criteria
        self._vocabulary = words.flatten().unique()
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_pylist()
        self._items = RaggedArray(
            lookup_indices(words.flatten(), self._vocabulary),
            lengths_to_offsets(words.value_lengths().to_numpy()),
        )
        self._n_terms = max(len(terms), 1)
        ngram_hashes, section_sizes = (
            items[name].combine_chunks().flatten().to_numpy()
            for name in ("runs", "sections")
        )
        term_ids = np.searchsorted(terms["run"].to_numpy(), ngram_hashes)
        ngram_sizes = np.minimum(self._items.lengths, criteria.run_words)
        ngram_starts = runs(
            self._items.offsets[:-1], self._items.lengths - ngram_sizes + 1
        )
        positions = runs(ngram_starts.values, ngram_sizes[ngram_starts.row_numbers()])
        self._finder = _NgramTrie(
            RaggedArray(self._items.values[positions.values], positions.offsets),
            term_ids,
        )

        chunks = runs(
            np.zeros(len(section_sizes), np.int64),
            -(-section_sizes // criteria.entry_words),
        )
        section_ids = chunks.row_numbers()
        entry_starts = (
            lengths_to_offsets(section_sizes)[section_ids]
            + chunks.values * section_sizes[section_ids] // chunks.lengths[section_ids]
        )
        entries = RaggedArray(term_ids, np.append(entry_starts, len(term_ids)))
        self._item_of = ngram_starts.row_numbers()[entry_starts]
        self._index = BlockMaxIndex(entries, terms["idf"].to_numpy(), mean_length)
        weights = RaggedArray(
            self._index.weights(entries.row_numbers(), term_ids), ngram_starts.offsets
        )
        self._thresholds = np.array(
            [
                self._threshold(item_idx, weights.row(item_idx))
                for item_idx in range(len(items))
            ],
            np.int64,
        )

    def match(self, docs: pa.RecordBatch) -> list[dict]:
        return [
            leak | {name: docs[name][row].as_py() for name in ROW_KEY_COLUMNS}
            for row, leak in self._leaks(docs["text"])
        ]

    def has_leak(self, texts: pa.Array) -> np.ndarray:
        return np.isin(np.arange(len(texts)), [row for row, _ in self._leaks(texts)])

    def _leaks(self, batch: pa.Array) -> Iterator[tuple[int, dict]]:
        vocabulary, words = split_words(batch)
        texts = RaggedArray(
            lookup_indices(vocabulary, self._vocabulary)[words.values], words.offsets
        )
        for row, scores in self._retrieve(texts).items():
            ngram_cache: dict[int, set] = {}
            for item_idx, score in scores.items():
                if leak := self._verify(item_idx, texts.row(row), ngram_cache):
                    yield row, leak | {"score": min(score / FULL_SCORE, 1.0)}

    def _threshold(self, item_idx: int, weights: np.ndarray) -> int:
        """Return a lower bound on the best passage score of any text that leaks the item.

        In the worst case, each matching n-gram is in a different passage. However, all n-grams
        weighted below this bound are together not enough for a leak, so the text must contain one
        with at least this weight.
        """

        def is_leak(max_weight: int) -> bool:
            return self._judge(item_idx, weights <= max_weight) is not None

        unique_weights = distinct(weights)
        return unique_weights[bisect_left(unique_weights[:-1], True, key=is_leak)]

    def _retrieve(self, texts: RaggedArray) -> dict[int, dict[int, int]]:
        """Return the candidate items for each text, with their best passage scores."""
        stride = self._criteria.entry_words
        num_terms = self._n_terms
        passage_offsets = lengths_to_offsets(
            np.maximum(-(-texts.lengths // stride) - 1, 1)
        )
        row, positions, term_ids = self._finder.find(texts).T
        later_passages = passage_offsets[row] + positions // stride
        passage_pairs = np.clip(
            [later_passages - 1, later_passages],
            passage_offsets[row],
            passage_offsets[row + 1] - 1,
        )
        passage_ids, term_ids = np.divmod(
            distinct((passage_pairs * num_terms + term_ids).ravel()), num_terms
        )

        hits = self._index.search(
            passage_ids, term_ids, self._thresholds.min(initial=FULL_SCORE)
        )
        passage_ids, entry_ids, scores = hits[
            hits[:, 2] >= self._thresholds[self._item_of[hits[:, 1]]]
        ].T
        rows = np.searchsorted(passage_offsets, passage_ids, side="right") - 1
        best_scores: dict[int, dict[int, int]] = {}
        for row, item_idx, score in np.column_stack(
            [rows, self._item_of[entry_ids], scores]
        ).tolist():
            item_scores = best_scores.setdefault(row, {})
            item_scores[item_idx] = max(score, item_scores.get(item_idx, 0))
        return best_scores

    def _verify(
        self, item_idx: int, text: np.ndarray, ngram_cache: dict[int, set]
    ) -> dict | None:
        word_ids = self._items.row(item_idx)
        ngram_size = min(self._criteria.run_words, len(word_ids))
        if ngram_size not in ngram_cache:
            ngram_cache[ngram_size] = set(_iter_ngrams(text, ngram_size))
        match_mask = [
            ngram in ngram_cache[ngram_size]
            for ngram in _iter_ngrams(word_ids, ngram_size)
        ]
        return self._judge(item_idx, np.array(match_mask))

    def _judge(self, item_idx: int, match_mask: np.ndarray) -> dict | None:
        """Return a leak record if the item's matched n-grams meet the criteria, otherwise None.

        The check is monotonic: additional matches never turn a leak into a non-leak.
        """
        ngram_size = min(self._criteria.run_words, len(self._items.row(item_idx)))
        coverage = np.convolve(match_mask, np.ones(ngram_size, bool))

        leak = {"item_id": self._item_ids[item_idx]}
        all_leaked = True
        has_significant_leak = False
        field_masks = np.split(coverage, [self._question_words[item_idx]])
        for name, field_mask in zip(("question", "answer"), field_masks):
            overlap = float(field_mask.mean()) if len(field_mask) else None
            quoted = self._has_quote(field_mask)
            leaked = quoted or (
                overlap is not None and overlap >= self._criteria.min_overlap
            )
            leak |= {f"{name}_overlap": overlap, f"{name}_leaked": leaked}
            all_leaked &= leaked or overlap is None
            has_significant_leak |= quoted or (
                leaked and len(field_mask) >= self._criteria.min_words
            )
        if all_leaked or has_significant_leak:
            return leak
        if self._has_quote(coverage):
            return leak | {"question_leaked": True, "answer_leaked": True}
        return None

    def _has_quote(self, coverage: np.ndarray) -> bool:
        gaps = np.flatnonzero(np.concatenate([[True], ~coverage, [True]]))
        return bool(np.diff(gaps).max() > self._criteria.quote_words)


def _iter_ngrams(word_ids: np.ndarray, ngram_size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(word_ids[offset:].tolist() for offset in range(ngram_size)))
