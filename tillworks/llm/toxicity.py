"""Score documents for toxicity with a chain of linear classifiers (Read et al., 2009).

Categories are predicted in order, and each model takes the probabilities of the preceding
categories as extra features. Training uses out-of-fold probabilities: in-sample ones are nearly
perfect, so later models would give them far too much weight.

The features are words and word prefixes, which link a stem to its inflections and compounds.
Spark counts the features and selects those associated with each category; the weights are then
fitted on the resulting sparse sample. Scoring is a single pass over the corpus with no shuffle.
Each text is scored both in full and per passage, to catch abuse in long, otherwise clean documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.linear import Sparse, fit_logistic, sigmoid
from tillworks.llm.rows import select_keyed_text, join_lookup, valid_utf8_text
from tillworks.llm.tasks import (
    Batches,
    Columns,
    drop_rows_by_text,
    map_batches,
    slice_text_batches,
)
from tillworks.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    lookup_indices,
    runs,
    split_words,
    run_start_mask,
)
from tillworks.operators.frames import make_struct, explode_structs
from tillworks.operators.ordering import top_n_per_group
from tillworks.sources import files
from tillworks.workspace import temporary_spills

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Smoothing added to each text's length, so very short texts don't get inflated term frequencies.
_PRIOR_WORDS = 50

# Passages overlap by 50%, so any span of half this length is fully contained in one of them.
_PASSAGE_WORDS = 200

# Log-likelihood ratio at which a feature's association with a category is significant at 0.1%.
_MIN_EVIDENCE = 5.4

# Scale factor for the intercept and the preceding probabilities, which makes the L2 penalty on
# their weights negligible.
_DENSE_SCALE = 10.0
_L2_PENALTY = 1.0

_CHAIN_FILE = "chain.json"


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the ``features``, the intercept and the preceding probabilities."""

    features: pa.Array
    weights: dict[str, np.ndarray]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the probability of each category. ``texts`` must not contain nulls.

        Uses the higher of the full-text score and the maximum passage score. Passage odds are
        divided by the number of passages, so that long texts are not rejected by chance.
        """
        words, feature_ids = _encode_texts(texts, self.features)
        log_odds = self._log_odds(
            _term_frequency_matrix(
                words, feature_ids, words.lengths, len(self.features)
            )
        )
        for shift in (0, _PASSAGE_WORDS // 2):
            passages, counts = _split_passages(words, shift)
            lengths = np.full(counts.sum(), _PASSAGE_WORDS)
            passage_log_odds = self._log_odds(
                _term_frequency_matrix(
                    passages, feature_ids, lengths, len(self.features)
                )
            )
            max_log_odds = np.maximum.reduceat(
                passage_log_odds, lengths_to_offsets(counts)[:-1], axis=1
            )
            is_long = words.lengths > _PASSAGE_WORDS
            np.maximum(
                log_odds, max_log_odds - np.log(2 * counts), out=log_odds, where=is_long
            )
        return dict(zip(self.weights, sigmoid(log_odds)))

    def _log_odds(self, term_freqs: Sparse) -> np.ndarray:
        """Return log-odds with one row per category and one column per row of ``term_freqs``."""
        log_odds = []
        for weights in self.weights.values():
            log_odds.append(
                _append_chain_features(term_freqs, list(map(sigmoid, log_odds))).dot(
                    weights
                )
            )
        return np.array(log_odds)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_features: int = 1_000,
    num_folds: int = 4,
) -> ClassifierChain:
    """Train a chain for ``categories``, in order, on the 0/1 columns of ``labels`` by ``doc_id``.

    Training uses a hash sample of at most ``max_examples`` labelled documents and at most
    ``max_features`` per model, which bounds the data collected to the driver. A null label excludes
    a document from that category only. Duplicate ids resolve to the maximum label and the minimum
    text. With no training examples, every probability is 0.5.
    """
    if num_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds.")
    with temporary_spills(docs.sparkSession) as spill_temp:
        sampled_labels = spill_temp(
            _sample_labels(docs, labels, categories, max_examples)
        )
        sample = spill_temp(_with_text_and_fold(sampled_labels, docs, num_folds))
        selected = _select_features(
            sample, len(categories), num_folds, max_features
        ).toArrow()
        features = pc.unique(selected["feature"]).sort()
        term_freqs, targets, fold_ids = _collect_training_data(
            sample, features, len(categories)
        )

    weights, out_of_fold = {}, []
    for category_idx, category in enumerate(categories):
        inputs = _append_chain_features(term_freqs, out_of_fold)
        predictions = np.zeros(len(fold_ids))
        # The last iteration holds out a nonexistent fold, so the final model is fitted on all folds.
        for held_out in range(
            0 if category_idx < len(categories) - 1 else num_folds, num_folds + 1
        ):
            model_features = selected.filter(
                (pc.field("category") == category_idx) & (pc.field("fold") == held_out)
            )
            scale = np.append(
                np.zeros(len(features)), [_DENSE_SCALE] * (category_idx + 1)
            )
            scale[lookup_indices(model_features["feature"], features)] = model_features[
                "log_odds"
            ].to_numpy()
            is_held_out = fold_ids == held_out
            train_targets = np.where(is_held_out, np.nan, targets[:, category_idx])
            weights[category] = scale * fit_logistic(
                inputs.scaled(scale), train_targets, _L2_PENALTY
            )
            predictions[is_held_out] = sigmoid(inputs.dot(weights[category]))[
                is_held_out
            ]
        out_of_fold.append(predictions)
    return ClassifierChain(features, weights)


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Save a chain as JSON in the directory ``path``, so later loads are scored consistently."""
    category_weights = [
        [category, weights.tolist()] for category, weights in chain.weights.items()
    ]
    metadata = {"features": chain.features.to_pylist(), "weights": category_weights}
    files.write_json_metadata(spark, f"{path}/{_CHAIN_FILE}", metadata)


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    """Load the chain that ``save_chain`` wrote to the directory ``path``."""
    if not (metadata := files.read_json_metadata(spark, f"{path}/{_CHAIN_FILE}")):
        raise FileNotFoundError(f"There is no complete classifier chain in {path}.")
    weights = {category: np.array(values) for category, values in metadata["weights"]}
    return ClassifierChain(pa.array(metadata["features"], pa.string()), weights)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, each ``<category>_probability`` and ``rejected`` per row.

    A document is rejected if the probability of the chain's last category is above ``threshold``.
    Rows are scored independently, on the full text and per passage (``ClassifierChain.predict``).
    A text with no words gets the baseline score from the intercepts.
    """
    probability_cols = [f"{category}_probability" for category in chain.weights]
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            probabilities = dict(
                zip(
                    probability_cols,
                    broadcast_chain.value.predict(batch["text"]).values(),
                )
            )
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
            } | probabilities

    schema = ", ".join(
        [
            "doc_id long, text_hash long",
            *(f"`{name}` double" for name in probability_cols),
        ]
    )
    scored = map_batches(select_keyed_text(docs), score_batches, schema)
    return scored.withColumn("rejected", scored[-1] > threshold)


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` would reject."""
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)
    last_category = list(chain.weights)[-1]

    def is_toxic(texts: pa.Array) -> np.ndarray:
        return broadcast_chain.value.predict(texts)[last_category] > threshold

    return drop_rows_by_text(docs, valid_utf8_text(), is_toxic)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], size: int
) -> DataFrame:
    return (
        labels.groupBy("doc_id")
        .agg(
            F.array(*(F.max(labels[name].cast("double")) for name in categories)).alias(
                "labels"
            )
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
    )


def _with_text_and_fold(
    sampled_labels: DataFrame, docs: DataFrame, num_folds: int
) -> DataFrame:
    """Add ``text`` and ``fold``. Folds are assigned by text hash, so duplicates share a fold."""
    return (
        join_lookup(select_keyed_text(docs), sampled_labels, "doc_id", "inner")
        .groupBy("doc_id", "labels")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.hash("text"), F.lit(num_folds)))
    )


def _select_features(
    sample: DataFrame, categories: int, num_folds: int, max_features: int
) -> DataFrame:
    """Select the top features and their ``log_odds`` per ``category`` and held-out ``fold``."""
    count_cols = {
        (category, fold, label): f"n_{category}_{fold}_{label}"
        for category, fold, label in product(
            range(categories), range(num_folds), (0, 1)
        )
    }

    def count_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            vocabulary, words = split_words(batch["text"])
            encoded = pa.concat_arrays(_word_features(vocabulary)).dictionary_encode()
            row_ids, feature_ids, _ = _count_features(
                words, encoded.indices.fill_null(-1).to_numpy()
            )
            targets = _label_matrix(batch["labels"], categories)
            fold_ids = batch["fold"].to_numpy()
            counts = {"feature": encoded.dictionary}
            for (category, fold, label), name in count_cols.items():
                in_group = (fold_ids == fold) & (targets[:, category] == label)
                doc_freqs = np.bincount(
                    feature_ids[in_group[row_ids]], minlength=len(encoded.dictionary)
                )
                counts[name] = doc_freqs.astype(np.int32)
            yield counts

    totals = sample.agg(
        *(
            F.count_if(
                (F.col("fold") == fold) & (F.col("labels")[category] == label)
            ).alias(name)
            for (category, fold, label), name in count_cols.items()
        )
    ).first()

    def build_training_counts(category: int, held_out: int) -> Column:
        neg, pos = (
            [
                count_cols[category, fold, label]
                for fold in range(num_folds)
                if fold != held_out
            ]
            for label in (0, 1)
        )
        base_rate = (sum(totals[name] for name in pos) + 1) / (
            sum(totals[name] for name in pos + neg) + 2
        )
        pos, neg = sum(map(F.col, pos)), sum(map(F.col, neg))
        return make_struct(
            category=category, fold=held_out, rate=base_rate, yes=pos, no=neg
        )

    pos = F.col("yes")
    neg = F.col("no")
    base_rate = F.col("rate")
    log_likelihood_ratio = sum(
        F.zeroifnull(
            observed * F.log(F.try_divide(observed, (pos + neg) * expected_rate))
        )
        for observed, expected_rate in ((pos, base_rate), (neg, 1 - base_rate))
    )
    log_odds = F.log((pos / base_rate + 2) / (neg / (1 - base_rate) + 2))
    schema = ", ".join(
        ["feature string", *(f"{name} int" for name in count_cols.values())]
    )
    model_keys = product(range(categories), range(num_folds + 1))
    significant_features = (
        map_batches(sample, count_documents, schema)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_cols.values()))
        .select(
            "feature",
            explode_structs(build_training_counts(*key) for key in model_keys),
        )
        .filter(pos > (pos + neg) * base_rate)
        .withColumns({"evidence": log_likelihood_ratio, "log_odds": log_odds})
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    sort_order = [F.desc("evidence"), F.asc("feature")]
    top_features = top_n_per_group(
        significant_features, ["category", "fold"], sort_order, max_features, "rank"
    )
    return top_features.select("category", "fold", "feature", "log_odds")


def _collect_training_data(
    sample: DataFrame, features: pa.Array, categories: int
) -> tuple[Sparse, np.ndarray, np.ndarray]:
    """Collect the sample's feature matrix, labels and folds, sorted by ``doc_id``."""

    def vectorize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words, feature_ids = _encode_texts(batch["text"], features)
            term_freqs = _term_frequency_matrix(
                words, feature_ids, words.lengths, len(features)
            )
            offsets = lengths_to_offsets(
                np.bincount(term_freqs.rows, minlength=len(batch))
            )
            yield {name: batch[name] for name in ("doc_id", "labels", "fold")} | {
                "columns": pa.ListArray.from_arrays(
                    offsets, term_freqs.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, term_freqs.values.astype(np.float32)
                ),
            }

    schema = "doc_id long, labels array<double>, fold int, columns array<int>, values array<float>"
    table = map_batches(sample, vectorize_batches, schema).toArrow().sort_by("doc_id")
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    term_freqs = Sparse(rows, columns, values, (len(table), len(features)))
    return (
        term_freqs,
        _label_matrix(table["labels"], categories),
        table["fold"].to_numpy(),
    )


def _label_matrix(labels: pa.Array, categories: int) -> np.ndarray:
    return (
        pc.list_flatten(labels).to_numpy(zero_copy_only=False).reshape(-1, categories)
    )


def _word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word with a trailing space, and its prefixes (null if the word is too short)."""
    lengths = pc.utf8_length(vocabulary)
    prefixes = (
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in _PREFIX_LENGTHS
    )
    suffix, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    return [pc.binary_join_element_wise(vocabulary, suffix, separator), *prefixes]


def _count_features(
    words: RaggedArray, feature_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (row, feature, count) arrays, given an id per ``_word_features`` entry (-1 to skip)."""
    ids_by_type = feature_ids.reshape(len(_PREFIX_LENGTHS) + 1, -1)
    has_feature = (ids_by_type >= 0).any(axis=0)[words.values]
    rows = words.row_numbers()[has_feature] << 32
    word_ids = words.values[has_feature]
    pairs = np.concatenate(
        [(rows | ids[word_ids])[ids[word_ids] >= 0] for ids in ids_by_type]
    )
    pairs.sort()
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return *np.divmod(pairs[run_starts], 1 << 32), np.diff(
        run_starts, append=len(pairs)
    )


def _encode_texts(
    texts: pa.Array, features: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word ids, and the index in ``features`` of each ``_word_features`` entry."""
    vocabulary, words = split_words(texts)
    return words, lookup_indices(pa.concat_arrays(_word_features(vocabulary)), features)


def _split_passages(words: RaggedArray, shift: int) -> tuple[RaggedArray, np.ndarray]:
    """Return all passages and the count per text. Each first passage is ``shift`` words shorter."""
    counts = np.maximum(-(-(words.lengths + shift) // _PASSAGE_WORDS), 1)
    passage_indices = runs(np.zeros_like(counts), counts)
    starts = words.offsets[passage_indices.row_numbers()] + (
        passage_indices.values * _PASSAGE_WORDS - shift
    ).clip(0)
    return RaggedArray(words.values, np.append(starts, len(words.values))), counts


def _term_frequency_matrix(
    words: RaggedArray, feature_ids: np.ndarray, lengths: np.ndarray, features: int
) -> Sparse:
    """Return the square root of each feature's count per 100 words, using smoothed ``lengths``."""
    rows, columns, counts = _count_features(words, feature_ids)
    values = np.sqrt(100 * counts / (lengths[rows] + _PRIOR_WORDS))
    return Sparse(rows, columns, values, (len(lengths), features))


def _append_chain_features(
    term_freqs: Sparse, probabilities: list[np.ndarray]
) -> Sparse:
    return term_freqs.widened(
        np.column_stack([np.ones(term_freqs.shape[0]), *probabilities])
    )
