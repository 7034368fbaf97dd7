"""Tests for the classifier chain using held-out accuracy. Nonsense words replace abusive terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    generate_word,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries, toxicity
from tillworks.llm.linear import Sparse, fit_logistic, sigmoid
from tillworks.llm.toxicity import (
    drop_toxic,
    load_chain,
    save_chain,
    score_toxicity,
    train_chain,
)

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_comment(seed: int) -> tuple[str, tuple[int, int, int]]:
    """Return a comment and its labels. Each abuse category uses one stem with random suffixes."""
    rng = random.Random(seed)
    is_insult = rng.random() < 0.15
    is_threat = rng.random() < 0.1
    stems = ["zorx"] * 2 * is_insult + ["quvv"] * 2 * is_threat
    toxic_text = " ".join(stem + generate_word(rng.randrange(10**6)) for stem in stems)
    return f"{generate_text(seed, 60)} {toxic_text}", (
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


def create_comments_df(spark, doc_ids):
    return create_documents_df(
        spark, [(n, make_labelled_comment(n)[0]) for n in doc_ids]
    )


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(n, *make_labelled_comment(n)[1]) for n in range(600)]
    labels += [labels[0], (1, None, None, None), (600, None, 0, None)]
    labels += [(None, 1, 1, 1), (-5, 1, 1, 1)]
    return train_chain(
        create_comments_df(spark, [*range(700), 3]),
        create_df(spark, LABELS_SCHEMA, labels),
        CATEGORIES,
    )


def test_fit_logistic_converges_on_labelled_rows():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(300, 5))
    labels = (rng.random(300) < sigmoid(dense @ np.arange(5))).astype(float)
    labels[200:] = np.nan
    features = Sparse(
        *np.indices(dense.shape).reshape(2, -1), dense.ravel(), dense.shape
    )
    weights = fit_logistic(features, labels, penalty=1.0)
    gradient = dense[:200].T @ (sigmoid(dense @ weights) - labels)[:200] + weights
    assert np.abs(gradient).max() < 0.3


def test_predicts_all_categories_accurately_on_unseen_documents(spark, chain):
    scored_rows = score_toxicity(
        create_comments_df(spark, range(1_000, 1_400)), chain
    ).collect()
    predictions = [
        tuple(row[f"{name}_probability"] > 0.5 for name in CATEGORIES)
        for row in scored_rows
    ]
    assert (
        np.mean(
            [
                pred == make_labelled_comment(row.doc_id)[1]
                for pred, row in zip(predictions, scored_rows)
            ]
        )
        >= 0.98
    )
    assert all(row.rejected == (row.toxic_probability > 0.5) for row in scored_rows)


def test_final_model_uses_earlier_model_probabilities(chain):
    assert (chain.weights["toxic"][-2:] > 1).all()


def test_later_models_are_trained_on_out_of_fold_probabilities(spark, monkeypatch):
    """Each document has a unique word, so a model trained on it could memorize its random label."""
    monkeypatch.setattr(toxicity, "_MIN_EVIDENCE", 0.0)
    random_labels = random.Random(1).choices([0, 1], k=120)
    docs = create_documents_df(spark, [(n, f"{n}x") for n in range(120)])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, label, 0, label) for n, label in enumerate(random_labels)],
    )
    trained_chain = train_chain(docs, labels_df, ["insult", "toxic"])
    scored_rows = sorted(score_toxicity(docs, trained_chain).collect())
    assert [row.insult_probability > 0.5 for row in scored_rows] == random_labels
    assert trained_chain.weights["toxic"][-1] < 1


def test_training_respects_example_and_feature_limits(spark, monkeypatch):
    shapes = []
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda x, *args: shapes.append(x.shape) or fit_logistic(x, *args),
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, *make_labelled_comment(n)[1]) for n in range(300)]
    )
    train_chain(
        create_comments_df(spark, range(200)),
        labels_df,
        ["toxic"],
        max_examples=90,
        max_features=2,
    )
    assert [num_rows for num_rows, _ in shapes] == [90]
    assert shapes[0][1] <= 2 * 5 + 1


def test_drops_only_toxic_rows_when_ids_are_duplicated(spark, chain):
    toxic_text = f"{generate_text(1, 50)} ZORXbaba, zorxkiki!"
    docs = create_documents_df(
        spark,
        [*make_edge_case_rows(), (7, toxic_text), (7, toxic_text), (None, toxic_text)],
    )
    assert_rows_equal(
        drop_toxic(docs, chain), create_documents_df(spark, make_edge_case_rows())
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark, chain):
    toxic_text = " ".join(
        f"zorx{generate_word(n)} {generate_text(n, 5)}" for n in range(16)
    )
    clean_words = generate_text(1, 20_000).split()
    positions = [*range(0, 400, 25), 10_000, len(clean_words)]
    rows = [
        (n, " ".join([*clean_words[:n], toxic_text, *clean_words[n:]]))
        for n in positions
    ]
    filtered_df = drop_toxic(
        create_documents_df(spark, [*rows, (-1, " ".join(clean_words))]), chain
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(-1,)])


def test_batch_scores_match_individual_scores(chain):
    lengths = (0, 99, 198, 199, 200, 299, 1_000)
    texts = [
        "",
        *(f"zorxa {generate_text(n, n)} quvvo" for n in lengths),
        "",
        generate_text(1, 400),
        "",
    ]
    batch_scores = chain.predict(pa.array(texts))
    for category in CATEGORIES:
        individual_scores = [
            chain.predict(pa.array([text]))[category][0] for text in texts
        ]
        assert batch_scores[category] == pytest.approx(individual_scores)


def test_save_and_load_preserves_scores(spark, chain, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_chain(spark, str(tmp_path))
    save_chain(spark, chain, str(tmp_path))
    docs = create_comments_df(spark, range(1_000, 1_050))
    assert_rows_equal(
        score_toxicity(docs, load_chain(spark, str(tmp_path))),
        score_toxicity(docs, chain),
    )


def test_chain_trained_without_labels_rejects_nothing(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    scored_df = score_toxicity(
        docs, train_chain(docs, create_df(spark, LABELS_SCHEMA, []), CATEGORIES)
    )
    assert_rows_equal(
        scored_df.select("toxic_probability", "rejected"), [(0.5, False)] * docs.count()
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark):
    docs = queries.read_corpus_table(spark, data_dir("sf0.1"))
    labels_df = queries.read_corpus_table(spark, data_dir("sf0.1"), "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    train_labels_df = labels_df.filter(~is_held_out).withColumn(
        "junk", 1 - F.col("quality")
    )
    scored_df = score_toxicity(
        docs, train_chain(docs, train_labels_df, ["junk", "toxic"])
    )
    by_label = scored_df.join(labels_df.filter(is_held_out), "doc_id").groupBy("toxic")
    rejection_rates = dict(by_label.agg(F.avg(F.col("rejected").cast("int"))).collect())
    assert rejection_rates[1] >= 0.88 and rejection_rates[0] <= 0.01
