"""Tests for the quality classifier: held-out recall, k-NN voting and edge cases."""

import numpy as np
import pytest

from monthloom.llm import quality, queries
from monthloom.session import create_literal_df

# Synthetic examples of high- and low-quality text.
PROSE = (
    "The river ran past the old mill, and nobody in the village knew where it ended."
)
JUNK = "BUY!! BUY!! NOW$$$ NOW$$$ " * 9


def test_held_out_recall_meets_thresholds(spark, corpus_dir):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_vote_weights_nearest_neighbours_by_cosine_similarity():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(90, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    x_train = vectors[:70]
    x_test = vectors[70:]
    labels = rng.integers(2, size=70)
    model = quality.QualityModel(
        np.empty(0), np.empty(0), x_train, labels, neighbours=5
    )
    for query, score in zip(x_test, model.vote(x_test)):
        nearest = np.argsort(-(x_train @ query))[:5]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=x_train[nearest] @ query)
        )


def test_edge_case_rows_and_labels_have_defined_scores(spark, make_docs, long_text):
    rows = [
        (1, PROSE),
        (1, PROSE),
        (2, JUNK),
        (3, None),
        (4, " "),
        (None, PROSE),
        (5, long_text),
    ]
    labels = [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (None, 0), (99, 0)]
    docs = make_docs(rows)
    model = quality.fit(
        docs, create_literal_df(spark, labels, "doc_id long, label int"), neighbours=1
    )
    assert model.labels.tolist() == [1, 0, 1]
    *scores, long_text_score = (
        row.score for row in quality.score_documents(docs, model).collect()
    )
    assert scores == [1, 1, 0, 0, 0, 1] and 0 <= long_text_score <= 1
    filtered_df = quality.filter_by_quality(docs.filter("doc_id < 5"), model, 0.3)
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()


def test_training_sample_is_capped_at_max_examples(spark, make_docs):
    docs = make_docs([(doc_id, f"{PROSE} {doc_id}") for doc_id in range(30)])
    labels_df = spark.range(60).selectExpr("id AS doc_id", "1 AS label")
    assert len(quality.fit(docs, labels_df, max_examples=8).vectors) == 8


def test_empty_training_set_returns_neutral_score(spark, make_docs):
    model = quality.fit(
        make_docs([]), create_literal_df(spark, [], "doc_id long, label int")
    )
    assert quality.score_documents(make_docs([(1, JUNK)]), model).first().score == 0.5
    assert quality.score_documents(make_docs([]), model).collect() == []
