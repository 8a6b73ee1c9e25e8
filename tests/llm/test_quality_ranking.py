"""Tests for Bradley-Terry quality scores and the quantile rejection threshold."""

from __future__ import annotations

import numpy as np
import pytest

from postweir.llm import quality_ranking
from postweir.llm.quality_ranking import (
    fit_bradley_terry,
    quantile_threshold,
    train_quality_classifier,
)
from postweir.llm.training import sigmoid
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)

# Generate synthetic low-quality text by corrupting the words of a clean text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "$$$ ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
)


def make_corpus(ids: range) -> list[tuple]:
    """Generate a corpus in which every fifth document is corrupted."""
    texts = ((n, generate_prose(n, 30 + n % 90)) for n in ids)
    return [
        (n, text if n % 5 else TEXT_CORRUPTIONS[n % 4](text.split()))
        for n, text in texts
    ]


def train(spark, labels, **options):
    docs = with_conflicting_columns(
        documents(spark, make_corpus(range(200)) + make_edge_case_rows())
    )
    return train_quality_classifier(
        docs, spark.createDataFrame(table("labels", labels)), **options
    )


LABELS = [(n, int(n % 5 > 0)) for n in range(150)]
EDGE_CASE_LABELS = [(1, 0), (2, 1), (3, None), (None, 1), (777, 0), (9000, 1)]


@pytest.fixture(scope="module")
def classifier(spark):
    return train(spark, LABELS + EDGE_CASE_LABELS)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ weights)
    fitted = fit_bradley_terry(np.where(first_wins[:, None], differences, -differences))
    assert fitted == pytest.approx(weights, abs=0.08)


def test_filters_only_low_quality_held_out_documents(spark, classifier):
    filtered_df = classifier.keep(documents(spark, make_corpus(range(1000, 1200))))
    assert [row.doc_id for row in filtered_df.collect()] == [
        n for n in range(1000, 1200) if n % 5
    ]


def test_threshold_is_unchanged_without_label_broadcast(spark, classifier, monkeypatch):
    monkeypatch.setattr(quality_ranking, "BROADCAST_ROWS", 0)
    assert train(spark, LABELS + EDGE_CASE_LABELS).cut == classifier.cut


def test_rejects_requested_fraction_of_corpus(spark):
    strict_classifier = train(
        spark, LABELS, reject_share=0.6, max_documents=60, max_pairs=300
    )
    assert strict_classifier.keep(
        documents(spark, make_corpus(range(200)))
    ).count() == pytest.approx(80, abs=8)


def test_quantile_threshold_does_not_split_ties(spark):
    scores_df = spark.createDataFrame(
        [(1.0,), (2.0,), (2.0,), (6.0,), (None,)], "merit double"
    )
    assert [
        quantile_threshold(scores_df, quantile) for quantile in (0, 0.3, 0.7, 1)
    ] == [0.0, 1.5, 4.0, 7.0]


def test_scores_edge_case_rows(spark, classifier):
    predictions = classifier.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    assert all(row.score == 0 for row in predictions if not split_words(row.text))


def test_keeps_all_non_blank_texts_without_preference_pairs(spark):
    filtered_df = train(spark, [(1, 0), (2, 0)]).keep(
        documents(spark, [(1, "$$$"), (2, " ")])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
