"""Tests for ByteCNN gradients and language identification on held-out text."""

from __future__ import annotations

import numpy as np
import pytest

from postweir.llm.language_id import ByteCNN, NetworkSettings, train_language_identifier
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LANGUAGES = ("en", "de", "es")


def make_labelled_documents(ids: range, n_words: int) -> list[tuple]:
    return [
        (n, generate_prose(n, n_words, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    docs = with_conflicting_columns(
        documents(
            spark, make_labelled_documents(range(150), 60) + make_edge_case_rows()
        )
    )
    return train_language_identifier(
        docs, NetworkSettings(max_documents=120, steps=150)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(3, NetworkSettings(filters_per_width=2))
    network.parameters = [param.astype(np.float64) for param in network.parameters]
    windows = rng.integers(256, size=(5, 12), dtype=np.uint8)
    labels = np.arange(5) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_held_out_texts_regardless_of_label(spark, identifier):
    rows = make_labelled_documents(range(1000, 1300), 8)
    mislabelled = [(n, text.upper(), "xx") for n, text, _ in rows]
    predictions = identifier.identify(documents(spark, mislabelled)).collect()
    assert (
        np.mean([row.lang_pred == lang for row, (*_, lang) in zip(predictions, rows)])
        > 0.98
    )


def test_prediction_uses_entire_text(spark, identifier):
    mostly_german = generate_prose(1, 2000) + generate_prose(2, 6000, "de")
    multilingual = " ".join(generate_prose(3, 300, lang) for lang in LANGUAGES)
    docs = documents(
        spark, enumerate([mostly_german, multilingual, generate_prose(4), "1234"])
    )
    assert [row.doc_id for row in identifier.keep(docs).collect()] == [0, 2]
    assert [row.doc_id for row in identifier.keep(docs, ["de"]).collect()] == [0]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for row in identifier.identify(docs).collect():
        assert (row.lang_pred in LANGUAGES) == any(map(str.isalpha, row.text or ""))
        assert 0 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
    assert identifier.keep(docs).columns == docs.columns


@pytest.mark.parametrize(
    ("lang", "verdict"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, lang, verdict):
    docs = documents(spark, [(1, generate_prose(1), lang)])
    identifier = train_language_identifier(docs)
    assert identifier.identify(docs).select("lang_pred", "score").collect() == [verdict]
    assert identifier.keep(docs).count() == 1
