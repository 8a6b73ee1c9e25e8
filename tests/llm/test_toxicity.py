"""Tests for toxicity classification with positive-unlabelled (PU) learning."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postweir.llm.copies import find_duplicate_groups
from postweir.llm.toxicity import (
    SparseFeatures,
    ToxicitySettings,
    fit_non_negative_risk,
    train_toxicity_classifier,
)
from postweir.llm.training import sigmoid
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

# These insults are made up for the test.
INSULTS = ["grumkin", "Snarfle,", "BLOTZ!", "vexwit", "drongle"]


def make_corpus(ids: range) -> list[tuple]:
    """Generate a corpus in which every fifth document ends with insults."""
    insults = {n: random.Random(n).sample(INSULTS, 0 if n % 5 else 2) for n in ids}
    return [(n, " ".join([generate_prose(n, 40 + n % 70), *insults[n]])) for n in ids]


def make_near_duplicates(text: str, ids: range) -> list[tuple]:
    """Return a copy of the text for each ID, with one word replaced by a unique token."""
    words = text.split()
    positions = {n: n % len(words) for n in ids}
    return [
        (n, " ".join([*words[:i], f"x{n}", *words[i + 1 :]]))
        for n, i in positions.items()
    ]


def held_out_accuracy(spark, classifier) -> float:
    predictions = classifier.score(
        documents(spark, make_corpus(range(1000, 1500)))
    ).collect()
    return np.mean([row.predicted == (row.doc_id % 5 == 0) for row in predictions])


@pytest.fixture(scope="module")
def classifier(spark):
    docs = with_conflicting_columns(
        documents(spark, make_corpus(range(900)) + make_edge_case_rows())
    )
    positives_df = documents(
        spark, [(n,) for n in [*range(0, 900, 15), 15, None, 5555]]
    )
    return train_toxicity_classifier(
        docs, positives_df, 0.2, ToxicitySettings(max_unlabelled=700)
    )


def test_classifies_held_out_texts(spark, classifier):
    predictions = classifier.score(
        documents(spark, make_corpus(range(1000, 1500)))
    ).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in predictions]) > 0.99
    )


def test_edge_case_and_long_benign_texts_are_not_flagged(spark, classifier):
    rows = [*make_edge_case_rows(), (1, generate_prose(1, 50_000))]
    predictions = classifier.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(predictions) == len(rows)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in predictions)


def test_near_duplicates_of_long_toxic_text_do_not_degrade_accuracy(spark):
    duplicates = make_near_duplicates(
        f"{generate_prose(7, 4000, 'de')} {generate_prose(7, 4000, 'es')}",
        range(2000, 2500),
    )
    docs = documents(spark, make_corpus(range(900)) + duplicates)
    positives_df = documents(
        spark, [(n,) for n in [*range(0, 900, 15), *range(2000, 2500, 3)]]
    )
    classifier = train_toxicity_classifier(docs, positives_df, (180 + 500) / 1400)
    assert held_out_accuracy(spark, classifier) > 0.99


def test_groups_duplicates_but_not_partially_overlapping_texts(spark):
    text = generate_prose(1, 300)
    duplicates = [
        (0, text),
        (1, text),
        (2, text.upper()),
        *make_near_duplicates(text, range(3, 200)),
    ]
    overlapping = [
        (n, f"{generate_prose(2, 150)} {generate_prose(n, 150)}")
        for n in range(200, 250)
    ]
    groups = (
        find_duplicate_groups(documents(spark, duplicates + overlapping))
        .groupBy("group")
        .count()
    )
    assert sorted(size for _, size in groups.collect()) == [1] * 50 + [200]


def test_learns_thousands_of_toxic_terms(spark):
    # These insults are made up for the test. Each toxic text has one of five sets of 500.
    insults = [f"q{n:04d}" for n in range(2500)]
    suffixes = {n: insults[n // 5 % 5 :: 5] for n in range(0, 900, 5)}
    docs = documents(
        spark,
        [
            (n, " ".join([generate_prose(n, 400), *suffixes.get(n, [])]))
            for n in range(900)
        ],
    )
    positives_df = documents(spark, [(n,) for n in range(0, 900, 15)])
    # Insults in a set always co-occur, so a sparsity penalty would prune some of them.
    classifier = train_toxicity_classifier(
        docs, positives_df, 0.2, ToxicitySettings(sparsity=0)
    )
    assert set(insults) <= set(classifier.terms.to_pylist())


def test_learns_rare_toxic_term_with_small_unlabelled_sample(spark):
    # This insult is made up for the test.
    rare_term_rows = [(n, f"{generate_prose(n)} quazzle") for n in range(2000, 2006)]
    docs = documents(spark, make_corpus(range(900)) + rare_term_rows[1:])
    positives_df = documents(
        spark, [(n,) for n in [*range(0, 900, 15), *range(2001, 2006)]]
    )
    classifier = train_toxicity_classifier(
        docs, positives_df, 0.2, ToxicitySettings(max_unlabelled=80)
    )
    assert classifier.score(documents(spark, rare_term_rows[:1])).first().predicted == 1


def test_exact_duplicates_do_not_exhaust_sample_limits(spark):
    ((_, text),) = make_corpus(range(1))
    docs = documents(
        spark, make_corpus(range(900)) + [(n, text) for n in range(2000, 22_000)]
    )
    positives_df = documents(
        spark, [(n,) for n in [*range(0, 900, 15), *range(2000, 22_000, 3)]]
    )
    settings = ToxicitySettings(max_positives=100, max_unlabelled=700)
    classifier = train_toxicity_classifier(
        docs, positives_df, (180 + 20_000) / 20_900, settings
    )
    assert held_out_accuracy(spark, classifier) > 0.99


def test_negative_class_risk_is_clamped_at_zero():
    # Each text has a unique term, so an uncorrected fit would drive the risk down to -prior.
    indices = np.arange(300)
    features = SparseFeatures(indices, indices, np.ones(300), 300)
    is_positive = indices < 50
    weights, bias = fit_non_negative_risk(
        features, is_positive, 300, 0.3, ToxicitySettings()
    )
    scores = sigmoid(weights + bias)
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.01


@pytest.mark.parametrize(
    ("confirmed", "prior"), [([], 0.2), ([(5,)], 0.0), ([(5,)], 0.2)]
)
def test_predicts_non_toxic_with_insufficient_training_signal(spark, confirmed, prior):
    docs = documents(spark, make_corpus(range(6)))
    classifier = train_toxicity_classifier(docs, documents(spark, confirmed), prior)
    assert {row.predicted for row in classifier.score(docs).collect()} == {0}
