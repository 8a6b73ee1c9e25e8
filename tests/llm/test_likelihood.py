"""Test lattice scores against brute-force segmentation and base scores against unigram counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from postweir.llm.lattice import Lattice
from postweir.llm.likelihood import score_likelihood, vocabulary_scores
from postweir.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def enumerate_segmentations(text: str, vocabulary: Vocabulary) -> Iterator[list[int]]:
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        prefix = text[:end].encode()
        if prefix in vocabulary.ids or end == 1:
            ids = (
                [vocabulary.ids[prefix]]
                if prefix in vocabulary.ids
                else vocabulary.byte_ids[[*prefix]]
            )
            yield from (
                [*ids, *rest]
                for rest in enumerate_segmentations(text[end:], vocabulary)
            )


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_words(text)), None]


def test_forward_backward_matches_brute_force(vocabulary):
    words = ["a", "nothing", "über,", "x𝒳y", "日本語", "<s>"]
    scores = vocabulary_scores(vocabulary)
    marginals = []
    expected_counts = np.zeros(len(scores))
    for count, word in enumerate(words):
        paths = list(enumerate_segmentations(f" {word}", vocabulary))
        weights = np.exp([scores[path].sum() for path in paths])
        marginals.append(log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())
    lattice = Lattice(pa.array(words), vocabulary, scores)
    assert lattice.marginals() == pytest.approx(marginals)
    assert np.allclose(lattice.expected_uses(np.arange(len(words))), expected_counts)
    assert np.exp(scores).sum() == pytest.approx(1)


def test_falls_back_to_vocabulary_scores_without_training_data(spark, vocabulary):
    scores = vocabulary_scores(vocabulary)
    path_scores = [
        scores[path].sum() for path in enumerate_segmentations(" to be É", vocabulary)
    ]
    expected = (np.logaddexp.reduce(path_scores) + scores[vocabulary.end_id]) / log(10)
    docs = documents(spark, [(1, "To\n BE É")])
    (row,) = score_likelihood(docs, lit(False), vocabulary).collect()
    assert row.score == pytest.approx(expected)
    assert (row.n_tokens, row.n_known, row.train_tokens) == (4, 0, 0)


def test_scores_match_reference_with_and_without_broadcast(spark, vocabulary):
    rows = (
        [(n, generate_prose(n)) for n in range(60)]
        + [(100, generate_prose(100, lang="de"))]
        + make_edge_case_rows()
    )
    docs = with_conflicting_columns(documents(spark, rows))
    join_only, with_broadcast = (
        score_likelihood(
            docs, col("doc_id") % 10 != 0, vocabulary, common_words=n_common
        )
        .orderBy("doc_id", "score")
        .collect()
        for n_common in (0, 500)
    )
    assert [row.score for row in join_only] == pytest.approx(
        [row.score for row in with_broadcast]
    )

    train_texts = [text for doc_id, text, *_ in rows if doc_id and doc_id % 10]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter()
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = round(
            sum(log10((count + 0.1) / smoothed_total) for count in frequencies), 3
        )
        expected[
            doc_id,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            base_score,
        ] += 1
    for actual in (join_only, with_broadcast):
        assert (
            Counter((*row[:4], round(row.base_score, 3)) for row in actual) == expected
        )

    scores_by_id = {row.doc_id: row.score for row in with_broadcast}
    assert scores_by_id[100] < 2 * scores_by_id[10] < 0
    assert np.isfinite([row.score for row in with_broadcast]).all()
