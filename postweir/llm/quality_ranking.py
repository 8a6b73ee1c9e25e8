"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a raw score (``merit``) that is linear in its features. One text is preferred to
another with probability ``sigmoid(raw score difference)``. Preferences determine raw scores only up
to an additive constant, so the decision threshold is set after training, at a quantile.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    xxhash64,
)

from postweir.functions.text import has_content
from postweir.llm.batches import list_array, map_slices, sanitize_text
from postweir.llm.stop_words import STOP_WORDS
from postweir.llm.text_statistics import compute_text_statistics
from postweir.llm.training import bounded_sample, sigmoid
from postweir.llm.words import TokenizedTexts
from postweir.operators.skew import join_lookup
from postweir.schema import unique_column_name
from postweir.sources.scratch import BROADCAST_ROWS, materialize_with_metric

# The score of a text whose raw score is exactly at the decision threshold.
PASS_SCORE = 0.7
# Training set limits: labelled documents sampled for pairing, and preference pairs.
MAX_DOCUMENTS = 20_000
MAX_PAIRS = 60_000
_L2_PENALTY = 0.1
# Quantiles are exact for raw scores rounded to this bin width.
_SCORE_BIN_WIDTH = 0.01
# Word patterns whose frequency is a feature: no letters, contains digits, ends a sentence, ends a
# clause, contains consecutive punctuation, and very long.
_WORD_FEATURE_PATTERNS = (
    r"^\PL*$",
    r"\d",
    r"\pL[.!?。]$",
    r"\pL[,;:]$",
    r"[^\pL\pN]{2}",
    r"^.{25}",
)


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model. If ``weights`` is None, it is untrained and all raw scores are 0."""

    weights: np.ndarray | None

    def merit(self) -> Column:
        """Return the raw score of the ``text`` column, or null for a text without words."""
        return map_slices(sanitize_text(), self._merits, "double")

    def _merits(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        if self.weights is None:
            return pa.array(np.zeros(len(texts)), mask=words.counts == 0)
        raw_scores = (_extract_features(texts, words) * self.weights).sum(axis=1)
        return pa.array(raw_scores, mask=words.counts == 0)


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with a decision threshold (``cut``), the minimum raw score to keep a document."""

    ranker: Ranker
    cut: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``, which is 1 when ``score >= PASS_SCORE``.

        The score depends only on the full text, so identical texts get the same score. Null or
        blank texts score 0. No shuffle is required.
        """
        scored = docs.withColumn("score", self._score())
        return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that score at least ``PASS_SCORE``."""
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self._score())
            .filter(col(score_col) >= PASS_SCORE)
            .drop(score_col)
        )

    def _score(self) -> Column:
        logit = self.ranker.merit() - self.cut + log(PASS_SCORE / (1 - PASS_SCORE))
        return coalesce(1 / (1 + exp(-logit)), lit(0.0))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_documents: int = MAX_DOCUMENTS,
    max_pairs: int = MAX_PAIRS,
) -> QualityClassifier:
    """Train a classifier to rank documents with ``quality`` 1 in ``labels`` above those with 0.

    The threshold is the ``reject_share`` quantile of the raw scores of all documents. By default,
    it is chosen to reject the same fraction of labelled documents as the labels do, which remains
    valid when the corpus is of higher or lower quality than its labelled subset.

    Null, conflicting and unmatched labels are ignored, and repeated labels are deduplicated. If no
    training pairs remain, every text with at least one word passes.
    """
    valid_labels, label_count = materialize_with_metric(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
        .join(docs.select("doc_id").distinct(), "doc_id"),
        count("*"),
    )
    ranker = fit_ranker(
        docs,
        _sample_preference_pairs(valid_labels, max_documents, max_pairs),
        max_pairs,
    )
    if ranker.weights is None:
        return QualityClassifier(ranker, cut=-1.0)
    texts = docs.select("doc_id", "text")
    raw_score = ranker.merit().alias("merit")
    if reject_share is not None:
        return QualityClassifier(
            ranker, quantile_threshold(texts.select(raw_score), reject_share)
        )

    # Avoid shuffling text: broadcast the labels if they are small, otherwise score before joining.
    if label_count <= BROADCAST_ROWS:
        scored = texts.join(broadcast(valid_labels), "doc_id").select(
            "quality", raw_score
        )
    else:
        scored = join_lookup(
            texts.select("doc_id", raw_score), valid_labels, ["doc_id"]
        )
    raw_scores, positive_rate = materialize_with_metric(
        scored.filter("merit IS NOT NULL"), avg("quality")
    )
    return QualityClassifier(
        ranker, quantile_threshold(raw_scores, 1 - (positive_rate or 0.0))
    )


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``better`` and ``worse`` document IDs.

    A pair is skipped if either ID has no non-blank text. If an ID has several texts, one is used.
    """
    sampled_pairs = pairs.select("better", "worse").dropna()
    sampled_pairs = (
        sampled_pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs).toArrow()
    )
    doc_ids = pa.concat_arrays(
        [column.combine_chunks() for column in sampled_pairs.columns]
    ).unique()
    doc_ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))

    def featurize(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, TokenizedTexts.of(texts))
        return list_array(features.ravel(), np.full(len(features), features.shape[1]))

    doc_features = (
        docs.join(broadcast(doc_ids_df), "doc_id", "left_semi")
        .filter(has_content("text"))
        .select(
            "doc_id",
            map_slices(sanitize_text(), featurize, "array<double>").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    indices = {
        name: pc.index_in(sampled_pairs[name], doc_features["doc_id"])
        for name in sampled_pairs.column_names
    }
    better, worse = (
        column.to_numpy() for column in pa.table(indices).drop_null().columns
    )
    if not len(better):
        return Ranker(None)
    features = (
        pc.list_flatten(doc_features["features"])
        .to_numpy()
        .reshape(len(doc_features), -1)
    )
    return Ranker(fit_bradley_terry(features[better] - features[worse]))


def fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize L2-regularized logistic loss on winner-minus-loser features."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, feature_diffs @ -weights).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    while True:
        error_probs = sigmoid(feature_diffs @ -weights)
        gradient = _L2_PENALTY * weights - error_probs @ feature_diffs
        hessian = (feature_diffs.T * (error_probs * (1 - error_probs))) @ feature_diffs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def quantile_threshold(raw_scores: DataFrame, quantile: float) -> float:
    """Return the threshold at ``quantile`` of the ``merit`` column, as closely as ties allow.

    The threshold is the midpoint between two adjacent scores. All rows are aggregated into a
    histogram, which stays small because the features, and therefore the scores, are bounded.
    """
    bins = raw_scores.filter("merit IS NOT NULL").groupBy(
        F.round(col("merit") / _SCORE_BIN_WIDTH)
    )
    histogram = np.array(sorted(bins.count().collect()) or [(0, 0)])
    values = histogram[:, 0] * _SCORE_BIN_WIDTH
    cumulative_counts = np.concatenate([[0], np.cumsum(histogram[:, 1])])
    thresholds = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    return float(
        thresholds[
            np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
        ]
    )


def _sample_preference_pairs(
    labels: DataFrame, max_documents: int, max_pairs: int
) -> DataFrame:
    """Draw random pairs of a positive and a negative document from a bounded sample."""
    sample = bounded_sample(
        labels, max_documents, ["doc_id"], labels.columns, "quality"
    ).toArrow()
    positives, negatives = (
        sample.filter(pc.field("quality") == label)["doc_id"] for label in (1, 0)
    )
    total_pairs = len(positives) * len(negatives)
    pair_indices = np.random.default_rng(0).choice(
        total_pairs, min(total_pairs, max_pairs), replace=False
    )
    better, worse = np.divmod(pair_indices, len(negatives))
    pairs = pa.table({"better": positives.take(better), "worse": negatives.take(worse)})
    return labels.sparkSession.createDataFrame(pairs)


def _extract_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return per-text features in [0, 1] and their square roots, which separate small ratios."""
    stats = compute_text_statistics(texts, words)
    word_counts = np.maximum(words.counts, 1)
    char_counts = np.maximum(stats["word_chars"], 1)
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    row_word_keys = words.rows << 32 | words.ids
    sorted_keys = np.sort(row_word_keys)
    adjacent_repeats = np.bincount(
        words.rows[1:][row_word_keys[1:] == row_word_keys[:-1]], minlength=len(texts)
    )
    total_repeats = np.bincount(
        words.rows[1:][sorted_keys[1:] == sorted_keys[:-1]], minlength=len(texts)
    )
    word_masks = [
        pc.is_in(pc.utf8_lower(words.distinct), pa.array(list(STOP_WORDS))),
        pc.utf8_is_upper(words.distinct),
        pc.utf8_is_title(words.distinct),
        *(
            pc.match_substring_regex(words.distinct, pattern)
            for pattern in _WORD_FEATURE_PATTERNS
        ),
    ]
    features = [
        np.log(word_counts) / 10,
        1 / word_counts,
        char_counts / word_counts / 20,
        line_counts / word_counts,
        stats["n_symbols"] / char_counts,
        stats["n_dup_lines"] / line_counts,
        stats["n_repeat_words"] / word_counts,
        adjacent_repeats / word_counts,
        total_repeats / word_counts,
        *(words.total(mask) / word_counts for mask in word_masks),
    ]
    clipped = np.minimum(np.stack(features, axis=1), 1)
    return np.hstack([clipped, np.sqrt(clipped)])
