"""A positive-unlabelled (PU) toxicity classifier that requires no negative labels.

It is trained on confirmed toxic texts and on unlabelled texts with a known toxic fraction, using
the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, sqrt

from postweir.llm.batches import (
    flat_map_slices,
    list_array,
    map_slices,
    struct_array,
    sanitize_text,
)
from postweir.llm.copies import find_duplicate_groups
from postweir.llm.frames import text_hash, with_lookup_columns
from postweir.llm.training import Adam, bounded_sample, sigmoid
from postweir.llm.words import TokenizedTexts
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
)

TOXICITY_THRESHOLD = 0.5
# A word's terms are the word itself and its prefixes of these lengths, which act as stems.
_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


@dataclass(frozen=True)
class ToxicitySettings:
    """Sample size limits and training hyperparameters."""

    max_positives: int = 5000
    max_unlabelled: int = 20_000
    # Minimum z-score of a term's association with toxic texts.
    min_evidence: float = 2.5
    sparsity: float = 3e-5
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix with a row per text and a column per term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array, terms: pa.Array) -> SparseFeatures:
        """Compute term frequencies, scaled so that length alone cannot make a text score toxic."""
        words = TokenizedTexts.of(texts)
        packed_coords = []
        for word_terms in _extract_terms(words.distinct):
            columns = pc.index_in(word_terms, terms).fill_null(-1).to_numpy()[words.ids]
            matched = np.flatnonzero(columns >= 0)
            packed_coords.append(words.rows[matched] << 32 | columns[matched])
        unique_coords, counts = np.unique(
            np.concatenate(packed_coords), return_counts=True
        )
        rows, columns = np.divmod(unique_coords, 1 << 32)
        values = np.sqrt(counts / (1 + words.counts[rows] / 200))
        return cls(rows, columns, values, len(texts))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.terms], self.size)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ row_weights``."""
        return np.bincount(self.terms, self.values * row_weights[self.rows], width)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over terms. Weights are non-negative, so no term can offset a toxic one."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= TOXICITY_THRESHOLD``.

        The score depends only on the full text, so identical texts get identical scores. Null or
        empty text gets the model's lowest score. No shuffle is required.
        """
        scored_df = docs.withColumn(
            "score", map_slices(sanitize_text(), self._scores, "double")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                SparseFeatures.of(texts, self.terms).times(self.weights) + self.bias
            )
        )


def train_toxicity_classifier(
    docs: DataFrame,
    toxic_ids_df: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityClassifier:
    """Train with each ``doc_id`` in ``toxic_ids_df`` as positive and all documents as unlabelled.

    ``prior`` is the toxic fraction of all documents. Feature selection uses all texts, and every
    selected term is then fitted on two samples whose sizes are capped by ``settings``. Both steps
    count each group of exact or near duplicates once, regardless of its size. Null and unknown
    ids are skipped. With no positives or a prior of 0, the model never predicts toxic.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    texts_df, (doc_count, confirmed_count) = materialize_with_metric(
        _aggregate_by_text(docs, toxic_ids_df),
        expr("struct(sum(documents), sum(confirmed))"),
    )
    if not confirmed_count or prior <= 0:
        return ToxicityClassifier(pa.array([], pa.string()), np.zeros(0), -np.inf)
    groups_df, (group_count, positive_count, deduped_confirmed_count) = (
        materialize_with_metric(
            _aggregate_by_group(texts_df),
            expr("struct(count(*), count(positive_key), sum(confirmed / documents))"),
        )
    )
    # Training needs a group-level prior. Estimate the toxic deduplication ratio from the positives.
    prior = min(
        prior * (deduped_confirmed_count / confirmed_count) / (group_count / doc_count),
        1.0,
    )
    positive_rate = positive_count / (positive_count + group_count)
    terms = _select_predictive_terms(
        _weight_texts(docs, texts_df, groups_df), positive_rate, settings
    )
    sample_df = materialize(_sample_texts(docs, groups_df, settings))
    features, is_positive = _collect_features(sample_df, terms)
    weights, bias = fit_non_negative_risk(
        features, is_positive, len(terms), prior, settings
    )
    return ToxicityClassifier(terms.filter(weights > 0), weights[weights > 0], bias)


def fit_non_negative_risk(
    features: SparseFeatures,
    is_positive: np.ndarray,
    width: int,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk on unlabelled texts minus ``prior`` times the risk on the
    positives. An estimate below zero indicates overfitting to the positives, in which case the
    step performs gradient ascent on that estimate instead.
    """
    positive_coefs = prior * is_positive / is_positive.sum()
    negative_coefs = ~is_positive / (~is_positive).sum() - positive_coefs
    weights = np.zeros(width)
    bias = np.array([np.log(prior / max(1 - prior, 1e-9))])
    optimizer = Adam([weights, bias])
    for step in range(settings.steps):
        scores = sigmoid(features.times(weights) + bias)
        score_grad = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        logit_grad = score_grad * scores * (1 - scores)
        weight_grad = features.transposed_times(logit_grad, width) + settings.sparsity
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimizer.step([weight_grad, logit_grad.sum()], learning_rate)
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the normalized words and an array per stem length, null where a word is too short."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    lengths = pc.utf8_length(normalized)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_slice_codeunits(normalized, 0, size),
            None,
        )
        for size in _STEM_LENGTHS
    ]
    # Prefix stems with a space to distinguish them from words, which never start with one.
    return [normalized, *(pc.binary_replace_slice(stem, 0, 0, " ") for stem in stems)]


def _aggregate_by_text(docs: DataFrame, toxic_ids_df: DataFrame) -> DataFrame:
    """Count ``rows``, ``documents`` and ``confirmed`` documents per text ``key`` and ``group``."""
    confirmed_df = toxic_ids_df.select(
        "doc_id", lit(True).alias("is_confirmed")
    ).distinct()
    row_counts_df = (
        find_duplicate_groups(docs).groupBy("doc_id", "key", "group").count()
    )
    return (
        join_lookup(row_counts_df, confirmed_df, ["doc_id"], "left")
        .groupBy("key", "group")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("documents"),
            count("is_confirmed").alias("confirmed"),
        )
    )


def _aggregate_by_group(texts_df: DataFrame) -> DataFrame:
    """Compute each duplicate group's totals and its representative text key for each sample."""
    return texts_df.groupBy("group").agg(
        *(F.sum(name).alias(name) for name in ("documents", "confirmed")),
        count("*").alias("texts"),
        expr("count_if(confirmed > 0) AS positives"),
        F.min("key").alias("unlabelled_key"),
        expr("min(key) FILTER (WHERE confirmed > 0) AS positive_key"),
    )


def _weight_texts(
    docs: DataFrame, texts_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return ``text`` with ``unlabelled`` and ``positive`` row weights, normalized per group."""
    weights_df = (
        join_lookup(
            texts_df, groups_df.select("group", "texts", "positives"), ["group"]
        )
        .filter("rows > 1 OR texts > 1 OR confirmed > 0")
        .selectExpr(
            "key",
            "1 / rows / texts AS unlabelled",
            "IF(confirmed > 0, 1 / rows / positives, 0) AS positive",
        )
    )
    weighted_df = with_lookup_columns(
        docs.select("text"), text_hash(), broadcast_if_small(weights_df)
    )
    return weighted_df.fillna({"unlabelled": 1.0, "positive": 0.0})


def _sample_texts(
    docs: DataFrame, groups_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    def sample_keys(key_col: str, max_rows: int, is_positive: bool) -> DataFrame:
        keys_df = groups_df.select(col(key_col).alias("key")).dropna()
        return bounded_sample(
            keys_df, max_rows, ["key"], ["key", lit(is_positive).alias("positive")]
        )

    sampled_keys_df = sample_keys(
        "positive_key", settings.max_positives, True
    ).unionByName(sample_keys("unlabelled_key", settings.max_unlabelled, False))
    texts_df = docs.select(text_hash().alias("key"), sanitize_text().alias("text"))
    return (
        texts_df.join(broadcast(sampled_keys_df), "key")
        .select("positive", "text")
        .distinct()
    )


def _select_predictive_terms(
    weighted_df: DataFrame, positive_rate: float, settings: ToxicitySettings
) -> pa.Array:
    """Select terms whose texts are positive significantly more often than ``positive_rate``."""
    expected = F.sum("texts") * positive_rate
    z_score = (F.sum("positives") - expected - 0.5) / sqrt(
        expected * (1 - positive_rate)
    )
    selected_df = (
        flat_map_slices(
            weighted_df, _count_terms, "term string, texts double, positives double"
        )
        .filter("term != ''")
        .groupBy("term")
        .agg(z_score.alias("evidence"))
        .filter(col("evidence") >= settings.min_evidence)
    )
    return selected_df.select("term").toArrow()["term"].combine_chunks().sort()


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"])
    encoded = pa.concat_arrays(_extract_terms(words.distinct)).dictionary_encode(
        null_encoding="encode"
    )
    word_term_ids = encoded.indices.to_numpy().reshape(
        len(_STEM_LENGTHS) + 1, len(words.distinct)
    )
    unique_coords, _ = np.unique(
        words.rows << 32 | word_term_ids[:, words.ids], return_counts=True
    )
    rows, term_ids = np.divmod(unique_coords, 1 << 32)
    positive, unlabelled = (
        batch[name].to_numpy() for name in ("positive", "unlabelled")
    )
    counts = (
        np.bincount(term_ids, weights[rows], len(encoded.dictionary)).astype(np.float64)
        for weights in (unlabelled + positive, positive)
    )
    return pa.record_batch(
        [encoded.dictionary, *counts], ["term", "texts", "positives"]
    )


def _collect_features(
    sample_df: DataFrame, terms: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = SparseFeatures.of(texts, terms)
        entries = struct_array(
            term=matrix.terms.astype(np.int32), value=matrix.values.astype("f4")
        )
        return list_array(entries, np.bincount(matrix.rows, minlength=len(texts)))

    entries = map_slices(
        col("text"), extract_features, "array<struct<term: int, value: float>>"
    )
    table = sample_df.select(
        "positive", text_hash().alias("key"), entries.alias("cells")
    ).toArrow()
    table = table.sort_by([("key", "ascending"), ("positive", "ascending")])
    row_entries = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in row_entries.flatten().flatten())
    features = SparseFeatures(
        pc.list_parent_indices(row_entries).to_numpy(), columns, values, len(table)
    )
    return features, table["positive"].to_numpy()
