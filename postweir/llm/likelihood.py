"""Scores documents with a subword unigram model, marginalized over all segmentations.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices and its probability is the product of the word probabilities. Forward-backward therefore
runs once per distinct word in the corpus, on a distributed table with no size limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from postweir.llm.batches import (
    flat_map_slices,
    list_array,
    map_slices,
    struct_array,
    sanitize_text,
)
from postweir.llm.lattice import Lattice
from postweir.llm.vocabulary import Vocabulary
from postweir.llm.words import TokenizedTexts
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
)

# Scores for the most frequent short words are broadcast; all other words use a shuffle join.
# This removes the hot keys from the join without affecting any score.
MAX_COMMON_WORDS = 250_000
_MAX_COMMON_WORD_BYTES = 32
# Additive smoothing constant for the baseline model's token counts.
BASE_SMOOTHING = 0.1
# Total pseudo-count, in pieces, given to the vocabulary's scores as a prior during fitting.
_PRIOR_PIECES = 1000
# A lattice uses a few hundred bytes of memory per input byte.
_LATTICE_SLICE_SIZE = 1 << 18
_WORD_COUNT_SLICE_SIZE = 8 << 20


@dataclass(frozen=True)
class _WordCounts:
    """Total ``occurrences`` and training ``count`` for each distinct word (``text``)."""

    table: DataFrame
    # Training set totals: documents, tokens (with one end token per document) and distinct tokens.
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def base_total(self) -> float:
        """Sum of the smoothed counts, including one bucket for out-of-vocabulary tokens."""
        return self.tokens + BASE_SMOOTHING * (self.distinct_tokens + 1)


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary,
    *,
    tolerance: float = 0.01,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its text.

    Text is tokenized into ASCII-lowercased words plus an end token. Piece scores are initialized
    from the vocabulary and fitted by expectation-maximization (EM) on the rows where
    ``is_training`` is true, until the relative improvement falls below ``tolerance``. Without
    training rows, the vocabulary's scores are used unchanged. The set of pieces is fixed.

    ``base_score`` is the baseline log10 probability under a smoothed word-level unigram model.
    ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and ``train_tokens``
    all training tokens. Null or empty text has only the end token. Duplicate rows are counted and
    scored separately, a null ``is_training`` is treated as false, and other columns are ignored.
    """
    texts_df = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("training")
    )

    def compute_scores() -> DataFrame:
        counts = _count_words(texts_df)
        piece_scores = _fit_piece_scores(counts, vocabulary, tolerance)
        word_scores_df = materialize(_score_words(counts, vocabulary, piece_scores))
        end_base_score = log10((counts.texts + BASE_SMOOTHING) / counts.base_total)
        return _sum_word_scores(texts_df, word_scores_df, common_words).select(
            "doc_id",
            (col("n_words") + 1).alias("n_tokens"),
            (col("known").cast("long") + int(counts.texts > 0)).alias("n_known"),
            lit(counts.tokens).cast("long").alias("train_tokens"),
            (col("base") + end_base_score).alias("base_score"),
            (col("lattice") + float(piece_scores[vocabulary.end_id] / log(10))).alias(
                "score"
            ),
        )

    return materialize_result(docs.sparkSession, compute_scores)


def vocabulary_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's log probability based only on the model file.

    BPE models store ranks, which are converted to probabilities using Zipf's law. Byte and control
    pieces have no score of their own and are assigned that of the rarest piece.
    """
    scores = vocabulary.scores
    if vocabulary.scores_are_ranks:
        scores = -np.log1p(np.minimum(-scores, len(scores)))
    scores = np.where(vocabulary.is_text, scores, scores[vocabulary.is_text].min())
    return scores - np.logaddexp.reduce(scores)


def _count_words(texts_df: DataFrame) -> _WordCounts:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        train_ids = words.ids[np.asarray(batch["training"])[words.rows]]
        counts = (
            np.bincount(ids, minlength=len(words.distinct))
            for ids in (words.ids, train_ids)
        )
        return pa.record_batch(
            [words.distinct, *counts], ["text", "occurrences", "count"]
        )

    schema = "text string, occurrences long, count long"
    counts_df, (num_tokens, num_distinct) = materialize_with_metric(
        flat_map_slices(
            texts_df.drop("doc_id"), count_batch, schema, _WORD_COUNT_SLICE_SIZE
        )
        .groupBy("text")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count")),
        expr("struct(coalesce(sum(count), 0), count(IF(count > 0, 1, NULL)))"),
    )
    num_docs = texts_df.filter("training").count()
    return _WordCounts(
        counts_df, num_docs, num_tokens + num_docs, num_distinct + (num_docs > 0)
    )


def _fit_piece_scores(
    counts: _WordCounts, vocabulary: Vocabulary, tolerance: float
) -> np.ndarray:
    scores = vocabulary_scores(vocabulary)
    prior = _PRIOR_PIECES * np.exp(scores)
    improvement = inf if counts.texts else 0.0
    while improvement > tolerance:
        piece_counts = prior + _expected_piece_counts(
            counts.table.filter("count > 0"), vocabulary, scores
        )
        piece_counts[vocabulary.end_id] += counts.texts
        prev_scores = scores
        scores = np.log(piece_counts / piece_counts.sum())
        improvement = 1 - (piece_counts @ scores) / (piece_counts @ prev_scores)
    return scores


def _expected_piece_counts(
    words_df: DataFrame, vocabulary: Vocabulary, scores: np.ndarray
) -> np.ndarray:
    """Run one E-step over the training words, collecting at most one row per piece."""

    def compute_expected_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Lattice(batch["text"], vocabulary, scores).expected_uses(
            batch["count"].to_numpy()
        )
        piece_ids = np.flatnonzero(counts)
        return pa.record_batch([piece_ids, counts[piece_ids]], ["piece", "uses"])

    partial_df = flat_map_slices(
        words_df,
        compute_expected_counts,
        "piece long, uses double",
        _LATTICE_SLICE_SIZE,
    )
    totals = partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(scores)
    )


def _score_words(
    counts: _WordCounts, vocabulary: Vocabulary, scores: np.ndarray
) -> DataFrame:
    def compute_marginals(words: pa.Array) -> pa.Array:
        return pa.array(Lattice(words, vocabulary, scores).marginals() / log(10))

    return counts.table.select(
        col("text").alias("word"),
        floor(4 * log2("occurrences")).alias("tier"),
        (col("count") > 0).cast("double").alias("known"),
        F.log10((col("count") + BASE_SMOOTHING) / counts.base_total).alias("base"),
        map_slices(col("text"), compute_marginals, "double", _LATTICE_SLICE_SIZE).alias(
            "lattice"
        ),
    )


def _collect_common_words(word_scores_df: DataFrame, limit: int) -> pa.Table:
    """Collect short words from as many top frequency tiers as fit within ``limit`` rows."""
    short_words_df = word_scores_df.filter(
        octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    min_tier, total = inf, 0
    for tier, size in sorted(
        short_words_df.groupBy("tier").count().collect(), reverse=True
    ):
        if (total := total + size) <= limit:
            min_tier = tier
    return (
        short_words_df.filter(col("tier") >= min_tier)
        .drop("tier")
        .toArrow()
        .combine_chunks()
    )


def _sum_word_scores(
    texts_df: DataFrame, word_scores_df: DataFrame, common_words: int
) -> DataFrame:
    """Sum ``known``, ``base`` and ``lattice`` per text, alongside ``doc_id`` and ``n_words``."""
    score_cols = ("known", "base", "lattice")
    broadcast_scores = texts_df.sparkSession.sparkContext.broadcast(
        _collect_common_words(word_scores_df, common_words)
    )

    def sum_common_scores(batch: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.of(pc.ascii_lower(batch))
        common_scores = broadcast_scores.value.take(
            pc.index_in(tokens.distinct, broadcast_scores.value["word"])
        )
        is_rare = np.asarray(common_scores["word"].is_null())[tokens.ids]
        rare_counts = np.bincount(tokens.rows[is_rare], minlength=len(batch))
        return struct_array(
            n_words=tokens.counts,
            **{
                name: tokens.total(common_scores[name].fill_null(0.0))
                for name in score_cols
            },
            rare=list_array(tokens.distinct.take(tokens.ids[is_rare]), rare_counts),
        )

    schema = (
        "n_words long, known double, base double, lattice double, rare array<string>"
    )
    common_sums_df = texts_df.select(
        "doc_id", map_slices(sanitize_text(), sum_common_scores, schema).alias("sums")
    )
    # Materialize to keep the generated row ids stable; they distinguish duplicate rows.
    partial_df = materialize(
        common_sums_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    rare_sums_df = (
        join_lookup(
            partial_df.select("row", explode("rare").alias("word")),
            word_scores_df,
            ["word"],
        )
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in score_cols)).alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(f"rest.{name}", lit(0.0)) for name in score_cols
    }
    return partial_df.join(rare_sums_df, "row", "left").withColumns(totals)
