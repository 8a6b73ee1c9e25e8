"""Queries that run each operator with default settings on the full corpus in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, expr, sha2, size

from postweir.llm.corpus import (
    LANGUAGE_FOLD,
    LIKELIHOOD_FOLD,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    read_corpus,
)
from postweir.llm.frequent_lines import remove_frequent_lines
from postweir.llm.language_id import train_language_identifier
from postweir.llm.likelihood import score_likelihood
from postweir.llm.main_text import extract_main_text
from postweir.llm.mixing import assign_cyclic_weights, mix_sources
from postweir.llm.near_duplicates.classes import cluster_near_duplicates
from postweir.llm.quality_ranking import train_quality_classifier
from postweir.llm.sentence_pieces import encode
from postweir.llm.text_statistics import with_text_statistics
from postweir.llm.toxicity import train_toxicity_classifier
from postweir.llm.vocabulary import Vocabulary
from postweir.operators.skew import ensure_parallelism

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check document quality using text statistics and per-source boilerplate removal.

    ``base_failed`` flags texts with fewer than 10 words or more than 20% of their words in repeated
    phrases. ``kept`` is false for those and for documents that lose too much text as boilerplate.
    """
    quality_df = remove_frequent_lines(
        with_text_statistics(ensure_parallelism(read_corpus(spark, data_dir)))
    )
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    docs = read_corpus(spark, data_dir)
    usage_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def lattice_scores(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and word models (10% holdout)."""
    docs = ensure_parallelism(read_corpus(spark, data_dir))
    scores_df = score_likelihood(docs, LIKELIHOOD_FOLD.is_training(), Vocabulary(model))
    return scores_df.select(
        "doc_id", LIKELIHOOD_FOLD.held_out(), *scores_df.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = extract_main_text(
        ensure_parallelism(read_corpus(spark, data_dir, "pages"))
    )
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out a third from training."""
    docs = ensure_parallelism(read_corpus(spark, data_dir))
    identifier = train_language_identifier(docs.filter(LANGUAGE_FOLD.is_training()))
    predictions_df = identifier.identify(docs)
    return predictions_df.select(
        "doc_id", LANGUAGE_FOLD.held_out(), "lang_pred", "score"
    )


def piece_digests(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded_df = encode(
        ensure_parallelism(read_corpus(spark, data_dir)),
        Vocabulary(model),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out 25% of the labels."""
    docs = ensure_parallelism(read_corpus(spark, data_dir))
    labels_df = read_corpus(spark, data_dir, "labels").filter(
        QUALITY_FOLD.is_training()
    )
    scored_df = train_quality_classifier(docs, labels_df).score(docs)
    return scored_df.select("doc_id", QUALITY_FOLD.held_out(), "score", "predicted")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(ensure_parallelism(read_corpus(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out 20% of the documents.

    Labels are used only to identify confirmed toxic documents and to estimate the class prior.
    """
    docs = ensure_parallelism(read_corpus(spark, data_dir))
    is_training = TOXICITY_FOLD.is_training()
    labels_df = (
        read_corpus(spark, data_dir, "labels")
        .filter(is_training)
        .filter("toxic IN (0, 1)")
    )
    prior = (
        labels_df.select("doc_id", "toxic").distinct().agg(avg("toxic")).first()[0]
        or 0.0
    )
    model = train_toxicity_classifier(
        docs.filter(is_training), labels_df.filter("toxic = 1"), prior
    )
    return model.score(docs).select(
        "doc_id", TOXICITY_FOLD.held_out(), "score", "predicted"
    )
