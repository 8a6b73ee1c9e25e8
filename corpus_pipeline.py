"""Turn raw documents into token IDs: filter by quality and language, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last return only the columns of ``documents``. Nulls, empty and very long texts,
ties and duplicate rows are handled as documented by each stage's operators. Empty input produces
empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from postweir.llm.corpus import LANGUAGE_FOLD, QUALITY_FOLD, read_corpus
from postweir.llm.language_id import train_language_identifier
from postweir.llm.mixing import assign_cyclic_weights, mix_sources
from postweir.llm.near_duplicates.classes import drop_near_duplicates
from postweir.llm.quality_ranking import train_quality_classifier
from postweir.llm.queries import SOURCE_WEIGHTS
from postweir.llm.sentence_pieces import encode
from postweir.llm.vocabulary import Vocabulary
from postweir.operators.skew import ensure_parallelism
from postweir.sources.scratch import materialize_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that have no words or are classified as low quality."""
    docs = ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))
    labels = read_corpus(spark, sf_dir, "labels").filter(QUALITY_FOLD.is_training())
    return train_quality_classifier(docs, labels).keep(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or are not mostly in one corpus language."""
    docs = ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))
    return train_language_identifier(docs.filter(LANGUAGE_FOLD.is_training())).keep(
        docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning a document row each time a text or excerpt is sampled."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    excerpts = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).excerpts()
    return excerpts.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its EOS-terminated token ``ids`` and token count."""
    encoded = encode(ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)), Vocabulary())
    return encoded.selectExpr(
        "doc_id", "lang", "source", "ids", "bigint(size(ids)) AS n_tokens"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
