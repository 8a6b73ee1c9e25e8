"""Frequent words in captured posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.functions.text import words
from postweir.sources.scratch import materialize_with_metric
from postweir.sources.tables import read_table


def frequent_words(captures: DataFrame, min_share: float) -> DataFrame:
    """Return the words that make up at least ``min_share`` of all words in the effective posts.

    Reposts repeat the original text, so each distinct text is tokenized only once. Map-side
    partial aggregation makes exact counts affordable, so there is no approximation error.
    """
    word_counts = (
        captures.groupBy(effective("full_text").alias("text"))
        .count()
        .select(explode(words("text")).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("occurrences"))
    )
    word_counts, total_words = materialize_with_metric(
        word_counts, F.sum("occurrences")
    )
    counts_with_total = word_counts.withColumn(
        "total_words", lit(total_words).cast("long")
    )
    return counts_with_total.filter(
        col("occurrences") / col("total_words") >= min_share
    )


@job
def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Suggest keywords from the most frequent words in the captured text.

    Every capture is counted, so viral posts are weighted heavily. Returns the words with a
    relative frequency of at least ``min_share``.
    """
    return frequent_words(read_table(spark, data_dir, "captures"), min_share)
