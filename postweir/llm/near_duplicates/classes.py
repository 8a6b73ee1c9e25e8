"""Cluster exact and near-duplicate documents, and keep one document per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    size,
    struct,
)

from postweir.llm.frames import text_hash
from postweir.llm.near_duplicates.links import find_verified_components
from postweir.llm.near_duplicates.settings import DedupSettings
from postweir.llm.near_duplicates.signatures import lsh_band_keys
from postweir.llm.near_duplicates.vectors import build_weighted_vectors
from postweir.operators.skew import join_lookup, with_group_totals
from postweir.schema import unique_column_name
from postweir.sources.scratch import (
    broadcast_if_small,
    files_sized_for,
    materialize_with_metric,
    materialize_result,
)


def cluster_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, cluster (``class_id``, ``class_size``) and ``kept`` flag.

    A cluster is a connected component of the similarity graph. The document with the smallest ID
    is kept and supplies the cluster ID. Matching is case-insensitive. A text shorter than a shingle
    matches only texts with the same words, so null, empty and blank texts form one cluster.

    Rows with the same ID and text are deduplicated; the same ID with a different text is a separate
    document. Null IDs sort last. Other columns are ignored. Texts and shingles are identified by
    64-bit hashes, and no text is shuffled.
    """
    return _build_clusters(docs, settings).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    join_key = unique_column_name(docs, "document")
    clusters = _build_clusters(docs, settings).withColumn(
        join_key, struct("doc_id", "key")
    )
    keyed_docs = docs.withColumn(join_key, struct("doc_id", text_hash().alias("key")))
    duplicate_keys = broadcast_if_small(
        clusters.filter("NOT kept OR repeats > 1").select(join_key)
    )
    repeated_kept_keys = broadcast_if_small(
        clusters.filter("kept AND repeats > 1").select(join_key)
    )
    deduplicated = keyed_docs.join(
        repeated_kept_keys, join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed_docs.join(duplicate_keys, join_key, "left_anti")
        .unionByName(deduplicated)
        .drop(join_key)
    )


def _build_clusters(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_hash().alias("key"), "text")
    distinct_docs, text_bytes = materialize_with_metric(
        texts.groupBy("doc_id", "key").agg(
            count("*").alias("repeats"), F.max(octet_length("text")).alias("bytes")
        ),
        coalesce(F.sum("bytes"), lit(0)),
    )
    text_count = distinct_docs.select("key").distinct().count()

    def build_vectors_with_bands() -> DataFrame:
        vectors = build_weighted_vectors(
            texts.drop("doc_id"), text_count, text_bytes, settings
        )
        bands = lsh_band_keys(col("entries"), settings)
        return vectors.withColumns({"size": size("entries"), "bands": bands})

    def assign_clusters() -> DataFrame:
        components = find_verified_components(
            materialize_result(spark, build_vectors_with_bands), settings
        )
        doc_components = join_lookup(distinct_docs, components, ["key"], "left")
        sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "key")
        return with_group_totals(
            doc_components.withColumn("component", coalesce("component", "key")),
            ["component"],
            F.min(sort_key).alias("first"),
            count("*").alias("class_size"),
        ).select(
            *("doc_id", "key", "repeats", "class_size"),
            col("first.doc_id").alias("class_id"),
            (sort_key == col("first")).alias("kept"),
        )

    with files_sized_for(spark, text_bytes):
        return materialize_result(spark, assign_clusters)
