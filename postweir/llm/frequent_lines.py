"""Remove boilerplate lines that are repeated across many documents from the same host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postweir.llm.frames import bind_once, text_hash, with_lookup_columns
from postweir.llm.words import word_count
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and for keeping documents after their removal."""

    # Maximum document frequency of a line as a share of its host's documents. The resulting
    # document count is clamped between the two counts below.
    max_share: float = 0.05
    always_allowed: int = 3
    never_more_than: int = 20
    # Minimum remaining content for a document that had lines removed.
    min_words_left: int = 10
    min_share_left: float = 0.3


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and flag which documents to keep.

    Lines are compared by their lowercased letters and digits; lines with neither are always kept.
    Adds ``removed_lines`` (zero-based line numbers), ``n_removed_words`` and ``kept``, which is
    false if the document has no words or its remaining content falls below ``limits``.

    Null text becomes empty, and null hosts are treated as a single host. Rows with the same ID,
    host and text count as one document and are all returned with the same result. Limits are
    inclusive. Only hashes are counted, and texts are shuffled only if the caller reads them.
    """
    key = struct("doc_id", xxhash64(host_col).alias("host"), text_hash().alias("text"))
    lines = materialize(_hash_lines(docs, key))
    flagged_lines = join_lookup(
        lines, _find_frequent_lines(lines, limits), ["host", "line"], "left"
    )
    doc_results = (
        flagged_lines.groupBy("key", "n_words")
        .agg(
            collect_set(when(col("frequent"), struct("number", "words"))).alias("lost")
        )
        .withColumn("n_removed_words", _array_sum(col("lost.words")))
        .select(
            "key",
            sort_array("lost.number").alias("removed_lines"),
            "n_removed_words",
            _has_enough_remaining_words(limits).alias("kept"),
        )
    )
    return with_lookup_columns(docs, key, doc_results).withColumn(
        "text", bind_once(_split_lines(), _join_remaining_lines)
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def _hash_lines(docs: DataFrame, key: Column) -> DataFrame:
    def summarize_line(line: Column) -> Column:
        normalized = regexp_replace(lower(line), r"[^\p{L}\p{N}]+", "")
        return struct(
            xxhash64(normalized).alias("hash"), word_count(line).alias("words")
        )

    # Lines without letters or digits use the document key's hash, so no other document matches.
    has_no_alphanumerics = col("line.hash") == xxhash64(lit(""))
    return (
        docs.select(
            key.alias("key"), transform(_split_lines(), summarize_line).alias("lines")
        )
        .select("key", _array_sum(col("lines.words")).alias("n_words"), "lines")
        .select("key", "n_words", posexplode_outer("lines").alias("number", "line"))
        .select(
            *("key", "key.host", "n_words", "number", "line.words"),
            when(has_no_alphanumerics, xxhash64("key"))
            .otherwise(col("line.hash"))
            .alias("line"),
        )
    )


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    docs_per_host, host_count = materialize_with_metric(
        lines.filter("number = 0")
        .groupBy("host")
        .agg(count_distinct("key").alias("documents")),
        count("*"),
    )
    doc_frequencies = lines.groupBy("host", "line").agg(
        count_distinct("key").alias("holders")
    )
    repeated_lines = doc_frequencies.filter(col("holders") > limits.always_allowed)
    max_frequency = least(
        col("documents") * limits.max_share, lit(limits.never_more_than)
    )
    return (
        join_lookup(repeated_lines, docs_per_host, ["host"], lookup_rows=host_count)
        .filter(col("holders") > max_frequency)
        .select("host", "line", lit(True).alias("frequent"))
    )


def _has_enough_remaining_words(limits: BoilerplateThresholds) -> Column:
    remaining = col("n_words") - col("n_removed_words")
    required = greatest(
        col("n_words") * limits.min_share_left, lit(limits.min_words_left)
    )
    return (remaining > 0) & ((col("n_removed_words") == 0) | (remaining >= required))
