"""Collector data quality reports: late, duplicate, invalid and missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by, split_part

from postweir.catalog import job
from postweir.functions.times import (
    SECONDS_PER_DAY,
    parse_epoch_seconds,
    to_epoch_seconds,
)
from postweir.operators import log_lines, staged_files
from postweir.operators.ordered import cumulative_counts, percentile
from postweir.operators.search import DEFAULT_TERM, filter_matching_posts
from postweir.operators.skew import ensure_parallelism
from postweir.schema import DATASETS
from postweir.sources.scratch import materialize
from postweir.sources.tables import read_table, read_tables


def compute_capture_lags(captures: DataFrame) -> DataFrame:
    """Compute new and duplicate counts and exact lag percentiles (seconds) per capture date."""
    lag_seconds = to_epoch_seconds("captured_at") - parse_epoch_seconds("created_at")
    lag_counts = materialize(
        captures.groupBy("capture_date", lag_seconds.alias("lag")).agg(
            count("*").alias("occurrences")
        )
    )
    totals = lag_counts.groupBy("capture_date").agg(
        F.sum("occurrences").alias("captures"),
        expr("sum(if(lag IS NULL, occurrences, 0)) AS bad_times"),
        expr(f"sum(if(lag > {SECONDS_PER_DAY}, occurrences, 0)) AS late"),
    )
    percentiles = (
        cumulative_counts(lag_counts.filter("lag IS NOT NULL"), "capture_date", "lag")
        .groupBy("capture_date")
        .agg(
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
        )
    )
    new_post_counts = (
        captures.groupBy("id_str")
        .agg(min_by("capture_date", "capture_id").alias("capture_date"))
        .groupBy("capture_date")
        .agg(count("*").alias("first_captures"))
    )
    daily_stats = totals.join(new_post_counts, "capture_date", "left").join(
        percentiles, "capture_date", "left"
    )
    return daily_stats.selectExpr(
        "capture_date",
        "captures",
        "coalesce(first_captures, 0) AS new_posts",
        "captures - coalesce(first_captures, 0) AS repeats",
        "bad_times",
        "late",
        "median_lag",
        "p95_lag",
    )


def compute_capture_coverage(
    search_index: DataFrame, captures: DataFrame, term: str
) -> DataFrame:
    """Count daily matches for ``term`` that were captured, only embedded in a repost, or missed."""
    matches = filter_matching_posts(
        search_index.filter("created_at IS NOT NULL"), term
    ).selectExpr("string(id) AS id", "date(created_at) AS day")
    observed_ids = captures.selectExpr(
        "stack(2, id_str, true, retweeted_status.id_str, false) AS (id, by_itself)"
    ).filter("id IS NOT NULL")
    posts = (
        matches.unionByName(observed_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("day").alias("day"), F.max("by_itself").alias("by_itself"))
    )
    return (
        posts.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(by_itself) AS captured"),
            expr("count_if(NOT by_itself) AS only_embedded"),
            expr("count_if(by_itself IS NULL) AS missed"),
            expr("count(by_itself) / count(*) AS coverage"),
        )
    )


def summarize_collector_days(lines: DataFrame) -> DataFrame:
    """Summarize each collector's logs by day, from its first log to the latest of any collector.

    ``status`` is ``error`` if there is an error log, ``success`` if there is only a success log,
    and ``silent`` otherwise. ``posts`` counts distinct records across the valid lines of both logs.
    """
    key_cols = ["folder", "capture_date"]
    logs = log_lines.filter_recognized_logs(lines)
    statuses = materialize(
        logs.groupBy(*key_cols).agg(
            expr("if(any(in_error_log), 'error', 'success') AS status")
        )
    )
    date_spine = (
        statuses.groupBy("folder")
        .agg(F.min("capture_date").alias("first_day"))
        .withColumn("last_day", statuses.agg(F.max("capture_date")).scalar())
        .selectExpr("folder", "explode(sequence(first_day, last_day)) AS capture_date")
    )
    line_counts = (
        log_lines.validate_lines(ensure_parallelism(logs))
        .groupBy(*key_cols)
        .agg(
            expr("count_if(reason IS NULL) AS valid_lines"),
            expr("count(reason) AS invalid_lines"),
            expr("count(DISTINCT if(reason IS NULL, record.id_str, NULL)) AS posts"),
        )
    )
    daily_stats = date_spine.join(statuses, key_cols, "left").join(
        line_counts, key_cols, "left"
    )
    return daily_stats.fillna("silent", ["status"]).fillna(0)


def summarize_staged_runs(staged: DataFrame) -> DataFrame:
    """Count each dataset's staged records per collector and day; null if it has no usable file.

    A run is complete (``is_whole``) if no rows are rejected and the counts reconcile: two users
    rows and one retweets row for each posts row.
    """
    row_count_exprs = (
        expr(
            f"sum(if(dataset = '{name}' AND status = 'stored', stored_rows, NULL)) AS {name}"
        )
        for name in DATASETS
    )
    runs = (
        staged_files.build_file_report(staged_files.validate_staged_files(staged))
        .groupBy(
            split_part("path", lit("/"), lit(-3)).alias("collector"),
            staged_files.parse_file_date("path").alias("day"),
        )
        .agg(*row_count_exprs, F.sum("rejected_rows").alias("rejected_rows"))
    )
    is_complete_sql = (
        "(posts = retweets AND users = 2 * posts AND rejected_rows = 0) IS TRUE"
    )
    return runs.withColumn("is_whole", expr(is_complete_sql))


@job
def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collector failures, missing logs and invalid log lines.

    Returns one row per collector and day, including days with no logs.
    """
    return summarize_collector_days(read_table(spark, data_dir, "log_lines"))


@job
def staged_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's staged files before they are stored.

    Returns dataset record counts and a completeness flag (``is_whole``) per collector and day.
    """
    return summarize_staged_runs(read_table(spark, data_dir, "staging_files"))


@job
def capture_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report capture lag and duplicate captures.

    Returns one row per capture date with counts of new, duplicate and late (over one day) captures,
    and the exact median and 95th percentile lag.
    """
    return compute_capture_lags(read_table(spark, data_dir, "captures"))


@job
def search_coverage(
    spark: SparkSession, data_dir: str, *, term: str = DEFAULT_TERM
) -> DataFrame:
    """Report collector coverage of the posts matching a search term.

    Returns daily counts of search index matches, split into ``captured``, ``only_embedded`` in a
    repost, and ``missed``.
    """
    search_index, captures = read_tables(spark, data_dir, "search_index", "captures")
    return compute_capture_coverage(search_index, captures, term)
