"""Capture jobs: search for posts, fetch their full records and append them to the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    format_string,
    hour,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.functions.text import contains_term
from postweir.functions.times import parse_time
from postweir.operators import search
from postweir.operators.search import DEFAULT_LIMIT, DEFAULT_TERM
from postweir.operators.views import latest_posts
from postweir.schema import RECORD
from postweir.session import cached, run_concurrently, temporary_settings
from postweir.sources.capture_logs import append_to_logs, read_logged_records
from postweir.sources.scratch import output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table, read_tables

# With a single writer, a task must first sort all its rows by log file. Keeping several text files
# open is much cheaper. A task only sorts its remaining rows once it reaches this many writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def capture_watchlist(
    index: DataFrame, statuses: DataFrame, terms: DataFrame, out: str, limit: int
) -> DataFrame:
    """Capture the latest posts per term and day, and return one row per hit.

    Under ``out``, writes the records to ``logs`` (one directory per term), hits whose post is
    unavailable to ``missing``, the returned rows to ``hits``, and each term's daily success or
    error status to ``report``.
    """
    fetched = search.fetch_records(
        search.get_latest_hits_per_day(index, terms, limit), statuses
    )
    # Each log receives at most ``limit`` records, so a single task can write it.
    with cached(fetched.repartition("term_id", "day")) as hits:
        log_records = hits.filter("outcome = 'fetched'").withColumns(
            {"folder": format_string("term_%d", "term_id"), "capture_date": col("day")}
        )
        missing = hits.filter("outcome = 'missing'").select("term_id", "id", "day")
        report = hits.groupBy("term_id", "day").agg(
            expr("count(*) AS hits"),
            expr("count_if(outcome = 'missing') AS missing"),
            expr("if(every(outcome = 'fetched'), 'success', 'error') AS status"),
        )
        summary = hits.selectExpr(
            "term_id",
            "day",
            "hit_rank",
            "id",
            "outcome",
            "user.id_str AS poster_id",
            "retweeted_status.id_str AS original_id",
        )
        return run_concurrently(
            index.sparkSession,
            lambda: store(summary, f"{out}/hits", mode="static"),
            lambda: append_to_logs(log_records, f"{out}/logs"),
            lambda: store(missing.hint("rebalance", "day"), f"{out}/missing", "day"),
            lambda: store(report.hint("rebalance", "day"), f"{out}/report", "day"),
        )[0]


def get_latest_captured_matches(
    captures: DataFrame, term: str, limit: int
) -> DataFrame:
    """Return the latest posts whose full text, as of their last capture, contains the term."""
    text = effective("full_text")
    hit = struct(
        effective("user.id_str").alias("user_id"),
        parse_time(effective("created_at")).alias("posted_at"),
        text.alias("text"),
    )
    # A non-matching capture still supersedes earlier ones, but its text is not shuffled.
    posts = latest_posts(captures, hit=when(contains_term(text, term), hit))
    order = [desc_nulls_last("posted_at"), desc("id")]
    hits = posts.filter("hit IS NOT NULL").selectExpr("post_id AS id", "hit.*")
    hit_rank = row_number().over(Window.orderBy(*order))
    return hits.orderBy(*order).limit(limit).select(hit_rank.alias("hit_rank"), "*")


@job
def fetch_newest_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = DEFAULT_TERM,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Preview the results for a keyword before capturing them.

    Returns the latest hits, each either ``fetched`` with its full text or ``missing``. Nothing is
    logged or stored.
    """
    hits = search.get_latest_hits(
        read_table(spark, data_dir, "search_index"), term, limit
    )
    fields = ("id", "id_str", "full_text", "user.id_str", "retweeted_status.full_text")
    return search.fetch_records(
        hits, read_table(spark, data_dir, "statuses", fields)
    ).select(
        "id",
        "posted_at",
        "outcome",
        col("user.id_str").alias("poster_id"),
        effective("full_text").alias("full_text"),
    )


@job
def capture_watchlist_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Capture daily matches for every keyword on the watchlist.

    Writes one log per term and day with that day's ``limit`` latest matches. Returns one ranked
    row per term and hit; a hit whose post is missing keeps its rank.
    """
    tables = read_tables(spark, data_dir, "search_index", "statuses", "search_terms")
    return capture_watchlist(*tables, f"{output_folder(spark, out)}/watchlist", limit)


@job
def search_captured_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = DEFAULT_TERM,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Search previously captured posts for a keyword.

    Repost text is truncated, so the search uses the latest capture of each original post. Returns
    the ``limit`` latest matches, ranked.
    """
    return get_latest_captured_matches(
        read_table(spark, data_dir, "captures"), term, limit
    )


@job
def append_capture_log(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export the captures as daily JSON logs for tools that read logs.

    Appends captures from before noon first, then the rest of each day. Returns one row per
    capture, read back from the logs to show that the round trip is lossless.
    """
    logs_dir = f"{output_folder(spark, out)}/capture_logs"
    captures = read_table(spark, data_dir, "captures").withColumn(
        "folder", lit("captures")
    )
    log_schema = StructType([captures.schema["capture_id"], *RECORD])
    before_noon = hour("captured_at") < 12
    with temporary_settings(spark, _CONCURRENT_WRITERS_CONF):
        for time_filter in (before_noon, ~before_noon):
            append_to_logs(captures.filter(time_filter), logs_dir, log_schema.names)
    return read_logged_records(spark, logs_dir, schema=log_schema).selectExpr(
        "capture_id",
        "capture_date",
        "id_str",
        "full_text",
        "retweet_count",
        "user.id_str AS poster_id",
        "retweeted_status.id_str AS original_id",
        "retweeted_status.full_text AS original_text",
        "array_size(entities.hashtags) AS hashtag_count",
    )
