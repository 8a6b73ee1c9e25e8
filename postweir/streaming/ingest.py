"""Streaming ingestion of posts from log files, the search feed and deduplicated captures."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.operators import flatten, log_lines
from postweir.operators.search import DEFAULT_TERM, fetch_records, filter_matching_posts
from postweir.schema import COUNT, RECORD, TEXT, struct_of
from postweir.session import cached, run_concurrently
from postweir.sources import files
from postweir.sources.capture_logs import (
    LogPart,
    with_line_numbers,
    read_logged_records,
    stream_log_lines,
)
from postweir.sources.scratch import output_folder
from postweir.sources.store import read_stored, store
from postweir.sources.tables import read_table
from postweir.streaming.replay import StreamReplay
from postweir.streaming.state import deduplicate_stream, for_each_batch

LINE_KEY_COLUMNS = ("folder", "capture_date", "line_no")

# A hit's ID and timestamp in the search index. For fetched hits, both are logged with the record.
SEARCH_HIT_SCHEMA = struct_of(id=COUNT, posted_at=TEXT)


def ingest_logs(lines: DataFrame, out: str) -> DataStreamWriter:
    """Write incoming log lines to ``posts``, ``users``, ``retweets`` and ``quarantine``.

    ``lines`` must come from ``stream_log_lines`` or already have a ``line_no`` column.
    """
    return for_each_batch(lines, out, partial(ingest_batch, out=out))


def ingest_batch(lines: DataFrame, batch_id: int, out: str) -> None:
    """Write a batch's success logs to one partition of each table, overwriting it on retry."""
    success_lines = log_lines.filter_success_logs(
        lines if "line_no" in lines.columns else with_line_numbers(lines)
    )
    with cached(
        log_lines.clear_valid_raw_text(log_lines.validate_lines(success_lines))
    ) as validated_lines:
        records = log_lines.valid_records(validated_lines)
        tables = {
            "posts": flatten.flat_posts(records, LINE_KEY_COLUMNS),
            "users": flatten.flat_users(records, LINE_KEY_COLUMNS),
            "retweets": flatten.flat_retweets(records, LINE_KEY_COLUMNS),
            "quarantine": log_lines.invalid_lines(validated_lines),
        }
        writes = (
            partial(store, df, f"{out}/{name}/batch_id={batch_id}", mode="static")
            for name, df in tables.items()
        )
        run_concurrently(lines.sparkSession, *writes)


def ingest_search_matches(
    index: DataFrame, statuses: DataFrame, out: str, term: str
) -> DataStreamWriter:
    """Fetch each new match once and append it to the daily capture log under ``<out>/logs``.

    IDs not found by the lookup are written to ``<out>/missing``. Each batch adds one part to both
    outputs and overwrites it on retry.
    """
    hits = filter_matching_posts(index, term).selectExpr(
        "id", "string(created_at) AS posted_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_date = _resolve_batch_date(spark, f"{out}/days/{batch_id}")
        log_part = LogPart(
            spark, f"{out}/logs", "search", batch_date, f"batch_{batch_id}"
        )
        with cached(fetch_records(batch_df, statuses)) as fetch_results:
            log_part.write(fetch_results.filter("outcome = 'fetched'").drop("outcome"))
            missing = fetch_results.filter("outcome = 'missing'").select(
                *SEARCH_HIT_SCHEMA.names
            )
            store(missing, f"{out}/missing/batch_id={batch_id}", mode="static")

    files.make_folder(index.sparkSession, f"{out}/logs")
    return for_each_batch(deduplicate_stream(hits, ["id"]), out, write_batch)


def _resolve_batch_date(spark: SparkSession, marker_path: str) -> date:
    """Return the date of a batch's first attempt, so retries after midnight use the same part."""
    if not files.exists(spark, marker_path):
        files.write_text_atomically(
            spark, marker_path, datetime.now(timezone.utc).date().isoformat()
        )
    return date.fromisoformat(files.read_text(spark, marker_path))


def new_posts(captures: DataFrame) -> DataFrame:
    """Deduplicate captures by post ID, keeping the first to arrive."""
    posts = captures.selectExpr(
        "id_str AS post_id",
        "capture_id",
        "user.id_str AS poster_id",
        "retweeted_status.id_str AS original_id",
        "retweet_count",
    )
    return deduplicate_stream(posts, ["post_id"])


@job
def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    logs: str | None = None,
) -> DataFrame:
    """Incrementally load success logs into the posts, users and retweets tables.

    Each run reads new text logs from the ``logs`` folder or, if it is unset, new rows from the
    ``log_lines`` table. Lines are ingested exactly once across restarts, and invalid lines are
    quarantined. Returns the posts with their source log and line number.
    """
    out = f"{output_folder(spark, out)}/ingested"
    replay = StreamReplay(spark, data_dir, out)
    if logs:
        lines = stream_log_lines(spark, logs)
    else:
        lines = replay.stream("log_lines", together=["folder", "file_name"])
    replay.run(ingest_logs(lines, out))
    schema = StructType.fromDDL(
        "folder string, capture_date date, line_no bigint, id string, user_id string, text string,"
        " place string, retweet_count bigint, fav_count bigint, urls string"
    )
    return read_stored(spark, f"{out}/posts", schema)


@job
def stream_search_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    term: str = DEFAULT_TERM,
) -> DataFrame:
    """Capture every match for a search term as it arrives, rather than only the latest 100.

    Returns one row per match, with outcome ``fetched`` (including the full text) or ``missing``.
    """
    out = f"{output_folder(spark, out)}/search_feed"
    replay = StreamReplay(spark, data_dir, out)
    statuses = read_table(spark, data_dir, "statuses")
    replay.run(
        ingest_search_matches(replay.stream("search_index"), statuses, out, term)
    )
    fetched = read_logged_records(
        spark, f"{out}/logs", StructType([*SEARCH_HIT_SCHEMA, *RECORD])
    )
    missing = read_stored(spark, f"{out}/missing", SEARCH_HIT_SCHEMA)
    return fetched.unionByName(missing, allowMissingColumns=True).select(
        "id",
        col("posted_at").cast("timestamp_ntz").alias("created_at"),
        expr("if(id_str IS NULL, 'missing', 'fetched') AS outcome"),
        col("user.id_str").alias("poster_id"),
        col("retweeted_status.id_str").alias("original_id"),
        effective("full_text").alias("full_text"),
    )


@job
def stream_new_posts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a deduplicated feed for consumers that must receive each post only once.

    Returns one row per post, taken from its first capture to arrive.
    """
    out = f"{output_folder(spark, out)}/new_posts"
    fields = (
        "capture_id",
        "id_str",
        "retweet_count",
        "user.id_str",
        "retweeted_status.id_str",
    )
    replay = StreamReplay(spark, data_dir, out)
    posts = new_posts(replay.stream("captures", fields))
    writer = posts.writeStream.format("parquet")
    replay.run(
        writer.options(path=f"{out}/posts", checkpointLocation=f"{out}/checkpoint")
    )
    return read_stored(spark, f"{out}/posts", posts.schema)
