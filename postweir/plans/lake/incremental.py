"""Incremental daily loads that append missing date partitions or reload existing ones."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import DateType

from postweir.catalog import job
from postweir.functions.stored_text import is_complete_row, cast_counts_and_flags
from postweir.functions.times import write_stamp_day
from postweir.operators.flatten import flat_retweets
from postweir.operators.skew import last_per_key
from postweir.operators.views import collect_distinct_dates
from postweir.schema import COUNT, FLAG, TEXT, struct_of
from postweir.session import run_concurrently
from postweir.sources.scratch import output_folder
from postweir.sources.store import store, list_partition_dates
from postweir.sources.tables import read_table
from postweir.stamps import DEFAULT_RUN_TIME, with_request_timestamp

# Common schema for retweets from the string-typed lake table and from the captures.
DAILY_RETWEETS_SCHEMA = struct_of(
    run_date=DateType(),
    post_id=TEXT,
    retweet_user_id=TEXT,
    lang=TEXT,
    is_fav=FLAG,
    source=TEXT,
    fav_counts=COUNT,
    is_retweet=FLAG,
    retweet_count=COUNT,
    origin=TEXT,
)


def cast_lake_retweets(lake_retweets_df: DataFrame) -> DataFrame:
    """Cast lake retweets to ``DAILY_RETWEETS_SCHEMA``, dropping incomplete or undated rows."""
    column_exprs = cast_counts_and_flags(lake_retweets_df.columns)
    column_exprs |= {"run_date": write_stamp_day("created_at"), "origin": lit("lake")}
    typed_df = lake_retweets_df.filter(is_complete_row("post_id")).withColumns(
        column_exprs
    )
    return typed_df.filter("run_date IS NOT NULL").select(*DAILY_RETWEETS_SCHEMA.names)


def append_missing_days(captures_df: DataFrame, path: str) -> DataFrame:
    """Append the captures for dates that have no partition yet, and return the full table."""
    existing_dates = list_partition_dates(captures_df.sparkSession, path, "run_date")
    new_captures_df = captures_df.filter(~col("capture_date").isin(existing_dates))
    retweets_df = flat_retweets(new_captures_df, ["capture_date"]).withColumns(
        {"run_date": col("capture_date"), "origin": lit("captures")}
    )
    return store(
        retweets_df.select(*DAILY_RETWEETS_SCHEMA.names),
        path,
        "run_date",
        mode="append",
    )


def write_daily_partitions(
    captures_df: DataFrame, path: str, run_time: datetime, mode: str
) -> DataFrame:
    """Write one retweet row per capture, partitioned by ``capture_date``; return the full table."""
    retweets_df = with_request_timestamp(
        flat_retweets(captures_df, ["capture_date"]), run_time
    )
    return store(retweets_df, path, "capture_date", mode=mode)


def reload_daily_partitions(
    captures_df: DataFrame, days: list[date], path: str, run_time: datetime, mode: str
) -> DataFrame:
    """Overwrite ``days`` with the latest capture per post and day, and return the full table.

    ``dynamic`` mode preserves all other partitions, while ``static`` mode drops them.
    """
    filtered_df = captures_df.filter(col("capture_date").isin(days))
    retweets_df = flat_retweets(filtered_df, ["capture_date", "capture_id"])
    latest_df = last_per_key(
        retweets_df, ["post_id", "capture_date"], "capture_id"
    ).drop("capture_id")
    return store(
        with_request_timestamp(latest_df, run_time), path, "capture_date", mode=mode
    )


@job
def append_new_days(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally load the typed retweets table without modifying existing partitions.

    A new table is seeded from the lake. The load is idempotent: it runs twice, and the second run
    appends nothing. Returns the full table.
    """
    path = f"{output_folder(spark, out)}/retweets_by_day"
    captures_df = read_table(spark, data_dir, "captures")
    if not list_partition_dates(spark, path, "run_date"):
        seed_df = cast_lake_retweets(read_table(spark, data_dir, "lake_retweets"))
        store(seed_df, path, "run_date", mode="append")
    append_missing_days(captures_df, path)
    return append_missing_days(captures_df, path)


@job
def overwrite_stored_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 7,
) -> DataFrame:
    """Compare dynamic and static partition overwrite when reloading the latest days.

    Each mode writes its own table with a full load, then a deduplicated reload dated a day later.
    Returns the resulting row and distinct post counts per mode and day.
    """
    out = output_folder(spark, out)
    captures_df = read_table(spark, data_dir, "captures")
    latest_days = collect_distinct_dates(captures_df, "capture_date")[::-1][:days]

    def load_and_reload(mode: str) -> DataFrame:
        path = f"{out}/{mode}/retweets"
        write_daily_partitions(captures_df, path, run_time, mode)
        reloaded_df = reload_daily_partitions(
            captures_df, latest_days, path, run_time + timedelta(days=1), mode
        )
        return reloaded_df.withColumn("mode", lit(mode))

    result_dfs = run_concurrently(
        spark, *(partial(load_and_reload, mode) for mode in ("dynamic", "static"))
    )
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .groupBy("mode", "capture_date", "request_datetime")
        .agg(
            count("*").alias("row_count"),
            count_distinct("post_id").alias("distinct_posts"),
        )
    )
