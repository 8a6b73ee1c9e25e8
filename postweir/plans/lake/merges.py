"""Maintain the current-state account and post tables and the profile change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.functions.stored_text import is_complete_row, to_count
from postweir.operators.ordered import (
    RangePartitioner,
    lead_value,
    group_sum,
    lag_value,
    running_sum,
)
from postweir.operators.skew import join_lookup, last_per_key
from postweir.operators.views import (
    OBSERVATION_ORDER,
    account_observations,
    collect_distinct_dates,
    post_observations,
)
from postweir.session import run_concurrently
from postweir.sources.scratch import materialize, output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table, read_tables
from postweir.sources.versioned import VersionedTable

CURRENT_PROFILE_COLUMNS = ("screen_name", "name", "location", "followers_count")
VERSIONED_PROFILE_COLUMNS = (
    "screen_name",
    "name",
    "description",
    "location",
    "verified",
)


def get_latest_accounts(lake_users_df: DataFrame) -> DataFrame:
    """Return the latest complete row for each account."""
    valid_df = lake_users_df.filter(is_complete_row("id")).select(
        "id", "request_datetime", *CURRENT_PROFILE_COLUMNS
    )
    typed_df = valid_df.withColumn("followers_count", to_count("followers_count"))
    order_columns = (
        "request_datetime",
        "followers_count",
        "screen_name",
        "name",
        "location",
    )
    return last_per_key(typed_df, ["id"], *order_columns).drop("request_datetime")


def merge_profiles(accounts_table: VersionedTable, captures_df: DataFrame) -> None:
    """Upsert each account's latest observed profile, recording the outcome in ``action``."""
    observations_df = account_observations(
        captures_df, *CURRENT_PROFILE_COLUMNS
    ).withColumnRenamed("user_id", "id")
    latest_df = last_per_key(observations_df, ["id"], *OBSERVATION_ORDER)
    profile = struct(*CURRENT_PROFILE_COLUMNS)
    joined_df = (
        accounts_table.read()
        .select("id", profile.alias("stored"))
        .join(latest_df.select("id", profile.alias("sighted")), "id", "full")
    )
    action = (
        when(isnull("sighted"), "kept")
        .when(isnull("stored"), "inserted")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumn("profile", coalesce("sighted", "stored"))
    accounts_table.replace(merged_df.select("id", "profile.*", action.alias("action")))


def merge_daily_posts(
    posts_table: VersionedTable, captures_df: DataFrame, days: Sequence[date]
) -> None:
    """Upsert full days of captures into a table with one current row per post.

    The merged days are recorded in the same commit as the data, so a redelivered day is
    skipped. Batches may arrive in any order.
    """
    version = posts_table.version()
    merged_days = version.notes.get("days", [])
    new_days = [day for day in days if day.isoformat() not in merged_days]
    if version.number and not new_days:
        return

    observations_df = post_observations(
        captures_df.filter(col("capture_date").isin(new_days)),
        user_id=effective("user.id_str"),
        text=effective("full_text"),
        retweet_count=effective("retweet_count"),
        fav_count=effective("favorite_count"),
        first_date="capture_date",
        last_date="capture_date",
        sightings="1L",
    ).withColumnRenamed("post_id", "id")
    if version.number:
        observations_df = observations_df.unionByName(
            posts_table.read(matching=observations_df.select("id").distinct())
        )
    observation = struct("capture_id", "user_id", "text", "retweet_count", "fav_count")
    updates_df = observations_df.groupBy("id").agg(
        F.max(observation).alias("last"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("sightings").alias("sightings"),
    )
    posts_table.upsert(
        updates_df.select("id", "last.*", "first_date", "last_date", "sightings"),
        days=sorted({*merged_days, *(day.isoformat() for day in new_days)}),
    )


def build_profile_history(captures_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing an account's consecutive identical profiles."""
    observations_df = account_observations(
        captures_df, *VERSIONED_PROFILE_COLUMNS, keep=("captured_at",)
    ).select(
        "user_id",
        *OBSERVATION_ORDER,
        "captured_at",
        struct(*VERSIONED_PROFILE_COLUMNS).alias("profile"),
    )
    partitioner = RangePartitioner.measure(observations_df, "user_id", "capture_id")
    one = lit(1)
    changes_df = (
        partitioner.window(
            observations_df,
            OBSERVATION_ORDER,
            profile_before=lag_value("profile"),
            place=running_sum(one),
            total=group_sum(one),
        )
        .filter("NOT (profile <=> profile_before)")
        .withColumn("start", struct("captured_at", "place"))
        .drop("profile_before")
    )
    if partitioner.crowded:
        # Materialize because a range-partitioned window scans its input twice.
        changes_df = materialize(changes_df)
    versions_df = partitioner.window(
        changes_df,
        OBSERVATION_ORDER,
        version=running_sum(one),
        next_start=lead_value("start"),
    )
    return versions_df.selectExpr(
        "user_id",
        "int(version) AS version",
        "profile.*",
        "captured_at AS valid_from",
        "next_start.captured_at AS valid_to",
        "coalesce(next_start.place, total + 1) - place AS sightings",
    )


def refresh_posts(
    lake_posts_df: DataFrame, statuses_df: DataFrame, out: str
) -> DataFrame:
    """Reconcile the complete lake posts with their current statuses and return a per-post report.

    Writes posts that still exist to ``<out>/posts`` with updated counts, the ids of deleted posts
    to ``<out>/deleted_ids``, and the report to ``<out>/refresh_report``.
    """
    valid_df = lake_posts_df.filter(is_complete_row("id"))
    stored_counts_df = valid_df.groupBy("id").agg(
        count("*").alias("stored_rows"),
        F.max(to_count("retweet_count")).alias("old_retweet_count"),
    )
    lookup_df = statuses_df.selectExpr(
        "id_str AS id",
        "id AS status_id",
        "full_text",
        "retweet_count",
        "favorite_count",
    )
    reconciled_df = stored_counts_df.join(
        last_per_key(lookup_df, ["id"], "status_id"), "id", "left"
    ).selectExpr(
        "id",
        "if(status_id IS NULL, 'deleted', 'refreshed') AS action",
        "stored_rows",
        "full_text AS text",
        "retweet_count",
        "favorite_count AS fav_count",
        "old_retweet_count",
        "retweet_count - old_retweet_count AS gain",
    )
    report_df = store(reconciled_df, f"{out}/refresh_report", mode="static")

    new_counts_df = report_df.filter("action = 'refreshed'").selectExpr(
        "id", "string(retweet_count) AS retweet_count", "string(fav_count) AS fav_count"
    )
    refreshed_df = join_lookup(
        valid_df.drop("retweet_count", "fav_count"), new_counts_df, ["id"]
    )
    deleted_ids_df = report_df.filter("action = 'deleted'").select("id")
    spark = lake_posts_df.sparkSession
    posts_table = VersionedTable(spark, f"{out}/posts", partition_by=["created_at"])
    run_concurrently(
        spark,
        lambda: posts_table.replace(refreshed_df.select(*lake_posts_df.columns)),
        lambda: store(deleted_ids_df, f"{out}/deleted_ids", mode="static"),
    )
    return report_df


@job
def upsert_users(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain a table with the current profile of every account.

    The table is seeded from the lake users, then upserted with each account's latest captured
    profile. Returns the table; ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    out = output_folder(spark, out)
    accounts_table = VersionedTable(spark, f"{out}/accounts", keys=["id"])
    if not accounts_table.version().number:
        lake_users_df = read_table(spark, data_dir, "lake_users")
        store(
            lake_users_df.filter(~is_complete_row("id")),
            f"{out}/torn_users",
            mode="static",
        )
        accounts_table.replace(get_latest_accounts(lake_users_df))
    merge_profiles(accounts_table, read_table(spark, data_dir, "captures"))
    return accounts_table.read()


@job
def upsert_posts(
    spark: SparkSession, data_dir: str, *, out: str | None = None, loads: int = 3
) -> DataFrame:
    """Maintain a table with the current text and counts of every post.

    The captures are merged in ``loads`` batches of full days. The first batch is replayed at the
    end to simulate a scheduler retry, and is not double-counted. Returns the table.
    """
    posts_table = VersionedTable(
        spark, f"{output_folder(spark, out)}/current_posts", keys=["id"]
    )
    captures_df = read_table(spark, data_dir, "captures")
    days = collect_distinct_dates(captures_df, "capture_date")
    bounds = [len(days) * i // loads for i in range(loads + 1)]
    batches = [days[start:end] for start, end in pairwise(bounds)]
    for batch in [*batches, batches[0]]:
        merge_daily_posts(posts_table, captures_df, batch)
    return posts_table.read().drop("capture_id")


@job
def user_profile_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Record each account's profile changes in an SCD Type 2 table.

    Returns one row per version, valid from its first observation until the next version starts.
    Changes to counts do not create a new version.
    """
    versions_df = build_profile_history(read_table(spark, data_dir, "captures"))
    return store(
        versions_df, f"{output_folder(spark, out)}/profile_history", mode="static"
    )


@job
def refresh_stored_posts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Sync the stored posts with their current state in the source service.

    Updates counts and removes deleted posts. Returns one row per post with its ``action`` and
    its ``gain`` in reposts.
    """
    posts_df, statuses_df = read_tables(spark, data_dir, "lake_posts", "statuses")
    return refresh_posts(posts_df, statuses_df, output_folder(spark, out))
