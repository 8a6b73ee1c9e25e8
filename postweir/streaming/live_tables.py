"""Tables maintained by streaming upserts: hashtag counts, profiles, alerts and posts to refetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, max_by, struct

from postweir.catalog import job
from postweir.functions.records import distinct_hashtags
from postweir.functions.times import SECONDS_PER_HOUR, epoch_to_timestamp
from postweir.operators.search import DEFAULT_TERM, filter_matching_posts
from postweir.operators.views import (
    OBSERVATION_ORDER,
    account_observations,
    captures_with_valid_time,
)
from postweir.sources.scratch import output_folder
from postweir.sources.versioned import DELETED_COLUMN, VersionedTable
from postweir.streaming.replay import StreamReplay
from postweir.streaming.state import deduplicate_stream, upsert_batches

LIVE_PROFILE_COLUMNS = (
    "screen_name",
    "name",
    "verified",
    "followers_count",
    "friends_count",
)


def count_hourly_hashtags(captures: DataFrame) -> DataFrame:
    """Return running counts of distinct posts and accounts per posting hour and hashtag."""
    tags = distinct_hashtags("entities.hashtags.text")
    posts = captures_with_valid_time(
        captures, id_str="id_str", user_id="user.id_str", tags=tags
    )
    members = posts.withColumn("tag", explode("tags")).selectExpr(
        f"posted - pmod(posted, {SECONDS_PER_HOUR}) AS hour",
        "tag",
        "stack(2, true, id_str, false, user_id) AS (is_post, member)",
    )
    return (
        deduplicate_stream(members.filter("member IS NOT NULL"), members.columns)
        .groupBy(epoch_to_timestamp("hour").alias("hour_start"), "tag")
        .agg(
            expr("count_if(is_post) AS posts"),
            expr("count_if(NOT is_post) AS accounts"),
        )
    )


def get_latest_profiles(captures: DataFrame) -> DataFrame:
    """Return each account's latest profile by log position, regardless of arrival order."""
    observations = account_observations(
        captures, *LIVE_PROFILE_COLUMNS, keep=("captured_at",)
    )
    profile = struct(*LIVE_PROFILE_COLUMNS, col("captured_at").alias("seen_at"))
    return (
        observations.groupBy("user_id")
        .agg(
            max_by(profile, struct(*OBSERVATION_ORDER)).alias("profile"),
            count("*").alias("sightings"),
        )
        .select("user_id", "profile.*", "sightings")
    )


def viral_alerts(captures: DataFrame, min_accounts: int) -> DataFrame:
    """Find one-hour sliding windows in which at least ``min_accounts`` accounts reposted a post."""
    reposts = captures_with_valid_time(
        captures, original_id="retweeted_status.id_str", user_id="user.id_str"
    )
    window = F.window(epoch_to_timestamp("posted"), "1 hour", "15 minutes")
    windowed_reposts = (
        reposts.dropna()
        .select("original_id", "user_id", window)
        .selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )
    return (
        deduplicate_stream(windowed_reposts, windowed_reposts.columns)
        .groupBy("original_id", "window_start", "window_end")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") >= min_accounts)
    )


def track_uncaptured_matches(
    index: DataFrame, captures: DataFrame, term: str
) -> DataFrame:
    """Return matches for ``term``, marking those captured within 24 hours of posting as deleted.

    That window spans the end of the posting day and the start of the next, so the state only needs
    that day's last capture and the next day's first, per post and day. It stays small regardless
    of how often a post is captured or which stream is ahead.
    """
    matches = filter_matching_posts(
        index.filter("created_at IS NOT NULL"), term
    ).selectExpr("id", "date(created_at) AS day", "created_at", "text")
    capture_times = (
        captures.selectExpr(
            "try_cast(id_str AS bigint) AS id", "id_str", "captured_at AS time"
        )
        .filter("string(id) = id_str")
        .selectExpr(
            "id",
            "stack(2, date(time), time, NULL, date(time) - 1, NULL, time)"
            " AS (day, same_day, next_day)",
        )
    )
    posts = (
        matches.unionByName(capture_times, allowMissingColumns=True)
        .groupBy("id", "day")
        .agg(
            *(F.max(name).alias(name) for name in ("created_at", "text", "same_day")),
            F.min("next_day").alias("next_day"),
        )
    )
    is_captured = "same_day >= created_at OR next_day <= created_at + INTERVAL 24 HOURS"
    return posts.filter("created_at IS NOT NULL").selectExpr(
        "id", "created_at", "text", f"{is_captured} AS {DELETED_COLUMN}"
    )


def _replay_into_table(
    replay: StreamReplay, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    table = VersionedTable(replay.spark, replay.out, keys)
    table.create_if_missing(changes.schema)
    replay.run(upsert_batches(changes, table))
    return table.read()


@job
def stream_hourly_hashtags(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update hourly hashtag counts as captures arrive.

    Late captures count toward their posting hour, and duplicates are ignored. Returns post and
    account counts per hour and hashtag.
    """
    fields = ("capture_id", "id_str", "created_at", "entities.hashtags", "user.id_str")
    replay = StreamReplay(
        spark, data_dir, f"{output_folder(spark, out)}/hourly_hashtags"
    )
    counts = count_hourly_hashtags(replay.stream("captures", fields))
    return _replay_into_table(replay, counts, ["hour_start", "tag"])


@job
def stream_latest_profiles(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update each account's profile as captures arrive.

    The latest profile is determined by log position rather than arrival order. Returns one row
    per account.
    """
    profile_fields = (
        f"{account}.{field}"
        for account in ("user", "retweeted_status.user")
        for field in ("id_str", *LIVE_PROFILE_COLUMNS)
    )
    replay = StreamReplay(spark, data_dir, f"{output_folder(spark, out)}/live_profiles")
    captures = replay.stream("captures", ("capture_id", "captured_at", *profile_fields))
    return _replay_into_table(replay, get_latest_profiles(captures), ["user_id"])


@job
def stream_viral_alerts(
    spark: SparkSession, data_dir: str, *, out: str | None = None, min_accounts: int = 5
) -> DataFrame:
    """Maintain a table of posts that are going viral.

    Uses one-hour windows that slide every 15 minutes. Returns each original post and window with
    at least ``min_accounts`` distinct reposters.
    """
    fields = ("capture_id", "created_at", "user.id_str", "retweeted_status.id_str")
    replay = StreamReplay(spark, data_dir, f"{output_folder(spark, out)}/viral_alerts")
    alerts = viral_alerts(replay.stream("captures", fields), min_accounts)
    return _replay_into_table(replay, alerts, ["original_id", "window_start"])


@job
def stream_missed_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    term: str = DEFAULT_TERM,
) -> DataFrame:
    """Maintain a table of posts that match the search term and need to be refetched.

    Returns the posts not captured within 24 hours of posting, regardless of whether the search
    match or the capture arrives first.
    """
    replay = StreamReplay(spark, data_dir, f"{output_folder(spark, out)}/missed_posts")
    captures = replay.stream("captures", ("id_str", "captured_at"))
    missed_posts = track_uncaptured_matches(
        replay.stream("search_index"), captures, term
    )
    return _replay_into_table(replay, missed_posts, ["id"])
