"""Engagement reports: reach, growth and repost speed of original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    max_by,
    struct,
    when,
)

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.functions.times import (
    SECONDS_PER_HOUR,
    parse_epoch_seconds,
    parse_time,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from postweir.operators.ordered import (
    RangePartitioner,
    cumulative_counts,
    forward_fill,
    percentile,
)
from postweir.operators.skew import (
    find_skewed_keys,
    join_lookup,
    join_salted,
    last_per_key,
    top_per_group,
)
from postweir.operators.views import (
    OBSERVATION_ORDER,
    account_observations,
    latest_posts,
    latest_records,
    post_observations,
    reposts_between_accounts,
)
from postweir.sources.scratch import broadcast_if_small, materialize, output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table


def _get_reposts_with_timestamps(
    captures: DataFrame, **extra_columns: str
) -> DataFrame:
    """Return each repost's latest capture, with repost and original times in epoch seconds."""
    records = latest_records(
        captures,
        original_id="retweeted_status.id_str",
        reposted=parse_epoch_seconds("created_at"),
        posted=parse_epoch_seconds("retweeted_status.created_at"),
        **extra_columns,
    )
    return records.filter("original_id IS NOT NULL")


def link_reposts_to_originals(captures: DataFrame) -> DataFrame:
    """Map each repost to its original, with both account IDs and the repost delay."""
    reposts = _get_reposts_with_timestamps(
        captures, reposter_id="user.id_str", author_id="retweeted_status.user.id_str"
    )
    captured_ids = captures.selectExpr(
        "id_str AS original_id", "true AS captured"
    ).distinct()
    skewed_keys = find_skewed_keys(captures, "retweeted_status.id_str")
    return join_salted(
        reposts, captured_ids, ["original_id"], skewed_keys, "left"
    ).select(
        col("record_id").alias("repost_id"),
        "reposter_id",
        "original_id",
        "author_id",
        epoch_to_timestamp("reposted").alias("reposted_at"),
        epoch_to_timestamp("posted").alias("posted_at"),
        expr("reposted - posted AS delay_seconds"),
        expr("captured IS NOT NULL AS original_captured"),
    )


def get_most_reposted(captures: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` originals per capture date by distinct reposter count.

    Ranking uses only IDs and counts; text is joined afterwards for the top-ranked posts only.
    """
    reposter_counts = (
        captures.selectExpr(
            "capture_date",
            "capture_id",
            "retweeted_status.id_str AS original_id",
            "user.id_str AS reposter_id",
        )
        .dropna()
        .groupBy("capture_date", "original_id")
        .agg(
            count_distinct("reposter_id").alias("reposters"),
            F.max("capture_id").alias("capture_id"),
        )
    )
    order_by = [desc("reposters"), "original_id"]
    top_posts = top_per_group(
        reposter_counts, ["capture_date"], order_by, limit, "day_rank"
    )
    return (
        captures.drop("capture_date")
        .join(broadcast_if_small(top_posts), "capture_id")
        .selectExpr(
            "capture_date",
            "day_rank",
            "original_id",
            "reposters",
            "retweeted_status.user.id_str AS author_id",
            "retweeted_status.full_text AS text",
            "retweeted_status.retweet_count",
        )
    )


def compute_repost_delays(captures: DataFrame, min_reposts: int) -> DataFrame:
    """Compute exact repost delay percentiles (in seconds) and the peak hour for each original."""
    delay_counts = materialize(
        _get_reposts_with_timestamps(captures)
        .filter("reposted >= posted")
        .groupBy("original_id", expr("reposted - posted AS delay"))
        .agg(count("*").alias("occurrences"))
    )
    hourly_stats = (
        cumulative_counts(delay_counts, "original_id", "delay")
        .filter(col("total") >= min_reposts)
        .groupBy("original_id", expr(f"delay div {SECONDS_PER_HOUR} AS hour"))
        .agg(
            F.sum("occurrences").alias("in_hour"),
            F.min("delay").alias("first_delay"),
            percentile("delay", 50).alias("median_delay"),
            percentile("delay", 90).alias("p90_delay"),
            F.max("delay").alias("last_delay"),
        )
    )
    return hourly_stats.groupBy("original_id").agg(
        F.sum("in_hour").alias("reposts"),
        *(
            F.min(name).alias(name)
            for name in ("first_delay", "median_delay", "p90_delay")
        ),
        F.max("last_delay").alias("last_delay"),
        expr("sum(if(hour = 0, in_hour, 0)) AS in_first_hour"),
        expr("min_by(hour, struct(-in_hour, hour)) AS peak_hour"),
    )


def compute_daily_deltas(captures: DataFrame) -> DataFrame:
    """Compute each post's latest counts per day and the deltas from its previous observed day."""
    metrics = {
        "retweet_count": effective("retweet_count"),
        "fav_count": effective("favorite_count"),
    }
    daily_snapshots = (
        post_observations(captures, capture_date="capture_date", **metrics)
        .filter("retweet_count IS NOT NULL")
        .groupBy("post_id", "capture_date")
        .agg(*(max_by(name, "capture_id").alias(name) for name in metrics))
    )
    # Aggregation leaves one row per post per day, so windows stay small even for viral posts.
    post_window = Window.partitionBy("post_id")
    date_window = post_window.orderBy("capture_date")
    deltas = daily_snapshots.withColumns(
        {
            "days_since": datediff(
                "capture_date", lag("capture_date").over(date_window)
            ),
            "retweet_gain": col("retweet_count")
            - lag("retweet_count").over(date_window),
            "fav_gain": col("fav_count") - lag("fav_count").over(date_window),
            "days_read": count("*").over(post_window),
        }
    )
    return deltas.filter("days_read >= 2").drop("days_read")


def compute_author_reach(captures: DataFrame) -> DataFrame:
    """Count each author's reposters and sum their follower counts as of their last captured post."""
    reposts = reposts_between_accounts(captures)
    latest_profiles = captures.groupBy(col("user.id_str").alias("reposter_id")).agg(
        max_by("user.verified", "capture_id").alias("verified"),
        max_by("user.followers_count", "capture_id").alias("followers"),
    )
    reposters = reposts.select("author_id", "reposter_id").distinct()
    audience_stats = (
        join_lookup(reposters, latest_profiles, ["reposter_id"])
        .groupBy("author_id")
        .agg(
            count("*").alias("reposters"),
            count_if("verified").alias("verified_reposters"),
            expr("sum(coalesce(followers, 0)) AS potential_reach"),
        )
    )
    post_counts = reposts.groupBy("author_id").agg(
        count_distinct("original_id").alias("originals"),
        count_distinct("repost_id").alias("reposts"),
    )
    return post_counts.join(audience_stats, "author_id")


def with_followers_at_post_time(captures: DataFrame) -> DataFrame:
    """Return each original with its author's latest follower count at or before posting time.

    The as-of join unions posts and follower snapshots into one timeline per account and
    forward-fills the snapshots, which avoids joining each post to its author's full history.
    """
    posts = latest_posts(
        captures,
        user_id=effective("user.id_str"),
        time=parse_time(effective("created_at")),
        retweet_count=effective("retweet_count"),
    ).dropna(subset=["user_id", "time"])
    observations = account_observations(
        captures, "followers_count", keep=("captured_at",)
    )
    snapshots = last_per_key(
        observations.filter("followers_count IS NOT NULL"),
        ["user_id", "captured_at"],
        *OBSERVATION_ORDER,
    ).selectExpr("user_id", "captured_at AS time", "followers_count")
    timeline = materialize(
        snapshots.unionByName(posts, allowMissingColumns=True)
    ).withColumns(
        {
            "second": to_epoch_seconds("time"),
            "is_post": isnotnull("post_id"),
            "reading": when(isnull("post_id"), struct("followers_count", "time")),
        }
    )
    filled_timeline = RangePartitioner.measure(timeline, "user_id", "second").window(
        timeline, ["time", "is_post"], known=forward_fill("reading")
    )
    return filled_timeline.filter("is_post").selectExpr(
        "post_id",
        "user_id AS author_id",
        "time AS posted_at",
        "retweet_count",
        "known.followers_count AS followers",
        "known.time AS known_at",
        "if(known.followers_count > 0, retweet_count / known.followers_count, NULL)"
        " AS retweets_per_follower",
    )


@job
def repost_links(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a table mapping each repost to its original.

    The flat tables have no common join key for reposts: one stores the repost ID and the other the
    original's ID. Returns both post IDs, both account IDs and the delay.
    """
    links = link_reposts_to_originals(read_table(spark, data_dir, "captures"))
    return store(links, f"{output_folder(spark, out)}/repost_links", mode="static")


@job
def top_reposted_posts(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank original posts by distinct reposter count for each capture date.

    Returns the top ``limit`` posts per day, with the text and repost count last captured that day.
    """
    return get_most_reposted(read_table(spark, data_dir, "captures"), limit)


@job
def repost_speed(
    spark: SparkSession, data_dir: str, *, min_reposts: int = 5
) -> DataFrame:
    """Measure how quickly original posts are reposted.

    For each original with at least ``min_reposts`` reposts, returns the minimum, median, p90 and
    maximum delay in seconds, and the peak hour after posting.
    """
    return compute_repost_delays(read_table(spark, data_dir, "captures"), min_reposts)


@job
def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily changes in each post's repost and like counts.

    For posts observed on at least two days, returns each day's latest counts and the deltas from
    the previous observed day.
    """
    return compute_daily_deltas(read_table(spark, data_dir, "captures"))


@job
def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's reach through reposts.

    Returns each author's distinct reposter count and ``potential_reach``, the sum of those
    reposters' latest follower counts.
    """
    return compute_author_reach(read_table(spark, data_dir, "captures"))


@job
def followers_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's repost count with its author's follower count at posting time.

    Later follower counts are never used, since the post itself may have increased them. Returns one
    row per post; ``followers`` is null if no count was observed at or before posting time.
    """
    return with_followers_at_post_time(read_table(spark, data_dir, "captures"))
