"""Posting activity by time, client app and account age, using each record's latest capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    when,
)

from postweir.catalog import job
from postweir.functions.records import is_repost
from postweir.functions.text import app_name
from postweir.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_date,
    week_start,
    parse_epoch_seconds,
    epoch_to_timestamp,
)
from postweir.operators.skew import with_group_totals
from postweir.operators.views import latest_records
from postweir.sources.scratch import materialize
from postweir.sources.tables import read_table

BASELINE_HOURS = 24
SPIKE_FACTOR = 3
SPIKE_MIN_POSTS = 5


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("posts"),
        count_if("is_repost").alias("reposts"),
        count_distinct("user_id").alias("accounts"),
    ]


def compute_daily_totals(captures: DataFrame) -> DataFrame:
    """Count posts, reposts, quotes, posts with links and active accounts by posting date."""
    records = latest_records(
        captures,
        day=epoch_to_date(parse_epoch_seconds("created_at")),
        user_id="user.id_str",
        is_repost=is_repost(),
        is_quote="is_quote_status",
        has_link="array_max(entities.urls.url) IS NOT NULL",
    )
    daily_totals = (
        records.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *_activity_aggregates(),
            count_if("is_quote").alias("quotes"),
            count_if("has_link").alias("with_links"),
        )
    )
    return daily_totals.selectExpr(
        "day",
        "posts",
        "reposts",
        "posts - reposts AS originals",
        "quotes",
        "with_links",
        "accounts",
        "reposts / posts AS repost_share",
    )


def compute_hourly_volume(captures: DataFrame) -> DataFrame:
    """Compare hourly post counts to a trailing average, including hours with no posts."""
    records = latest_records(
        captures, hour=floor(parse_epoch_seconds("created_at") / SECONDS_PER_HOUR)
    )
    hourly_counts = materialize(
        records.filter("hour IS NOT NULL").groupBy("hour").count()
    )
    # Explode each count into the following hours to get a rolling sum without an unpartitioned window.
    volume = (
        hourly_counts.selectExpr(
            "*", f"explode(sequence(0, {BASELINE_HOURS})) AS later"
        )
        .groupBy(expr("hour + later AS hour"))
        .agg(
            expr("sum(if(later = 0, count, 0)) AS posts"),
            expr("sum(if(later > 0, count, 0)) AS prior_posts"),
        )
    )
    hour_spine = (
        hourly_counts.selectExpr("min(hour) AS first_hour", "max(hour) AS last_hour")
        .selectExpr("*", "explode(sequence(first_hour, last_hour, 24)) AS day_start")
        .repartition("day_start")
        .selectExpr(
            "first_hour",
            "explode(sequence(day_start, least(day_start + 23, last_hour))) AS hour",
        )
    )
    has_baseline = col("hour") - col("first_hour") >= BASELINE_HOURS
    exceeds_threshold = (
        col("posts") * BASELINE_HOURS > col("prior_posts") * SPIKE_FACTOR
    )
    return (
        hour_spine.join(volume, "hour", "left")
        .fillna(0)
        .select(
            epoch_to_timestamp(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "posts",
            when(has_baseline, col("prior_posts") / BASELINE_HOURS).alias("baseline"),
            (
                has_baseline & exceeds_threshold & (col("posts") >= SPIKE_MIN_POSTS)
            ).alias("is_spike"),
        )
    )


def compute_app_shares(captures: DataFrame) -> DataFrame:
    """Compute each client app's post count and share of posts per capture week."""
    records = latest_records(
        captures,
        week=week_start("capture_date"),
        app=app_name("source"),
        user_id="user.id_str",
        is_repost=is_repost(),
    )
    app_counts = materialize(
        records.groupBy("week", "app").agg(*_activity_aggregates())
    )
    with_totals = with_group_totals(
        app_counts, ["week"], F.sum("posts").alias("week_posts")
    )
    return with_totals.selectExpr(*app_counts.columns, "posts / week_posts AS share")


def count_posts_by_account_age(captures: DataFrame) -> DataFrame:
    """Count daily posts by the account's age band at the time of posting."""
    records = latest_records(
        captures,
        posted=parse_epoch_seconds("created_at"),
        joined=parse_epoch_seconds("user.created_at"),
        user_id="user.id_str",
        is_repost=is_repost(),
    )
    age_seconds = col("posted") - col("joined")
    age_band = (
        when(age_seconds >= 365 * SECONDS_PER_DAY, "older")
        .when(age_seconds >= 90 * SECONDS_PER_DAY, "under_365")
        .when(age_seconds >= 0, "under_90")
        .otherwise("unknown")
    )
    band_counts = (
        records.filter("posted IS NOT NULL")
        .groupBy(epoch_to_date("posted").alias("day"), age_band.alias("age_band"))
        .agg(*_activity_aggregates())
    )
    daily_total = F.sum("posts").over(Window.partitionBy("day"))
    return band_counts.withColumn("share", col("posts") / daily_total)


@job
def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts and active accounts.

    Posts are deduplicated across captures and counted on their posting date. Reposts, quotes and
    posts with links are also counted separately.
    """
    return compute_daily_totals(read_table(spark, data_dir, "captures"))


@job
def hourly_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in hourly post volume.

    Returns every clock hour with its post count. ``is_spike`` is true for hours with at least five
    posts and more than three times the mean of the preceding 24 hours.
    """
    return compute_hourly_volume(read_table(spark, data_dir, "captures"))


@job
def client_app_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client app's weekly share of posts.

    The app name is the link text in a post's ``source``. Returns posts, reposts, accounts and
    ``share`` per week and app.
    """
    return compute_app_shares(read_table(spark, data_dir, "captures"))


@job
def activity_by_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily posts by the age of the posting account.

    A spike in posts from new accounts may indicate a campaign. The bands are ``under_90`` and
    ``under_365`` days, ``older`` and ``unknown``.
    """
    return count_posts_by_account_age(read_table(spark, data_dir, "captures"))
