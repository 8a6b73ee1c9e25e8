"""Account reports: follower growth, handle changes and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lower,
    max_by,
    min_by,
)

from postweir.catalog import job
from postweir.functions.times import epoch_to_date, week_start, parse_epoch_seconds
from postweir.operators.skew import join_lookup, last_per_key
from postweir.operators.views import OBSERVATION_ORDER, account_observations
from postweir.sources.scratch import materialize
from postweir.sources.tables import read_table


def compute_follower_changes(captures: DataFrame) -> DataFrame:
    """Compute each account's net follower change and maximum gain between observed days.

    Accounts observed on only one day are excluded.
    """
    observations = account_observations(
        captures, "followers_count", keep=("capture_date",)
    )
    daily_snapshots = last_per_key(
        observations.filter("followers_count IS NOT NULL"),
        ["user_id", "capture_date"],
        *OBSERVATION_ORDER,
    )
    # Deduplication leaves one row per account and day, which bounds the window partition size.
    account_window = Window.partitionBy("user_id").orderBy("capture_date")
    prev_followers = lag("followers_count").over(account_window)
    accounts = (
        daily_snapshots.withColumn("jump", col("followers_count") - prev_followers)
        .groupBy("user_id")
        .agg(
            F.min("capture_date").alias("first_date"),
            F.max("capture_date").alias("last_date"),
            min_by("followers_count", "capture_date").alias("first_followers"),
            max_by("followers_count", "capture_date").alias("last_followers"),
            count("*").cast("int").alias("days_seen"),
            expr(
                "max(struct(jump, -unix_date(capture_date), capture_date)) AS largest"
            ),
        )
    )
    changes = accounts.filter("days_seen >= 2").selectExpr(
        "*",
        "last_followers - first_followers AS gain",
        "(last_followers - first_followers) / datediff(last_date, first_date) AS gain_per_day",
        "largest.jump AS max_jump",
        "largest.capture_date AS jump_date",
    )
    return changes.drop("largest")


def find_handle_changes(captures: DataFrame) -> DataFrame:
    """Find accounts that used multiple handles and handles used by multiple accounts."""
    handle_history = materialize(
        account_observations(captures, "screen_name", keep=("captured_at",))
        .filter("screen_name != ''")
        .groupBy(lower("screen_name").alias("handle"), "user_id")
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    # Few accounts and handles appear in more than one row, so join back only those counts.
    with_counts = handle_history
    for key, count_col in (
        ("user_id", "handles_of_account"),
        ("handle", "accounts_of_handle"),
    ):
        duplicate_keys = (
            handle_history.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        with_counts = join_lookup(with_counts, duplicate_keys, [key], "left").fillna(
            1, [count_col]
        )
    return with_counts.filter(
        "handles_of_account > 1 OR accounts_of_handle > 1"
    ).select(*handle_history.columns, "handles_of_account", "accounts_of_handle")


def compute_weekly_retention(captures: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each account's first posting week."""
    posts = captures.select(
        col("user.id_str").alias("user_id"),
        week_start(epoch_to_date(parse_epoch_seconds("created_at"))).alias("week"),
    )
    # The number of calendar weeks bounds both the per-account sets and the aggregated row count.
    active_counts = materialize(
        posts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(collect_set("week").alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active"))
    )
    cohort_weeks = (
        active_counts.filter("week = cohort_week")
        .withColumn("last_week", active_counts.agg(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "active AS cohort_size",
            "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (week_no, week)",
        )
    )
    return (
        cohort_weeks.join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0, ["active"])
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active",
            "active / cohort_size AS retention",
        )
    )


@job
def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's net follower change and the date of its largest gain.

    An account's daily count comes from its latest observation that day. Returns one row per account
    observed on at least two days.
    """
    return compute_follower_changes(read_table(spark, data_dir, "captures"))


@job
def screen_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed accounts and handles that changed owner.

    Returns each affected handle and account pair with its first and last observation times. Handles
    are compared case-insensitively.
    """
    return find_handle_changes(read_table(spark, data_dir, "captures"))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly account retention by cohort.

    Returns the active account count for each cohort (week of first post) in every week since,
    including weeks with no activity.
    """
    return compute_weekly_retention(read_table(spark, data_dir, "captures"))
