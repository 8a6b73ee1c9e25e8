"""Estimates of active accounts, follower count quantiles and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    unix_date,
    xxhash64,
)

from postweir.catalog import job
from postweir.functions.records import language_or_unknown
from postweir.operators.views import reposts_between_accounts
from postweir.sources.scratch import broadcast_if_small, materialize, output_folder
from postweir.sources.tables import read_table
from postweir.sources.versioned import VersionedTable

# Log2 of the sketch size, giving a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_account_sketches(captures: DataFrame) -> DataFrame:
    """Return the capture count and a HyperLogLog sketch of posting accounts per capture date."""
    # Hash the id because the sketch would ignore an empty string.
    account_hash = expr("if(user.id_str IS NULL, NULL, xxhash64(user.id_str))")
    return captures.groupBy("capture_date").agg(
        count("*").alias("captures"),
        F.min("capture_id").alias("first_capture"),
        F.max("capture_id").alias("last_capture"),
        hll_sketch_agg(account_hash, SKETCH_BITS).alias("accounts"),
    )


def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sets of ``daily_account_sketches`` without losing or double-counting accounts.

    A day's capture counts are summed if the capture id ranges are disjoint. Overlapping ranges
    are treated as a replay, and the larger count is kept.
    """
    capture_count_expr = (
        "if(min(last_capture) < max(first_capture), sum(captures), max(captures))"
    )
    by_date = existing.unionByName(incoming).groupBy("capture_date")
    return by_date.agg(
        expr(capture_count_expr).alias("captures"),
        F.min("first_capture").alias("first_capture"),
        F.max("last_capture").alias("last_capture"),
        hll_union_agg("accounts").alias("accounts"),
    )


def estimate_rolling_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative accounts from ``daily_account_sketches``."""
    # This unpartitioned window runs in one task, but there is only one small row per day.
    date_window = Window.orderBy(unix_date("capture_date"))
    frame_starts = {
        "day_accounts": 0,
        "week_accounts": -6,
        "total_accounts": Window.unboundedPreceding,
    }
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("accounts").over(date_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    return sketches.withColumns(estimates).select(
        "capture_date", "captures", *estimates
    )


def estimate_follower_quantiles(captures: DataFrame) -> DataFrame:
    """Estimate quantiles of the posters' follower counts per capture date and language."""
    followers = col("user.followers_count")
    follower_stats = (
        captures.filter(followers.isNotNull())
        .groupBy("capture_date", language_or_unknown("lang").alias("lang"))
        .agg(
            count("*").alias("value_count"),
            F.max(followers).alias("max_followers"),
            percentile_approx(followers, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
    )
    return follower_stats.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def estimate_audience_overlaps(captures: DataFrame, limit: int) -> DataFrame:
    """Estimate the pairwise Jaccard index of the ``limit`` largest reposting audiences.

    Builds one theta sketch per audience and compares sketches instead of individual accounts.
    """
    reposts = reposts_between_accounts(captures).select("author_id", "reposter_id")
    top_authors = (
        reposts.groupBy("author_id")
        .agg(count_distinct("reposter_id").alias("audience"))
        .orderBy(desc("audience"), "author_id")
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy("author_id")))
    )
    audiences = materialize(
        reposts.join(broadcast_if_small(top_authors), "author_id")
        .groupBy("place", "author_id", "audience")
        .agg(theta_sketch_agg(xxhash64("reposter_id"), SKETCH_BITS).alias("sketch"))
    )
    audiences_b = audiences.filter("place > 1").selectExpr(
        "struct(*) AS b", "explode(sequence(1, place - 1)) AS place"
    )
    return audiences_b.join(
        audiences.selectExpr("struct(*) AS a", "place"), "place"
    ).selectExpr(
        "a.author_id AS author_a",
        "b.author_id AS author_b",
        "a.audience AS audience_a",
        "b.audience AS audience_b",
        "least(1, theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))"
        f" / theta_sketch_estimate(theta_union(a.sketch, b.sketch, {SKETCH_BITS + 2}))) AS jaccard",
    )


@job
def approx_rolling_accounts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Estimate active accounts over any period without rescanning the captures.

    Stores one sketch per day, which later runs update incrementally. Returns daily, trailing-week
    and cumulative estimates, typically within 1%.
    """
    path = f"{output_folder(spark, out)}/account_sketches"
    sketches = VersionedTable(spark, path, keys=["capture_date"])
    incoming = daily_account_sketches(read_table(spark, data_dir, "captures"))
    sketches.replace(
        merge_sketches(sketches.read(), incoming)
        if sketches.version().number
        else incoming
    )
    return estimate_rolling_accounts(sketches.read())


@job
def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the posters' follower counts.

    Returns the median, 90th and 99th percentiles per capture date and language, each with a rank
    error of at most 0.1%.
    """
    return estimate_follower_quantiles(read_table(spark, data_dir, "captures"))


@job
def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """Estimate audience overlap between the authors with the most reposters.

    Returns every pair of the ``limit`` largest audiences with their exact sizes and estimated
    Jaccard index.
    """
    return estimate_audience_overlaps(read_table(spark, data_dir, "captures"), limit)
