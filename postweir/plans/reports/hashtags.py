"""Hashtag trend and co-occurrence reports. Hashtags are case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, unix_date

from postweir.catalog import job
from postweir.functions.records import distinct_hashtags, effective
from postweir.functions.times import epoch_to_date, parse_epoch_seconds
from postweir.operators.pairs import find_frequent_pairs
from postweir.operators.skew import top_per_group
from postweir.operators.views import latest_posts, latest_records
from postweir.sources.tables import read_table

PRIOR_DAYS = 7
TRENDING_MIN_POSTS = 3


def find_trending_hashtags(captures: DataFrame, limit: int) -> DataFrame:
    """Return each day's top hashtags by post count relative to their prior 7-day average."""
    records = latest_records(
        captures,
        day=epoch_to_date(parse_epoch_seconds("created_at")),
        tags=distinct_hashtags("entities.hashtags.text"),
    )
    daily_counts = (
        records.filter("day IS NOT NULL")
        .select("day", explode("tags").alias("tag"))
        .groupBy("day", "tag")
        .agg(count("*").alias("posts"))
    )
    # Aggregation leaves one row per tag per day, so popular tags do not skew the window.
    tag_window = Window.partitionBy("tag").orderBy(unix_date("day"))
    prior_week_window = tag_window.rangeBetween(-PRIOR_DAYS, -1)
    candidates = daily_counts.withColumn(
        "prior_posts", coalesce(F.sum("posts").over(prior_week_window), lit(0))
    ).filter(col("posts") >= TRENDING_MIN_POSTS)

    current = col("posts") + 1
    baseline = col("prior_posts") + PRIOR_DAYS
    # A scale of 25 distinguishes any two unequal ratios of integers with up to 12 digits.
    exact_ratio = current.cast("decimal(25, 12)") / baseline.cast("decimal(12, 0)")
    order_by = [exact_ratio.desc(), desc("posts"), "tag"]
    return top_per_group(candidates, ["day"], order_by, limit, "day_rank").select(
        "day",
        "day_rank",
        "tag",
        "posts",
        "prior_posts",
        (PRIOR_DAYS * current / baseline).alias("score"),
    )


def compute_hashtag_cooccurrence(captures: DataFrame, min_posts: int) -> DataFrame:
    """Compute confidence and lift for hashtag pairs found in at least ``min_posts`` originals."""
    posts = latest_posts(
        captures, items=distinct_hashtags(effective("entities.hashtags.text"))
    )
    return find_frequent_pairs(posts, min_posts).selectExpr(
        "item_a AS tag_a",
        "item_b AS tag_b",
        "together",
        "with_a AS posts_a",
        "with_b AS posts_b",
        "together / with_a AS confidence",
        "double(together) * baskets / (double(with_a) * with_b) AS lift",
    )


@job
def trending_hashtags(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank each day's hashtags by growth in usage.

    ``score`` is the day's post count divided by the tag's daily average over the previous week,
    with add-one smoothing on both. A tag needs at least three posts that day to qualify.
    """
    return find_trending_hashtags(read_table(spark, data_dir, "captures"), limit)


@job
def hashtag_pairs(
    spark: SparkSession, data_dir: str, *, min_posts: int = 2
) -> DataFrame:
    """Find hashtags that frequently co-occur.

    Returns each pair found in at least ``min_posts`` original posts. A ``lift`` above 1 means the
    tags co-occur more often than expected by chance.
    """
    return compute_hashtag_cooccurrence(
        read_table(spark, data_dir, "captures"), min_posts
    )
