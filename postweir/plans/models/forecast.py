"""Forecast a post's repost count from its first capture."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, min_by

from postweir.catalog import job
from postweir.functions.records import effective, is_repost
from postweir.functions.times import parse_epoch_seconds, to_epoch_seconds
from postweir.operators.views import post_observations
from postweir.plans.models.features import (
    to_training_examples,
    linear_predictor,
    safe_log1p,
    with_features,
)
from postweir.sources.tables import read_table

DEFAULT_CUTOFF = date(2022, 7, 1)
MIN_HOURS_TRACKED = 6
_FEATURES = ("reposts", "likes", "followers", "age", "seen_in_repost")


def get_tracked_posts(captures_df: DataFrame) -> DataFrame:
    """Return the initial features and last repost count of posts tracked for the minimum time."""
    observations_df = post_observations(
        captures_df,
        captured_at="captured_at",
        reposts=effective("retweet_count"),
        likes=effective("favorite_count"),
        followers=effective("user.followers_count"),
        posted=parse_epoch_seconds(effective("created_at")),
        seen_in_repost=is_repost(),
    ).filter("reposts >= 0")
    value_columns = [
        name
        for name in observations_df.columns
        if name not in ("capture_id", "post_id")
    ]
    posts_df = observations_df.groupBy("post_id").agg(
        *(min_by(name, "capture_id").alias(name) for name in value_columns),
        max_by("reposts", "capture_id").alias("last_count"),
        max_by("captured_at", "capture_id").alias("last_at"),
    )
    return posts_df.filter(
        f"abs(last_at - captured_at) >= INTERVAL {MIN_HOURS_TRACKED} HOURS"
    ).select(
        "post_id",
        col("reposts").alias("first_count"),
        "last_count",
        col("captured_at").cast("date").alias("first_day"),
        *(safe_log1p(name).alias(name) for name in ("reposts", "likes", "followers")),
        safe_log1p(to_epoch_seconds("captured_at") - col("posted")).alias("age"),
        col("seen_in_repost").cast("int"),
    )


def forecast_counts(captures_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on posts first captured before ``cutoff``, and predict the last count of the rest.

    The model is a quadratic ridge regression of the growth in log counts. If the training set is
    empty, it predicts zero growth.
    """
    training_filter = f"first_day < DATE '{cutoff.isoformat()}'"
    posts_df, training_count = with_features(
        get_tracked_posts(captures_df), _FEATURES, training_filter
    )
    linear_terms = [f"features[{index}]" for index in range(len(_FEATURES))]
    quadratic_terms = [
        f"{a} * {b}" for a, b in combinations_with_replacement(linear_terms, 2)
    ]
    posts_df = posts_df.withColumn(
        "features", expr(f"array({', '.join(linear_terms + quadratic_terms)})")
    )

    growth = lit(0.0)
    if training_count:
        training_df = to_training_examples(
            posts_df.filter(training_filter), "log1p(last_count) - reposts"
        )
        growth = linear_predictor(LinearRegression(regParam=1e-3).fit(training_df))
    holdout_df = posts_df.filter(f"NOT {training_filter}").withColumn("growth", growth)
    # Cap the log prediction at 44, since no 64-bit count exceeds e^44.
    prediction_expr = "expm1(least(greatest(reposts + growth, 0), 44)) AS predicted"
    return holdout_df.selectExpr(
        "post_id", "first_count", "last_count", prediction_expr
    )


@job
def repost_count_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast repost counts to identify viral posts early.

    The model is trained on posts first captured before ``cutoff``. Returns the first, last and
    ``predicted`` repost counts for each later post.
    """
    return forecast_counts(read_table(spark, data_dir, "captures"), cutoff)
