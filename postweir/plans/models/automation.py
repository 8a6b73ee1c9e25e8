"""Detect automated accounts with a classifier trained on manually labelled accounts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    log,
    pmod,
    substring,
    when,
    xxhash64,
)

from postweir.catalog import job
from postweir.functions.records import is_repost
from postweir.functions.text import app_name
from postweir.functions.times import SECONDS_PER_DAY, parse_epoch_seconds
from postweir.operators.skew import last_per_key
from postweir.plans.models.features import (
    to_training_examples,
    linear_predictor,
    safe_log1p,
    with_features,
)
from postweir.sources.tables import read_tables

# Labelled accounts whose id ends in one of these digits are held out as the test set.
TEST_SPLIT_DIGITS = ("0", "1", "2")
_APP_BUCKETS = 16


def _post_features() -> dict[str, Column]:
    """Return the per-post feature expressions, keyed by feature name."""
    numeric_features = {
        "followers": col("followers_count"),
        "friends": col("friends_count"),
        "likes_given": col("favourites_count"),
        "account_days": (col("posted") - col("joined")) / SECONDS_PER_DAY,
        "repost_delay": col("posted") - col("original_posted"),
    }
    flags = ("verified", "is_repost", "has_link", "has_description", "numbered_name")
    log_features = {
        name: safe_log1p(feature) for name, feature in numeric_features.items()
    }
    return log_features | {flag: col(flag).cast("int") for flag in flags}


def build_account_features(captures_df: DataFrame) -> DataFrame:
    """Return each posting account's ``user_id``, number of ``posts`` and mean post features."""
    posts_df = captures_df.filter("user.id_str IS NOT NULL").select(
        "capture_id",
        "id_str",
        col("user.id_str").alias("user_id"),
        "user.followers_count",
        "user.friends_count",
        "user.favourites_count",
        "user.verified",
        is_repost().alias("is_repost"),
        expr("array_size(entities.urls) > 0 AS has_link"),
        expr("coalesce(user.description, '') != '' AS has_description"),
        col("user.screen_name").rlike(r"\d{4}\z").alias("numbered_name"),
        pmod(xxhash64(app_name("source")), lit(_APP_BUCKETS)).alias("app"),
        parse_epoch_seconds("created_at").alias("posted"),
        parse_epoch_seconds("user.created_at").alias("joined"),
        parse_epoch_seconds("retweeted_status.created_at").alias("original_posted"),
    )
    return (
        last_per_key(posts_df, ["user_id", "id_str"], "capture_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("posts"),
            log(count("*")).alias("volume"),
            *(avg(feature).alias(name) for name, feature in _post_features().items()),
            *(
                expr(f"count_if(app = {n}) / count(*) AS app_{n}")
                for n in range(_APP_BUCKETS)
            ),
        )
    )


def predict_automation_scores(
    captures_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Predict each posting account's probability of being automated using logistic regression."""
    features_df = build_account_features(captures_df)
    split = (
        when(isnull("is_automated"), "unlabelled")
        .when(substring("user_id", -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    accounts_df, _ = with_features(
        features_df.join(labels_df, "user_id", "left").withColumn("split", split),
        [name for name in features_df.columns if name not in ("user_id", "posts")],
        "split = 'train'",
    )
    training_df = to_training_examples(
        accounts_df.filter("split = 'train'"), "int(is_automated)"
    )
    positive_count, training_count = training_df.agg(
        expr("count_if(label = 1)"), count("*")
    ).first()
    if positive_count in (0, training_count):
        # Training needs examples of both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = lit((positive_count + 1) / (training_count + 2))
        return accounts_df.select("user_id", "posts", "split", base_rate.alias("score"))

    model = LogisticRegression(regParam=0.03, tol=1e-4, family="binomial").fit(
        training_df
    )
    # Floating-point sums across tasks vary between runs; round to six decimals for stable scores.
    score = (
        (1 / (1 + exp(-linear_predictor(model)))).cast("decimal(7, 6)").cast("double")
    )
    return accounts_df.select("user_id", "posts", "split", score.alias("score"))


@job
def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every posting account for automation with a model trained on the manual labels.

    Returns a probability per account. Labelled accounts whose id ends in 0, 1 or 2 are held out
    for evaluation, with ``split`` set to ``test``.
    """
    captures_df, labels_df = read_tables(spark, data_dir, "captures", "account_labels")
    return predict_automation_scores(captures_df, labels_df)
