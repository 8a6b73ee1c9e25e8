"""Flat datasets built from the loaded captures, for analysts to query, preview and export."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, when

from postweir.catalog import job
from postweir.functions.records import is_repost, format_url_list
from postweir.operators import flatten
from postweir.operators.ordered import RangePartitioner, forward_fill
from postweir.session import run_concurrently
from postweir.sources.scratch import output_folder
from postweir.sources.staging import read_staged_csv, stage_csv
from postweir.sources.store import store
from postweir.sources.tables import read_table
from postweir.stamps import DEFAULT_RUN_TIME


def export_datasets(
    records: DataFrame, out: str, run_time: datetime
) -> dict[str, DataFrame]:
    """Write posts, users and retweets as CSV under ``out`` and read them back, keyed by name."""
    spark = records.sparkSession
    datasets = flatten.build_flat_datasets(records, run_time, whole_place=True)
    paths = {name: f"{out}/dataset_{name}" for name in datasets}
    run_concurrently(
        spark, *(partial(stage_csv, datasets[name], paths[name]) for name in datasets)
    )
    return {
        name: read_staged_csv(spark, paths[name], datasets[name].schema)
        for name in datasets
    }


def first_rows(captures: DataFrame, limit: int) -> DataFrame:
    """Return the first rows of each flat dataset in log order, excluding posts without URLs."""
    key_cols = ["capture_id"]
    posts = flatten.filter_posts_with_urls(flatten.flat_posts(captures, key_cols))
    users = flatten.flat_users(captures, [*key_cols, "role"], ["id", "screen_name"])
    retweets = flatten.flat_retweets(captures, key_cols)
    datasets = {
        "posts": posts.selectExpr("capture_id", "0 AS role", "id", "text AS label"),
        "users": users.withColumnRenamed("screen_name", "label"),
        "retweets": retweets.selectExpr(
            *key_cols, "0 AS role", "post_id AS id", "lang AS label"
        ),
    }
    previews = (
        df.orderBy("capture_id", "role").limit(limit).withColumn("dataset", lit(name))
        for name, df in datasets.items()
    )
    row_no = row_number().over(
        Window.partitionBy("dataset").orderBy("capture_id", "role")
    )
    return reduce(DataFrame.unionByName, previews).select(
        "dataset", row_no.alias("row_no"), "capture_id", "id", "label"
    )


def forward_fill_originals(captures: DataFrame) -> DataFrame:
    """Forward-fill the original post and its URL list independently within each capture date."""
    originals = captures.select(
        "capture_id",
        "capture_date",
        when(
            is_repost(),
            expr(
                "struct(retweeted_status.id_str AS id, retweeted_status.user.id_str AS author)"
            ),
        ).alias("own_original"),
        when(
            col("retweeted_status.entities.urls").isNotNull(),
            format_url_list("retweeted_status.entities.urls.url"),
        ).alias("own_urls"),
    )
    forward_filled = RangePartitioner.measure(
        originals, "capture_date", "capture_id"
    ).window(
        originals,
        ["capture_id"],
        original=forward_fill("own_original"),
        urls=forward_fill("own_urls"),
    )
    return forward_filled.selectExpr(
        "capture_id",
        "capture_date",
        "original.id AS post_id",
        "original.author AS author_id",
        "urls",
        "own_original IS NULL AND original IS NOT NULL AS is_stale",
    )


@job
def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten captures into the posts dataset.

    Returns one row per capture: the original post for a repost, otherwise the post itself.
    """
    return flatten.flat_posts(read_table(spark, data_dir, "captures"), ["capture_id"])


@job
def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten captures into the users dataset.

    Returns two rows per capture: the author (``role`` 0) and the poster (1), even if they are the
    same account.
    """
    return flatten.flat_users(
        read_table(spark, data_dir, "captures"), ["capture_id", "role"]
    )


@job
def flatten_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten captures into the retweets dataset.

    Returns one row per capture, built from its top-level fields, whether or not it is a repost.
    """
    return flatten.flat_retweets(
        read_table(spark, data_dir, "captures"), ["capture_id"]
    )


@job
def export_three_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the captures as three CSV datasets for analysts.

    Nested values, including the place, are serialized as JSON. Returns the posts, read back from
    the exported files.
    """
    captures = read_table(spark, data_dir, "captures")
    return export_datasets(captures, output_folder(spark, out), run_time)["posts"]


@job
def preview_datasets(
    spark: SparkSession, data_dir: str, *, limit: int = 2
) -> DataFrame:
    """Build a deterministic preview of each flat dataset.

    Returns the first ``limit`` rows in log order with an id and a label. Posts without URLs are
    excluded.
    """
    return first_rows(read_table(spark, data_dir, "captures"), limit)


@job
def explode_hashtags(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write hashtags to a separate table, since the three flat tables do not include them.

    Returns one row per tag in each capture's top-level hashtag list, with its position and its
    original and lowercase text.
    """
    captures = read_table(spark, data_dir, "captures")
    tags = flatten.flat_hashtags(captures, ["capture_id", "capture_date"]).select(
        "capture_id", "tag_no", "capture_date", "post_id", "user_id", "tag", "tag_lower"
    )
    return store(tags, f"{output_folder(spark, out)}/hashtags", mode="static")


@job
def carry_forward_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that the legacy loader forward-filled with the wrong post.

    For non-reposts, that loader reused the most recent original post of the same day. Returns its
    output for each capture, with ``is_stale`` set where the post was forward-filled.
    """
    return forward_fill_originals(read_table(spark, data_dir, "captures"))
