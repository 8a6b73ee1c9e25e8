"""Data quality checks on stored runs, and queries that handle duplicate and malformed rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    split,
    struct,
    when,
)

from postweir.catalog import job
from postweir.functions.stored_text import is_digits, is_complete_row, to_count
from postweir.operators.flatten import filter_posts_with_urls
from postweir.operators.skew import find_skewed_keys, join_salted
from postweir.schema import DATASETS, URL_SEPARATOR
from postweir.sources.tables import read_table, read_tables

# The account id column of each dataset.
ACCOUNT_COLUMNS = {"posts": "user_id", "users": "id", "retweets": "retweet_user_id"}


def check_run_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count complete, malformed and orphan rows per run day across the three stored datasets.

    An orphan row has no matching users row. The tables are aggregated per account instead of
    joined, so duplicate ids do not cause join fan-out.
    """
    labelled_dfs = (
        tables[name].selectExpr(
            "left(created_at, 10) AS run_day",
            f"{account_col} AS account",
            f"if(request_datetime IS NULL, 'torn_rows', '{name}') AS kind",
        )
        for name, account_col in ACCOUNT_COLUMNS.items()
    )
    kinds = (*DATASETS, "torn_rows")
    account_counts = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("run_day", "account")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in kinds))
    )
    orphan_aggs = (
        expr(f"sum(if(account IS NOT NULL AND users = 0, {name}, 0)) AS orphan_{name}")
        for name in ("posts", "retweets")
    )
    daily_counts = account_counts.groupBy("run_day").agg(
        *(F.sum(kind).alias(kind) for kind in kinds), *orphan_aggs
    )
    counts_match = expr("posts = retweets AND users = 2 * posts")
    return daily_counts.withColumn(
        "is_sound",
        counts_match & expr("torn_rows + orphan_posts + orphan_retweets = 0"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of the string-typed tables, scanning each once."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        # Add a zero-weight row of nulls so that an empty table's columns appear in the report.
        null_row = df.sparkSession.range(1, numPartitions=1).selectExpr("0L AS weight")
        weighted = df.selectExpr("*", "1L AS weight").unionByName(
            null_row, allowMissingColumns=True
        )
        unpivoted = weighted.unpivot("weight", df.columns, "column_name", "value")
        return unpivoted.withColumn("table_name", lit(name))

    value_counts = (
        reduce(
            DataFrame.unionByName,
            (unpivot_table(name, df) for name, df in tables.items()),
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("cells"))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("cells").alias("row_count"),
        expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
        expr("sum(if(value = 'None', cells, 0)) AS none_count"),
        F.sum(when(is_digits("value"), col("cells")).otherwise(0)).alias("digit_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )


def with_authors(lake_posts: DataFrame, lake_users: DataFrame) -> DataFrame:
    """Deduplicate posts within each run and left join the author's profile from the same run."""
    snapshot = struct(to_count("retweet_count").alias("retweet_count"), "user_id")
    posts = (
        lake_posts.filter(is_complete_row("id"))
        .groupBy("id", "request_datetime")
        .agg(count("*").alias("stored_rows"), F.max(snapshot).alias("reading"))
        .select("id", "request_datetime", "stored_rows", "reading.*")
    )
    profile = struct(
        to_count("followers_count").alias("followers_count"), "screen_name"
    )
    authors = (
        lake_users.filter(is_complete_row("id"))
        .groupBy(col("id").alias("user_id"), "request_datetime")
        .agg(F.max(profile).alias("author"))
    )
    skewed_keys = find_skewed_keys(lake_posts, "user_id")
    joined = join_salted(
        posts, authors, ["user_id", "request_datetime"], skewed_keys, "left"
    )
    return joined.selectExpr(
        "id",
        "request_datetime",
        "stored_rows",
        "user_id",
        "retweet_count",
        "author IS NOT NULL AS has_author",
        "author.screen_name",
        "author.followers_count",
    )


@job
def lake_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored runs that fail integrity checks.

    Returns daily counts of complete rows per table, malformed rows (``torn_rows``), and orphan rows
    whose account has no users row. ``is_sound`` is true if the table counts reconcile and there are
    no malformed or orphan rows.
    """
    return check_run_integrity(
        {name: read_table(spark, data_dir, f"lake_{name}") for name in DATASETS}
    )


@job
def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string-typed columns to help choose their target types.

    Returns each column's counts of nulls, ``None`` placeholders and all-digit values, plus its
    exact distinct count and maximum length.
    """
    table_names = (f"lake_{dataset}" for dataset in DATASETS)
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


@job
def posts_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored posts that contain URLs.

    Rows whose ``urls`` contains the ``None`` placeholder are excluded, even if it is a substring of
    a real URL. Returns the remaining rows with their ``url_count``.
    """
    url_count = array_size(split("urls", URL_SEPARATOR)).alias("url_count")
    posts = filter_posts_with_urls(read_table(spark, data_dir, "lake_posts"))
    return posts.select("id", "user_id", "text", "urls", url_count, "request_datetime")


@job
def stored_posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored post to its author's profile from the same run.

    Both tables have duplicate keys, so each is deduplicated first, keeping the row with the highest
    retweet or follower count. Returns one row per post and run.
    """
    return with_authors(*read_tables(spark, data_dir, "lake_posts", "lake_users"))
