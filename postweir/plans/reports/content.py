"""Content reports: shared links, duplicate messages and share of voice for watchlist terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    min_by,
    struct,
)

from postweir.catalog import job
from postweir.functions.records import distinct_non_empty_strings, effective
from postweir.functions.text import plain_message
from postweir.functions.times import parse_time
from postweir.operators.search import match_watchlist, drop_empty_terms
from postweir.operators.views import latest_posts
from postweir.sources.tables import read_table, read_tables

MESSAGE_MIN_LENGTH = 20


def find_shared_links(captures: DataFrame, min_accounts: int) -> DataFrame:
    """Return links posted or reposted by at least ``min_accounts`` distinct accounts."""
    shares = captures.select(
        distinct_non_empty_strings(effective("entities.urls.url")).alias("urls"),
        col("user.id_str").alias("user_id"),
        effective("id_str").alias("post_id"),
        "id_str",
        "capture_id",
        "captured_at",
    ).withColumn("url", explode("urls"))
    link_stats = shares.groupBy("url").agg(
        count_distinct("user_id").alias("accounts"),
        count_distinct("id_str").alias("records"),
        count_distinct("post_id").alias("originals"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        min_by("user_id", "capture_id").alias("first_sharer"),
    )
    return link_stats.filter(col("accounts") >= min_accounts)


def find_duplicate_messages(captures: DataFrame, min_accounts: int) -> DataFrame:
    """Return messages found in original posts by at least ``min_accounts`` distinct accounts."""
    posts = latest_posts(
        captures,
        author_id=effective("user.id_str"),
        text=effective("full_text"),
        created_at=effective("created_at"),
    )
    message_stats = (
        posts.filter("author_id IS NOT NULL")
        .select(
            "author_id",
            plain_message("text").alias("message"),
            parse_time("created_at").alias("posted_at"),
        )
        .groupBy("message")
        .agg(
            count_distinct("author_id").alias("accounts"),
            count("*").alias("posts"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )
    meets_min_length = length("message") >= MESSAGE_MIN_LENGTH
    return message_stats.filter(meets_min_length & (col("accounts") >= min_accounts))


def compute_share_of_voice(search_index: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the count and share of posts matching each term, for every day with posts."""
    posts = search_index.filter("created_at IS NOT NULL").selectExpr(
        "id", "date(created_at) AS day", "text"
    )
    match_counts = (
        match_watchlist(posts, terms)
        .groupBy("term_id", "day")
        .agg(count_distinct("id").alias("matches"))
    )
    # The collected list has one entry per day, so its size is independent of post volume.
    daily_totals = posts.groupBy("day").agg(count_distinct("id").alias("day_posts"))
    totals_array = daily_totals.agg(collect_list(struct("day", "day_posts"))).scalar()
    term_days = (
        drop_empty_terms(terms)
        .withColumn("days", totals_array)
        .select("*", inline("days"))
    )
    return (
        term_days.join(match_counts, ["term_id", "day"], "left")
        .fillna(0, ["matches"])
        .selectExpr(
            "term_id",
            "term",
            "day",
            "matches",
            "day_posts",
            "matches / day_posts AS share",
        )
    )


@job
def shared_links(
    spark: SparkSession, data_dir: str, *, min_accounts: int = 2
) -> DataFrame:
    """Find links shared by multiple accounts.

    A repost counts as sharing the links in its original. Returns one row per link with account and
    post counts, first and last capture times, and ``first_sharer``.
    """
    return find_shared_links(read_table(spark, data_dir, "captures"), min_accounts)


@job
def copy_paste_campaigns(
    spark: SparkSession, data_dir: str, *, min_accounts: int = 3
) -> DataFrame:
    """Detect duplicate text in original posts from multiple accounts.

    Matching ignores case, whitespace and links, and reposts do not count as duplicates. Returns
    each duplicated message of at least 20 characters with its account count and time range.
    """
    return find_duplicate_messages(
        read_table(spark, data_dir, "captures"), min_accounts
    )


@job
def term_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of voice for each watchlist term.

    Returns the share of indexed posts containing the term for every term and day, including those
    with no matches.
    """
    search_index, terms = read_tables(spark, data_dir, "search_index", "search_terms")
    return compute_share_of_voice(search_index, terms)
