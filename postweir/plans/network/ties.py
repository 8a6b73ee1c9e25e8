"""Edges between accounts: reposts, mentions, and coordinated (lockstep) reposting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, greatest, least

from postweir.catalog import job
from postweir.functions.records import effective
from postweir.functions.text import mentioned_handles
from postweir.functions.times import parse_epoch_seconds
from postweir.operators.graph.components import connected_components
from postweir.operators.pairs import find_cooccurring_pairs
from postweir.operators.skew import join_lookup, last_per_key, with_group_totals
from postweir.operators.views import (
    OBSERVATION_ORDER,
    account_observations,
    latest_posts,
    latest_records,
    reposts_between_accounts,
)
from postweir.sources.scratch import materialize, output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table

# Two accounts are in lockstep if they repost at least this many of the same originals, each time
# within this time window of each other.
LOCKSTEP_MIN_ORIGINALS = 3
LOCKSTEP_WINDOW_SECONDS = 10


def build_weighted_repost_edges(captures: DataFrame) -> DataFrame:
    """Return one edge per reposter and author, with its weight and whether it is mutual."""
    edges = (
        reposts_between_accounts(captures)
        .groupBy("reposter_id", "author_id")
        .agg(
            count_distinct("repost_id").alias("reposts"),
            count_distinct("original_id").alias("originals"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    endpoints = ("reposter_id", "author_id")
    direction_count = count("*").over(
        Window.partitionBy(least(*endpoints), greatest(*endpoints))
    )
    flagged_edges = materialize(edges.withColumn("is_mutual", direction_count == 2))
    return with_group_totals(
        flagged_edges, ["reposter_id"], F.sum("reposts").alias("total")
    ).selectExpr(*edges.columns, "reposts / total AS out_share", "is_mutual")


def resolve_mentions(captures: DataFrame) -> DataFrame:
    """Count mentions per author and handle, resolving each handle to its latest observed owner."""
    posts = latest_posts(
        captures,
        author_id=effective("user.id_str"),
        handles=mentioned_handles(effective("full_text")),
    )
    mentions = (
        posts.filter("author_id IS NOT NULL")
        .select("author_id", explode("handles").alias("handle"))
        .groupBy("author_id", "handle")
        .agg(count("*").alias("posts"))
    )
    observations = account_observations(captures, "screen_name").selectExpr(
        "lower(screen_name) AS handle", "user_id AS mentioned_id", *OBSERVATION_ORDER
    )
    latest_owners = last_per_key(observations, ["handle"], *OBSERVATION_ORDER)
    return join_lookup(mentions, latest_owners, ["handle"], "left").select(
        *mentions.columns, "mentioned_id"
    )


def find_lockstep_pairs(
    captures: DataFrame,
    window_seconds: int = LOCKSTEP_WINDOW_SECONDS,
    min_originals: int = LOCKSTEP_MIN_ORIGINALS,
) -> DataFrame:
    """Find account pairs whose first reposts of several originals are within ``window_seconds``."""
    reposts = latest_records(
        captures,
        member="user.id_str",
        group="retweeted_status.id_str",
        time=parse_epoch_seconds("created_at"),
    )
    first_reposts = (
        reposts.dropna().groupBy("member", "group").agg(F.min("time").alias("time"))
    )
    return find_cooccurring_pairs(first_reposts, window_seconds, min_originals).toDF(
        "account_a",
        "account_b",
        "coincidences",
        "originals_a",
        "originals_b",
        "mean_gap",
    )


def find_lockstep_groups(pairs: DataFrame) -> DataFrame:
    """Assign each account from ``find_lockstep_pairs`` to its connected component."""
    edges = materialize(pairs.selectExpr("account_a AS src", "account_b AS dst"))
    degrees = edges.selectExpr("stack(2, src, dst) AS id").groupBy("id").count()
    return (
        connected_components(edges)
        .join(degrees, "id")
        .selectExpr("id AS user_id", "group_id", "group_size", "count AS partners")
    )


@job
def repost_edges(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the repost graph as an edge table.

    Returns one row per reposter and author, with the repost count, its share of the reposter's
    total, and whether the edge is mutual.
    """
    edges = build_weighted_repost_edges(read_table(spark, data_dir, "captures"))
    return store(edges, f"{output_folder(spark, out)}/repost_edges", mode="static")


@job
def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table of the mention graph.

    Returns one row per author and mentioned handle. Handles can change owner, so ``mentioned_id``
    is the account most recently observed with the handle.
    """
    return resolve_mentions(read_table(spark, data_dir, "captures"))


@job
def co_repost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account pairs that repost in lockstep, a sign of automation.

    Returns the pairs whose first reposts of at least three originals are within ten seconds of each
    other.
    """
    return find_lockstep_pairs(read_table(spark, data_dir, "captures"))


@job
def coordinated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lockstep pairs into connected components of potentially coordinated accounts.

    Returns each account in a lockstep pair with its group, identified by the group's smallest
    account id.
    """
    return find_lockstep_groups(
        find_lockstep_pairs(read_table(spark, data_dir, "captures"))
    )
