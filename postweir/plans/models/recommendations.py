"""Recommend authors to each account based on the reposts in its community."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod, xxhash64

from postweir.catalog import job
from postweir.operators.graph.communities import detect_communities
from postweir.operators.ordered import RangePartitioner, running_sum
from postweir.operators.skew import (
    join_lookup,
    join_salted,
    avoid_large_broadcast,
    top_per_group,
)
from postweir.plans.network.structure import build_repost_graph
from postweir.sources.scratch import materialize, materialize_with_metric
from postweir.sources.tables import read_table

# ``chart`` key of the global ranking; community rankings use "#" followed by the community id.
_OVERALL = "overall"


def recommend_authors(
    edges_df: DataFrame, accounts_df: DataFrame, limit: int
) -> DataFrame:
    """Return the top authors that each ``user_id`` in ``accounts_df`` has not yet reposted.

    Edges point from reposter to author. An author's ``score`` is the share of the account's
    community that reposts them, smoothed by counting the whole network as one extra member, so
    accounts with a tiny community or none fall back to globally popular authors.

    To avoid a cross join of accounts and authors, authors are ranked once per community and once
    globally, and each account is joined only to the top ranks it could need.
    Tables that scale with the number of accounts, authors or reposts use shuffle joins.
    """
    edges_df = materialize(edges_df.select("src", "dst").distinct())
    members_df, account_count = materialize_with_metric(
        detect_communities(edges_df).selectExpr(
            "id AS src", "concat('#', group_id) AS chart", "group_size"
        ),
        count("*"),
    )
    rankings_df = _rank_authors(
        join_lookup(edges_df, avoid_large_broadcast(members_df), ["src"]), account_count
    )

    out_degrees_df = edges_df.groupBy("src").agg(count("*").alias("known"))
    ranking_sizes_df = rankings_df.groupBy("chart").agg(count("*").alias("length"))
    enriched_accounts_df = (
        accounts_df.selectExpr("user_id AS src")
        .join(avoid_large_broadcast(members_df), "src", "left")
        .join(avoid_large_broadcast(out_degrees_df), "src", "left")
    )
    # In the worst case, the top ranks include the account itself and every author it has reposted.
    # The global ranking only pads a community ranking that is too short, as its votes are all lower.
    ranking_keys_expr = (
        f"array_compact(array(chart, if(length < depth, '{_OVERALL}', NULL)))"
    )
    rank_lookups_df = (
        join_lookup(enriched_accounts_df, ranking_sizes_df, ["chart"], "left")
        .fillna(0)
        .withColumn("depth", col("known") + limit + 1)
        .withColumn("chart", explode(expr(ranking_keys_expr)))
        .withColumn("place", expr("explode(sequence(1, depth))"))
    )
    # Salt the top global ranks to avoid skew: every account without a community joins on them.
    is_hot_key = expr(f"chart = '{_OVERALL}' AND place <= {limit + 1}")
    rank_lookups_df, rankings_df = (
        df.withColumn("is_top", is_hot_key) for df in (rank_lookups_df, rankings_df)
    )
    candidates_df = (
        join_salted(
            rank_lookups_df,
            avoid_large_broadcast(rankings_df),
            ["is_top", "chart", "place"],
            [True],
        )
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(expr("max(votes / (group_size + 1)) AS score"))
        .join(avoid_large_broadcast(edges_df), ["src", "dst"], "left_anti")
    )
    recommendations_df = top_per_group(
        candidates_df, ["src"], [desc("score"), "dst"], limit, "rank"
    )
    return recommendations_df.selectExpr(
        "src AS user_id", "rank", "dst AS author_id", "score"
    )


def _rank_authors(reposts_df: DataFrame, account_count: int) -> DataFrame:
    """Compute each author's ``votes`` and rank (``place``) per community and globally."""
    reposter_counts_df = materialize(reposts_df.groupBy("chart", "dst").count())
    global_votes_df = reposter_counts_df.groupBy("dst").agg(
        (F.sum("count") / max(account_count, 1)).alias("votes")
    )
    community_votes_df = join_lookup(
        reposter_counts_df, avoid_large_broadcast(global_votes_df), ["dst"]
    ).selectExpr("chart", "dst", "count + votes AS votes")
    # Most authors tie. Hash jitter below the smallest vote step lets long rankings be range-partitioned.
    tie_break = pmod(xxhash64("dst"), lit(1000)) / (1000.0 * max(account_count, 1))
    rankings_df = materialize(
        community_votes_df.unionByName(
            global_votes_df.withColumn("chart", lit(_OVERALL))
        ).withColumn("position", tie_break - col("votes"))
    )
    return RangePartitioner.measure(rankings_df, "chart", "position").window(
        rankings_df, ["position", "dst"], place=running_sum(lit(1))
    )


@job
def author_recommendations(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Recommend new authors to every posting account.

    Returns up to ``limit`` authors that the account has not reposted, ranked by their popularity
    in its community.
    """
    captures_df = read_table(spark, data_dir, "captures")
    accounts_df = captures_df.selectExpr("user.id_str AS user_id").dropna().distinct()
    return recommend_authors(build_repost_graph(captures_df), accounts_df, limit)
