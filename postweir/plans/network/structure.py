"""Repost graph analysis: PageRank, connected components, communities, k-cores and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from postweir.catalog import job
from postweir.operators.graph.communities import detect_communities
from postweir.operators.graph.components import connected_components
from postweir.operators.graph.cores import core_numbers
from postweir.operators.graph.distances import find_nearest_sources
from postweir.operators.graph.page_rank import page_rank
from postweir.operators.graph.triangles import count_triangles
from postweir.operators.views import account_observations, reposts_between_accounts
from postweir.sources.scratch import materialize
from postweir.sources.tables import read_table


def build_repost_graph(captures: DataFrame) -> DataFrame:
    """Return one reposter-to-author edge for each capture of a repost between two accounts."""
    reposts = reposts_between_accounts(captures)
    return reposts.selectExpr("reposter_id AS src", "author_id AS dst", "repost_id")


def compute_distances_from_verified(captures: DataFrame) -> DataFrame:
    """Compute hop counts from the nearest verified account along author-to-reposter edges."""
    reversed_edges = materialize(
        build_repost_graph(captures).selectExpr("dst AS src", "src AS dst").distinct()
    )
    accounts = reversed_edges.selectExpr("stack(2, src, dst) AS id").distinct()
    verified = (
        account_observations(captures, "verified")
        .filter("verified")
        .selectExpr("user_id AS id")
    )
    return accounts.join(
        find_nearest_sources(reversed_edges, verified.distinct()), "id", "left"
    ).selectExpr("id AS user_id", "hops", "source AS source_id")


@job
def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence in the repost graph with PageRank.

    Edges are weighted by distinct repost count. Scores sum to 1, and each is within 0.1% of its
    exact value.
    """
    reposts = build_repost_graph(read_table(spark, data_dir, "captures"))
    edges = reposts.groupBy("src", "dst").agg(
        count_distinct("repost_id").alias("weight")
    )
    return page_rank(edges).selectExpr(
        "id AS user_id", "score", "in_degree AS reposters"
    )


@job
def repost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the repost graph.

    Returns each account in the graph with its component, identified by its smallest account id.
    """
    return connected_components(
        build_repost_graph(read_table(spark, data_dir, "captures"))
    ).selectExpr(
        "id AS user_id", "group_id AS component_id", "group_size AS component_size"
    )


@job
def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly repost each other.

    Returns each account in the graph with its degree and community. A community is identified by
    its smallest account id.
    """
    return detect_communities(
        build_repost_graph(read_table(spark, data_dir, "captures"))
    ).selectExpr(
        "id AS user_id",
        "group_id AS community_id",
        "group_size AS community_size",
        "degree",
    )


@job
def hops_from_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's shortest-path distance from a verified account.

    Returns the number of repost hops from the nearest verified author, and that author's id; both
    are null if the account is unreachable.
    """
    return compute_distances_from_verified(read_table(spark, data_dir, "captures"))


@job
def core_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the repost graph.

    An account's ``core_number`` is the largest ``k`` for which it belongs to a subgraph where every
    vertex has degree at least ``k``.
    """
    cores = core_numbers(build_repost_graph(read_table(spark, data_dir, "captures")))
    max_core = cores.agg(F.max("core")).first()[0]
    return cores.withColumn("in_top_core", col("core") == max_core).selectExpr(
        "id AS user_id", "degree", "int(core) AS core_number", "in_top_core"
    )


@job
def repost_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle counts and local clustering coefficients for the repost graph.

    Returns each account in the graph with its triangle count and ``clustering``: the fraction of
    its neighbour pairs that share an edge.
    """
    counts = count_triangles(
        build_repost_graph(read_table(spark, data_dir, "captures"))
    )
    clustering_sql = "2 * triangles / greatest(degree * (degree - 1), 1) AS clustering"
    return counts.selectExpr("id AS user_id", "degree", "triangles", clustering_sql)
