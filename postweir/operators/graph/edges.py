"""Shared helpers for the graph algorithms. Vertex tables have an ``id`` column.

``vertex_count`` is always a measured upper bound on a vertex table's row count. It determines
whether the table is broadcast or shuffle-joined to the edges. If omitted, a shuffle join is used.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from postweir.operators.skew import (
    find_skewed_keys,
    join_lookup,
    join_salted,
    get_shuffle_partitions,
    avoid_large_broadcast,
    with_group_totals,
)
from postweir.sources.scratch import (
    BROADCAST_ROWS,
    materialize,
    materialize_with_metric,
)


class EncodedGraph(NamedTuple):
    """A graph of ``size`` vertices with a numeric ``id``, original ``name`` and ``in_degree``."""

    edges: DataFrame
    vertices: DataFrame
    size: int


@dataclass(frozen=True)
class MessagePasser:
    """Propagates vertex state along edges with one shuffle per step.

    Each step leaves the state partitioned by vertex, as the next join requires, and Spark shuffles
    the edges only once per plan. Edges from ``hubs`` are salted to spread them across all tasks.
    """

    hubs: Collection[int]
    join_hint: str

    @classmethod
    def measure(cls, edges: DataFrame, vertex_count: int) -> MessagePasser:
        """Plan joins for ``edges`` or any subset. Use a hash join only if state fits per task."""
        fits_in_memory = vertex_count <= BROADCAST_ROWS * get_shuffle_partitions(edges)
        return cls(
            find_skewed_keys(edges, "src"),
            "shuffle_hash" if fits_in_memory else "merge",
        )

    def send(self, state: DataFrame, edges: DataFrame) -> DataFrame:
        """Join each edge to the state of its ``src`` vertex."""
        src_state = state.withColumnRenamed("id", "src").hint(self.join_hint)
        return join_salted(edges, src_state, ["src"], self.hubs)


def encode_vertex_ids(edges: DataFrame, seed: int = 0) -> EncodedGraph:
    """Materialize edges with hashed vertex names, since numeric keys join and shuffle much faster.

    On a hash collision, all names are rehashed with the next seed.
    """
    name_columns = {f"{endpoint}_name": col(endpoint) for endpoint in ("src", "dst")}
    hash_columns = {
        endpoint: xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    encoded_edges = materialize(edges.withColumns(name_columns | hash_columns))
    vertices, (vertex_count, has_collision) = materialize_with_metric(
        encoded_edges.selectExpr(
            "stack(2, src, src_name, 0, dst, dst_name, 1) AS (id, name, incoming)"
        )
        .groupBy("id", "name")
        .agg(F.sum("incoming").alias("in_degree"))
        .withColumn("names", count("*").over(Window.partitionBy("id"))),
        expr("struct(count(*), any(names > 1))"),
    )
    if has_collision:
        return encode_vertex_ids(edges, seed + 1)
    return EncodedGraph(
        encoded_edges.drop(*name_columns), vertices.drop("names"), vertex_count
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges ignoring direction, then emit each once in both directions."""
    undirected_edges = edges.selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b"
    ).distinct()
    return undirected_edges.selectExpr("stack(2, a, b, b, a) AS (src, dst)")


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for each vertex, with nulls in all other columns.

    The self-loop lets a vertex receive its own state along with its neighbours', so each step
    reads the state once and several steps can be chained in one plan.
    """
    self_loops = vertices.selectExpr("id AS src", "id AS dst")
    return edges.unionByName(self_loops, allowMissingColumns=True)


def join_on_endpoint(
    edges: DataFrame, endpoint: str, vertices: DataFrame, vertex_count: float = inf
) -> DataFrame:
    """Inner-join edges to vertices on ``endpoint``, which is ``src`` or ``dst``."""
    lookup = avoid_large_broadcast(
        vertices.withColumnRenamed("id", endpoint), vertex_count
    )
    return join_lookup(edges, lookup, [endpoint], lookup_rows=vertex_count)


def relabel_edges(
    edges: DataFrame, labels: DataFrame, vertex_count: float = inf
) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("src", "dst"):
        labelled = join_on_endpoint(
            edges, endpoint, labels.select("id", "label"), vertex_count
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each vertex's final ``label`` from contraction ``levels`` ordered finest first."""
    labels = levels[-1].select("id", "label")
    for level in reversed(levels[:-1]):
        parent_labels = labels.selectExpr("id AS label", "label AS coarser")
        labels = join_lookup(level, parent_labels, ["label"], "left").selectExpr(
            "id", "coalesce(coarser, label) AS label"
        )
    return labels


def labels_to_groups(labels: DataFrame) -> DataFrame:
    """Replace ``label`` with ``group_id`` (the smallest id with that label) and ``group_size``."""
    labels, vertex_count = materialize_with_metric(labels, count("*"))
    aggregates = (F.min("id").alias("group_id"), count("*").alias("group_size"))
    return with_group_totals(labels, ["label"], *aggregates, groups=vertex_count).drop(
        "label"
    )
