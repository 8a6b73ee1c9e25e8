"""Louvain community detection (Blondel et al., 2008) with parallel vertex moves.

Vertex tables always use shuffle joins. Each iteration creates new ones, so broadcasting them would
send the entire graph's state through a single process dozens of times.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from postweir.operators.graph.edges import (
    labels_to_groups,
    join_on_endpoint,
    relabel_edges,
    symmetrize_edges,
    resolve_labels,
    encode_vertex_ids,
    with_self_loops,
)
from postweir.operators.skew import avoid_large_broadcast, with_group_totals
from postweir.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)

# After a level's first iteration, only this percentage of vertices may move at once.
# This keeps neighbours from oscillating between each other's communities.
_MOVE_PERCENT = 70


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and its community's ``group_id`` and ``group_size``.

    At each level, vertices move to the neighbouring community with the highest modularity gain
    until an iteration gains less than ``min_gain``. Each community is then contracted into one
    vertex of the next level, until a level gains less than ``min_gain``. A final refinement moves
    individual vertices to correct early assignments. Edge direction and duplicates are ignored.
    """
    graph = encode_vertex_ids(symmetrize_edges(edges))
    base_level = level = _GraphLevel.of(
        links=with_self_loops(graph.edges, graph.vertices).selectExpr(
            "*", "int(src != dst) AS weight"
        ),
        degrees=graph.vertices.selectExpr("id", "in_degree AS degree"),
        total=graph.edges.count(),
    )
    contractions: list[DataFrame] = []
    modularity = -1.0
    checkpoints = IterationCheckpoints(edges.sparkSession)
    while level.total:
        labels = level.gather(min_gain)
        with checkpoints.step():
            level, new_modularity = level.contract(labels)
        gain = new_modularity - modularity
        modularity = max(new_modularity, modularity)
        if gain > 0:
            contractions.append(avoid_large_broadcast(labels))
        if gain < min_gain:
            break

    labels = resolve_labels(
        contractions or [graph.vertices.selectExpr("id", "id AS label")]
    )
    if contractions:
        labels = base_level.refine(labels, min_gain)
    labelled = avoid_large_broadcast(graph.vertices).join(labels, "id")
    return labels_to_groups(
        labelled.selectExpr("name AS id", "in_degree AS degree", "label")
    )


@dataclass(frozen=True)
class _GraphLevel:
    """A graph with a self-loop on every vertex and edge weights that sum to ``total``."""

    links: DataFrame
    degrees: DataFrame
    total: int

    @classmethod
    def of(cls, links: DataFrame, degrees: DataFrame, total: int) -> _GraphLevel:
        """Materialize each edge with the ``degree`` of its ``dst`` to save a join per iteration."""
        return cls(materialize(join_on_endpoint(links, "dst", degrees)), degrees, total)

    def gather(self, min_gain: float) -> DataFrame:
        """Start from singleton communities and return each vertex's ``label`` at convergence."""
        singletons = self.degrees.selectExpr("id", "id AS label", "degree AS volume")
        # Initially all vertices may move, but only towards a higher degree, with ties broken by id.
        labels, _ = self._move(
            singletons, "best_volume > degree OR best_volume = degree AND best > id"
        )
        return self._settle(labels, min_gain)

    def contract(self, labels: DataFrame) -> tuple[_GraphLevel, float]:
        """Contract each community into a vertex and return the new graph and the modularity."""
        grouped_edges = relabel_edges(self.links, labels).groupBy("src", "dst")
        links = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
        modularity_term = f"inside / {self.total} - power(degree / {self.total}, 2)"
        degrees, modularity = materialize_with_metric(
            links.groupBy(col("dst").alias("id")).agg(
                F.sum("weight").alias("degree"),
                expr("sum(if(src = dst, weight, 0)) AS inside"),
            ),
            expr(f"sum({modularity_term})"),
        )
        return _GraphLevel.of(links, degrees.drop("inside"), self.total), modularity

    def refine(self, labels: DataFrame, min_gain: float) -> DataFrame:
        """Refine the communities assigned at coarser levels by moving individual vertices."""
        return self._settle(
            materialize(labels.join(avoid_large_broadcast(self.degrees), "id")),
            min_gain,
        )

    def _settle(self, labels: DataFrame, min_gain: float) -> DataFrame:
        """Iterate until the modularity gain is below ``min_gain`` and return the best labels."""
        best_labels, best_modularity = labels, -1.0
        # Each iteration scores its input labels, so the best labels may be two iterations old.
        checkpoints = IterationCheckpoints(labels.sparkSession, keep=3)
        for seed in count():
            with checkpoints.step():
                next_labels, modularity = self._sweep(labels, seed)
            if modularity < best_modularity + min_gain:
                break
            best_labels = labels
            best_modularity = modularity
            labels = next_labels
        return labels if modularity > best_modularity else best_labels

    def _sweep(self, labels: DataFrame, seed: int) -> tuple[DataFrame, float]:
        volume = F.sum("degree").alias("volume")
        members = with_group_totals(
            avoid_large_broadcast(labels), ["label"], volume
        ).drop("degree")
        return self._move(
            members, f"pmod(xxhash64(id, degree, {seed}), 100) < {_MOVE_PERCENT}"
        )

    def _move(self, members: DataFrame, move_condition: str) -> tuple[DataFrame, float]:
        """Move each vertex matching ``move_condition`` to its ``best`` neighbouring community.

        A community has a ``label`` and a ``volume``, the sum of its members' degrees. Also returns
        the modularity before the move, excluding self-loop weights.
        """
        candidates = (
            join_on_endpoint(self.links, "src", members)
            .groupBy(col("dst").alias("id"), "degree", "label", "volume")
            .agg(
                expr("sum(if(src = dst, 0, weight)) AS ties"),
                expr("any(src = dst) AS is_own"),
            )
        )
        # The gain is an integer, so a fraction breaks ties: current community first, then by label.
        gain_expr = (
            f"{self.total}D * ties - double(degree) * (volume - if(is_own, degree, 0))"
            " + if(is_own, 0.5D, label / 1e20)"
        )
        modularity_term = f"(ties - degree / {self.total} * volume) / {self.total}"
        best_moves = candidates.groupBy("id", "degree").agg(
            expr(f"max_by(label, {gain_expr}) AS best"),
            expr(f"max_by(volume, {gain_expr}) AS best_volume"),
            expr("max(if(is_own, label, NULL)) AS own"),
            expr(f"max(if(is_own, {modularity_term}, NULL)) AS share"),
        )
        labels, modularity = materialize_with_metric(
            best_moves.selectExpr(
                "id", "degree", f"if({move_condition}, best, own) AS label", "share"
            ),
            F.sum("share"),
        )
        return labels.drop("share"), modularity
