"""Connected components by graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from postweir.operators.graph.edges import (
    labels_to_groups,
    relabel_edges,
    symmetrize_edges,
    resolve_labels,
)
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import IterationCheckpoints, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id`` with the ``group_id`` and ``group_size`` of its component.

    At each level, every vertex points to its neighbour with the lowest hash and merges into the
    lowest-hash vertex within two such hops. This shrinks every component by a constant factor on
    average, so even a chain of ``n`` vertices takes about ``log n`` levels.
    """
    checkpoints = IterationCheckpoints(edges.sparkSession)
    with checkpoints.step():
        active_edges, edge_count = materialize_with_metric(
            symmetrize_edges(edges), count("*")
        )
    levels: list[DataFrame] = []
    while edge_count or not levels:
        priority = expr(f"struct(xxhash64({len(levels)}, dst) AS priority, dst AS id)")
        min_neighbours = active_edges.groupBy(col("src").alias("id")).agg(
            F.min(priority).alias("best")
        )
        two_hop_neighbours = join_lookup(
            min_neighbours.withColumn("via", col("best.id")),
            min_neighbours.selectExpr("id AS via", "best AS beyond"),
            ["via"],
            lookup_rows=edge_count,
        )
        labels, vertex_count = materialize_with_metric(
            two_hop_neighbours.selectExpr("id", "least(best, beyond).id AS label"),
            count("*"),
        )
        levels.append(labels)
        contracted = relabel_edges(
            active_edges.filter("src < dst"), labels, vertex_count
        ).filter("src != dst")
        with checkpoints.step():
            active_edges, edge_count = materialize_with_metric(
                symmetrize_edges(contracted), count("*")
            )
    return labels_to_groups(resolve_labels(levels))
