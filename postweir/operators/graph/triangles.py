"""Exact triangle counting without enumerating the neighbour pairs of high-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode

from postweir.operators.graph.edges import (
    join_on_endpoint,
    symmetrize_edges,
    encode_vertex_ids,
)
from postweir.sources.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and ``triangles``, ignoring direction and duplicates.

    Edges are oriented towards their higher-degree endpoint, bounding out-degree by sqrt(2m) for m
    edges. Each triangle is found once, by intersecting the adjacency lists of an edge's endpoints.
    """
    graph = encode_vertex_ids(symmetrize_edges(edges))
    encoded_edges = graph.edges
    for endpoint in ("src", "dst"):
        degrees = graph.vertices.selectExpr("id", f"in_degree AS {endpoint}_degree")
        encoded_edges = join_on_endpoint(encoded_edges, endpoint, degrees, graph.size)
    oriented_edges = encoded_edges.filter(
        "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    candidate_edges = adjacency_lists.filter("size(above) > 1").withColumn(
        "dst", explode("above")
    )
    triangle_vertices = (
        join_on_endpoint(
            candidate_edges,
            "dst",
            adjacency_lists.selectExpr("src AS id", "above AS beyond"),
        )
        .selectExpr("src", "dst", "explode(array_intersect(above, beyond)) AS top")
        .selectExpr("stack(3, src, dst, top) AS id")
    )
    return graph.vertices.join(
        triangle_vertices.groupBy("id").count(), "id", "left"
    ).selectExpr("name AS id", "in_degree AS degree", "coalesce(count, 0) AS triangles")
