"""Multi-source breadth-first search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from postweir.operators.graph.edges import MessagePasser
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)

_STEPS_PER_PASS = 4
_MAX_TABLES = 16

# Add shortcut edges from this depth on, unless that would generate more than _MAX_SHORTCUTS paths.
_SHORTCUT_DEPTH = 12
_MAX_SHORTCUTS = 5_000_000


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable vertex's ``id``, nearest ``source`` and distance from it in ``hops``.

    Edges are directed, and ties go to the smallest source. Edges into visited vertices are dropped
    after each pass. Deep in a search, the remaining graph is mostly chains, which path doubling
    traverses with increasingly long shortcuts. ``edges`` should be materialized.
    """
    discovered, source_count = materialize_with_metric(
        sources.selectExpr("id", "0 AS hops", "id AS source"), count("*")
    )
    message_passer = MessagePasser.measure(edges, source_count + edges.count())
    paths = edges.selectExpr("src", "dst", "1 AS length")
    stride = 1
    visited = [discovered]
    search_depth = max_hops = 0
    checkpoints = IterationCheckpoints(edges.sparkSession)
    while max_hops == search_depth:
        remaining_paths = join_lookup(
            paths, discovered.selectExpr("id AS dst"), ["dst"], "left_anti"
        )
        with checkpoints.step():
            paths = materialize(remaining_paths)
        if (
            search_depth >= _SHORTCUT_DEPTH
            and _count_two_step_paths(paths) <= _MAX_SHORTCUTS
        ):
            with checkpoints.step():
                paths, stride = materialize(_with_shortcuts(paths)), 2 * stride
        distances = _expand_frontier(
            paths, discovered.filter(col("hops") == search_depth), message_passer
        )
        discovered, max_hops = materialize_with_metric(distances, F.max("hops"))
        search_depth += _STEPS_PER_PASS * stride
        visited.append(discovered)
        if len(visited) > _MAX_TABLES:
            visited = [materialize(reduce(DataFrame.unionByName, visited))]
    return reduce(DataFrame.unionByName, visited)


def _expand_frontier(
    paths: DataFrame, frontier: DataFrame, message_passer: MessagePasser
) -> DataFrame:
    """Return the shortest distance and source for each vertex within one pass of ``frontier``."""
    frontiers = []
    for _ in range(_STEPS_PER_PASS):
        messages = message_passer.send(frontier, paths)
        frontier = _select_shortest_paths(
            messages.selectExpr("dst AS id", "hops + length AS hops", "source")
        )
        frontiers.append(frontier)
    return _select_shortest_paths(reduce(DataFrame.unionByName, frontiers))


def _select_shortest_paths(candidates: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "source")).alias("best")
    return candidates.groupBy("id").agg(shortest).select("id", "best.*")


def _count_two_step_paths(paths: DataFrame) -> float:
    """Count the pairs of paths where the first ends at the start of the second."""
    endpoints = paths.selectExpr(
        "stack(2, src, 1D, 0D, dst, 0D, 1D) AS (id, leaving, arriving)"
    )
    path_counts = endpoints.groupBy("id").agg(
        expr("sum(leaving) * sum(arriving) AS ways")
    )
    return path_counts.agg(F.sum("ways")).first()[0] or 0


def _with_shortcuts(paths: DataFrame) -> DataFrame:
    """Given all shortest paths up to some length, return those up to twice that length."""
    next_paths = paths.selectExpr("src AS dst", "dst AS beyond", "length AS further")
    extended_paths = paths.join(next_paths, "dst").selectExpr(
        "src", "beyond AS dst", "length + further AS length"
    )
    candidates = paths.unionByName(extended_paths).filter("src != dst")
    return candidates.groupBy("src", "dst").agg(F.min("length").alias("length"))
