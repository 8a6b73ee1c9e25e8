"""K-core decomposition by iterated h-indices (Montresor, De Pellegrini and Miorandi, 2013)."""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from postweir.operators.graph.edges import (
    MessagePasser,
    join_on_endpoint,
    symmetrize_edges,
    encode_vertex_ids,
    with_self_loops,
)
from postweir.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)

_STEPS_PER_PASS = 6
_FEW_LEVELS = 24
_PREVIOUS_BOUND_EXPR = "max(if(is_own, core, NULL)) AS before"


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and exact ``core`` number in the undirected graph.

    The degree is the initial upper bound. Each step lowers it to the largest ``k`` such that ``k``
    neighbours have a bound of at least ``k``, until convergence. If no bound drops below ``k`` in
    a step, all bounds up to ``k`` are final and their vertices are pruned from the graph.
    """
    graph = encode_vertex_ids(symmetrize_edges(edges))
    active_edges = with_self_loops(graph.edges, graph.vertices)
    vertex_count = graph.size
    message_passer = MessagePasser.measure(graph.edges, vertex_count)
    bounds = graph.vertices.selectExpr("id", "in_degree AS core")
    converged: list[DataFrame] = []
    min_core, min_changed_bound, max_core = 0, 1, inf
    edge_checkpoints = IterationCheckpoints(edges.sparkSession)
    bound_checkpoints = IterationCheckpoints(edges.sparkSession)
    while min_changed_bound is not None:
        if min_changed_bound > min_core:
            min_core = min_changed_bound
            converged.append(materialize(bounds.filter(col("core") <= min_core)))
            bounds = bounds.filter(col("core") > min_core)
            for endpoint in ("src", "dst"):
                active_edges = join_on_endpoint(
                    active_edges, endpoint, bounds.select("id"), vertex_count
                )
            with edge_checkpoints.step():
                active_edges = materialize(active_edges)
        for _ in range(_STEPS_PER_PASS):
            messages = message_passer.send(bounds, active_edges).selectExpr(
                "dst AS id", "core", "src = dst AS is_own"
            )
            updated_bounds = _h_index(messages, min_core, max_core)
            bounds = updated_bounds.drop("before")
        with bound_checkpoints.step():
            updated_bounds, (vertex_count, min_changed_bound, max_core) = (
                materialize_with_metric(
                    updated_bounds,
                    expr(
                        "struct(count(*), min(if(core < before, core, NULL)), max(core))"
                    ),
                )
            )
        bounds = updated_bounds.drop("before")

    cores = reduce(DataFrame.unionByName, converged, bounds)
    return graph.vertices.join(cores, "id").selectExpr(
        "name AS id", "in_degree AS degree", "core"
    )


def _h_index(messages: DataFrame, min_core: int, max_core: float) -> DataFrame:
    """Compute each vertex's next bound from its messages, keeping the old bound in ``before``."""
    if max_core - min_core <= _FEW_LEVELS:
        level_exprs = (
            f"if(count_if(core >= {level} AND NOT is_own) >= {level}, {level}, 0)"
            for level in range(min_core, int(max_core) + 1)
        )
        core_expr = f"greatest({min_core}L, {', '.join(level_exprs)}) AS core"
        return messages.groupBy("id").agg(expr(core_expr), expr(_PREVIOUS_BOUND_EXPR))

    # Too many levels for one aggregate each, so count neighbours per bound. A graph with m edges
    # has at most about sqrt(m) distinct bounds, so window partitions stay small even for hubs.
    counts = messages.groupBy("id", "core").agg(
        expr("count_if(NOT is_own) AS neighbours"), expr("any(is_own) AS is_own")
    )
    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("id").orderBy(desc("core"))
    )
    core_expr = f"greatest({min_core}L, max(least(core, at_least))) AS core"
    return (
        counts.withColumn("at_least", cumulative_count)
        .groupBy("id")
        .agg(expr(core_expr), expr(_PREVIOUS_BOUND_EXPR))
    )
