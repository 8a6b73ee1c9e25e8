"""Weighted PageRank with a proven bound on every score's relative error.

Dangling vertices (no outgoing edges) distribute their score uniformly, as teleportation does, so
they only affect the scale. The ranks are therefore the solution of ``x = 1 + A x`` normalized to
sum to 1, where ``A`` is the damped transition matrix.

If no vertex's residual ``1 + A x - x`` exceeds ``e`` times its ``slack``, no entry of ``x`` has a
relative error above ``e``. The slack may be any average of the vectors ``1``, ``A 1``, ``A A 1``
and so on, because ``A x <= x``. It is large at hubs, whose residuals decay most slowly.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from postweir.operators.graph.edges import (
    MessagePasser,
    join_on_endpoint,
    encode_vertex_ids,
    with_self_loops,
)
from postweir.operators.skew import with_group_totals
from postweir.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)

# The initial residual, followed by the residual after each step of a pass.
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(9)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each vertex's ``id``, ``in_degree`` and ``score``, within relative ``tolerance``.

    ``edges`` must have one positive ``weight`` per ordered pair of distinct vertices.
    """
    edges, vertices, vertex_count = encode_vertex_ids(edges)
    transitions = with_group_totals(
        edges, ["src"], F.sum("weight").alias("total"), groups=vertex_count
    ).select("src", "dst", (damping * col("weight") / col("total")).alias("share"))
    # Vertices with no incoming edges stay at 1, so propagate their value once and exclude them.
    state, vertex_count = materialize_with_metric(
        transitions.groupBy(col("dst").alias("id")).agg(
            expr("1D AS value"),
            expr("double(NULL) AS slack"),
            expr("sum(share) AS residual"),
        ),
        count("*"),
    )
    active_edges = join_on_endpoint(
        transitions, "src", state.select("id"), vertex_count
    )
    active_edges = materialize(with_self_loops(active_edges, state).fillna(0))
    message_passer = MessagePasser.measure(active_edges, vertex_count)
    # Normalizing the values can double their error.
    max_residual = np.inf
    threshold = tolerance / (2 + tolerance)
    checkpoints = IterationCheckpoints(edges.sparkSession)
    while max_residual > threshold:
        with checkpoints.step():
            state, max_residual = _run_pass(state, active_edges, message_passer)

    raw_scores, total = materialize_with_metric(
        vertices.join(state, "id", "left").selectExpr(
            "name AS id", "in_degree", "coalesce(value, 1) AS value"
        ),
        F.sum("value"),
    )
    return raw_scores.select("id", "in_degree", (col("value") / total).alias("score"))


def _run_pass(
    state: DataFrame, edges: DataFrame, message_passer: MessagePasser
) -> tuple[DataFrame, float]:
    """Propagate residuals several steps; return the state and the maximum residual-to-slack ratio.

    The result is the linear combination of steps that minimizes the residual (reduced rank
    extrapolation), which roughly halves the steps needed. The last step is used instead whenever
    it does better, so convergence is never slower than plain iteration.
    """
    propagated = _propagate_residuals(state, edges, message_passer)
    # Initialize the slack from the first pass, whose residuals are A 1, A A 1 and so on.
    slack_expr = f"coalesce(slack, (1 + ({' + '.join(_RESIDUAL_COLUMNS)}) / {len(_RESIDUAL_COLUMNS)}) / 2)"
    pairs = combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    product_exprs = ", ".join(f"sum({a} * {b} / (slack * slack))" for a, b in pairs)
    propagated, inner_products = materialize_with_metric(
        propagated.withColumn("slack", expr(slack_expr)),
        expr(f"array({product_exprs})"),
    )

    candidate_weights = [
        np.eye(len(_RESIDUAL_COLUMNS))[-1],
        _min_residual_weights(inner_products),
    ]
    abs_residuals = [F.abs(_weighted_sum(weights)) for weights in candidate_weights]
    norm_exprs = (
        struct(F.sum(residual), F.max(residual / col("slack")))
        for residual in abs_residuals
    )
    norms = propagated.agg(*norm_exprs).first()
    (_, max_residual), weights = min(
        zip(norms, candidate_weights), key=lambda candidate: candidate[0][0] or 0
    )
    next_state = propagated.select(
        "id",
        "slack",
        (col("value") + _weighted_sum(1 - np.cumsum(weights))).alias("value"),
        _weighted_sum(weights).alias("residual"),
    )
    return next_state, max_residual or 0


def _propagate_residuals(
    state: DataFrame, edges: DataFrame, message_passer: MessagePasser
) -> DataFrame:
    """Add ``_RESIDUAL_COLUMNS`` to the state, one per step. Self-loops preserve earlier columns."""
    propagated = state.withColumnRenamed("residual", _RESIDUAL_COLUMNS[0])
    passthrough = ["value", "slack"]
    for previous_column, next_column in pairwise(_RESIDUAL_COLUMNS):
        passthrough.append(previous_column)
        propagated = (
            message_passer.send(propagated, edges)
            .groupBy(col("dst").alias("id"))
            .agg(
                *(
                    expr(f"max(if(src = dst, {column}, NULL)) AS {column}")
                    for column in passthrough
                ),
                expr(f"sum(share * {previous_column}) AS {next_column}"),
            )
        )
    return propagated


def _min_residual_weights(inner_products: list[float | None]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the squared norm of the combined residual."""
    gram = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    gram[np.triu_indices_from(gram)] = [product or 0 for product in inner_products]
    gram += np.triu(gram, 1).T
    norms = np.maximum(np.sqrt(np.diag(gram)), 1e-100)
    regularized_gram = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray) -> Column:
    terms = (
        f"{weight:.17e} * {name}" for weight, name in zip(weights, _RESIDUAL_COLUMNS)
    )
    return expr(" + ".join(terms))
