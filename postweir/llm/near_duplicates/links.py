"""Verify LSH candidates without enumerating every pair of texts that share a band.

A bucket holds the texts with the same band key, and its *leader* is its largest known component.
Buckets with the same leader form a *candidate group*, which is split into blocks of bounded size.
Each task processes a pair of blocks (a *tile*) and returns only the verified edges needed to
connect its similar texts.

In the first pass, each text is its own component and each block is compared only with the leader.
This resolves all single-block groups and connects large sets of duplicates in linear time. The
second pass revisits buckets that still span several components, and compares each non-leader block
with every other block in its group. Every pair sharing a band is thus connected or compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    when,
)

from postweir.llm.batches import map_groups, sizes_to_offsets, concat_ranges
from postweir.llm.near_duplicates.settings import DedupSettings
from postweir.operators.graph.components import connected_components
from postweir.operators.skew import join_lookup, with_group_totals
from postweir.sources.scratch import materialize, materialize_with_metric

# Fixed overhead per text, measured in shingles, which limits the number of texts in a block.
_TEXT_OVERHEAD = 1000
# Lets a similarity equal to the threshold pass despite floating-point rounding.
_FLOAT_TOLERANCE = 1e-9


def find_verified_components(vectors: DataFrame, settings: DedupSettings) -> DataFrame:
    """Find the ``component`` of each matched ``key`` from ``entries``, ``size`` and ``bands``."""
    members = vectors.select("key", "size", explode("bands").alias("bucket"))
    singletons = members.withColumns({"component": col("key"), "members": lit(1)})
    with_leaders = materialize(_with_bucket_leaders(singletons))
    groups, max_blocks = materialize_with_metric(
        _assign_candidate_blocks(with_leaders, settings), F.max("other_blocks")
    )
    edges = materialize(_verify_candidates(groups, vectors, settings, all_blocks=False))
    components = materialize(_find_components(edges))
    if (max_blocks or 0) <= 1:
        return components.drop("members")

    multi_block_leaders = groups.where("other_blocks > 1").select("leader").distinct()
    unresolved = join_lookup(with_leaders, multi_block_leaders, ["leader"]).select(
        *members.columns
    )
    with_components = join_lookup(unresolved, components, ["key"], "left").withColumns(
        {
            "component": coalesce("component", "key"),
            "members": coalesce("members", lit(1)),
        }
    )
    groups = materialize(
        _assign_candidate_blocks(
            _with_bucket_leaders(materialize(with_components)), settings
        )
    )
    new_edges, new_edge_count = materialize_with_metric(
        _verify_candidates(groups, vectors, settings, all_blocks=True), count("*")
    )
    return (
        _find_components(edges.unionByName(new_edges)) if new_edge_count else components
    ).drop("members")


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return components.selectExpr(
        "id AS key", "group_id AS component", "group_size AS members"
    )


def _with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several components, and add the bucket's ``leader``."""
    leaders = (
        members.groupBy("bucket")
        .agg(
            expr("max(struct(members, component)).component AS leader"),
            expr("min(component) != max(component) AS is_divided"),
        )
        .where("is_divided")
        .drop("is_divided")
    )
    return join_lookup(members, leaders, ["bucket"])


def _assign_candidate_blocks(members: DataFrame, settings: DedupSettings) -> DataFrame:
    """Assign each text a ``block`` in its candidate group, numbering the leader's blocks first."""
    is_leader = col("component") == col("leader")
    padded_size = (col("size") + _TEXT_OVERHEAD).cast("long")
    block_counts = [
        least(
            ceil(F.sum(when(condition, padded_size)) / settings.block_shingles),
            count_if(condition),
        )
        for condition in (is_leader, ~is_leader)
    ]
    texts = with_group_totals(
        members.select("leader", "key", "component", "size").distinct(),
        ["leader"],
        block_counts[0].alias("leader_blocks"),
        block_counts[1].alias("other_blocks"),
    )
    other_block = col("leader_blocks") + pmod("key", "other_blocks")
    return texts.withColumn(
        "block", when(is_leader, pmod("key", "leader_blocks")).otherwise(other_block)
    )


def _verify_candidates(
    groups: DataFrame, vectors: DataFrame, settings: DedupSettings, *, all_blocks: bool
) -> DataFrame:
    last_block = "leader_blocks + other_blocks - 1"
    partner_blocks = f"""IF(block < leader_blocks,
        sequence(leader_blocks, {last_block}),
        sequence(0, {last_block if all_blocks else "leader_blocks - 1"}))"""
    tiles = (
        groups.withColumn("partner", explode(expr(partner_blocks)))
        .where("partner != block")
        .selectExpr(
            *("key", "component", "leader"),
            *("least(block, partner) AS low", "greatest(block, partner) AS high"),
        )
    )
    find_edges = partial(spanning_links, threshold=settings.threshold)
    tile_vectors = join_lookup(tiles, vectors.drop("size"), ["key"])
    return map_groups(
        tile_vectors.groupBy("leader", "low", "high"), find_edges, "src long, dst long"
    )


def spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges between the tile's components that connect all similar texts sharing a band."""
    vectors = _SparseVectors(tile["entries"].combine_chunks())
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    components = tile["component"].to_numpy()
    roots = components.copy()
    for row in range(1, len(tile)):
        unconnected = np.flatnonzero(roots[:row] != roots[row])
        band_matches = (bands[unconnected] == bands[row]).sum(axis=1)
        candidates = unconnected[
            np.argsort(-band_matches)[: np.count_nonzero(band_matches)]
        ]
        # Check the most likely candidate first, since a match makes most other checks redundant.
        for other_rows in (candidates[:1], candidates[1:]):
            other_rows = other_rows[roots[other_rows] != roots[row]]
            if len(other_rows):
                matches = other_rows[
                    vectors.similarities(row, other_rows)
                    >= threshold - _FLOAT_TOLERANCE
                ]
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.max()
    edges = np.unique(np.stack([components, roots])[:, components != roots], axis=1)
    return pa.table({"src": edges[0].copy(), "dst": edges[1].copy()})


class _SparseVectors:
    """The vectors of a tile in compressed sparse row (CSR) format."""

    def __init__(self, entries: pa.ListArray) -> None:
        shingles, self._weights = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        self._columns, unique_shingles = pd.factorize(shingles)
        self._sizes = entries.value_lengths().to_numpy()
        self._starts = sizes_to_offsets(self._sizes)
        self._totals = np.add.reduceat(self._weights, self._starts[:-1])
        self._dense = np.zeros(len(unique_shingles))

    def similarities(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of ``row`` to each of ``other_rows``."""
        row_slice = slice(self._starts[row], self._starts[row + 1])
        other_indices = concat_ranges(self._starts[other_rows], self._sizes[other_rows])
        self._dense[self._columns[row_slice]] = self._weights[row_slice]
        min_weights = np.minimum(
            self._dense[self._columns[other_indices]], self._weights[other_indices]
        )
        self._dense[self._columns[row_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, sizes_to_offsets(self._sizes[other_rows])[:-1]
        )
        return intersection / (
            self._totals[row] + self._totals[other_rows] - intersection
        )
