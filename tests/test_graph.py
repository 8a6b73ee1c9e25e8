"""Tests comparing graph algorithms with brute force on edge-case graphs and the sample network."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from postweir.operators import skew
from postweir.operators.graph.communities import detect_communities
from postweir.operators.graph.components import connected_components
from postweir.operators.graph.cores import core_numbers
from postweir.operators.graph.distances import find_nearest_sources
from postweir.operators.graph.page_rank import page_rank
from postweir.plans.network import structure
from tests.support import brute_force
from tests.support.compare import as_tuples, run_duckdb_query
from tests.support.records import make_dataframe
from tests.support.traffic import measured_traffic

EDGE_SCHEMA = "src string, dst string"
SAMPLE_EDGES_SQL = """
    SELECT "user".id_str AS a, retweeted_status."user".id_str AS b, count(DISTINCT id_str) AS weight
    FROM captures WHERE a <> b GROUP BY a, b
"""


def names(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def make_edge_case_graph():
    """Build a star, a clique with an attached path, a cycle, a reciprocal pair and random edges."""
    rng = Random(3)
    random_edges = {tuple(rng.sample(names("t", 40), 2)) for _ in range(110)}
    return [
        *((leaf, "hub") for leaf in names("leaf", 60)),
        *combinations(names("k", 6), 2),
        *pairwise(["k0", *names("chain", 14)]),
        *pairwise([*names("ring", 9), "ring0"]),
        ("hub", "x"),
        ("x", "hub"),
        *sorted(random_edges),
    ]


@pytest.fixture(scope="module")
def sample_weights(sample_dir):
    return {
        (row["a"], row["b"]): row["weight"]
        for row in run_duckdb_query(SAMPLE_EDGES_SQL, sample_dir)
    }


def test_connected_components_with_long_chain(spark):
    edges = [*make_edge_case_graph(), *pairwise(names("long", 1500))]
    component_ids = brute_force.components(edges)
    sizes = Counter(component_ids.values())
    assert as_tuples(
        connected_components(make_dataframe(spark, EDGE_SCHEMA, edges))
    ) == sorted(
        (vertex, group, sizes[group]) for vertex, group in component_ids.items()
    )


@pytest.fixture(params=["small", "large"])
def treated_as(request, configure, monkeypatch):
    """Exercise the code paths for a small graph or for a skewed graph too large to broadcast."""
    if request.param == "large":
        configure(skew.GROUP_ROWS_CONF_KEY, 3)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)


@pytest.mark.usefixtures("treated_as")
def test_core_numbers(spark):
    edges = make_edge_case_graph()
    cores = core_numbers(make_dataframe(spark, EDGE_SCHEMA, edges))
    assert dict(as_tuples(cores, "id", "core")) == brute_force.core_numbers(edges)


def test_core_accounts_on_sample_data(spark, sample_dir, sample_weights):
    cores = brute_force.core_numbers(sample_weights)
    graph = brute_force.neighbours(sample_weights)
    assert as_tuples(structure.core_accounts(spark, sample_dir)) == sorted(
        (account, len(graph[account]), core, core == max(cores.values()))
        for account, core in cores.items()
    )


def test_find_nearest_sources(spark):
    edges = make_edge_case_graph()
    sources = ["k0", "ring3", "leaf9", "leaf10", "t1", "t2"]
    result_df = find_nearest_sources(
        make_dataframe(spark, EDGE_SCHEMA, edges),
        make_dataframe(spark, "id string", zip(sources)),
    )
    nearest = {vertex: (hops, source) for vertex, hops, source in result_df.collect()}
    assert nearest == brute_force.nearest_sources(edges, sources)
    assert result_df.count() == len(nearest)


def test_find_nearest_sources_on_long_bidirectional_chain(spark):
    chain = list(pairwise(names("v", 601)))
    edges = [*chain, *((b, a) for a, b in chain), ("v40", "v90")]
    sources = ["v0", "v599"]
    result_df = find_nearest_sources(
        make_dataframe(spark, EDGE_SCHEMA, edges),
        make_dataframe(spark, "id string", zip(sources)),
    )
    expected = brute_force.nearest_sources(edges, sources)
    assert as_tuples(result_df) == sorted(
        (vertex, *nearest) for vertex, nearest in expected.items()
    )


@pytest.mark.parametrize(
    "edges", [make_edge_case_graph(), [("a", "b")], [("a", "b"), ("b", "a")]], ids=len
)
def test_page_rank_is_within_tolerance(spark, edges):
    weights = {edge: 1 + i % 7 for i, edge in enumerate(edges)}
    edges_df = make_dataframe(
        spark,
        f"{EDGE_SCHEMA}, weight long",
        [(*edge, w) for edge, w in weights.items()],
    )
    scores = dict(as_tuples(page_rank(edges_df), "id", "score"))
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_influence_rank_on_sample_data(spark, sample_dir, sample_weights):
    ranks = structure.influence_rank(spark, sample_dir).collect()
    scores = {row.user_id: row.score for row in ranks}
    assert scores == pytest.approx(brute_force.page_rank(sample_weights), rel=1e-3)
    reposters = Counter(author for _, author in sample_weights)
    assert all(row.reposters == reposters[row.user_id] for row in ranks)


@pytest.mark.usefixtures("treated_as")
def test_detects_one_community_per_clique_in_ring_of_cliques(spark):
    groups = "abcdef"
    edges = [pair for group in groups for pair in combinations(names(group, 6), 2)]
    edges += [(f"{a}1", f"{b}2") for a, b in pairwise(groups + "a")] + [("z0", "z1")]
    rows = detect_communities(make_dataframe(spark, EDGE_SCHEMA, edges)).collect()
    assert len(rows) == 38
    assert all(row.group_id == f"{row.id[0]}0" for row in rows)


def test_community_detection_does_not_broadcast_vertex_tables(spark, tmp_path):
    edges = [pair for group in "abc" for pair in combinations(names(group, 8), 2)]
    with measured_traffic(spark, tmp_path) as metrics:
        rows = detect_communities(make_dataframe(spark, EDGE_SCHEMA, edges)).collect()
    assert Counter(row.group_id for row in rows) == {"a0": 8, "b0": 8, "c0": 8}
    assert metrics.broadcast_rows <= 3


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_sample_communities_meet_modularity_threshold(spark, sample_dir, size):
    data_dir = sample_dir.replace("sf0.01", size)
    edges = [
        (row["a"], row["b"]) for row in run_duckdb_query(SAMPLE_EDGES_SQL, data_dir)
    ]
    rows = structure.repost_communities(spark, data_dir).collect()
    community = {row.user_id: row.community_id for row in rows}
    assert brute_force.modularity(edges, community) >= 0.38

    graph = brute_force.neighbours(edges)
    component = brute_force.components(edges)
    assert len(rows) == len(graph)
    for account, group, group_size, degree in rows:
        members = [user_id for user_id in community if community[user_id] == group]
        assert (group, group_size, degree) == (
            min(members),
            len(members),
            len(graph[account]),
        )
        assert component[account] == component[group]
