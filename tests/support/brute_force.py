"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Edge = tuple[str, str]


def neighbours(edges: Iterable[Edge]) -> dict[str, set[str]]:
    """Build an undirected adjacency map from the edges."""
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
        graph[b].add(a)
    return dict(graph)


def components(edges: Iterable[Edge]) -> dict[str, str]:
    """Map each vertex to the smallest vertex in its connected component."""
    graph, component_ids = neighbours(edges), {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack += graph[vertex]
    return component_ids


def core_numbers(edges: Iterable[Edge]) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing a vertex of minimum degree."""
    graph, cores, level = neighbours(edges), {}, 0
    while graph:
        vertex = min(graph, key=lambda candidate: len(graph[candidate]))
        cores[vertex] = level = max(level, len(graph[vertex]))
        for neighbour in graph.pop(vertex):
            graph[neighbour].remove(vertex)
    return cores


def nearest_sources(
    edges: list[Edge], sources: Iterable[str]
) -> dict[str, tuple[int, str]]:
    """Return (hops, nearest source) for each reachable vertex, using Bellman-Ford relaxation."""
    nearest = {source: (0, source) for source in sources}
    for _ in edges:
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
    return nearest


def page_rank(weights: Mapping[Edge, float], damping: float = 0.85) -> dict[str, float]:
    """Compute the PageRank fixed point by solving the dense linear system."""
    index = {vertex: position for position, vertex in enumerate(neighbours(weights))}
    size = len(index)
    transitions = np.zeros((size, size))
    for (src, dst), weight in weights.items():
        transitions[index[dst], index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions, np.full(size, (1 - damping) / size)
    )
    return dict(zip(index, scores))


def modularity(edges: Iterable[Edge], community: Mapping[str, str]) -> float:
    """Compute the modularity of a community assignment on the undirected graph."""
    internal_degree, volume = Counter(), Counter()
    for vertex, adjacent in neighbours(edges).items():
        volume[community[vertex]] += len(adjacent)
        internal_degree[community[vertex]] += sum(
            community[v] == community[vertex] for v in adjacent
        )
    total = volume.total()
    return sum(
        internal_degree[group] / total - (volume[group] / total) ** 2
        for group in volume
    )


def parse_csv_records(content: str) -> tuple[list[list[str]], int]:
    """Return the CSV records matching the header's field count, and the number rejected."""
    # Append a sentinel line to detect an unclosed quote, which would pull it into the last field.
    header, *records = filter(
        None, csv.reader(io.StringIO(f"{content}\nEND", newline="\n"))
    )
    has_unclosed_quote = records.pop() != ["END"]
    accepted = [record for record in records if len(record) == len(header)]
    return accepted, len(records) - len(accepted) + has_unclosed_quote
