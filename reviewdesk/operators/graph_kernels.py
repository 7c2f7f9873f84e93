"""Executor-side kernels for the graph operators, each processing a bounded number of edges."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from graphlib import TopologicalSorter

import numpy as np
import pandas as pd


def _build_adjacency_list(
    sources: pd.Series, targets: pd.Series
) -> defaultdict[str, list[str]]:
    neighbours = defaultdict(list)
    for source, target in zip(sources, targets):
        neighbours[source].append(target)
    return neighbours


def label_components(edge_index: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component.

    Nodes are indexed from 0, and ``edge_index`` has shape ``(2, n_edges)``.
    """
    root = np.arange(n_nodes)
    while edge_index.size:
        np.minimum.at(root, edge_index.max(axis=0), edge_index.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edge_index = root[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return root


def propose_leaders(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield a candidate ``leader`` for each ``node`` in every batch of up to ``limit`` edges.

    The leader is the node with the lowest hash (``lot``) in the same component of the batch.
    """
    for edges in _rebatch(batches, limit):
        codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.append(edges["src_lot"], edges["dst_lot"])
        hash_order = np.argsort(hashes)
        rank = np.argsort(hash_order)
        leader = hash_order[
            label_components(rank[codes].reshape(2, -1), len(nodes))[rank]
        ]
        yield pd.DataFrame(
            {"node": nodes, "lot": hashes[leader], "leader": nodes[leader]}
        )


def _rebatch(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Regroup the input into batches of ``limit`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch], ignore_index=True)
        while len(buffer) > limit:
            yield buffer[:limit]
            buffer = buffer[limit:]
    if buffer is not None:
        yield buffer


def shorten_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra over ``edges`` from every ``src`` with ``hops`` and ``origin``."""
    successors = _build_adjacency_list(edges["src"], edges["dst"])
    frontier = edges.dropna(subset=["hops"])
    heap = list(
        zip(frontier["hops"].astype(int) + 1, frontier["origin"], frontier["dst"])
    )
    heapq.heapify(heap)
    visited: dict[str, tuple[str, int, str]] = {}
    while heap:
        hops, origin, node = heapq.heappop(heap)
        if node not in visited:
            visited[node] = (node, hops, origin)
            for target in successors[node]:
                heapq.heappush(heap, (hops + 1, origin, target))
    return pd.DataFrame(list(visited.values()), columns=["node", "hops", "origin"])


def find_covered(edges: pd.DataFrame) -> pd.DataFrame:
    """Return the nodes known to have a selected predecessor, given a subset of a DAG's edges.

    ``outranked_by`` is the in-degree of ``src`` in the full graph. A node is selected if all
    of its predecessors are present in this subset and covered.
    """
    predecessors = _build_adjacency_list(edges["dst"], edges["src"])
    in_degree = dict(zip(edges["src"], edges["outranked_by"]))
    selected: set[str] = set()
    covered: set[str] = set()
    for node in TopologicalSorter(predecessors).static_order():
        parents = predecessors.get(node, ())
        if not selected.isdisjoint(parents):
            covered.add(node)
        elif covered.issuperset(parents) and len(parents) == in_degree.get(node):
            selected.add(node)
    return pd.DataFrame(sorted(covered), columns=["node"])
