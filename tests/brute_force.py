"""Brute-force reference implementations of the graph algorithms."""

from collections import defaultdict


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return neighbours


def shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def nearest_sources(edges, sources):
    """Return (node, hops, nearest source) tuples, using a separate BFS from each source."""
    neighbours = build_adjacency(edges)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source, neighbours).items():
            candidates_by_node[node].append((hops, source))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]


def greedy_cover(edges, ranked_nodes):
    """Select nodes greedily in rank order and map each node to the selected node that covers it."""
    neighbours = build_adjacency(edges)
    selected_ranks = {}
    covered_by = {}
    for rank, node in enumerate(ranked_nodes):
        covering_nodes = [
            neighbour for neighbour in neighbours[node] if neighbour in selected_ranks
        ]
        covered_by[node] = min(covering_nodes, key=selected_ranks.get, default=node)
        if not covering_nodes:
            selected_ranks[node] = rank
    return covered_by
