"""Tests for graph operators against brute-force references on path, cycle, star and random graphs."""

import random
from itertools import pairwise

import pytest

from reviewdesk.operators import graphs
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, session_settings


def make_path_edges(prefix, length):
    return list(pairwise(f"{prefix}{i:04d}" for i in range(length)))


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(4)
    random_edges = [
        tuple(f"r{n:04d}" for n in rng.sample(range(40), 2)) for _ in range(45)
    ]
    star_edges = [("я-hub", f"leaf{i}") for i in range(30)]
    cycle_edges = [*make_path_edges("c", 5), ("c0004", "c0000")]
    return (
        random_edges
        + random_edges[:5]
        + star_edges
        + cycle_edges
        + make_path_edges("long", 18)
        + make_path_edges("short", 7)
    )


def test_connected_components(spark, edges, either_strategy):
    adjacency = brute_force.build_adjacency(edges)
    reachable = {
        node: brute_force.shortest_distances(node, adjacency) for node in adjacency
    }
    actual = collect_rows(graphs.connected_components(create_edges_df(spark, edges)))
    assert_same_rows(
        actual,
        [(node, min(reachable[node]), len(reachable[node])) for node in reachable],
    )


def test_find_nearest_sources(spark, edges, either_strategy):
    sources = "r0001 r0002 r0002 r0030 long0000 short0000 c0000 c0002 lone".split()
    sources_df = spark.createDataFrame([(source,) for source in sources], "node string")
    actual = collect_rows(
        graphs.find_nearest_sources(create_edges_df(spark, edges), sources_df)
    )
    assert_same_rows(actual, brute_force.nearest_sources(edges, sources))


def test_find_covered_nodes(spark, edges, either_strategy):
    oriented_edges_df = create_edges_df(spark, [tuple(sorted(edge)) for edge in edges])
    cover_by_node = brute_force.greedy_cover(
        edges, sorted(brute_force.build_adjacency(edges))
    )
    expected = [(node,) for node, cover in cover_by_node.items() if cover != node]
    assert_same_rows(
        collect_rows(graphs.find_covered_nodes(oriented_edges_df)), expected
    )


@pytest.fixture
def stored(monkeypatch):
    """Record the label of every DataFrame that the graph operators materialize."""
    labels = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, label: labels.append(label) or original_materialize(df, label),
    )
    return labels


def test_long_paths_that_each_fit_in_a_block_take_one_pass(spark, stored):
    edges = [edge for prefix in "abcde" for edge in make_path_edges(prefix, 1000)]
    sources = [f"{prefix}0000" for prefix in "abcde"]
    with session_settings(spark, {graphs.EDGES_PER_TASK_KEY: "2500"}):
        sources_df = spark.createDataFrame(
            [(source,) for source in sources], "node string"
        )
        actual = collect_rows(
            graphs.find_nearest_sources(create_edges_df(spark, edges), sources_df)
        )
    assert_same_rows(actual, brute_force.nearest_sources(edges, sources))
    assert stored.count("paths") == 2 and len(stored) < 30


def test_multi_block_path_takes_one_pass_per_block_not_per_edge(spark, stored):
    edges = make_path_edges("n", 300)
    with session_settings(spark, {graphs.EDGES_PER_TASK_KEY: "200"}):
        sources_df = spark.createDataFrame([("n0000",)], "node string")
        nearest = collect_rows(
            graphs.find_nearest_sources(create_edges_df(spark, edges), sources_df)
        )
        covered = collect_rows(graphs.find_covered_nodes(create_edges_df(spark, edges)))
    assert_same_rows(nearest, brute_force.nearest_sources(edges, ["n0000"]))
    assert_same_rows(covered, [(f"n{i:04d}",) for i in range(1, 300, 2)])
    assert 2 < stored.count("paths") < 15 and 2 < stored.count("covered") < 15
