"""Exact graph operators over an edge list with ids in ``src`` and ``dst``.

All are based on randomised contraction (Bögeholz, Brand and Todor, 2020), which merges
neighbours into clusters in a logarithmic number of iterations on any graph. The final clusters
are the connected components. Traversals use the largest size-bounded clusters as blocks and
solve each block within a task, so they need one iteration per block on a path, not per edge.

A high-degree node's edges are never collected in one task. Every iteration is materialized, so
losing an executor only recomputes the current one.
"""

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reviewdesk.operators import graph_kernels
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

# Pickle the kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_kernels)

EDGES_PER_TASK_KEY = "spark.reviewdesk.graphTaskEdges"
_DEFAULT_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest member id) and component ``size``."""
    edges = materialize(edges.select("src", "dst"), "edges")
    lower_levels = []
    # Once no node has conflicting candidate leaders, both endpoints of every edge share a leader.
    while (
        not (top_level := _find_partition_leaders(edges, seed=len(lower_levels)))
        .where("contested")
        .isEmpty()
    ):
        lower_levels.append(top_level.drop("contested"))
        edges = materialize(_contract_edges(edges, lower_levels[-1]), "edges")
    labels = top_level.selectExpr("node", "leader AS label")
    for leaders in reversed(lower_levels):
        labels = _join_on_endpoint(leaders, "leader", labels, "left").selectExpr(
            "node", "coalesce(label, leader) AS label"
        )
    labels = materialize(labels, "labels") if lower_levels else labels
    component_stats = labels.groupBy("label").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return skew_join(labels, component_stats, ["label"], "inner").drop("label")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, treating edges as undirected.

    ``origin`` is the nearest source and ``hops`` the distance to it. Ties are broken by the
    smallest source id.
    """
    blocks = _symmetrize_edges(_assign_edge_blocks(edges), "block")
    endpoints = blocks.groupBy(expr("src AS node")).agg(
        expr("min(block) < max(block) AS shared")
    )
    boundary = materialize(endpoints.where("shared").select("node"), "boundary")
    paths = (
        sources.select("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS origin")
    )
    paths = frontier = materialize(paths, "paths")
    while not frontier.isEmpty():
        candidate_paths = (
            _join_on_endpoint(blocks, "src", frontier, "left")
            .groupBy("block")
            .applyInPandas(graph_kernels.shorten_paths, paths.schema)
        )
        shortest_paths = materialize(
            paths.selectExpr("*", "false AS is_new")
            .union(candidate_paths.selectExpr("*", "true"))
            .groupBy("node")
            .agg(expr("min(struct(hops, origin, is_new)) AS best"))
            .select("node", "best.*"),
            "paths",
        )
        paths = shortest_paths.drop("is_new")
        frontier = (
            shortest_paths.where("is_new")
            .drop("is_new")
            .join(boundary, "node", "left_semi")
        )
    return paths


def find_covered_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` excluded from the greedy maximal independent set.

    Nodes are selected in rank order unless a neighbour is already selected. Every edge must
    point from the higher-ranked node to the lower-ranked one.
    """
    edges = _assign_edge_blocks(edges)
    results = [edges.selectExpr("dst AS node").where("false")]
    while not edges.isEmpty():
        in_degrees = edges.groupBy(expr("dst AS node")).agg(
            expr("count(*) AS outranked_by")
        )
        covered = materialize(
            _join_on_endpoint(edges, "src", in_degrees, "left")
            .fillna({"outranked_by": 0})
            .groupBy("block")
            .applyInPandas(graph_kernels.find_covered, results[0].schema)
            .distinct(),
            "covered",
        )
        results.append(covered)
        remaining_edges = _join_on_endpoint(edges, "dst", covered, "left_anti")
        edges = materialize(
            _join_on_endpoint(remaining_edges, "src", covered, "left_anti"), "edges"
        )
    return reduce(DataFrame.union, results)


def _get_edges_per_task(edges: DataFrame) -> int:
    return int(
        edges.sparkSession.conf.get(EDGES_PER_TASK_KEY, str(_DEFAULT_EDGES_PER_TASK))
    )


def _symmetrize_edges(edges: DataFrame, *carried: str) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *carried)


def _join_on_endpoint(
    edges: DataFrame, end: str, nodes: DataFrame, how: str
) -> DataFrame:
    return skew_join(edges, nodes.withColumnRenamed("node", end), [end], how)


def _build_contraction_levels(edges: DataFrame, loads: DataFrame) -> list[DataFrame]:
    """Contract until no edges remain, returning each level's ``node``, ``leader`` and ``load``."""
    levels = []
    while not levels or not edges.isEmpty():
        leaders = loads.join(
            _find_neighbour_leaders(edges, seed=len(levels)), "node", "left"
        )
        levels.append(materialize(leaders, "leaders"))
        edges = materialize(_contract_edges(edges, levels[-1]), "edges")
        loads = _sum_load_by_leader(levels[-1])
    return levels


def _sum_load_by_leader(level: DataFrame) -> DataFrame:
    by_leader = level.where("leader IS NOT NULL").groupBy(expr("leader AS node"))
    return by_leader.agg(expr("sum(load) AS load"))


def _find_neighbour_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hash node among itself and its neighbours."""
    src_key, dst_key = (
        f"struct(xxhash64({seed}, {end}) AS lot, {end} AS id)" for end in ("src", "dst")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy(expr("src AS node"))
        .agg(expr(f"min(least({src_key}, {dst_key})).id AS leader"))
    )


def _find_partition_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hash node reachable within one task's edges.

    This needs fewer iterations than considering only direct neighbours. The result is
    materialized, and ``contested`` flags nodes with conflicting candidate leaders.
    """
    id_type = edges.schema["src"].dataType.simpleString()
    kernel = partial(graph_kernels.propose_leaders, _get_edges_per_task(edges))
    candidate = "struct(lot, leader)"
    return materialize(
        edges.selectExpr(
            "*", *(f"xxhash64({seed}, {end}) AS {end}_lot" for end in ("src", "dst"))
        )
        .mapInPandas(kernel, f"node {id_type}, lot long, leader {id_type}")
        .groupBy("node")
        .agg(
            expr(f"min({candidate}).leader AS leader"),
            expr(f"min({candidate}) < max({candidate}) AS contested"),
        ),
        "leaders",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    src_relabelled = _join_on_endpoint(edges, "src", leaders, "inner").selectExpr(
        "leader AS other", "dst"
    )
    return (
        _join_on_endpoint(src_relabelled, "dst", leaders, "inner")
        .where("leader != other")
        .selectExpr("least(leader, other) AS src", "greatest(leader, other) AS dst")
        .distinct()
    )


def _assign_edge_blocks(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and assign each a ``block``, a group of clusters sized for about one task.

    An edge is assigned by the cluster of its ``dst``. If ``dst`` is a hub (its degree exceeds
    the per-task limit), the cluster of ``src`` is used. Edges between two hubs are hashed.
    """
    limit = _get_edges_per_task(edges)
    edges = materialize(edges.select("src", "dst").distinct(), "edges")
    clusters = materialize(_find_bounded_clusters(edges, limit), "clusters")
    labelled = edges
    for end in ("src", "dst"):
        labelled = _join_on_endpoint(
            labelled, end, clusters.withColumnRenamed("cluster", f"of_{end}"), "left"
        )
    block_expr = f"pmod(coalesce(of_dst, of_src, xxhash64(src, dst)), {edges.count() // limit + 1})"
    return materialize(
        labelled.selectExpr("src", "dst", f"{block_expr} AS block"), "blocks"
    )


def _find_bounded_clusters(edges: DataFrame, limit: int) -> DataFrame:
    """Label each ``node`` with a hash of its largest ``cluster`` of total degree <= ``limit``."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy(expr("src AS node"))
        .agg(expr("count(*) AS load"))
    )
    levels = _build_contraction_levels(edges, degrees)
    id_template = f"IF(load <= {limit}, xxhash64({{}}, node), NULL)"
    clusters = _sum_load_by_leader(levels[-1]).selectExpr(
        "node", f"{id_template.format(len(levels))} AS cluster"
    )
    for index, level in reversed(list(enumerate(levels))):
        clusters = _join_on_endpoint(level, "leader", clusters, "left").selectExpr(
            "node", f"coalesce(cluster, {id_template.format(index)}) AS cluster"
        )
    return clusters
