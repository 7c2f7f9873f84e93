"""Jaccard similarity self-join on word shingle sets, with no false negatives.

Words are split on ASCII whitespace with A-Z lowercased, and each shingle is represented by its
64-bit hash. Identical sets are deduplicated into one node. Distinct sets become candidates if they
share a PartEnum signature from :mod:`reviewdesk.llm.shingle_keys`, and are linked only after
verification against their exact intersection size.

The smallest node with a given signature is its *leader*, and all nodes that share a signature with
a leader form its *canopy*. A set is shuffled once per canopy rather than per signature or pair.
Canopies are split into partitions of bounded size, and each task compares one pair of partitions,
a *tile*, at a time.

Finding connected components requires only a few of the links. Each node is first verified against
its most likely leaders, which merges thousands of near-duplicates with a few comparisons each.
Tiles are then built only for signatures that still span multiple components, and only to compare
nodes from different components.

Many dissimilar documents that quote the same passage can produce an oversized canopy. Counting
the shingles unique to each document prunes most of them before any tile is built.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from reviewdesk.llm.shingle_keys import keyed_sets
from reviewdesk.operators.graph_kernels import label_components
from reviewdesk.operators.graphs import connected_components
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.skew import get_shuffle_partitions
from reviewdesk.operators.windows import top_n_per_group
from reviewdesk.sources.scratch import materialize, materialize_step

# Target shingles per canopy partition. A minimum weight per set also bounds the number of sets.
PART_SHINGLES = 1 << 18
_MIN_WEIGHT = 256

_MAX_CANDIDATE_LEADERS = 2
_CELLS_PER_BATCH = 1 << 22


class JaccardJoin(NamedTuple):
    """Result of a Jaccard similarity join. Node ids are valid only within a single run.

    ``members``: ``doc_id``, ``n_shingles`` and ``node`` for each input row. Rows with identical
    shingle sets share a node.

    ``links``: one row per similar pair of nodes, with ``src < dst``, the intersection size
    ``n_shared`` and the union size ``n_either``.
    """

    members: DataFrame
    links: DataFrame


def find_similarity_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent. A text
    shorter than ``shingle_words`` is a single shingle, and a text without words is never linked.
    ``component_id`` is the smallest non-null id in the connected component, so it is null only if
    every id in the component is null.
    """
    spark = docs.sparkSession
    sets = keyed_sets(docs, shingle_words, min_percent)
    members, nodes = _deduplicate_sets(sets)
    with materialize_step(spark, "led-groups") as store:
        components = store(
            connected_components(_link_to_leaders(nodes, sets, min_percent))
        )
    with materialize_step(spark, "groups") as store:
        canopies = _prune_canopies(
            _with_component(nodes, components), sets, min_percent
        )
        hub_pairs = canopies.filter("hub != node").selectExpr(
            "hub AS src", "node AS dst"
        )
        if not hub_pairs.isEmpty():
            components = _merge_components(
                components, _verify_pairs(hub_pairs.distinct(), sets, min_percent)
            )
            canopies = materialize(
                _with_component(canopies.drop("component"), components), "canopies"
            )
        cross_component_links = _tiles(canopies, sets).applyInArrow(
            lambda tile: _connect_tile_groups(min_percent, tile), "src long, dst long"
        )
        components = store(_merge_components(components, cross_component_links))
    members = materialize(_with_component(members, components), "members")
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, ["component"], "inner").select(
        "doc_id", "n_shingles", "component_id"
    )


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> JaccardJoin:
    """Return all similar pairs, using the same criteria as :func:`find_similarity_groups`.

    The output can be large when there are many near-duplicates.
    """
    sets = keyed_sets(docs, shingle_words, min_percent)
    members, nodes = _deduplicate_sets(sets)
    canopies = _prune_canopies(
        nodes.withColumn("component", col("node")), sets, min_percent
    )
    links = _tiles(canopies, sets).applyInArrow(
        lambda tile: _find_similar_pairs(min_percent, tile),
        "src long, dst long, n_shared long, n_either long",
    )
    return JaccardJoin(members, links.distinct())


def count_links(join: JaccardJoin) -> DataFrame:
    """Return the join's ``members`` with ``n_links``, the number of other rows similar to each.

    The count includes rows with identical sets, duplicate rows and null ids; a row without words
    gets 0. Each link is weighted by the neighbouring node's row count, so duplicates are never
    expanded into pairs.
    """
    members = materialize(join.members, "members")
    row_counts = members.groupBy("node").agg(count("*").alias("n_rows"))
    directed_links = join.links.selectExpr(
        "stack(2, src, dst, dst, src) AS (near, node)"
    )
    link_counts = (
        skew_join(directed_links, row_counts, ["node"], "inner")
        .selectExpr("near AS node", "n_rows")
        .union(row_counts.selectExpr("node", "n_rows - 1"))
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n_links"))
    )
    return skew_join(members, link_counts, ["node"], "inner").select(
        *members.columns, "n_links"
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each row to a canonical node, the smallest one with an identical set.

    Return the mapped rows and the canonical nodes that have signature keys.
    """
    canonical_nodes = (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("node").alias("first"))
    )
    members = skew_join(sets, canonical_nodes, ["digest"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, node) AS node"
    )
    with materialize_step(sets.sparkSession, "nodes") as store:
        return members, store(
            sets.filter("size(keys) > 0")
            .join(canonical_nodes.selectExpr("first AS node"), "node", "left_semi")
            .select("node", "keys", "n_shingles")
        )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(rows, components.select("node", "component"), ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(links.union(components.select("node", "component")))


def _with_shingles(rows: DataFrame, sets: DataFrame, node: str, name: str) -> DataFrame:
    node_shingles = sets.filter("size(shingles) > 0").selectExpr(
        f"node AS {node}", f"shingles AS {name}"
    )
    return skew_join(rows, node_shingles, [node], "inner")


def _build_canopies(nodes: DataFrame) -> DataFrame:
    """Count keys per node and ``leader``, using only keys that span multiple components."""
    postings = nodes.selectExpr(
        "node", "component", "n_shingles", "explode(keys) AS key"
    )
    leaders = (
        postings.groupBy("key")
        .agg(
            F.min("node").alias("leader"),
            expr("min(component) < max(component) AS spans"),
        )
        .filter("spans")
    )
    postings_with_leader = skew_join(postings, leaders, ["key"], "inner")
    return postings_with_leader.groupBy(
        "leader", "node", "component", "n_shingles"
    ).count()


def _link_to_leaders(nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return verified links between each node and the leaders it shares the most keys with."""
    candidates = _build_canopies(nodes.withColumn("component", col("node"))).filter(
        "leader < node"
    )
    pairs = top_n_per_group(
        candidates,
        ["node"],
        [desc("count"), "leader"],
        _MAX_CANDIDATE_LEADERS,
        "choice",
    )
    return _verify_pairs(
        pairs.selectExpr("leader AS src", "node AS dst"), sets, min_percent
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    pairs = _with_shingles(
        _with_shingles(pairs, sets, "dst", "own"), sets, "src", "other"
    )
    n_shared = "size(array_intersect(own, other))"
    is_similar = f"{100 + min_percent}L * {n_shared} >= {min_percent}L * (size(own) + size(other))"
    return pairs.filter(is_similar).select("src", "dst")


def _plan_tile_layouts(canopies: DataFrame) -> DataFrame:
    """Compute the partition counts for each ``leader``'s canopy.

    ``heaviest`` is the largest component by weight, ``n_inner`` is its partition count, and
    ``n_outer`` is the partition count for the remaining components.
    """
    return (
        canopies.groupBy("leader", "component")
        .agg(expr(f"sum(greatest(n_shingles, {_MIN_WEIGHT})) AS weight"))
        .groupBy("leader")
        .agg(
            expr("max(struct(weight, component)) AS inner"),
            F.sum("weight").alias("total"),
        )
        .selectExpr(
            "leader",
            "inner.component AS heaviest",
            f"ceil(inner.weight / {PART_SHINGLES}) AS n_inner",
            f"ceil((total - inner.weight) / {PART_SHINGLES}) AS n_outer",
        )
        .filter("n_outer > 0")
    )


def _prune_canopies(nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Materialize the canopies, pruning nodes that cannot match within an oversized canopy.

    A set's *slack* is its share of the symmetric difference allowed by the threshold, minus its
    unique shingles. The slacks of two similar sets sum to at least zero, so a node is kept only if
    this holds against the canopy's ``hub``, the node with the most slack. The hub is also the
    node's most likely match.
    """
    canopies = materialize(_build_canopies(nodes), "canopies")
    oversized_leaders = materialize(
        _plan_tile_layouts(canopies).filter("n_outer > 1").select("leader"), "crowds"
    )
    if oversized_leaders.isEmpty():
        return canopies.withColumn("hub", lit(None).cast("long"))
    oversized_canopies = skew_join(canopies, oversized_leaders, ["leader"], "left_semi")
    unique_shingle_counts = (
        _with_shingles(
            oversized_canopies.select("node").distinct(), sets, "node", "shingles"
        )
        .selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_alone"))
    )
    slack = expr(
        f"{100 - min_percent} * n_shingles - {100 + min_percent} * coalesce(n_alone, 0)"
    )
    with_slack = skew_join(
        oversized_canopies, unique_shingle_counts, ["node"], "left"
    ).withColumn("slack", slack)
    with_slack = materialize(with_slack, "slacks")
    hubs = with_slack.groupBy("leader").agg(expr("max(struct(slack, node)) AS best"))
    candidates = skew_join(with_slack, hubs, ["leader"], "inner").filter(
        "slack + best.slack >= 0"
    )
    pruned = candidates.selectExpr(*canopies.columns, "best.node AS hub").unionByName(
        skew_join(canopies, oversized_leaders, ["leader"], "left_anti"),
        allowMissingColumns=True,
    )
    return materialize(pruned, "canopies")


def _tiles(canopies: DataFrame, sets: DataFrame) -> GroupedData:
    """Group nodes and their ``shingles`` into tiles that cover all cross-component candidates.

    A canopy's largest component fills its *inner* partitions, which need not be compared with
    each other.
    """
    inner_partition = "n_outer + pmod(xxhash64(node), n_inner)"
    outer_partition = "pmod(xxhash64(node), n_outer)"
    partitioned = skew_join(
        canopies, _plan_tile_layouts(canopies), ["leader"], "inner"
    ).selectExpr(
        "leader",
        "node",
        "component",
        f"if(component = heaviest, {inner_partition}, {outer_partition}) AS part",
        "if(component = heaviest, n_outer, n_outer + n_inner) AS n_met",
    )
    tile_key = expr(
        "struct(leader, least(part, met) AS across, greatest(part, met) AS down)"
    )
    return (
        _with_shingles(partitioned, sets, "node", "shingles")
        .withColumn("met", expr("explode(array_remove(sequence(0, n_met - 1), part))"))
        .select(tile_key.alias("tile"), "component", "shingles")
        .repartition(get_shuffle_partitions(sets), "tile")
        .groupBy("tile")
    )


def _find_similar_pairs(min_percent: int, tile: pa.Table) -> pa.Table:
    """Return a tile's similar cross-component pairs, with component ids as ``src`` and ``dst``."""
    components = tile["component"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    n_shared = _count_intersections(shingles.flatten().to_numpy(), sizes)
    n_union = sizes[:, None] + sizes - n_shared
    is_similar = (100 * n_shared >= min_percent * n_union) & (
        components[:, None] < components
    )
    endpoints = (components[indices] for indices in np.nonzero(is_similar))
    column_names = ["src", "dst", "n_shared", "n_either"]
    return pa.table(
        [*endpoints, n_shared[is_similar], n_union[is_similar]], column_names
    )


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as ``incidence @ incidence.T``, in column batches."""
    order = np.argsort(elements)
    equals_next = np.diff(elements[order]) == 0
    is_duplicate = np.append(False, equals_next)
    is_shared = is_duplicate | np.append(equals_next, False)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    counts = np.zeros((len(sizes),) * 2, np.int64)
    batch_width = _CELLS_PER_BATCH // len(sizes)
    for start in range(0, columns.max(initial=-1) + 1, batch_width):
        batch = slice(*np.searchsorted(columns, [start, start + batch_width]))
        incidence = np.zeros((len(sizes), columns[batch][-1] + 1 - start), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _connect_tile_groups(min_percent: int, tile: pa.Table) -> pa.Table:
    """Return one edge from each component to the smallest one it is connected to in the tile."""
    links = _find_similar_pairs(min_percent, tile)
    components, endpoints = np.unique(
        np.append(links["src"], links["dst"]), return_inverse=True
    )
    roots = components[label_components(endpoints.reshape(2, -1), len(components))]
    return pa.table(
        {"src": components[components != roots], "dst": roots[components != roots]}
    )
