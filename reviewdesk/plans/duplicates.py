"""Graph analysis of duplicate votes: conflicts, clusters and potential review savings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, expr, greatest, lag, lead, least

from reviewdesk.operators.graphs import (
    connected_components,
    find_covered_nodes,
    find_nearest_sources,
)
from reviewdesk.operators.joins import skew_join
from reviewdesk.plans.queue.reviewed import (
    PAIR_KEYS,
    get_cleared_questions,
    get_confirmed_pairs,
    reviews,
    tally_votes,
)
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables

_EDGE_COLUMNS = ["query_question_uuid AS src", "document_question_uuid AS dst"]


def _get_duplicate_edges(votes: DataFrame) -> DataFrame:
    return get_confirmed_pairs(votes).selectExpr(*_EDGE_COLUMNS).filter("src != dst")


def duplicate_vote_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vote outcome of each ordered pair and of its reverse, to detect disagreements."""
    # Each window partition has at most two rows: a pair and its reverse.
    pair_window = Window.partitionBy(least(*PAIR_KEYS), greatest(*PAIR_KEYS)).orderBy(
        *PAIR_KEYS
    )
    reverse_outcome = coalesce(
        expr("IF(query_question_uuid = document_question_uuid, outcome, NULL)"),
        lag("outcome").over(pair_window),
        lead("outcome").over(pair_window),
    )
    tallies = tally_votes(open_tables(spark, source).votes).drop("had_first_vote")
    return tallies.withColumn("reverse_outcome", reverse_outcome)


def duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster confirmed duplicates into connected components, each labelled by its smallest ID."""
    return connected_components(
        _get_duplicate_edges(open_tables(spark, source).votes)
    ).selectExpr(
        "node AS question_uuid", "component AS cluster_uuid", "size AS cluster_size"
    )


def duplicate_cluster_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs that were voted non-duplicates but share a cluster, and so need another vote."""
    tables = open_tables(spark, source)
    clusters = duplicate_clusters(spark, tables)
    query_col, document_col = PAIR_KEYS
    rejected_pairs = tally_votes(tables.votes).filter(
        f"no_votes > 0 AND outcome != 'confirmed' AND {query_col} != {document_col}"
    )
    clustered_pairs = skew_join(
        rejected_pairs.select(*PAIR_KEYS),
        clusters.withColumnRenamed("question_uuid", query_col),
        [query_col],
        "inner",
    )
    members = clusters.withColumnRenamed("question_uuid", document_col)
    conflicts = materialize(
        skew_join(
            clustered_pairs, members, [document_col, "cluster_uuid"], "left_semi"
        ),
        "conflicts",
    )
    totals = conflicts.groupBy("cluster_uuid").agg(
        expr("count(*) AS cluster_conflicts")
    )
    return skew_join(conflicts, totals, ["cluster_uuid"], "inner").select(
        *PAIR_KEYS, "cluster_uuid", "cluster_size", "cluster_conflicts"
    )


def assessed_transitive(spark: SparkSession, source: Source) -> DataFrame:
    """Count hops from each question to the nearest reviewed one in the confirmed-duplicate graph.

    The queue follows only one hop, so rows with more hops show what a deeper traversal would save.
    """
    tables = open_tables(spark, source)
    reviewed = reviews(tables.assessments).selectExpr("question_uuid AS node")
    return find_nearest_sources(
        _get_duplicate_edges(tables.votes), reviewed
    ).selectExpr("node AS question_uuid", "hops", "origin AS reviewed_uuid")


def review_cover_set(spark: SparkSession, source: Source) -> DataFrame:
    """Select uncleared questions to review so that all the others are cleared as duplicates.

    Questions are ``picked`` greedily by descending popularity, skipping direct duplicates of those
    already picked. ``covered_by`` is the picked question whose review will clear the row.
    """
    tables = open_tables(spark, source)
    cleared = get_cleared_questions(tables).selectExpr("question_uuid AS uuid")
    # Smaller structs have higher priority: popularity descending (nulls first), then ID.
    uncleared = materialize(
        tables.questions.join(cleared, "uuid", "left_anti").selectExpr(
            "uuid", "struct(-bigint(popularity) AS demand, uuid) AS rank"
        ),
        "waiting",
    )
    ranked_edges = _get_duplicate_edges(tables.votes)
    for endpoint in ("src", "dst"):
        ranked_edges = skew_join(
            ranked_edges,
            uncleared.toDF(endpoint, f"{endpoint}_rank"),
            [endpoint],
            "inner",
        )
    directed_edges = materialize(
        ranked_edges.selectExpr(
            "least(src_rank, dst_rank) AS better",
            "least(src_rank, dst_rank).uuid AS src",
            "greatest(src_rank, dst_rank).uuid AS dst",
        ),
        "edges",
    )
    covered_by = (
        skew_join(
            directed_edges,
            find_covered_nodes(directed_edges).toDF("src"),
            ["src"],
            "left_anti",
        )
        .groupBy(expr("dst AS uuid"))
        .agg(expr("min(better).uuid AS cover"))
    )
    return uncleared.join(covered_by, "uuid", "left").selectExpr(
        "uuid", "cover IS NULL AS picked", "coalesce(cover, uuid) AS covered_by"
    )
