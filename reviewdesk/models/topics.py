"""Spherical k-means over TF-IDF vectors, with vectors and centroids stored as one row per term.

The vocabulary is never collected, so its size is unbounded. Weights are integers and initial
centroid candidates are sampled by hash, so the clusters do not depend on input partitioning.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    desc,
    expr,
    lit,
    sqrt,
    xxhash64,
)

from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import top_n_per_group
from reviewdesk.sources.scratch import materialize

_KEYWORDS_PER_THEME = 5

# Number of texts sampled per theme; the most representative become the initial centroids.
_CANDIDATES_PER_THEME = 25

# The L2 norm of a unit vector in fixed-point representation.
_FIXED_POINT_SCALE = 1_000_000


def find_themes(
    texts: DataFrame, num_themes: int, seed: int, max_iterations: int
) -> DataFrame:
    """Return ``theme`` and ``keywords`` for each ``text_id`` that shares a term with another.

    ``texts`` has one row per ``text_id``, with its distinct ``terms`` and its ``copies``. The
    centroids are updated to their cluster's mean at most ``max_iterations`` times.
    """
    vectors = materialize(_build_unit_vectors(texts), "vectors")
    centroid_ids = _select_initial_centroids(vectors, num_themes, seed)
    position = array_position(lit(centroid_ids).cast("array<string>"), col("text_id"))
    members = vectors.withColumn("theme", position.cast("int") - 1).filter("theme >= 0")
    checksum = None
    for _ in range(max_iterations + 1):
        assignments = materialize(
            _assign_nearest_centroid(vectors, _compute_centroids(members)), "themes"
        )
        members = vectors.join(assignments, "text_id")
        prev_checksum = checksum
        checksum = assignments.selectExpr("bit_xor(xxhash64(*))").first()[0]
        if checksum == prev_checksum:
            break
    return skew_join(assignments, _extract_keywords(members), ["theme"], "inner")


def _build_unit_vectors(texts: DataFrame) -> DataFrame:
    """Return L2-normalised TF-IDF vectors as ``text_id``, ``copies``, ``term`` and ``weight``.

    Only terms with a document frequency of at least two are included.
    """
    num_texts = texts.selectExpr("sum(copies)").first()[0] or 0
    terms = texts.selectExpr("text_id", "copies", "explode(terms) AS term")
    idf = (
        terms.groupBy("term")
        .agg(expr("sum(copies) AS texts"))
        .filter("texts > 1")
        .selectExpr("term", f"ceil(1000 * ln({num_texts + 1} / texts)) AS rarity")
    )
    norm = sqrt(F.sum(expr("rarity * rarity")).over(Window.partitionBy("text_id")))
    return skew_join(terms, idf, ["term"], "inner").select(
        "text_id",
        "copies",
        "term",
        ceil(_FIXED_POINT_SCALE * col("rarity") / norm).alias("weight"),
    )


def _select_initial_centroids(
    vectors: DataFrame, num_themes: int, seed: int
) -> list[str]:
    """Greedily select text ids from a hash-based sample to use as the initial centroids.

    Each step adds the candidate that most increases the sample's total similarity to its
    nearest centroids.
    """
    shuffled_ids = (
        vectors.select("text_id").distinct().orderBy(xxhash64(lit(seed), "text_id"))
    )
    ids = [row.text_id for row in shuffled_ids.take(_CANDIDATES_PER_THEME * num_themes)]
    candidates = vectors.filter(col("text_id").isin(ids))
    dot_products = (
        candidates.join(
            candidates.selectExpr("term", "text_id AS other", "weight AS other_weight"),
            "term",
        )
        .groupBy("text_id", "other")
        .agg(expr("sum(weight * other_weight)"))
    )
    index_by_id = {text_id: index for index, text_id in enumerate(ids)}
    similarity = np.zeros((len(ids), len(ids)), np.int64)
    for left_id, right_id, dot_product in dot_products.take(similarity.size):
        similarity[index_by_id[left_id], index_by_id[right_id]] = dot_product
    centroid_ids = []
    max_similarity = np.zeros(len(ids), np.int64)
    while (
        len(centroid_ids) < num_themes
        and (gains := np.maximum(similarity - max_similarity, 0).sum(1)).any()
    ):
        centroid_ids.append(ids[gains.argmax()])
        max_similarity = np.maximum(max_similarity, similarity[gains.argmax()])
    return centroid_ids


def _sum_term_weights(members: DataFrame) -> DataFrame:
    return members.groupBy("theme", "term").agg(expr("sum(weight * copies) AS mass"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    term_weights = _sum_term_weights(members)
    norms = term_weights.groupBy("theme").agg(
        expr("sqrt(sum(CAST(mass AS DECIMAL(19, 0)) * mass)) AS length")
    )
    return skew_join(term_weights, norms, ["theme"], "inner").selectExpr(
        "theme", "term", f"ceil({_FIXED_POINT_SCALE} * (mass / length)) AS pull"
    )


def _assign_nearest_centroid(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    return (
        skew_join(vectors, centroids, ["term"], "inner")
        .groupBy("text_id", "theme")
        .agg(expr("sum(weight * pull) AS closeness"))
        .groupBy("text_id")
        .agg(expr("min(struct(-closeness, theme)).theme AS theme"))
    )


def _extract_keywords(members: DataFrame) -> DataFrame:
    """Return each theme's top terms, ranked by weight times the theme's share of that term."""
    share = col("mass") / F.sum("mass").over(Window.partitionBy("term"))
    scored_terms = _sum_term_weights(members).withColumn("telling", col("mass") * share)
    return (
        top_n_per_group(
            scored_terms,
            ["theme"],
            [desc("telling"), "term"],
            _KEYWORDS_PER_THEME,
            "place",
        )
        .groupBy("theme")
        .agg(expr("sort_array(collect_list(struct(place, term))).term AS terms"))
        .selectExpr("theme", "array_join(terms, ', ') AS keywords")
    )
