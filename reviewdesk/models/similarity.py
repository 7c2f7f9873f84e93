"""Predict which suggested question pairs voters will confirm as duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct

from reviewdesk.functions.text import words
from reviewdesk.models.classifier import TRAINING_END, fit_and_score, split_by_time
from reviewdesk.operators.joins import skew_join
from reviewdesk.plans.queue.reviewed import PAIR_KEYS, tally_votes
from reviewdesk.sources.tables import Source, open_tables

# Computed from the distinct word counts of the shorter text, the longer text and their overlap.
_FEATURES = {
    "jaccard": "common / greatest(shorter + longer - common, 1)",
    "containment": "common / greatest(shorter, 1)",
    "balance": "(shorter + 1) / (longer + 1)",
    "evidence": "log1p(common)",
    "brevity": "1 / (longer + 1)",
}


def duplicate_vote_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that each post-cutoff suggested pair is confirmed as a duplicate.

    Features come from the two texts only. Pairs scoring near 0 or 1 can skip voting. Only pairs
    that had a first vote are included.
    """
    tables = open_tables(spark, source)
    query_key, document_key = PAIR_KEYS
    pairs = (
        tally_votes(tables.votes)
        .filter(f"had_first_vote AND {query_key} != {document_key}")
        .selectExpr(*PAIR_KEYS, "int(outcome = 'confirmed') AS label")
    )
    texts = tables.questions.select("uuid", "created_at", "body_searchable")
    pairs = skew_join(
        pairs, texts.toDF(query_key, "asked_at", "a"), [query_key], "inner"
    )
    pairs = skew_join(
        pairs, texts.drop("created_at").toDF(document_key, "b"), [document_key], "inner"
    )
    examples = (
        split_by_time(pairs, "asked_at", training_end)
        .withColumns({side: array_distinct(words(side)) for side in ("a", "b")})
        .selectExpr(
            "*",
            "size(array_intersect(a, b)) AS common",
            "least(size(a), size(b)) AS shorter",
            "greatest(size(a), size(b)) AS longer",
        )
        .selectExpr(
            *PAIR_KEYS,
            "label",
            "training",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    scored = fit_and_score(examples, list(_FEATURES), "probability")
    return scored.select(*PAIR_KEYS, "label", "probability")
