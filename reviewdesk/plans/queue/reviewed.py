"""Identify cleared questions: reviewed questions and their confirmed duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.tables import Source, Tables, open_tables

PAIR_KEYS = ["query_question_uuid", "document_question_uuid"]


def reviews(assessments: DataFrame) -> DataFrame:
    """Return assessments that record a verdict on a question, excluding those only opened."""
    return assessments.filter(
        "assessor_status IS NOT NULL AND question_uuid IS NOT NULL"
    )


def get_reviewed_questions(assessments: DataFrame) -> DataFrame:
    """Return the distinct ``question_uuid`` values that have a review."""
    return reviews(assessments).select("question_uuid").distinct()


def with_assessor_names(assessments: DataFrame, staff: DataFrame) -> DataFrame:
    """Add an ``assessor`` column with the author's account name, or null if unknown."""
    assessor_names = staff.selectExpr("uuid AS author_uuid", "name AS assessor")
    return skew_join(assessments, assessor_names, ["author_uuid"], "left")


def tally_votes(votes: DataFrame) -> DataFrame:
    """Aggregate votes to one row per ordered pair, with vote counts and an ``outcome``.

    Only a first-round yes vote can confirm a pair, and only a no vote in a later round can
    overturn it. A null ``vote_order`` is treated as the first round.
    """
    tallies = (
        votes.filter(
            "query_question_uuid IS NOT NULL AND document_question_uuid IS NOT NULL"
        )
        .fillna({"vote_order": 1})
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("count_if(relevance = 1) AS yes_votes"),
            expr("count_if(relevance = 0) AS no_votes"),
            expr("max(vote_order) AS last_round"),
            expr("bool_or(relevance IN (0, 1) AND vote_order = 1) AS had_first_vote"),
            expr("bool_or(relevance = 1 AND vote_order = 1) AS proposed"),
            expr("bool_or(relevance = 0 AND vote_order > 1) AS vetoed"),
        )
    )
    return tallies.selectExpr(
        "* EXCEPT (proposed, vetoed)",
        """CASE WHEN proposed AND vetoed THEN 'overturned'
                WHEN proposed THEN 'confirmed'
                WHEN no_votes > 0 THEN 'rejected'
                ELSE 'undecided' END AS outcome""",
    )


def get_confirmed_pairs(votes: DataFrame) -> DataFrame:
    """Return the ordered question pairs confirmed as duplicates."""
    return tally_votes(votes).filter("outcome = 'confirmed'").select(*PAIR_KEYS)


def get_direct_duplicates(votes: DataFrame) -> DataFrame:
    """Return confirmed pairs in both directions, as (``question_uuid``, ``duplicate``) rows."""
    return get_confirmed_pairs(votes).selectExpr(
        """stack(2, query_question_uuid, document_question_uuid,
                    document_question_uuid, query_question_uuid) AS (question_uuid, duplicate)"""
    )


def get_cleared_questions(tables: Tables) -> DataFrame:
    """Return each ``question_uuid`` that needs no review, and whether it was itself ``reviewed``.

    A review propagates one hop across a confirmed pair, in either direction; it is not transitive.
    """
    return propagate_reviews_to_duplicates(
        get_reviewed_questions(tables.assessments), get_direct_duplicates(tables.votes)
    )


def propagate_reviews_to_duplicates(
    reviewed: DataFrame, duplicate_pairs: DataFrame
) -> DataFrame:
    """Return cleared questions, given ``reviewed`` and the :func:`get_direct_duplicates` pairs."""
    duplicates = skew_join(duplicate_pairs, reviewed, ["question_uuid"], "left_semi")
    return (
        reviewed.selectExpr("question_uuid", "true AS reviewed")
        .union(duplicates.selectExpr("duplicate", "false"))
        .groupBy("question_uuid")
        .agg(expr("bool_or(reviewed) AS reviewed"))
    )


def assessed_direct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the questions that an assessor has reviewed. Only these count towards quotas."""
    return get_reviewed_questions(open_tables(spark, source).assessments)


def confirmed_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return ordered question pairs voted duplicates in the first round and never overturned."""
    return get_confirmed_pairs(open_tables(spark, source).votes)


def assessed_extended(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviewed questions and their direct confirmed duplicates, which the queue excludes."""
    return get_cleared_questions(open_tables(spark, source)).select("question_uuid")
