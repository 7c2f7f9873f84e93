"""Lookups on assessments and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, desc_nulls_first, expr, isnull, when

from reviewdesk.functions.days import business_month
from reviewdesk.functions.feedback import is_negative
from reviewdesk.functions.scores import fixed_quota, review_label
from reviewdesk.functions.statuses import is_imported
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import first_row_per_group, add_row_number
from reviewdesk.plans.queue.quotas import flag_cleared, sample_fraction
from reviewdesk.plans.queue.reviewed import (
    get_cleared_questions,
    reviews,
    with_assessor_names,
)
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables


def distinct_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated review verdicts for each author and question."""
    return reviews(open_tables(spark, source).assessments).distinct()


def named_assessments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all assessments, with the author's name where a matching account exists."""
    tables = open_tables(spark, source)
    return with_assessor_names(tables.assessments, tables.staff)


def scores_by_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly mean correctness scores for imported and staff-written answers."""
    score = col("correctness_score")
    return (
        open_tables(spark, source)
        .questions.groupBy(business_month("created_at").alias("month"))
        .agg(
            avg(when(is_imported(), score)).alias("imported"),
            avg(when(~is_imported(), score)).alias("written"),
        )
    )


def monthly_review_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Count questions per month and review label (checked, edited or neither)."""
    return (
        open_tables(spark, source)
        .questions.groupBy(
            business_month("created_at").alias("month"),
            review_label().alias("assessing"),
        )
        .agg(expr("count(*) AS questions"))
    )


def question_mistakes(
    spark: SparkSession,
    source: Source,
    correctness_weight: float = QueuePolicy.correctness_weight,
) -> DataFrame:
    """Compute the error (100 minus the weighted score) for each question with both scores."""
    weighted_score = col("correctness_score") * correctness_weight
    weighted_score += col("design_score") * (1 - correctness_weight)
    errors = open_tables(spark, source).questions.select(
        "uuid", (100 - weighted_score).alias("mistake")
    )
    return errors.dropna()


def weak_popular_answers(
    spark: SparkSession, source: Source, below: int = 70
) -> DataFrame:
    """Return popular questions with low correctness scores, to prioritise for rewriting."""
    questions = open_tables(spark, source).questions
    low_scoring = questions.filter(
        (col("correctness_score") < below) & (col("popularity") > 0)
    )
    return low_scoring.select("uuid", "assignee", "popularity", "correctness_score")


def half_scored_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return questions where exactly one of the two scores is null."""
    questions = open_tables(spark, source).questions
    partially_scored = questions.filter(
        isnull("correctness_score") != isnull("design_score")
    )
    return partially_scored.select("uuid", "correctness_score", "design_score")


def blank_review_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return answered, unscored questions with blank score columns for offline review."""
    return (
        open_tables(spark, source)
        .questions.filter("status = 'answered' AND correctness_score IS NULL")
        .selectExpr("uuid", "body_searchable", "'' AS correctness", "'' AS design")
    )


def troubled_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct IDs of questions that were returned, rejected or rated negatively."""
    tables = open_tables(spark, source)
    returned = tables.statuses.filter("status = 'returned'").select("question_uuid")
    rejected = tables.assessments.filter("assessor_status = 'rejected'").select(
        "question_uuid"
    )
    downvoted = tables.feedback.filter(is_negative()).select("cms_question_uuid")
    return returned.union(rejected).union(downvoted).dropna().distinct()


def clearance_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many popular and troubled questions were reviewed or cleared as duplicates."""
    tables = open_tables(spark, source)
    cleared = materialize(get_cleared_questions(tables), "cleared")

    def summarise(label: str, questions: DataFrame) -> DataFrame:
        return flag_cleared(questions, cleared).selectExpr(
            f"'{label}' AS selection",
            "count(*) AS questions",
            "count_if(reviewed) AS reviewed",
            "count_if(cleared AND NOT reviewed) AS duplicate_reviewed",
        )

    popular = tables.questions.filter("popularity > 0").selectExpr(
        "uuid AS question_uuid"
    )
    return summarise("popular", popular).union(
        summarise("troubled", troubled_questions(spark, tables))
    )


def current_error_rates(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the expected error rate per assignee and role as of their latest working day."""
    rates = sample_fraction(spark, source, policy).drop("qty_solved", "fraction")
    return first_row_per_group(rates, ["assignee", "role"], [desc("day")])


def second_opinion_picks(
    spark: SparkSession, source: Source, share: float = 0.1
) -> DataFrame:
    """Select the most popular ``share`` of each assessor's reviewed questions for a second review."""
    tables = open_tables(spark, source)
    reviewed = (
        reviews(tables.assessments)
        .select("author_uuid", "question_uuid")
        .dropna()
        .distinct()
    )
    popularity = tables.questions.selectExpr("uuid AS question_uuid", "popularity")
    reviewed = materialize(
        skew_join(reviewed, popularity, ["question_uuid"], "inner"), "reviews"
    )
    totals = reviewed.groupBy("author_uuid").agg(expr("count(*) AS total_solved"))
    order_by = [desc_nulls_first("popularity"), "question_uuid"]
    ranked = add_row_number(reviewed, ["author_uuid"], order_by, "num")
    return (
        skew_join(ranked, totals, ["author_uuid"], "inner")
        .filter(col("num") <= fixed_quota(share))
        .select("author_uuid", "question_uuid", "num")
    )
