"""User complaint metrics and attribution to staff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, expr, try_divide

from reviewdesk.functions.days import business_week, seconds_between
from reviewdesk.functions.feedback import is_negative, is_quality_complaint
from reviewdesk.functions.scores import review_label
from reviewdesk.operators.joins import flag_matches
from reviewdesk.operators.temporal import asof_join
from reviewdesk.operators.windows import top_n_per_group
from reviewdesk.plans.queue.reviewed import reviews
from reviewdesk.sources.tables import Source, open_tables


def get_complaint_times(feedback: DataFrame, condition: Column) -> DataFrame:
    """Return non-null (question_uuid, complained_at) pairs for feedback matching ``condition``."""
    return (
        feedback.filter(condition)
        .selectExpr("cms_question_uuid AS question_uuid", "created_at AS complained_at")
        .dropna()
    )


def complaint_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each complaint to the assignee of the latest preceding answer, if any."""
    tables = open_tables(spark, source)
    answers = (
        tables.statuses.filter("status = 'answered'")
        .dropna(subset=["question_uuid", "created_at"])
        .groupBy("question_uuid", col("created_at").alias("answered_at"))
        .agg(expr("min(assignee) AS assignee"))
    )
    complaints = get_complaint_times(tables.feedback, is_negative()).distinct()
    return asof_join(
        complaints, answers, ["question_uuid"], "complained_at", "answered_at"
    ).select(
        "question_uuid",
        "complained_at",
        "assignee",
        "answered_at",
        seconds_between("answered_at", "complained_at").alias("delay_seconds"),
    )


def complaints_by_review_label(spark: SparkSession, source: Source) -> DataFrame:
    """Compute complaint rates per channel and review label, to check if users and assessors agree."""
    tables = open_tables(spark, source)
    ratings = (
        tables.feedback.filter("score IS NOT NULL")
        .groupBy(col("cms_question_uuid").alias("uuid"))
        .agg(bool_or(is_negative()).alias("rated_down"))
    )
    return (
        tables.questions.join(ratings, "uuid", "left")
        .groupBy("user_type_external", review_label().alias("assessing"))
        .agg(
            expr("count(*) AS questions"),
            expr("count(rated_down) AS rated"),
            expr("count_if(rated_down) AS complained"),
        )
        .withColumn("complaint_rate", try_divide("complained", "rated"))
    )


def top_complained_questions(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the questions with the most quality complaints per week, flagging reviewed ones."""
    tables = open_tables(spark, source)
    weekly_counts = (
        get_complaint_times(tables.feedback, is_quality_complaint())
        .distinct()
        .groupBy(business_week("complained_at").alias("week"), "question_uuid")
        .agg(expr("count(*) AS complaints"))
    )
    top_questions = top_n_per_group(
        weekly_counts, ["week"], [desc("complaints"), "question_uuid"], top, "num"
    )
    return flag_matches(
        top_questions, reviews(tables.assessments), ["question_uuid"], "reviewed"
    ).select("week", "num", "question_uuid", "complaints", "reviewed")


def reused_answer_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise complaints and review status for answers used by multiple questions.

    Reused answers bypass the review quotas, so one undetected mistake can affect many users.
    """
    tables = open_tables(spark, source)
    answered = tables.questions.filter("answer_id IS NOT NULL").selectExpr(
        "uuid AS question_uuid", "answer_id", "created_at"
    )
    complaints = get_complaint_times(tables.feedback, is_quality_complaint())
    answered = flag_matches(answered, complaints, ["question_uuid"], "complained")
    answered = flag_matches(
        answered, reviews(tables.assessments), ["question_uuid"], "reviewed"
    )
    return (
        answered.groupBy("answer_id")
        .agg(
            expr("count(*) AS questions"),
            expr("count_if(complained) AS complained"),
            expr("bool_or(reviewed) AS reviewed"),
            expr("max(created_at) AS last_asked_at"),
        )
        .filter("questions > 1")
    )
