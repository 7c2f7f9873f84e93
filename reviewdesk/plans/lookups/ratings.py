"""Lookups on user feedback."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, lower

from reviewdesk.functions.days import UTC_OFFSET, business_day
from reviewdesk.functions.feedback import is_negative, is_quality_complaint
from reviewdesk.functions.links import question_url
from reviewdesk.operators.windows import first_row_per_group
from reviewdesk.plans.feedback import get_complaint_times
from reviewdesk.policy import LinkPrefixes
from reviewdesk.sources.tables import Source, open_tables


def dated_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Return all feedback with a business day column, as a base for dashboards."""
    return open_tables(spark, source).feedback.withColumn(
        "day", business_day("created_at")
    )


def daily_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rating count and percentage of positive ratings per business day."""
    return (
        dated_feedback(spark, source)
        .filter("score IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count(*) AS ratings"),
            expr("count_if(score = 1) / count(*) * 100 AS percent_positive"),
        )
    )


def quality_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Return negative ratings not about late answers, including those with no comment group."""
    return open_tables(spark, source).feedback.filter(is_quality_complaint())


def feedback_mentioning(
    spark: SparkSession, source: Source, keyword: str = "wrong"
) -> DataFrame:
    """Return feedback whose text contains ``keyword`` as a literal, case-insensitive substring."""
    feedback = open_tables(spark, source).feedback
    return feedback.filter(lower("user_input").contains(keyword.lower()))


def complaint_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated complaints with non-empty text, newest first."""
    with_text = (
        open_tables(spark, source)
        .feedback.filter(is_negative())
        .filter("user_input != ''")
    )
    feed = with_text.select("created_at", "cms_question_uuid", "user_input").distinct()
    return feed.orderBy(
        desc_nulls_first("created_at"), "cms_question_uuid", "user_input"
    )


def complaint_links(
    spark: SparkSession, source: Source, links: LinkPrefixes = LinkPrefixes()
) -> DataFrame:
    """Return the distinct URLs of questions with complaints, per comment group."""
    complaints = open_tables(spark, source).feedback.filter(is_negative())
    link = question_url("cms_question_uuid", links).alias("link")
    return (
        complaints.select("comment_group", link).filter("link IS NOT NULL").distinct()
    )


def complaint_deadlines(
    spark: SparkSession, source: Source, reply_hours: int = 48
) -> DataFrame:
    """Compute the support reply deadline for each complaint, in UTC and the service's local time."""
    reply_by = col("complained_at") + timedelta(hours=reply_hours)
    complaints = get_complaint_times(
        open_tables(spark, source).feedback, is_negative()
    ).distinct()
    return complaints.withColumns(
        {"reply_by": reply_by, "reply_by_local": reply_by + UTC_OFFSET}
    )


def latest_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rating for each question, breaking ties by lowest score."""
    ratings = open_tables(spark, source).feedback.select(
        "cms_question_uuid", "created_at", "score"
    )
    return first_row_per_group(
        ratings.dropna(), ["cms_question_uuid"], [desc("created_at"), "score"]
    )


def praised_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return questions with a positive rating, whose answers are candidates for reuse."""
    tables = open_tables(spark, source)
    upvoted_ids = (
        tables.feedback.filter("score = 1")
        .selectExpr("cms_question_uuid AS uuid")
        .distinct()
    )
    return tables.questions.join(upvoted_ids, "uuid", "left_semi").select(
        "uuid", "answer_id"
    )
