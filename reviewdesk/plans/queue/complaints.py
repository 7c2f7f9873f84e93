"""User complaints that add a question to the review queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reviewdesk.functions.days import in_business_day_range
from reviewdesk.functions.feedback import has_attempt, is_quality_complaint
from reviewdesk.functions.statuses import is_imported
from reviewdesk.operators.joins import skew_join
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.tables import Source, open_tables


def get_recent_complaints(feedback: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Return recent quality complaints as (uuid, attempt_uuid, created_at).

    Attempts are not yet validated against the questions table.
    """
    is_recent = in_business_day_range(
        "created_at", policy.complaint_start, offset_hours=policy.utc_offset_hours
    )
    is_eligible = is_quality_complaint() & has_attempt() & is_recent
    return (
        feedback.filter(is_eligible)
        .selectExpr("cms_question_uuid AS uuid", "attempt_uuid", "created_at")
        .filter("uuid IS NOT NULL")
    )


def get_known_attempts(questions: DataFrame) -> DataFrame:
    """Return the distinct ``attempt_uuid`` values of submitted questions."""
    return questions.filter(has_attempt()).select("attempt_uuid").distinct()


def get_latest_complaints(
    feedback: DataFrame, questions: DataFrame, policy: QueuePolicy
) -> DataFrame:
    """Return the latest complaint per question, among those whose attempt is in ``questions``."""
    complaints = skew_join(
        get_recent_complaints(feedback, policy),
        get_known_attempts(questions),
        ["attempt_uuid"],
        "left_semi",
    )
    return complaints.groupBy("uuid").agg(expr("max(created_at) AS created_at"))


def negative_feedback(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the timestamp of each question's latest complaint about answer quality.

    Complaints about lateness and complaints without a known attempt are excluded.
    """
    tables = open_tables(spark, source)
    return get_latest_complaints(tables.feedback, tables.questions, policy)


def complaints_without_imports(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the latest complaint per question, excluding answers that staff did not write.

    An answer imported with any question also counts as imported for every question that reuses it.
    """
    tables = open_tables(spark, source)
    questions = tables.questions
    answered_questions = questions.filter("answer_id IS NOT NULL")
    with_imported_answer = skew_join(
        answered_questions.select("uuid", "answer_id"),
        answered_questions.filter(is_imported()).select("answer_id").distinct(),
        ["answer_id"],
        "left_semi",
    )
    complaints = get_latest_complaints(
        tables.feedback, questions.filter(~is_imported()), policy
    )
    return complaints.join(with_imported_answer, "uuid", "left_anti")
