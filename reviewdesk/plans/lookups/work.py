"""Lookup queries on the status log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from reviewdesk.functions.days import business_day, in_business_day_range
from reviewdesk.functions.scores import fixed_quota
from reviewdesk.functions.statuses import (
    METHODIST,
    OPERATOR,
    is_closing,
    is_own_answer,
    is_reused,
)
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.temporal import flag_within_interval, compute_trailing_sums
from reviewdesk.operators.windows import top_n_per_group
from reviewdesk.plans.queue.cohorts import (
    flag_newcomer_days,
    get_methodist_days,
    add_day_number,
    to_tenure_intervals,
)
from reviewdesk.policy import NoteSearch, QueuePolicy
from reviewdesk.sources.tables import Source, Tables, open_tables

_PERSON_DAY_KEYS = ["assignee", "day"]


def _get_dated_statuses(tables: Tables) -> DataFrame:
    return tables.statuses.withColumn("day", business_day("created_at"))


def _get_daily_answers(tables: Tables, *roles: str) -> DataFrame:
    """Return distinct (assignee, day, question_uuid) rows for own answers in any of ``roles``."""
    answers = _get_dated_statuses(tables).filter(is_own_answer(*roles))
    return answers.select(*_PERSON_DAY_KEYS, "question_uuid").dropna().distinct()


def _count_daily_answers(tables: Tables, count_col: str, *roles: str) -> DataFrame:
    return (
        _get_daily_answers(tables, *roles)
        .groupBy(*_PERSON_DAY_KEYS)
        .agg(count("*").alias(count_col))
    )


def status_changes_between(
    spark: SparkSession,
    source: Source,
    first_day: date = NoteSearch.first_day,
    last_day: date = NoteSearch.last_day,
) -> DataFrame:
    """Return the status changes within an inclusive range of business days."""
    return open_tables(spark, source).statuses.filter(
        in_business_day_range("created_at", first_day, last_day)
    )


def daily_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count status changes per business day, role and status."""
    statuses = _get_dated_statuses(open_tables(spark, source))
    return statuses.groupBy("day", "assignee_role", "status").agg(
        expr("count(*) AS changes")
    )


def status_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count status changes per status and case-insensitive reason."""
    return (
        open_tables(spark, source)
        .statuses.filter("status_reason IS NOT NULL")
        .groupBy("status", expr("lower(status_reason) AS reason"))
        .agg(expr("count(*) AS changes"))
    )


def given_up_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return all failed and canceled status changes, including the assignee and reason."""
    return open_tables(spark, source).statuses.filter(
        "status IN ('failed', 'canceled')"
    )


def scored_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each logged answer to a scored question, joined with its scores."""
    tables = open_tables(spark, source)
    answers = tables.statuses.filter("status = 'answered'").drop(
        "status", "status_reason"
    )
    scored_questions = tables.questions.filter(
        "correctness_score IS NOT NULL"
    ).selectExpr("uuid AS question_uuid", "correctness_score", "design_score")
    return skew_join(answers, scored_questions, ["question_uuid"], "inner")


def reuse_per_person(spark: SparkSession, source: Source) -> DataFrame:
    """Count each assignee's distinct answered questions, in total and with a reused answer."""
    return (
        open_tables(spark, source)
        .statuses.filter("status = 'answered'")
        .groupBy("assignee")
        .agg(
            count_distinct("question_uuid").alias("answered"),
            count_distinct(when(is_reused(), col("question_uuid"))).alias("reused"),
        )
    )


def abandoned_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (question_uuid, assignee) pairs where the assignee never closed the question."""
    task_keys = ["question_uuid", "assignee"]
    statuses = open_tables(spark, source).statuses.dropna(subset=task_keys)
    assigned = statuses.filter("status = 'assigned'").select(*task_keys).distinct()
    return assigned.join(
        statuses.filter(is_closing()).select(*task_keys).distinct(),
        task_keys,
        "left_anti",
    )


def days_without_closings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which an assignee was active but closed no questions."""
    statuses = _get_dated_statuses(open_tables(spark, source)).dropna(
        subset=_PERSON_DAY_KEYS
    )
    closing_days = statuses.filter(is_closing()).select(*_PERSON_DAY_KEYS).distinct()
    return (
        statuses.select(*_PERSON_DAY_KEYS)
        .distinct()
        .join(closing_days, _PERSON_DAY_KEYS, "left_anti")
    )


def two_role_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which an assignee answered in both roles and so may have two quotas."""
    tables = open_tables(spark, source)
    methodist_counts = _count_daily_answers(tables, "as_methodist", METHODIST)
    return methodist_counts.join(
        _count_daily_answers(tables, "as_operator", OPERATOR), _PERSON_DAY_KEYS
    )


def busiest_staff(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return each day's ``top`` assignees by number of questions answered."""
    daily_counts = _count_daily_answers(
        open_tables(spark, source), "answered", METHODIST, OPERATOR
    )
    return top_n_per_group(
        daily_counts, ["day"], [desc("answered"), "assignee"], top, "num"
    )


def flat_daily_quotas(
    spark: SparkSession, source: Source, share: float = 0.4
) -> DataFrame:
    """Compute review quotas as the same fixed ``share`` of every assignee's daily answers."""
    daily_counts = _count_daily_answers(
        open_tables(spark, source), "total_solved", METHODIST, OPERATOR
    )
    return daily_counts.withColumn("need_check", fixed_quota(share))


def trailing_answer_volume(
    spark: SparkSession, source: Source, days: int = QueuePolicy.history_days
) -> DataFrame:
    """Return each assignee's daily answer count and prior ``days`` total, to detect spikes."""
    answers = _get_daily_answers(open_tables(spark, source), METHODIST, OPERATOR)
    return compute_trailing_sums(
        answers, ["assignee"], "question_uuid", [], days
    ).selectExpr(
        *_PERSON_DAY_KEYS, "items AS answered", "trailing_items AS answered_before"
    )


def methodist_working_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each methodist's active days, numbered chronologically."""
    tables = open_tables(spark, source)
    return add_day_number(get_methodist_days(tables.statuses, tables.staff))


def newcomer_day_work(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return all status changes that methodists logged on newcomer days, for their mentors."""
    tables = open_tables(spark, source)
    statuses = tables.statuses.withColumn(
        "day", business_day("created_at", policy.utc_offset_hours)
    )
    flagged = flag_newcomer_days(statuses, tables, policy)
    return flagged.filter("newcomer_day").select(*tables.statuses.columns)


def work_outside_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return status changes logged while the assignee had no open account (tenure audit detail)."""
    tables = open_tables(spark, source)
    statuses = tables.statuses.dropna(subset=["assignee", "created_at"])
    flagged = flag_within_interval(
        statuses,
        to_tenure_intervals(tables.staff),
        ["assignee"],
        "created_at",
        "inside",
    )
    return flagged.filter("NOT inside").drop("inside")


def last_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assignee's latest activity timestamp, to find accounts that can be closed."""
    statuses = open_tables(spark, source).statuses.filter("assignee IS NOT NULL")
    return statuses.groupBy("assignee").agg(expr("max(created_at) AS last_at"))
