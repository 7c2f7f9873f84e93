"""Classification of each assignee's daily tasks into the cohorts that review quotas apply to."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, row_number, when

from reviewdesk.functions.days import (
    business_day,
    in_business_day_range,
    timestamp_literal,
)
from reviewdesk.functions.statuses import METHODIST, OPERATOR, is_own_answer
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.temporal import flag_within_interval
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, Tables, open_tables

# Maps each cohort to the logged status of its tasks.
COHORT_STATUS = {
    "newcomer": "answered",
    "regular": "answered",
    "failed": "failed",
    "canceled": "canceled",
}
COHORTS = tuple(COHORT_STATUS)

# Grouping keys for computing quotas and ranking tasks.
WORK_DAY_KEYS = ["cohort", "assignee", "day"]


def to_tenure_intervals(
    staff: DataFrame, open_end: datetime = QueuePolicy.open_tenure_end
) -> DataFrame:
    """Convert staff accounts to validity intervals, using the status log's column names."""
    valid_to = coalesce("deleted_at", timestamp_literal(open_end))
    return staff.select("name", "role", "created_at", valid_to).toDF(
        "assignee", "assignee_role", "valid_from", "valid_to"
    )


def get_methodist_days(
    statuses: DataFrame, staff: DataFrame, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return distinct (assignee, day) pairs with methodist activity within a methodist tenure."""
    is_methodist = f"assignee_role = '{METHODIST}'"
    activity = statuses.filter(is_methodist).select("assignee", "created_at")
    tenures = to_tenure_intervals(staff, policy.open_tenure_end).filter(is_methodist)
    flagged = flag_within_interval(
        activity, tenures, ["assignee"], "created_at", "employed"
    )
    day = business_day("created_at", policy.utc_offset_hours).alias("day")
    return flagged.filter("employed").select("assignee", day).distinct()


def add_day_number(days: DataFrame) -> DataFrame:
    """Add ``num``, the 1-based chronological index of each assignee's distinct days."""
    # Each window partition has at most one row per calendar day, so busy assignees cause no skew.
    day_number = row_number().over(Window.partitionBy("assignee").orderBy("day"))
    return days.withColumn("num", day_number.cast("bigint"))


def first_days(days: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Number each assignee's days and keep the first ``policy.newcomer_days`` of them."""
    return add_day_number(days).filter(col("num") <= policy.newcomer_days)


def flag_newcomer_days(df: DataFrame, tables: Tables, policy: QueuePolicy) -> DataFrame:
    """Add a ``newcomer_day`` flag to a DataFrame with ``assignee`` and ``day`` columns."""
    days = get_methodist_days(tables.statuses, tables.staff, policy)
    # Materialize so the table's size is known; if small, it is broadcast and df is not shuffled.
    newcomers = materialize(first_days(days, policy), "newcomers")
    return skew_join(df, newcomers, ["assignee", "day"], "left").selectExpr(
        "* EXCEPT (num)", "num IS NOT NULL AS newcomer_day"
    )


def cohort_tasks(
    tables: Tables, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Return one row per cohort, assignee, day and question, with its popularity and scores.

    ``as_methodist`` and ``as_operator`` flag the roles in which the task was done. Keeping both
    on one row lets downstream steps count distinct questions with a plain count.
    """
    selected_statuses = sorted({COHORT_STATUS[cohort] for cohort in cohorts})
    tasks = get_reviewable_tasks(
        tables.statuses.filter(col("status").isin(selected_statuses)), policy
    )
    if "answered" in selected_statuses:
        tasks = assign_answer_cohorts(flag_newcomer_days(tasks, tables, policy), policy)
    selected_tasks = tasks.filter(col("cohort").isin(list(cohorts)))
    return skew_join(
        selected_tasks,
        select_question_details(tables.questions),
        ["question_uuid"],
        "inner",
    )


def select_question_details(questions: DataFrame) -> DataFrame:
    """Select the question columns used to enrich tasks."""
    return questions.selectExpr(
        "uuid AS question_uuid", "popularity", "correctness_score", "design_score"
    )


def explode_roles(rows: DataFrame) -> DataFrame:
    """Explode the role flags into one row per ``role``."""
    return rows.selectExpr(
        "* EXCEPT (as_methodist, as_operator)",
        f"""explode(array(IF(as_methodist, '{METHODIST}', NULL),
                          IF(as_operator, '{OPERATOR}', NULL))) AS role""",
    ).filter("role IS NOT NULL")


def filter_reviewable_rows(statuses: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Filter the status log to the rows that record a reviewable task."""

    def is_on_or_after(first_day: date) -> Column:
        return in_business_day_range(
            "created_at", first_day, offset_hours=policy.utc_offset_hours
        )

    answers_start = min(policy.newcomer_start, policy.regular_start)
    is_answered = is_own_answer(METHODIST, OPERATOR) & is_on_or_after(answers_start)
    is_failed = expr("status = 'failed'") & is_on_or_after(policy.failed_start)
    is_canceled = expr("status = 'canceled'") & is_on_or_after(policy.canceled_start)
    is_methodist = expr(f"assignee_role = '{METHODIST}'")
    return (
        statuses.filter("assignee IS NOT NULL")
        .filter(
            is_on_or_after(
                min(answers_start, policy.failed_start, policy.canceled_start)
            )
        )
        .filter(is_answered | (is_methodist & (is_failed | is_canceled)))
    )


def get_reviewable_tasks(statuses: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Return distinct tasks in a single scan of the log, using the status as their ``cohort``."""
    day = business_day("created_at", policy.utc_offset_hours).alias("day")
    return (
        filter_reviewable_rows(statuses, policy)
        .groupBy("status", "assignee", day, "question_uuid")
        .agg(
            expr(f"bool_or(assignee_role = '{METHODIST}') AS as_methodist"),
            expr(f"bool_or(assignee_role = '{OPERATOR}') AS as_operator"),
        )
        .withColumnRenamed("status", "cohort")
    )


def cohort_start(policy: QueuePolicy) -> Column:
    """Return the start date of an answer's cohort, based on its ``newcomer_day`` flag."""
    return when(col("newcomer_day"), policy.newcomer_start).otherwise(
        policy.regular_start
    )


def assign_answer_cohorts(tasks: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Classify answers as newcomer or regular, dropping operator answers on newcomer days."""
    eligible_tasks = tasks.filter(
        expr("cohort != 'answered'") | (col("day") >= cohort_start(policy))
    )
    return eligible_tasks.filter("as_methodist OR NOT newcomer_day").selectExpr(
        "* EXCEPT (cohort, as_operator, newcomer_day)",
        "as_operator AND NOT newcomer_day AS as_operator",
        """CASE WHEN cohort != 'answered' THEN cohort
                WHEN newcomer_day THEN 'newcomer'
                ELSE 'regular' END AS cohort""",
    )


def newcomer_days(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return each methodist's first active days, when their answers are reviewed more closely.

    The days need not be consecutive. Accounts with the same name are treated as one person.
    """
    tables = open_tables(spark, source)
    return first_days(get_methodist_days(tables.statuses, tables.staff, policy), policy)


def task_cohorts(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Classify distinct tasks per assignee, day and role as newcomer, regular, failed or canceled."""
    return explode_roles(cohort_tasks(open_tables(spark, source), policy)).select(
        *WORK_DAY_KEYS,
        "role",
        "question_uuid",
        "popularity",
        "correctness_score",
        "design_score",
    )
