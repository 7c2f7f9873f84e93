"""Compute review coverage and review quotas per assignee and day."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from reviewdesk.functions import scores
from reviewdesk.functions.statuses import METHODIST
from reviewdesk.operators.joins import flag_matches, skew_join
from reviewdesk.operators.temporal import compute_trailing_sums
from reviewdesk.plans.queue.cohorts import (
    COHORTS,
    WORK_DAY_KEYS,
    cohort_tasks,
    explode_roles,
)
from reviewdesk.plans.queue.reviewed import reviews
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, Tables, open_tables

_HISTORY_COLUMNS = ["assignee", "day", "role", "qty_solved", "mistake"]
_QUOTA_COLUMNS = [
    *WORK_DAY_KEYS,
    "role",
    "total_solved",
    "assessed",
    "percent_assessed",
    "need_check",
]


def get_tasks_with_review_flag(
    tables: Tables, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Return the cohorts' tasks with a boolean ``reviewed`` column."""
    tasks = cohort_tasks(tables, policy, cohorts)
    return flag_matches(
        tasks, reviews(tables.assessments), ["question_uuid"], "reviewed"
    )


def flag_cleared(tasks: DataFrame, cleared: DataFrame) -> DataFrame:
    """Add the ``reviewed`` and ``cleared`` (reviewed, or duplicate of a reviewed question) flags."""
    return skew_join(tasks, cleared, ["question_uuid"], "left").selectExpr(
        "* EXCEPT (reviewed)",
        "reviewed IS NOT NULL AS cleared",
        "reviewed IS TRUE AS reviewed",
    )


def compute_coverage(tasks: DataFrame) -> DataFrame:
    """Count completed and reviewed tasks per cohort, assignee and day."""
    return (
        tasks.groupBy(*WORK_DAY_KEYS)
        .agg(expr("count(*) AS total_solved"), expr("count_if(reviewed) AS assessed"))
        .withColumn("percent_assessed", scores.percent_assessed())
    )


def compute_error_history(
    regular_tasks: DataFrame, policy: QueuePolicy, *flag_cols: str
) -> DataFrame:
    """Compute volume and error rate over the preceding days, per assignee, day and role.

    The current day's ``total_solved`` and counts for ``flag_cols`` are computed in the same
    pass, so that quotas need no join back to the tasks.
    """
    # A task done in both roles counts as one question but has double weight in the mean scores.
    terms = scores.score_terms(times="int(as_methodist) + int(as_operator)")
    indicators = {
        flag: expr(f"int({flag})")
        for flag in ("as_methodist", "as_operator", *flag_cols)
    }
    daily_totals = compute_trailing_sums(
        regular_tasks.withColumns({**terms, **indicators}),
        ["assignee"],
        "question_uuid",
        [*terms, *indicators],
        policy.history_days,
    ).selectExpr(
        "assignee",
        "day",
        "items AS total_solved",
        "trailing_items AS qty_solved",
        "as_methodist > 0 AS as_methodist",
        "as_operator > 0 AS as_operator",
        *flag_cols,
        *(f"trailing_{term} AS {term}" for term in terms),
    )
    return explode_roles(
        daily_totals.withColumn("mistake", scores.mistake(policy.correctness_weight))
    )


def with_sample_fraction(history: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Add the expected error rate (``future_percent``) and the ``fraction`` to review."""
    return history.withColumn(
        "future_percent", scores.expected_error_rate(policy)
    ).withColumn(
        "fraction", scores.sample_share("future_percent", "qty_solved", policy)
    )


def compute_daily_quotas(
    tasks: DataFrame, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Compute coverage and ``need_check`` per cohort, assignee, day and role from flagged tasks."""
    quota_dfs = []
    if "regular" in cohorts:
        quota_dfs.append(
            _compute_adaptive_quotas(tasks.filter("cohort = 'regular'"), policy)
        )
    if set(cohorts) - {"regular"}:
        quota_dfs.append(
            _compute_fixed_quotas(tasks.filter("cohort != 'regular'"), policy)
        )
    return reduce(DataFrame.union, (df.selectExpr(*_QUOTA_COLUMNS) for df in quota_dfs))


def _compute_adaptive_quotas(
    regular_tasks: DataFrame, policy: QueuePolicy
) -> DataFrame:
    sample_rates = with_sample_fraction(
        compute_error_history(regular_tasks, policy, "reviewed"), policy
    )
    return sample_rates.withColumnRenamed("reviewed", "assessed").withColumns(
        {
            "cohort": lit("regular"),
            "percent_assessed": scores.percent_assessed(),
            "need_check": scores.adaptive_quota(policy.min_regular_share),
        }
    )


def _compute_fixed_quotas(tasks: DataFrame, policy: QueuePolicy) -> DataFrame:
    need_check = (
        when(expr("cohort = 'newcomer'"), scores.fixed_quota(policy.newcomer_share))
        .when(expr("cohort = 'failed'"), scores.fixed_quota(policy.failed_share))
        .otherwise(scores.fixed_quota(policy.canceled_share))
    )
    return compute_coverage(tasks).withColumns(
        {"role": lit(METHODIST), "need_check": need_check}
    )


def review_coverage(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return how many tasks assessors have reviewed per cohort, assignee and day."""
    return compute_coverage(
        get_tasks_with_review_flag(open_tables(spark, source), policy)
    )


def trailing_mistake(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return each assignee's volume and weighted error rate over the days before each work day.

    Only regular answers count, in either role, so a newcomer's first days are excluded.
    """
    regular_tasks = cohort_tasks(open_tables(spark, source), policy, ["regular"])
    return compute_error_history(regular_tasks, policy).select(*_HISTORY_COLUMNS)


def expected_error_rates(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return each work day's error history and expected error rate (``future_percent``)."""
    return sample_fraction(spark, source, policy).drop("fraction")


def sample_fraction(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return each assignee's expected error rate and the sample fraction needed to measure it."""
    return with_sample_fraction(trailing_mistake(spark, source, policy), policy)


def review_quota(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the number of reviews required per cohort, assignee and day.

    Quotas are adaptive for regular answers and fixed otherwise. An assignee who answered in both
    roles on the same day has one quota per role, based on the same totals.
    """
    tasks = materialize(
        get_tasks_with_review_flag(open_tables(spark, source), policy), "tasks"
    )
    return compute_daily_quotas(tasks, policy)
