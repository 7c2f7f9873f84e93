"""Build the six lanes of the review queue and merge them into a single queue.

Four quota lanes fill the quotas of the cohorts of the same name. The two shared lanes, complaints
and popular questions, are not tied to an assignee and are ranked globally.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    desc_nulls_first,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    when,
)

from reviewdesk.functions.days import timestamp_literal
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import add_global_row_number, add_row_number
from reviewdesk.plans.queue.cohorts import (
    COHORTS,
    WORK_DAY_KEYS,
    cohort_tasks,
    explode_roles,
)
from reviewdesk.plans.queue.complaints import get_latest_complaints
from reviewdesk.plans.queue.quotas import compute_daily_quotas, flag_cleared
from reviewdesk.plans.queue.reviewed import get_cleared_questions
from reviewdesk.policy import QueuePolicy
from reviewdesk.session import run_concurrently
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, Tables, open_tables

SHARED_LANES = ("negative_feedback", "popular")
LANES = (*COHORTS, *SHARED_LANES)

QUEUE_ORDER = ["priority", "percent_assessed", "num", "assignee", "uuid"]

# Sentinel dates that sort a lane before or after all real work days.
_FIXED_PRIORITY = {
    "newcomer": "1998-12-31",
    "negative_feedback": "1999-12-31",
    "popular": "2032-12-31",
}


def is_lane_open(policy: QueuePolicy) -> Column:
    """Return whether the row's ``cohort`` is queued on its ``day`` rather than history-only."""
    return expr("cohort != 'regular'") | (col("day") >= policy.regular_lane_start)


def affects_queue(policy: QueuePolicy) -> Column:
    """Return whether the task is in an open lane or in the lookback window of a queued day."""
    last_affected_day = date_add("day", policy.history_days)
    return expr("cohort != 'regular'") | (
        last_affected_day >= policy.regular_lane_start
    )


def build_flagged_tasks(
    tables: Tables, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Materialize the cohorts' tasks with review flags, for reuse by quotas and candidates."""
    tasks = cohort_tasks(tables, policy, cohorts)
    return materialize(flag_cleared(tasks, get_cleared_questions(tables)), "tasks")


def rank_candidates(tasks: DataFrame) -> DataFrame:
    """Rank uncleared tasks (one row per role) per work day by popularity, nulls first."""
    candidates = explode_roles(tasks.filter("NOT cleared")).selectExpr(
        *WORK_DAY_KEYS, "question_uuid", "popularity"
    )
    order_by = [desc_nulls_first("popularity"), "question_uuid"]
    return add_row_number(candidates, WORK_DAY_KEYS, order_by, "num").drop("popularity")


def select_quota_candidates(
    tasks: DataFrame, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Return the quota lane rows, one per candidate and quota it is selected for."""
    return fill_quotas(
        tasks.filter(is_lane_open(policy)), find_unmet_quotas(tasks, policy, cohorts)
    )


def find_unmet_quotas(
    tasks: DataFrame, policy: QueuePolicy, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Return the quotas in open lanes that still require reviews."""
    quotas = compute_daily_quotas(tasks, policy, cohorts)
    return quotas.filter(is_lane_open(policy)).filter("need_check > assessed")


def fill_quotas(tasks: DataFrame, unmet_quotas: DataFrame) -> DataFrame:
    """Select each work day's top-ranked candidates, up to each quota's outstanding reviews."""
    return (
        skew_join(rank_candidates(tasks), unmet_quotas, WORK_DAY_KEYS, "inner")
        .filter("num <= need_check - assessed")
        .withColumnsRenamed({"cohort": "lane", "question_uuid": "uuid"})
    )


def get_shared_candidates(
    tables: Tables, policy: QueuePolicy, lanes: Collection[str] = SHARED_LANES
) -> DataFrame:
    """Return the complaint and popular lane candidates, including cleared questions."""
    lane_dfs = []
    if "negative_feedback" in lanes:
        lane_dfs.append(
            to_complaint_candidates(
                get_latest_complaints(tables.feedback, tables.questions, policy)
            )
        )
    if "popular" in lanes:
        lane_dfs.append(get_popular_candidates(tables.questions))
    return reduce(DataFrame.union, lane_dfs)


def to_complaint_candidates(complaints: DataFrame) -> DataFrame:
    """Project complaints (``uuid``, ``created_at``) to the shared candidate schema."""
    return complaints.selectExpr(
        "'negative_feedback' AS lane",
        "'negative feedback' AS assignee",
        "uuid",
        "created_at AS oldest_first",
        "CAST(NULL AS TIMESTAMP_NTZ) AS newest_first",
    )


def get_popular_candidates(questions: DataFrame) -> DataFrame:
    """Return unscored questions with positive popularity as popular lane candidates."""
    return questions.filter(
        "popularity > 0 AND correctness_score IS NULL AND design_score IS NULL"
    ).selectExpr(
        "'popular' AS lane",
        "'popular question' AS assignee",
        "uuid",
        "CAST(NULL AS TIMESTAMP_NTZ) AS oldest_first",
        "created_at AS newest_first",
    )


def rank_uncleared_candidates(
    candidates: DataFrame, cleared: DataFrame, *partition_keys: str
) -> DataFrame:
    """Return the shared lane rows by ranking uncleared candidates in a single range sort."""
    return rank_shared_candidates(
        filter_uncleared(candidates, cleared), *partition_keys
    )


def filter_uncleared(candidates: DataFrame, cleared: DataFrame) -> DataFrame:
    """Drop shared lane candidates whose question is already cleared."""
    return candidates.join(
        cleared.selectExpr("question_uuid AS uuid"), "uuid", "left_anti"
    )


def rank_shared_candidates(uncleared: DataFrame, *partition_keys: str) -> DataFrame:
    """Return the shared lane rows by ranking ``uncleared`` per lane and ``partition_keys``."""
    order_by = ["oldest_first", desc_nulls_first("newest_first"), "uuid"]
    return add_work_day_placeholders(
        add_global_row_number(
            uncleared, order_by, "num", keys=["lane", *partition_keys]
        )
    )


def add_work_day_placeholders(shared_rows: DataFrame) -> DataFrame:
    """Add placeholders for the columns that quota lanes derive from an assignee's work day."""
    return shared_rows.selectExpr("*", "0D AS percent_assessed", "date(NULL) AS day")


def to_queue_entries(lane_rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project lane rows to the queue schema, followed by the SQL expressions ``extra_exprs``."""
    when_clauses = " ".join(
        f"WHEN '{lane}' THEN DATE '{day}'" for lane, day in _FIXED_PRIORITY.items()
    )
    priority = (
        f"CAST(CASE lane {when_clauses} ELSE day END AS TIMESTAMP_NTZ) AS priority"
    )
    return lane_rows.selectExpr(
        "lane", "assignee", "uuid", "num", priority, "percent_assessed", *extra_exprs
    )


def queue_entries(tables: Tables, *policies: QueuePolicy) -> DataFrame:
    """Return the unsorted queue entries for each policy, tagged with their ``lane``.

    ``queue`` is the policy's zero-based index in ``policies``. Inputs shared by the queues are
    computed once.
    """
    *tasks_per_policy, cleared = run_concurrently(
        tables.questions.sparkSession,
        *(partial(cohort_tasks, tables, policy) for policy in policies),
        lambda: materialize(get_cleared_questions(tables), "cleared"),
    )
    candidates = get_shared_candidates(tables, min(policies, key=_complaint_cutoff))
    return build_uncleared_entries(tasks_per_policy, candidates, cleared, policies)


def build_uncleared_entries(
    tasks_per_policy: Sequence[DataFrame],
    candidates: DataFrame,
    cleared: DataFrame,
    policies: Sequence[QueuePolicy],
) -> DataFrame:
    """Build queue entries from per-policy tasks, shared lane candidates and cleared questions.

    ``candidates`` must come from the policy with the earliest complaint cutoff.
    """
    quota_lane_dfs, shared_lane_df = run_concurrently(
        cleared.sparkSession,
        lambda: _build_quota_lane_rows(tasks_per_policy, cleared, policies),
        lambda: _build_shared_lane_rows(candidates, cleared, policies),
    )
    return reduce(
        DataFrame.union,
        (to_queue_entries(df, "queue") for df in (*quota_lane_dfs, shared_lane_df)),
    )


def _build_quota_lane_rows(
    tasks_per_policy: Sequence[DataFrame],
    cleared: DataFrame,
    policies: Sequence[QueuePolicy],
) -> list[DataFrame]:
    """Build the quota lane rows, as one DataFrame per ``queue``."""
    # Drop answers outside every open quota's lookback window before joining and materializing.
    flagged_dfs = (
        flag_cleared(tasks.filter(affects_queue(policy)), cleared).withColumn(
            "queue", lit(queue_id)
        )
        for queue_id, (tasks, policy) in enumerate(
            zip(tasks_per_policy, policies, strict=True)
        )
    )
    # A single plan lets the queues reuse the scans and shuffles of questions and cleared questions.
    # Each queue still writes separate files, which reads for the other queues skip.
    all_tasks = materialize(reduce(DataFrame.union, flagged_dfs), "tasks")
    return [
        select_quota_candidates(
            all_tasks.filter(col("queue") == queue_id), policy
        ).withColumn("queue", lit(queue_id))
        for queue_id, policy in enumerate(policies)
    ]


def _build_shared_lane_rows(
    candidates: DataFrame, cleared: DataFrame, policies: Sequence[QueuePolicy]
) -> DataFrame:
    """Build the shared lane rows for every ``queue``.

    A question is in a policy's complaint lane if its latest complaint is at or after the cutoff.
    The popular lane is policy-independent, so it is ranked once with a null ``queue`` and then
    replicated to every queue.
    """
    queue_ids = range(len(policies))
    cutoffs = [timestamp_literal(_complaint_cutoff(policy)) for policy in policies]
    matching_queues = (
        when(col("oldest_first") >= cutoffs[queue_id], queue_id)
        for queue_id in queue_ids
    )
    per_queue = candidates.withColumn(
        "queue", explode_outer(array_compact(array(*matching_queues)))
    )
    target_queues = when(isnull("queue"), lit(list(queue_ids))).otherwise(
        array("queue")
    )
    return rank_uncleared_candidates(per_queue, cleared, "queue").withColumn(
        "queue", explode(target_queues)
    )


def _complaint_cutoff(policy: QueuePolicy) -> datetime:
    """Return the earliest UTC timestamp at which a complaint is included."""
    local_midnight = datetime.combine(policy.complaint_start, time.min)
    return local_midnight - timedelta(hours=policy.utc_offset_hours)


def _build_single_lane(
    spark: SparkSession, source: Source, policy: QueuePolicy, lane: str
) -> DataFrame:
    tables = open_tables(spark, source)
    if lane in SHARED_LANES:
        candidates = get_shared_candidates(tables, policy, [lane])
        lane_rows = rank_uncleared_candidates(candidates, get_cleared_questions(tables))
    else:
        lane_rows = select_quota_candidates(
            build_flagged_tasks(tables, policy, [lane]), policy, [lane]
        )
    return to_queue_entries(lane_rows).drop("lane")


def review_candidates(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Rank each assignee's uncleared daily tasks by popularity, before quotas are applied."""
    return rank_candidates(build_flagged_tasks(open_tables(spark, source), policy))


def lane_negative_feedback(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return unreviewed questions with a complaint, ranked by latest complaint, oldest first."""
    return _build_single_lane(spark, source, policy, "negative_feedback")


def lane_newcomer(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the answers to review to meet the newcomer share for a methodist's first days."""
    return _build_single_lane(spark, source, policy, "newcomer")


def lane_regular(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the regular answers to review to meet daily quotas based on recent error rates."""
    return _build_single_lane(spark, source, policy, "regular")


def lane_failed(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return unreviewed tasks that a methodist marked as failed."""
    return _build_single_lane(spark, source, policy, "failed")


def lane_canceled(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return unreviewed tasks that a methodist marked as canceled."""
    return _build_single_lane(spark, source, policy, "canceled")


def lane_popular(spark: SparkSession, source: Source) -> DataFrame:
    """Return popular questions that are unscored and unreviewed, ranked newest first."""
    return _build_single_lane(spark, source, QueuePolicy(), "popular")


def review_queue(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return all six lanes as a single queue, sorted in the order assessors should review it.

    Newcomers come first, then complaints. Regular, failed and canceled tasks follow by day, with
    the lowest review coverage first, and popular questions come last. A question can appear in
    several lanes.
    """
    entries = queue_entries(open_tables(spark, source), policy)
    return entries.drop("lane", "queue").orderBy(*QUEUE_ORDER)
