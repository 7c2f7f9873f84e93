"""Queue and quota reports for planning the assessors' workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, trunc, when, xxhash64

from reviewdesk.functions.scores import fixed_quota, percent_assessed
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import add_global_row_number, add_row_number
from reviewdesk.plans.queue.cohorts import WORK_DAY_KEYS
from reviewdesk.plans.queue.lanes import (
    QUEUE_ORDER,
    build_flagged_tasks,
    is_lane_open,
    queue_entries,
    rank_candidates,
)
from reviewdesk.plans.queue.quotas import (
    compute_daily_quotas,
    review_coverage,
    get_tasks_with_review_flag,
)
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables


def review_worklist(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the queue deduplicated by question and numbered in review order."""
    return worklist(queue_entries(open_tables(spark, source), policy))


def worklist(entries: DataFrame) -> DataFrame:
    """Keep each question's top-ranked queue entry and assign it a global ``position``."""
    per_question = (
        entries.groupBy("uuid")
        .agg(
            F.min(struct(*QUEUE_ORDER)).alias("best"),
            expr("count(*) AS entries"),
            # collect_set is bounded here: there are only six lane names.
            expr("array_join(sort_array(collect_set(lane)), ',') AS lanes"),
        )
        .selectExpr("best.*", "entries", "lanes")
    )
    return add_global_row_number(per_question, QUEUE_ORDER, "position").select(
        "position", "uuid", "assignee", "priority", "entries", "lanes"
    )


def review_backlog_by_lane(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Report backlog size, age and lane-exclusive question count per lane and assignee."""
    tables = open_tables(spark, source)
    entries = queue_entries(tables, policy)
    entry_counts = materialize(
        entries.groupBy("lane", "assignee", "uuid").count(), "placed"
    )
    per_question = (
        entry_counts.groupBy("uuid")
        .agg(expr("min(lane) = max(lane) AS in_one_lane"))
        .join(tables.questions.select("uuid", "created_at"), "uuid", "left")
    )
    return (
        skew_join(entry_counts, per_question, ["uuid"], "inner")
        .groupBy("lane", "assignee")
        .agg(
            expr("sum(count) AS entries"),
            expr("count(*) AS questions"),
            expr("count_if(in_one_lane) AS only_here"),
            expr("min(created_at) AS oldest_question_at"),
        )
    )


def _compute_required_reviews(tasks: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Compute outstanding reviews per work day, using the larger quota if there are two."""
    quotas = compute_daily_quotas(tasks, policy)
    return quotas.groupBy(*WORK_DAY_KEYS).agg(
        expr("greatest(max(need_check - assessed), 0) AS owed")
    )


def _count_uncleared_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy(*WORK_DAY_KEYS).agg(expr("count_if(NOT cleared) AS pool_size"))


def task_review_outcomes(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Classify each task by why it is or is not in the queue.

    Outcomes: ``reviewed``, ``duplicate_reviewed``, ``history_only`` (before the regular lane
    opens), ``queued`` and ``beyond_quota``. ``num`` is the task's rank, and ``owed`` is the
    number of reviews outstanding for its work day.
    """
    tasks = build_flagged_tasks(open_tables(spark, source), policy)
    task_keys = [*WORK_DAY_KEYS, "question_uuid"]
    uncleared = rank_candidates(tasks).groupBy(*task_keys).agg(expr("min(num) AS num"))
    cleared = tasks.filter("cleared").select(*task_keys, "reviewed")
    outcome = (
        when(col("reviewed"), "reviewed")
        .when(isnull("num"), "duplicate_reviewed")
        .when(~is_lane_open(policy), "history_only")
        .when(expr("num <= owed"), "queued")
        .otherwise("beyond_quota")
    )
    all_tasks = uncleared.unionByName(cleared, allowMissingColumns=True)
    return skew_join(
        all_tasks, _compute_required_reviews(tasks, policy), WORK_DAY_KEYS, "inner"
    ).select(*task_keys, outcome.alias("outcome"), "num", "owed")


def quota_shortfall(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the quotas that the queue cannot fill.

    A duplicate of a reviewed question is not a candidate but does not count as reviewed either,
    so a work day can require more reviews than it has remaining tasks.
    """
    tasks = build_flagged_tasks(open_tables(spark, source), policy)
    return (
        compute_daily_quotas(tasks, policy)
        .join(_count_uncleared_tasks(tasks), WORK_DAY_KEYS)
        .selectExpr(
            *WORK_DAY_KEYS,
            "role",
            "need_check - assessed AS owed",
            "pool_size AS candidates"
        )
        .selectExpr("*", "owed - candidates AS shortfall")
        .filter("shortfall > 0")
    )


def review_random_sample(
    spark: SparkSession,
    source: Source,
    policy: QueuePolicy = QueuePolicy(),
    seed: int = 1,
) -> DataFrame:
    """Fill each quota by random sampling, so that measured error rates are unbiased.

    ``weight`` is the number of uncleared tasks that each sampled task represents. Tasks are
    ordered by a seeded hash, so the sample is deterministic regardless of input partitioning.
    """
    tasks = build_flagged_tasks(open_tables(spark, source), policy)
    sample_sizes = (
        _compute_required_reviews(tasks, policy)
        .join(_count_uncleared_tasks(tasks), WORK_DAY_KEYS)
        .selectExpr(*WORK_DAY_KEYS, "pool_size", "least(owed, pool_size) AS draws")
        .filter("draws > 0")
    )
    sort_hash = xxhash64(lit(seed), *WORK_DAY_KEYS, "question_uuid").alias("lot")
    candidates = tasks.filter("NOT cleared").select(
        *WORK_DAY_KEYS, "question_uuid", sort_hash
    )
    ranked = add_row_number(candidates, WORK_DAY_KEYS, ["lot", "question_uuid"], "draw")
    return (
        skew_join(ranked, sample_sizes, WORK_DAY_KEYS, "inner")
        .filter("draw <= draws")
        .selectExpr(
            *WORK_DAY_KEYS,
            "draw",
            "question_uuid",
            "pool_size",
            "pool_size / draws AS weight"
        )
    )


def quota_policy_comparison(
    spark: SparkSession,
    source: Source,
    policy: QueuePolicy = QueuePolicy(),
    flat_share: float = 0.4,
) -> DataFrame:
    """Compare the daily review load of regular answers under adaptive and flat quotas."""
    regular_tasks = get_tasks_with_review_flag(
        open_tables(spark, source), policy, ["regular"]
    )
    per_assignee = (
        compute_daily_quotas(regular_tasks, policy, ["regular"])
        .groupBy("assignee", "day", "total_solved", "assessed")
        .agg(expr("max(need_check) AS adaptive"))
        .withColumn("flat", fixed_quota(flat_share))
    )
    return per_assignee.groupBy("day").agg(
        expr("count(*) AS staff"),
        expr("sum(total_solved) AS total_solved"),
        expr("sum(adaptive) AS adaptive_quota"),
        expr("sum(flat) AS flat_quota"),
        expr("sum(greatest(adaptive - assessed, 0)) AS adaptive_owed"),
        expr("sum(greatest(flat - assessed, 0)) AS flat_owed"),
    )


def coverage_rollup(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Roll up review coverage by cohort, month and assignee, with subtotals and a grand total."""
    totals = (
        review_coverage(spark, source, policy)
        .withColumn("month", trunc("day", "month"))
        .rollup("cohort", "month", "assignee")
        .agg(
            expr("""CASE WHEN grouping(cohort) = 1 THEN 'all'
                        WHEN grouping(month) = 1 THEN 'cohort'
                        WHEN grouping(assignee) = 1 THEN 'month'
                        ELSE 'assignee' END AS level"""),
            expr("sum(total_solved) AS total_solved"),
            expr("sum(assessed) AS assessed"),
            expr("count_if(assessed = 0) AS unreviewed_days"),
        )
    )
    return totals.select(
        "level",
        "cohort",
        "month",
        "assignee",
        "total_solved",
        "assessed",
        percent_assessed().alias("percent_assessed"),
        "unreviewed_days",
    )
