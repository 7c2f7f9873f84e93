"""Policy impact analysis, backlog simulation and backtesting of error rate forecasts."""

from datetime import date, datetime
from fractions import Fraction
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from reviewdesk.functions import scores
from reviewdesk.functions.statuses import METHODIST
from reviewdesk.plans.queue import lanes
from reviewdesk.plans.queue.backlog import Backlog, build_backlog_rows
from reviewdesk.plans.queue.cohorts import cohort_tasks, explode_roles
from reviewdesk.plans.queue.planning import worklist
from reviewdesk.plans.queue.quotas import compute_error_history
from reviewdesk.plans.queue.reviewed import (
    propagate_reviews_to_duplicates,
    get_direct_duplicates,
    get_reviewed_questions,
)
from reviewdesk.policy import QueuePolicy
from reviewdesk.session import run_concurrently
from reviewdesk.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_step,
    scratch_path,
)
from reviewdesk.sources.tables import Source, open_tables
from reviewdesk.sources.versions import VersionedFolder

# The policy change currently under discussion.
PROPOSED_POLICY = QueuePolicy(
    newcomer_start=date(2022, 1, 10),
    regular_start=date(2022, 1, 14),
    failed_start=date(2022, 2, 1),
    canceled_start=date(2022, 2, 15),
    regular_lane_start=date(2022, 1, 18),
    utc_offset_hours=5,
    open_tenure_end=datetime(2022, 3, 10),
)

# Differences this close to the margin are compared with exact integer arithmetic, not floats.
_TOLERANCE = 1e-6

_SCHEDULE_SCHEMA = "uuid string, day_num int, position bigint, backlog bigint"


def review_settings_impact(
    spark: SparkSession, source: Source, proposed: QueuePolicy = PROPOSED_POLICY
) -> DataFrame:
    """Report which questions would enter, leave or move in the queue under ``proposed``.

    Returns one row per lane, assignee and question in either queue, with its entry count and
    best rank under the default policy (``old_``) and the proposed policy (``new_``).
    """
    entries = lanes.queue_entries(open_tables(spark, source), QueuePolicy(), proposed)
    sides = ("old", "new")
    return (
        entries.withColumn("queue", expr("IF(queue = 0, 'old', 'new')"))
        .groupBy("lane", "assignee", "uuid")
        .agg(
            *(expr(f"count_if(queue = '{side}') AS {side}_entries") for side in sides),
            *(
                expr(
                    f"min(IF(queue = '{side}', struct(priority, num), NULL)) AS {side}"
                )
                for side in sides
            ),
        )
        .selectExpr(
            "* EXCEPT (old, new)",
            *(
                f"{side}.{field} AS {side}_{field}"
                for field in ("priority", "num")
                for side in sides
            ),
        )
    )


def review_backlog_schedule(
    spark: SparkSession,
    source: Source,
    policy: QueuePolicy = QueuePolicy(),
    daily_capacity: int | None = None,
) -> DataFrame:
    """Simulate each question's review day, given ``daily_capacity`` reviews per day.

    Reviews are taken from the top of the worklist, which is rebuilt daily because a review also
    clears duplicates and admits other candidates. ``backlog`` is the size of that day's worklist,
    and ``initial_position`` is null for questions added later. The capacity defaults to a fifth
    of the initial worklist.
    """
    if daily_capacity is not None and daily_capacity < 1:
        raise ValueError("daily_capacity must be positive")
    tables = open_tables(spark, source)
    # Simulated reviews do not change these inputs, so the raw tables are read only once.
    tasks, duplicates, reviewed = run_concurrently(
        spark,
        lambda: cohort_tasks(tables, policy),
        lambda: materialize(get_direct_duplicates(tables.votes), "duplicates"),
        lambda: materialize(get_reviewed_questions(tables.assessments), "reviewed"),
    )
    checkpoint = RollingCheckpoint(spark)
    with checkpoint.step("backlog") as store:
        cleared = materialize(
            propagate_reviews_to_duplicates(reviewed, duplicates), "cleared"
        )
        shared_candidates = lanes.get_shared_candidates(tables, policy)
        backlog = Backlog(
            store(build_backlog_rows(tasks, shared_candidates, cleared, policy))
        )
    with materialize_step(spark, "worklist") as store:
        initial_worklist = store(worklist(backlog.entries()).select("uuid", "position"))
    capacity = daily_capacity or ceil(initial_worklist.count() / 5)
    schedule_table = VersionedFolder(spark, scratch_path(spark, "schedule"))
    for day in count(1):
        with materialize_step(spark, "worklist"):
            daily_worklist = (
                initial_worklist if day == 1 else worklist(backlog.entries())
            )
            backlog_size = daily_worklist.count()
            if not backlog_size:
                break
            batch = daily_worklist.filter(col("position") <= capacity).selectExpr(
                "uuid", f"{day} AS day_num", "position", f"{backlog_size}L AS backlog"
            )
            reviewed_batch = schedule_table.publish(batch, day)
        with checkpoint.step("backlog") as store:
            remaining = backlog.after(
                reviewed_batch.selectExpr("uuid AS question_uuid"), duplicates
            )
            backlog = Backlog(store(remaining))
    schedule = schedule_table.read(
        list(schedule_table.versions().values()), _SCHEDULE_SCHEMA
    )
    return schedule.join(
        initial_worklist.selectExpr("uuid", "position AS initial_position"),
        "uuid",
        "left",
    )


def expected_error_backtest(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Compare expected and actual daily error rates per role and tier.

    A work day is ``measured`` if its answers have both correctness and design scores. ``worse``
    and ``better`` count the days that deviate from the expected rate by more than the policy's
    margin. Rates are percentages.
    """
    regular_tasks = materialize(
        cohort_tasks(open_tables(spark, source), policy, ["regular"]), "tasks"
    )
    join_keys = ["assignee", "day", "role"]
    terms = scores.score_terms()
    numerator, denominator = scores.mistake_fraction(policy.correctness_weight)
    observed_rate = expr(f"struct({numerator} AS lost, {denominator} AS scale)")
    tier = _get_error_tier(policy, observed_rate).alias("tier")
    expected = compute_error_history(regular_tasks, policy).select(*join_keys, tier)
    actual = (
        explode_roles(regular_tasks)
        .groupBy(*join_keys)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(*join_keys, observed_rate.alias("rate"))
    )
    margin = 100 * Fraction(str(policy.margin))
    abs_diff = "abs(actual - expected)"
    exceeds_margin = f"""IF(abs({abs_diff} - {float(margin)}D) > {_TOLERANCE}, {abs_diff} > {float(margin)}D,
        abs(rate.lost * tier.rate.scale - tier.rate.lost * rate.scale) * {margin.denominator}
            > rate.scale * tier.rate.scale * {margin.numerator})"""
    return (
        expected.join(actual, join_keys)
        .selectExpr(
            "*",
            "double(rate.lost) / double(rate.scale) AS actual",
            "double(tier.rate.lost) / double(tier.rate.scale) AS expected",
        )
        .groupBy("role", expr("tier.name AS tier"))
        .agg(
            expr("count(*) AS workdays"),
            expr("count(actual) AS measured"),
            expr("avg(IF(actual IS NULL, NULL, expected)) AS mean_expected"),
            expr("avg(actual) AS mean_actual"),
            expr(f"count_if(actual > expected AND {exceeds_margin}) AS worse"),
            expr(f"count_if(actual < expected AND {exceeds_margin}) AS better"),
        )
    )


def _get_error_tier(policy: QueuePolicy, observed_rate: Column) -> Column:
    """Map the trailing ``mistake`` to a struct of tier ``name`` and ``rate`` (exact fraction)."""

    def build_tier(name: str, rate: float | None = None) -> Column:
        exact_rate = observed_rate
        if rate is not None:
            numerator, denominator = (100 * Fraction(str(rate))).as_integer_ratio()
            exact_rate = expr(f"struct({numerator} AS lost, {denominator} AS scale)")
        rate_type = "struct<lost: decimal(38, 0), scale: decimal(38, 0)>"
        return struct(lit(name).alias("name"), exact_rate.cast(rate_type).alias("rate"))

    trailing_rate = col("mistake")
    min_rate = float(100 * Fraction(str(policy.operator_min_rate)))
    is_operator = col("role") != METHODIST
    tier_expr = (
        when(trailing_rate.isNull(), build_tier("unknown"))
        .when(
            is_operator & (trailing_rate < min_rate),
            build_tier(f"below_{min_rate:g}", policy.operator_min_rate),
        )
        .when(is_operator, build_tier(f"from_{min_rate:g}"))
    )
    upper_bound = 0
    for upper_bound, rate in policy.methodist_tiers:
        tier_expr = tier_expr.when(
            trailing_rate <= upper_bound, build_tier(f"to_{upper_bound:g}", rate)
        )
    return tier_expr.otherwise(
        build_tier(f"above_{upper_bound:g}", policy.methodist_top_rate)
    )
