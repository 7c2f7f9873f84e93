"""The review queue as a live table, updated incrementally by each micro-batch."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from reviewdesk.functions.days import to_microseconds
from reviewdesk.operators.joins import flag_matches, build_bloom_filter, skew_join
from reviewdesk.plans.queue import cohorts, lanes
from reviewdesk.plans.queue.complaints import get_recent_complaints, get_known_attempts
from reviewdesk.plans.queue.quotas import flag_cleared
from reviewdesk.plans.queue.reviewed import (
    propagate_reviews_to_duplicates,
    get_direct_duplicates,
    reviews,
)
from reviewdesk.policy import QueuePolicy
from reviewdesk.session import run_concurrently
from reviewdesk.sources.schemas import ASSESSMENTS, FEEDBACK, STATUSES
from reviewdesk.sources.scratch import materialize
from reviewdesk.streaming.review import FIRST_DAYS_SCHEMA, revise_first_days
from reviewdesk.streaming.runner import RESULT_TABLE, StreamingJob, StreamSettings
from reviewdesk.streaming.waiting_lines import (
    QUEUE_COLUMNS,
    compute_queue_changes,
    with_queue_positions,
)

_PERSON_DAY_KEYS = ["assignee", "day"]
_QUESTION_KEYS = ["question_uuid"]

_WORK_SCHEMA = (
    "assignee string, day date, cohort string, question_uuid string, as_methodist boolean, "
    "as_operator boolean, popularity int, correctness_score int, design_score int"
)
_QUESTION_ASSIGNEE_SCHEMA = "question_uuid string, assignee string, day date"
_STORED_QUEUE_SCHEMA = (
    "part string, assignee string, uuid string, num bigint, priority timestamp_ntz, "
    f"percent_assessed double, {QUEUE_COLUMNS}"
)

# `part` is the queue's upsert key. It identifies one person-day's entries or one shared-lane row.
_DAY_PART_EXPR = "concat(string(day), ':', assignee) AS part"

# Sort key for popular questions with no timestamp, which sort ahead of the newest ones.
_FIRST_TURN = -(1 << 62)


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Maintain the review queue as status changes, assessments and feedback arrive.

    A batch recomputes only the person-days it affects and those that use them as error history.
    Positions in the complaint and popular lanes are assigned on read, so a review or complaint
    writes only a few rows regardless of lane size. Each batch commits its changes atomically.
    """
    job = StreamingJob(spark, data_dir, settings)
    streams = {
        "statuses": job.stream(STATUSES).filter("assignee IS NOT NULL"),
        "reviews": reviews(job.stream(ASSESSMENTS)).select(*_QUESTION_KEYS),
        "complaints": get_recent_complaints(job.stream(FEEDBACK), policy),
    }
    # Union the three streams, each in its own struct column, so that they share a checkpoint.
    struct_streams = [
        df.selectExpr(f"struct(*) AS {name}") for name, df in streams.items()
    ]
    queue = _LiveQueue(job, policy)
    job.run(job.for_each_batch(_union_by_name(struct_streams), queue.apply))
    # Assigning positions scans the entries three times, so materialize to resolve versions only once.
    return with_queue_positions(
        materialize(queue.entries.read().drop("part"), "entries")
    )


class _LiveQueue:
    """The stored queue and the aggregated state used to recompute it incrementally."""

    def __init__(self, job: StreamingJob, policy: QueuePolicy) -> None:
        static = job.static
        self._static, self._policy = static, policy
        details = cohorts.select_question_details(static.questions)
        self._questions, self._duplicates, self._attempts = run_concurrently(
            details.sparkSession,
            lambda: job.indexed("questions", details, "question_uuid"),
            lambda: job.indexed(
                "duplicates", get_direct_duplicates(static.votes), "question_uuid"
            ),
            lambda: job.indexed(
                "attempts", get_known_attempts(static.questions), "attempt_uuid"
            ),
        )
        self._first_days = job.keyed_table(
            "first_days", FIRST_DAYS_SCHEMA, ["assignee"]
        )
        self._work = job.log("work", _WORK_SCHEMA, _PERSON_DAY_KEYS)
        self._workers = job.log("workers", _QUESTION_ASSIGNEE_SCHEMA, _QUESTION_KEYS)
        self._cleared = job.log(
            "cleared", "question_uuid string, reviewed boolean", _QUESTION_KEYS
        )
        self.entries = job.keyed_table(RESULT_TABLE, _STORED_QUEUE_SCHEMA, ["part"])

    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the state tables and upsert the affected queue entries."""
        spark = batch.sparkSession
        (statuses, reviewed, complaints), row_counts = _split_batch_by_stream(batch)
        affected_day_dfs, cleared = [], reviewed
        if row_counts["reviews"]:
            propagated_reviews = propagate_reviews_to_duplicates(
                reviewed.distinct(), self._duplicates.candidates(reviewed)
            )
            cleared = self._cleared.append(propagated_reviews, version).select(
                *_QUESTION_KEYS
            )
            assignments = self._workers.candidates(cleared, before=version)
            cleared_assignments = skew_join(
                assignments, cleared, _QUESTION_KEYS, "left_semi"
            )
            affected_day_dfs.append(
                cleared_assignments.selectExpr(*_PERSON_DAY_KEYS, "false AS moved")
            )
        if row_counts["statuses"]:
            affected_day_dfs.append(self._enter_work(statuses, version))
        steps = []
        if affected_day_dfs:
            steps.append(
                partial(
                    self._rebuild_days,
                    reduce(DataFrame.union, affected_day_dfs),
                    version,
                )
            )
        if row_counts["reviews"] or row_counts["complaints"] or version == 0:
            steps.append(partial(self._revise_shared, complaints, cleared, version))
        if steps:
            entries, stale_keys = map(
                _union_by_name, zip(*run_concurrently(spark, *steps))
            )
            conformed_entries = _union_by_name(
                [
                    spark.read.schema(_STORED_QUEUE_SCHEMA).parquet(),
                    entries.drop("lane"),
                ]
            )
            self.entries.upsert(conformed_entries, version, withdraw=stale_keys)

    def _enter_work(self, statuses: DataFrame, version: int) -> DataFrame:
        """Store new tasks and newcomer days, and return the person-days whose quotas may change.

        A day is flagged as ``moved`` if it became a newcomer day or stopped being one.
        """

        def update_newcomer_days() -> DataFrame:
            current_days = revise_first_days(
                self._first_days, self._static.staff, self._policy, statuses, version
            )
            previous_days = self._first_days.look_up(
                current_days.select("assignee"), before=version
            )
            day_counts = (
                current_days.unionByName(previous_days)
                .groupBy(*_PERSON_DAY_KEYS)
                .count()
            )
            return day_counts.filter("count = 1").selectExpr(
                *_PERSON_DAY_KEYS, "true AS moved"
            )

        def append_new_tasks() -> DataFrame:
            tasks = materialize(
                cohorts.get_reviewable_tasks(statuses, self._policy), "new-work"
            )
            details = self._questions.candidates(tasks.select(*_QUESTION_KEYS))
            tasks = self._work.append(
                skew_join(tasks, details, _QUESTION_KEYS, "inner"), version
            )
            self._workers.append(
                tasks.select(*_QUESTION_KEYS, *_PERSON_DAY_KEYS), version
            )
            return tasks.selectExpr(*_PERSON_DAY_KEYS, "false AS moved")

        days = DataFrame.union(
            *run_concurrently(
                statuses.sparkSession, update_newcomer_days, append_new_tasks
            )
        )
        expanded_days = _spread(
            days.distinct(), 0, self._policy.history_days, self._policy
        )
        return expanded_days.selectExpr(
            *_PERSON_DAY_KEYS, "moved AND day = origin AS moved"
        )

    def _rebuild_days(
        self, affected_days: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the recomputed quota entries for the affected days and the ``part`` keys to replace."""
        policy, next_version = self._policy, version + 1
        affected_days = affected_days.groupBy(*_PERSON_DAY_KEYS).agg(
            F.expr("bool_or(moved) AS moved")
        )
        affected_days = materialize(affected_days, "touched")
        tasks = materialize(
            self._needed_tasks(affected_days, next_version), "needed-tasks"
        )
        affected_tasks = tasks.filter("touched")
        cleared = self._cleared.candidates(
            affected_tasks.select(*_QUESTION_KEYS), next_version
        ).groupBy(*_QUESTION_KEYS)
        tasks = flag_cleared(
            tasks, cleared.agg(F.expr("bool_or(reviewed) AS reviewed"))
        )
        # Days loaded only as history keep their stored entries, so exclude their tasks as candidates.
        tasks = tasks.withColumn("cleared", F.expr("cleared OR NOT touched")).drop(
            "touched"
        )
        candidates = lanes.select_quota_candidates(materialize(tasks, "tasks"), policy)
        # The work log is append-only, so a day with entries still has tasks unless it is flagged `moved`.
        replaced_days = affected_tasks.select(*_PERSON_DAY_KEYS).union(
            affected_days.filter("moved").select(*_PERSON_DAY_KEYS)
        )
        return lanes.to_queue_entries(
            candidates, _DAY_PART_EXPR
        ), replaced_days.distinct().selectExpr(_DAY_PART_EXPR)

    def _needed_tasks(self, affected_days: DataFrame, before: int) -> DataFrame:
        """Load the tasks for the affected days and their error history in one scan of the work log."""
        policy = self._policy
        required_days, metrics = _materialize_with_metrics(
            self._needed_days(affected_days, before),
            "needed",
            first="min(day)",
            last="max(day)",
            keys="count(*) + count_if(touched)",
        )
        in_range = col("day").between(metrics["first"], metrics["last"])
        stored_work = self._work.candidates(
            required_days.select(*_PERSON_DAY_KEYS), before, within=in_range
        )
        # Failed and canceled work is never part of the error history, so load it only for affected days.
        filter_keys = _filter_relevant_answer_days(required_days, policy).selectExpr(
            "*", "true AS is_answer"
        )
        filter_keys = filter_keys.union(
            affected_days.selectExpr(*_PERSON_DAY_KEYS, "false")
        )
        apply_bloom_filter = build_bloom_filter(filter_keys, metrics["keys"])
        prefiltered_work = apply_bloom_filter(
            stored_work.selectExpr("*", "cohort = 'answered' AS is_answer")
        )
        flagged_work = skew_join(
            prefiltered_work.drop("is_answer"), required_days, _PERSON_DAY_KEYS, "inner"
        )
        work = (
            cohorts.assign_answer_cohorts(flagged_work, policy)
            .filter(lanes.affects_queue(policy))
            .filter("touched OR cohort = 'regular'")
        )
        role_cols = ["as_methodist", "as_operator"]
        grouped_work = work.groupBy(*work.drop(*role_cols).columns)
        return grouped_work.agg(*(bool_or(role).alias(role) for role in role_cols))

    def _needed_days(self, affected_days: DataFrame, before: int) -> DataFrame:
        """Return the affected days and their error history, with ``touched`` and ``newcomer_day`` flags."""
        days = _spread(affected_days, -self._policy.history_days, 0, self._policy)
        days = days.groupBy(*_PERSON_DAY_KEYS).agg(
            F.expr("bool_or(day = origin) AS touched")
        )
        newcomer_days = self._first_days.candidates(
            affected_days.select("assignee"), before
        )
        return flag_matches(days, newcomer_days, _PERSON_DAY_KEYS, "newcomer_day")

    def _revise_shared(
        self, complaints: DataFrame, cleared: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the shared-lane rows to upsert and the ``part`` keys to delete."""
        attempts = self._attempts.candidates(complaints.select("attempt_uuid"))
        valid_complaints = skew_join(
            complaints, attempts, ["attempt_uuid"], "left_semi"
        )
        # Questions cleared by an earlier batch were removed from the lane and must not be re-enqueued.
        already_cleared = self._cleared.candidates(
            complaints.selectExpr("uuid AS question_uuid"), version
        )
        already_cleared = already_cleared.selectExpr("question_uuid AS uuid")
        open_complaints = skew_join(
            valid_complaints, already_cleared, ["uuid"], "left_anti"
        )
        candidates = lanes.to_complaint_candidates(
            materialize(open_complaints.drop("attempt_uuid"), "complaints")
        )
        if version == 0:
            candidates = candidates.union(
                lanes.get_popular_candidates(self._static.questions)
            )
        oldest_micros = to_microseconds("oldest_first")
        newest_micros = to_microseconds("newest_first")
        sort_key = coalesce(oldest_micros, -newest_micros, lit(_FIRST_TURN))
        with_sort_key = candidates.withColumns(
            {"turn": sort_key, "num": lit(None).cast("long")}
        )
        entries = lanes.to_queue_entries(
            lanes.add_work_day_placeholders(with_sort_key), "lane AS line", "turn"
        )
        removals = cleared.select(
            col("question_uuid").alias("uuid"),
            explode(lit(list(lanes.SHARED_LANES))).alias("line"),
        )
        return compute_queue_changes(
            self.entries, entries.drop("lane"), removals, version
        )


def _split_batch_by_stream(batch: DataFrame) -> tuple[list[DataFrame], dict[str, int]]:
    """Materialize a batch and return one DataFrame per source stream, plus row counts by stream name.

    Each written file holds rows from a single stream. Filtering on the ``stream`` column lets
    Parquet skip the other streams' files, which a null check on a struct column would not.
    """
    stream_names = batch.columns
    stream_col = coalesce(*(when(isnotnull(name), name) for name in stream_names))
    count_exprs = {name: f"count({name})" for name in stream_names}
    materialized_df, row_counts = _materialize_with_metrics(
        batch.withColumn("stream", stream_col), "batch", **count_exprs
    )
    return [
        materialized_df.filter(col("stream") == name).select(f"{name}.*")
        for name in stream_names
    ], row_counts


def _materialize_with_metrics(
    rows: DataFrame, label: str, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the SQL aggregates in ``metric_exprs`` during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(expr).alias(name) for name, expr in metric_exprs.items())
    )
    return materialize(observed_df, label), observation.get


def _union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def _filter_relevant_answer_days(days: DataFrame, policy: QueuePolicy) -> DataFrame:
    """Return the person-days whose answers affect the queue, based on their ``newcomer_day`` flag."""
    with_cohort = days.selectExpr(
        "*", "IF(newcomer_day, 'newcomer', 'regular') AS cohort"
    )
    return with_cohort.filter(lanes.affects_queue(policy)).select(*_PERSON_DAY_KEYS)


def _spread(
    days: DataFrame, start_offset: int, end_offset: int, policy: QueuePolicy
) -> DataFrame:
    """Explode each person-day over an inclusive range of day offsets, keeping its date as ``origin``.

    Only regular quotas use a lookback window, so a pair of different days is kept only if the
    regular lane is active on the later one.
    """
    expanded_days = days.selectExpr(
        "* EXCEPT (day)",
        "day AS origin",
        f"explode(sequence(date_add(day, {start_offset}), date_add(day, {end_offset}))) AS day",
    )
    is_regular_lane_active = greatest("origin", "day") >= policy.regular_lane_start
    return expanded_days.filter(F.expr("day = origin") | is_regular_lane_active)
