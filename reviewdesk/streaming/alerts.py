"""Streaming alerts: open complaints, complaints soon after an answer, and overdue questions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from reviewdesk.functions.days import period_index, seconds_between
from reviewdesk.functions.feedback import is_quality_complaint
from reviewdesk.functions.statuses import is_closing
from reviewdesk.operators.joins import skew_join
from reviewdesk.plans.feedback import get_complaint_times
from reviewdesk.plans.queue.complaints import get_recent_complaints, get_known_attempts
from reviewdesk.plans.queue.reviewed import get_cleared_questions
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.incremental import AppendTable
from reviewdesk.sources.schemas import FEEDBACK, QUESTIONS, STATUSES
from reviewdesk.sources.scratch import materialize
from reviewdesk.streaming.runner import RESULT_TABLE, StreamingJob, StreamSettings

# Events with an assignee are answers; events with a null assignee are complaints.
_EVENT_SCHEMA = "slot string, question_uuid string, assignee string, at timestamp_ntz, period bigint"
_ALERT_KEYS = ["question_uuid", "assignee", "answered_at", "complained_at"]
_ALERT_SCHEMA = (
    "question_uuid string, assignee string, answered_at timestamp_ntz, "
    "complained_at timestamp_ntz, delay_seconds bigint"
)


def stream_open_complaints(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Track the first and latest complaint times of each unreviewed question with complaints.

    Questions, assessments and votes are read once, when the job starts.
    """
    job = StreamingJob(spark, data_dir, settings)
    attempts_index = job.indexed(
        "attempts", get_known_attempts(job.static.questions), "attempt_uuid"
    )
    cleared_ids = get_cleared_questions(job.static).selectExpr("question_uuid AS uuid")
    cleared_index = job.indexed("cleared", cleared_ids, "uuid")
    table = job.keyed_table(
        RESULT_TABLE,
        "uuid string, first_at timestamp_ntz, latest_at timestamp_ntz",
        ["uuid"],
    )

    def aggregate_spans(spans: DataFrame) -> DataFrame:
        return spans.groupBy("uuid").agg(
            expr("min(first_at) AS first_at"), expr("max(latest_at) AS latest_at")
        )

    def merge_complaints(batch: DataFrame, version: int) -> None:
        known_attempts = attempts_index.look_up(batch.select("attempt_uuid"))
        spans = skew_join(
            batch, known_attempts, ["attempt_uuid"], "left_semi"
        ).selectExpr("uuid", "created_at AS first_at", "created_at AS latest_at")
        open_complaints = aggregate_spans(spans).join(
            cleared_index.look_up(batch.select("uuid")), "uuid", "left_anti"
        )
        table.merge(
            materialize(open_complaints, "complaints"), aggregate_spans, version
        )

    job.run(
        job.for_each_batch(
            get_recent_complaints(job.stream(FEEDBACK), policy), merge_complaints
        )
    )
    return table.read()


def stream_answer_complaints(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    within_hours: int = 24,
) -> DataFrame:
    """Join each answer to the quality complaints that follow it within ``within_hours``.

    Answers and complaints are deduplicated and stored under a ``slot`` join key made of the event
    type, the question and a time bucket of that length. Each batch looks up only the keys it can
    match, and the join uses adaptive query execution to split skewed questions at runtime.
    """
    max_delay = timedelta(hours=within_hours)
    job = StreamingJob(spark, data_dir, settings)
    events = job.log("events", _EVENT_SCHEMA, ["slot"])
    alerts = job.log(RESULT_TABLE, _ALERT_SCHEMA, _ALERT_KEYS)

    def process_batch(batch: DataFrame, version: int) -> None:
        slot_key = _build_slot_key("assignee IS NULL", "period")
        bucketed_events = batch.distinct().withColumn(
            "period", period_index("at", max_delay)
        )
        batch_events = materialize(bucketed_events.select(slot_key, "*"), "events")
        existing_events = events.look_up(batch_events.select("slot"), before=version)
        new_events = events.append(batch_events.subtract(existing_events), version)
        # Join new answers to all complaints so far, but new complaints only to earlier batches' answers.
        matches = [
            _match_stored_events(
                new_events.filter(f"assignee IS {null_check}"),
                events,
                before,
                max_delay,
            )
            for null_check, before in (("NOT NULL", version + 1), ("NULL", version))
        ]
        delay = seconds_between("answered_at", "complained_at").alias("delay_seconds")
        alerts.append(DataFrame.union(*matches).select("*", delay), version)

    answered_statuses = job.stream(STATUSES).filter("status = 'answered'")
    answers = answered_statuses.selectExpr(
        "question_uuid", "assignee", "created_at AS at"
    ).dropna()
    complaints = get_complaint_times(
        job.stream(FEEDBACK), is_quality_complaint()
    ).selectExpr("question_uuid", "string(NULL) AS assignee", "complained_at AS at")
    job.run(job.for_each_batch(answers.union(complaints), process_batch))
    return alerts.read()


def stream_overdue_questions(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    allowed_minutes: int = 60,
) -> DataFrame:
    """Flag questions that were not closed within ``allowed_minutes`` of being asked.

    The current time is the maximum event time seen in either stream. A flag is retracted if a
    late row shows that the question was closed on time.
    """
    job = StreamingJob(spark, data_dir, settings)
    schema_template = "uuid string, {} timestamp_ntz, closed_at timestamp_ntz"
    progress = job.keyed_table("progress", schema_template.format("asked_at"), ["uuid"])
    overdue = job.keyed_table(RESULT_TABLE, schema_template.format("due_at"), ["uuid"])
    not_yet_due = job.replaced_table("not_yet_due", schema_template.format("asked_at"))
    clock = job.replaced_table("clock", "seen_at timestamp_ntz")
    due_at = col("asked_at") + timedelta(minutes=allowed_minutes)

    def update_flags(batch: DataFrame, version: int) -> None:
        event_times = clock.read(before=version).union(batch.select("seen_at"))
        max_event_time = clock.replace(
            event_times.selectExpr("max(seen_at) AS seen_at"), version
        ).scalar()
        updates = batch.filter(
            "uuid IS NOT NULL AND coalesce(asked_at, closed_at) IS NOT NULL"
        )
        changed = progress.merge(
            updates.drop("seen_at"), _reduce_to_first_closing, version
        )
        # Questions absent from this batch may also have become overdue since the previous one.
        candidates = changed.union(
            not_yet_due.read(before=version).join(changed, "uuid", "left_anti")
        )
        not_yet_due.replace(
            candidates.filter(isnull("closed_at") & (due_at >= max_event_time)), version
        )
        flagged = candidates.filter(coalesce("closed_at", max_event_time) > due_at)
        overdue.upsert(
            flagged.select("uuid", due_at.alias("due_at"), "closed_at"),
            version,
            withdraw=changed.filter(col("closed_at") <= due_at),
        )

    question_events = job.stream(QUESTIONS).selectExpr(
        "uuid", "created_at AS asked_at", "created_at AS seen_at"
    )
    status_events = job.stream(STATUSES).select(
        col("question_uuid").alias("uuid"),
        when(is_closing(), col("created_at")).alias("closed_at"),
        col("created_at").alias("seen_at"),
    )
    job.run(
        job.for_each_batch(
            question_events.unionByName(status_events, allowMissingColumns=True),
            update_flags,
        )
    )
    return overdue.read()


def _build_slot_key(is_complaint: str, period: str) -> Column:
    return expr(
        f"concat(if({is_complaint}, 'c', 'a'), {period}, ':', question_uuid) AS slot"
    )


def _match_stored_events(
    new_events: DataFrame, events: AppendTable, before: int, max_delay: timedelta
) -> DataFrame:
    """Join ``new_events`` to events of the opposite type stored prior to version ``before``."""
    # A matching complaint falls in the same time bucket as its answer, or in the next one.
    periods_expr = (
        "explode(array(period, period + if(assignee IS NULL, -1, 1))) AS near"
    )
    probe_df = new_events.selectExpr("*", periods_expr).select(
        _build_slot_key("assignee IS NOT NULL", "near"),
        struct("assignee", "at").alias("own"),
    )
    stored_events = events.look_up(probe_df.select("slot"), before)
    pairs = skew_join(probe_df, stored_events, ["slot"], "inner").selectExpr(
        "question_uuid",
        "coalesce(assignee, own.assignee) AS assignee",
        "if(assignee IS NULL, own.at, at) AS answered_at",
        "if(assignee IS NULL, at, own.at) AS complained_at",
    )
    answered_at = col("answered_at")
    return pairs.filter(
        col("complained_at").between(answered_at, answered_at + max_delay)
    )


def _reduce_to_first_closing(events: DataFrame) -> DataFrame:
    """Reduce each known question to one row with its first closing event since it was asked.

    Until the question record arrives, any of its closing events could qualify, so all are kept.
    """
    asked_times = (
        events.filter("asked_at IS NOT NULL")
        .groupBy("uuid")
        .agg(F.min("asked_at").alias("at"))
    )
    return (
        skew_join(events, asked_times, ["uuid"], "left")
        .groupBy("uuid", "at", expr("IF(at IS NULL, closed_at, NULL) AS pending"))
        .agg(
            expr(
                "min(closed_at) FILTER (WHERE at IS NULL OR closed_at >= at) AS closed_at"
            )
        )
        .selectExpr("uuid", "at AS asked_at", "closed_at")
    )
