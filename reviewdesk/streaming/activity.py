"""Streaming jobs over the status log: ingestion, daily counts, sessions and keyword matches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reviewdesk.functions.days import business_day, period_index
from reviewdesk.functions.statuses import METHODIST, is_own_answer
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.temporal import merge_spans
from reviewdesk.plans.notes import with_matching_notes
from reviewdesk.policy import NoteSearch
from reviewdesk.sources.schemas import STATUSES
from reviewdesk.sources.scratch import materialize
from reviewdesk.streaming.dedup import deduplicate_stream
from reviewdesk.streaming.runner import RESULT_TABLE, StreamingJob, StreamSettings

_HAS_ASSIGNEE_AND_TIME = "assignee IS NOT NULL AND created_at IS NOT NULL"


def stream_status_ingest(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Validate and deduplicate the status log, adding each row's business day.

    Rows missing a question, status or timestamp are written to the job's ``quarantine`` table.
    """
    job = StreamingJob(spark, data_dir, settings)
    statuses = job.stream(STATUSES)
    is_valid = expr(
        "question_uuid IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL"
    )
    clean_df = deduplicate_stream(statuses.filter(is_valid)).withColumn(
        "day", business_day("created_at")
    )
    job.run(
        job.append_to(RESULT_TABLE, clean_df),
        job.append_to("quarantine", statuses.filter(~is_valid)),
    )
    return job.read_appended(RESULT_TABLE, clean_df)


def stream_staff_daily_counts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Maintain running counts of status changes per assignee and business day."""
    job = StreamingJob(spark, data_dir, settings)
    counts = (
        job.stream(STATUSES)
        .filter(_HAS_ASSIGNEE_AND_TIME)
        .groupBy("assignee", business_day("created_at").alias("day"))
        .agg(
            expr("count(*) AS events"),
            expr("count_if(status = 'answered') AS answered"),
            expr("count_if(status = 'failed') AS failed"),
            expr("count_if(status = 'canceled') AS canceled"),
            expr("min(created_at) AS first_at"),
            expr("max(created_at) AS last_at"),
        )
    )
    table = job.keyed_table(RESULT_TABLE, counts.schema.toDDL(), ["assignee", "day"])
    job.run(job.for_each_batch(counts, table.upsert).outputMode("update"))
    return table.read()


def stream_note_matches(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    keyword: str = NoteSearch.keyword,
) -> DataFrame:
    """Flag each methodist answer once, on arrival, if a note on its question contains ``keyword``."""
    job = StreamingJob(spark, data_dir, settings)
    notes_index = job.indexed(
        "notes",
        with_matching_notes(job.static.questions, keyword).selectExpr(
            "uuid AS question_uuid",
            "hits[0] AS note",
            "array_size(hits) AS matching_notes",
        ),
        "question_uuid",
        keyword,
    )
    answers = (
        job.stream(STATUSES)
        .filter(is_own_answer(METHODIST))
        .select("question_uuid", "assignee", "created_at")
        .dropna()
    )
    table = job.keyed_table(
        RESULT_TABLE,
        f"{answers.schema.toDDL()}, note string, matching_notes int",
        answers.columns,
    )

    def insert_new_matches(batch: DataFrame, version: int) -> None:
        notes = notes_index.look_up(batch.select("question_uuid"))
        matches = skew_join(batch, notes, ["question_uuid"], "inner").distinct()
        matches = materialize(matches, "matches")
        existing_matches = table.look_up(matches.select(*batch.columns), before=version)
        table.upsert(
            matches.join(existing_matches, batch.columns, "left_anti"), version
        )

    job.run(job.for_each_batch(answers, insert_new_matches))
    return table.read()


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each assignee's activity, splitting on gaps longer than ``gap_minutes``.

    A late row can extend a session or merge two. Spark's session window emits nothing
    without a watermark, so each batch is merged with the stored sessions near its time range.
    """
    gap = timedelta(minutes=gap_minutes)
    job = StreamingJob(spark, data_dir, settings)
    table = job.keyed_table(
        RESULT_TABLE,
        "assignee string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "events bigint, answered bigint",
        ["assignee", "ended_at"],
    )

    def upsert_sessions(batch: DataFrame, version: int) -> None:
        # Rows in the same gap-sized bucket always share a session, so pre-aggregate before the shuffle.
        spans = batch.groupBy(
            "assignee", period_index("created_at", gap).alias("slot")
        ).agg(
            expr("min(created_at) AS started_at"),
            expr("max(created_at) AS ended_at"),
            expr("count(*) AS events"),
            expr("count_if(status = 'answered') AS answered"),
        )
        time_bounds = batch.groupBy("assignee").agg(
            (F.min("created_at") - gap).alias("earliest"),
            (F.max("created_at") + gap).alias("latest"),
        )
        time_bounds = materialize(time_bounds, "reach")
        first_day = lit(time_bounds.selectExpr("date(min(earliest))").first()[0])
        is_recent = col("ended_at") >= first_day.cast("timestamp_ntz")
        stored_sessions = table.look_up(
            time_bounds.select("assignee"), before=version, within=is_recent
        )
        overlapping_sessions = (
            skew_join(stored_sessions, time_bounds, ["assignee"], "inner")
            .filter("ended_at >= earliest AND started_at <= latest")
            .drop("earliest", "latest")
        )
        sessions = merge_spans(
            overlapping_sessions.unionByName(spans.drop("slot")),
            ["assignee"],
            gap,
            ["events", "answered"],
        )
        table.upsert(sessions, version, withdraw=overlapping_sessions)

    job.run(
        job.for_each_batch(
            job.stream(STATUSES).filter(_HAS_ASSIGNEE_AND_TIME), upsert_sessions
        )
    )
    return table.read()
