"""Lookups on questions and their message threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    explode,
    expr,
    isnotnull,
    try_variant_get,
    when,
)

from reviewdesk.functions.days import business_day
from reviewdesk.functions.messages import parse_json_strict
from reviewdesk.functions.statuses import is_closing
from reviewdesk.operators.windows import add_global_row_number, add_row_number
from reviewdesk.plans.notes import with_matching_notes
from reviewdesk.policy import NoteSearch
from reviewdesk.sources.tables import Source, open_tables


def daily_question_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count questions per business day and channel."""
    return (
        open_tables(spark, source)
        .questions.groupBy(
            business_day("created_at").alias("day"), "user_type_external"
        )
        .agg(expr("count(*) AS questions"))
    )


def question_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Map each question's status to a user-facing stage: received, in work, answered or given up."""
    stage = (
        when(expr("status = 'new'"), "received")
        .when(expr("status = 'answered'"), "answered")
        .when(is_closing(), "given up")
        .when(isnotnull("status"), "in work")
    )
    return open_tables(spark, source).questions.select("uuid", stage.alias("stage"))


def waiting_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open question's queue position, oldest first. A null status counts as open."""
    questions = open_tables(spark, source).questions
    open_questions = questions.filter(~is_closing().eqNullSafe(True)).select(
        "uuid", "created_at"
    )
    return add_global_row_number(
        open_questions, [asc_nulls_last("created_at"), "uuid"], "place"
    )


def daily_popularity_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank questions by popularity within each business day, keeping only ``popularity > 0``."""
    popular_questions = (
        open_tables(spark, source)
        .questions.filter("popularity > 0")
        .select(business_day("created_at").alias("day"), "uuid", "popularity")
    )
    return add_row_number(
        popular_questions, ["day"], [desc("popularity"), "uuid"], "num"
    )


def unlogged_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return questions missing from the status log, which means nobody is working on them."""
    tables = open_tables(spark, source)
    logged_ids = tables.statuses.selectExpr("question_uuid AS uuid").distinct()
    return tables.questions.join(logged_ids, "uuid", "left_anti").select(
        "uuid", "created_at", "status"
    )


def question_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """Combine question creation, status change and rating events into one event log."""
    tables = open_tables(spark, source)
    creation_events = tables.questions.selectExpr(
        "uuid", "created_at", "'asked' AS event", "user_id_external AS actor"
    )
    status_events = tables.statuses.select(
        "question_uuid", "created_at", "status", "assignee"
    )
    rating_events = tables.feedback.selectExpr(
        "cms_question_uuid", "created_at", "'rated'", "NULL"
    )
    return (
        creation_events.union(status_events)
        .union(rating_events)
        .filter("uuid IS NOT NULL")
    )


def last_touched(spark: SparkSession, source: Source) -> DataFrame:
    """Return each question's latest creation or status change time, to decide what to archive."""
    tables = open_tables(spark, source)
    last_updates = tables.statuses.groupBy(expr("question_uuid AS uuid")).agg(
        expr("max(created_at) AS worked_at")
    )
    return tables.questions.join(last_updates, "uuid", "left").selectExpr(
        "uuid", "greatest(created_at, worked_at) AS touched_at"
    )


def message_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Count thread elements and distinct questions per message ``kind``."""
    elements = try_variant_get(
        parse_json_strict("messages"), "$", "array<struct<kind: string>>"
    )
    return (
        open_tables(spark, source)
        .questions.select("uuid", explode(elements["kind"]).alias("kind"))
        .groupBy("kind")
        .agg(expr("count(*) AS elements"), expr("count(DISTINCT uuid) AS questions"))
    )


def opening_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the raw text of the first message in each question's thread, for previews."""
    note = try_variant_get(parse_json_strict("messages"), "$[0].text", "string")
    return open_tables(spark, source).questions.select("uuid", note.alias("note"))


def stated_task_counts(
    spark: SparkSession, source: Source, keyword: str = NoteSearch.keyword
) -> DataFrame:
    """Parse the task count from each question's first matching note, as a hint for payroll."""
    return with_matching_notes(
        open_tables(spark, source).questions, keyword
    ).selectExpr(
        "uuid",
        "hits[0] AS note",
        "try_cast(regexp_extract(hits[0], '[0-9]+', 0) AS INT) AS tasks",
    )
