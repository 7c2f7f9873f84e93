"""Keyword search over the notes that staff leave in a question's message thread."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from reviewdesk.functions.days import business_day, in_business_day_range
from reviewdesk.functions.links import question_url, user_link
from reviewdesk.functions.messages import (
    filter_by_keyword,
    matching_notes,
    may_contain_keyword,
    contains_keyword,
    notes,
)
from reviewdesk.functions.scores import review_label
from reviewdesk.functions.statuses import METHODIST, is_own_answer
from reviewdesk.operators.joins import left_join_many, skew_join
from reviewdesk.operators.windows import first_row_per_group
from reviewdesk.plans.queue.reviewed import with_assessor_names
from reviewdesk.policy import LinkPrefixes, NoteSearch
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.sheets import export_sheet
from reviewdesk.sources.tables import Source, open_tables

_QUESTION_KEYS = ["question_uuid"]


def _filter_answers_in_range(statuses: DataFrame, search: NoteSearch) -> DataFrame:
    in_range = in_business_day_range(
        "created_at", search.first_day, search.last_day, search.utc_offset_hours
    )
    return statuses.filter(is_own_answer(METHODIST) & in_range).select(
        "created_at", "question_uuid", "assignee"
    )


def _get_question_assessors(assessments: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the question and assessor name for every assessment row, finished or not."""
    return with_assessor_names(assessments, staff).select("question_uuid", "assessor")


def with_matching_notes(questions: DataFrame, keyword: str) -> DataFrame:
    """Keep questions with the keyword in a note, adding the matching notes in order as ``hits``."""
    # Filtering on the new column would trigger predicate pushdown and parse each thread twice.
    non_empty_matches = F.filter(
        array(matching_notes(keyword)), lambda matches: array_size(matches) > 0
    )
    return questions.withColumn("hits", explode(non_empty_matches))


def message_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each question's JSON thread into one lowercase, searchable note per element.

    Elements without text have a null note. Malformed threads produce no rows.
    """
    exploded = open_tables(spark, source).questions.select("uuid", posexplode(notes()))
    return exploded.selectExpr(
        "uuid AS question_uuid", "pos + 1 AS position", "col AS note"
    )


def answer_notes(
    spark: SparkSession, source: Source, search: NoteSearch = NoteSearch()
) -> DataFrame:
    """Return methodists' answers in the search date range, one row per note and assessment row.

    This is the base dataset for any note search, so no keyword filter is applied.
    """
    tables = open_tables(spark, source)
    assessors = _get_question_assessors(tables.assessments, tables.staff)
    answers = left_join_many(
        _filter_answers_in_range(tables.statuses, search), assessors, _QUESTION_KEYS
    )
    questions = tables.questions.selectExpr(
        "uuid AS question_uuid",
        "messages",
        "user_id_external",
        "user_type_external",
        "try_add(correctness_score, design_score) AS score_sum",
    )
    # Explode after the joins so that only the threads of answered questions are parsed.
    return skew_join(answers, questions, _QUESTION_KEYS, "inner").select(
        "created_at",
        "question_uuid",
        "assignee",
        explode(notes()).alias("note"),
        "assessor",
        "user_id_external",
        "user_type_external",
        "score_sum",
    )


def note_search(
    spark: SparkSession,
    source: Source,
    search: NoteSearch = NoteSearch(),
    links: LinkPrefixes = LinkPrefixes(),
) -> DataFrame:
    """Build a sheet of methodists' answers with the keyword in a note, for manual review and pay.

    ``count`` and ``how_solved`` are left blank for the reviewer. Rows are deduplicated by answer
    timestamp; :func:`note_search_missed_answers` lists the answers that are dropped as a result.
    """
    tables = open_tables(spark, source)
    answers = _filter_answers_in_range(tables.statuses, search)
    # Only parse threads and aggregate assessors for questions answered in the date range.
    answered_uuids = answers.select(*_QUESTION_KEYS).distinct()
    threads = tables.questions.filter(may_contain_keyword(search.keyword))
    threads, assessments = (
        skew_join(df, answered_uuids, _QUESTION_KEYS, "left_semi")
        for df in (
            threads.withColumnRenamed("uuid", "question_uuid"),
            tables.assessments,
        )
    )
    # Take the minimum note and assessor per question before joining. This selects the same row
    # as sorting their cross product would.
    matched_questions = with_matching_notes(threads, search.keyword).select(
        "question_uuid",
        array_min("hits").alias("note"),
        user_link(links).alias("user"),
        review_label().alias("assessing"),
    )
    all_assessors = _get_question_assessors(assessments, tables.staff)
    assessors = all_assessors.groupBy(*_QUESTION_KEYS).agg(
        expr("min(assessor) AS assessor")
    )
    deduplicated = first_row_per_group(
        skew_join(answers, matched_questions, _QUESTION_KEYS, "inner"),
        ["created_at"],
        ["question_uuid", asc_nulls_last("assignee")],
    )
    return skew_join(deduplicated, assessors, _QUESTION_KEYS, "left").select(
        "created_at",
        question_url("question_uuid", links).alias("link"),
        "assignee",
        "note",
        lit("").alias("count"),
        "user",
        lit("").alias("how_solved"),
        "assessor",
        "assessing",
    )


def note_sheet_export(
    spark: SparkSession,
    source: Source,
    search: NoteSearch = NoteSearch(),
    links: LinkPrefixes = LinkPrefixes(),
    sheet_dir: str | None = None,
) -> DataFrame:
    """Export the keyword sheet as CSV, overwriting any previous export, and read it back."""
    return export_sheet(note_search(spark, source, search, links), sheet_dir)


def note_search_missed_answers(
    spark: SparkSession, source: Source, search: NoteSearch = NoteSearch()
) -> DataFrame:
    """Return matching answers that the sheet drops as timestamp duplicates, leaving them unpaid."""
    tables = open_tables(spark, source)
    matched_questions = tables.questions.filter(
        contains_keyword(search.keyword)
    ).selectExpr("uuid AS question_uuid")
    matched_answers = materialize(
        skew_join(
            _filter_answers_in_range(tables.statuses, search),
            matched_questions,
            _QUESTION_KEYS,
            "left_semi",
        )
        .groupBy("created_at", "question_uuid")
        .agg(expr("min(assignee) AS assignee")),
        "matches",
    )
    duplicate_timestamps = (
        matched_answers.groupBy("created_at")
        .agg(
            expr("min(question_uuid) AS shown_question_uuid"), expr("count(*) AS tied")
        )
        .filter("tied > 1")
    )
    return (
        skew_join(matched_answers, duplicate_timestamps, ["created_at"], "inner")
        .filter("question_uuid != shown_question_uuid")
        .drop("tied")
    )


def note_keyword_trends(
    spark: SparkSession,
    source: Source,
    keywords: Sequence[str] = ("many", "photo", "urgent", "100%", "task_"),
) -> DataFrame:
    """Count matching notes and questions per keyword and day, with the share of daily questions.

    Keywords are matched literally. Each thread is parsed once, regardless of the keyword count.
    """
    if not keywords:
        raise ValueError("keywords must not be empty")
    threads = (
        open_tables(spark, source)
        .questions.filter("created_at IS NOT NULL")
        .select(business_day("created_at").alias("day"), notes().alias("texts"))
    )
    keyword_counts = [
        struct(
            lit(keyword).alias("keyword"),
            array_size(filter_by_keyword(col("texts"), keyword)).alias("hits"),
        )
        for keyword in dict.fromkeys(keywords)
    ]
    return (
        threads.select("day", inline(array(*keyword_counts)))
        .groupBy("keyword", "day")
        .agg(
            expr("sum(hits) AS notes"),
            expr("count_if(hits > 0) AS questions"),
            expr("count_if(hits > 0) / count(*) AS share"),
        )
        .filter("questions > 0")
    )
