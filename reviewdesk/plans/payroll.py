"""User statistics, sheet reconciliation and payroll for questions that contain multiple tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, trim, when

from reviewdesk.functions.days import business_day, business_month, to_microseconds
from reviewdesk.functions.messages import contains_keyword
from reviewdesk.functions.scores import review_label
from reviewdesk.functions.statuses import METHODIST, is_own_answer
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.temporal import asof_join
from reviewdesk.plans.notes import note_search
from reviewdesk.policy import LinkPrefixes, NoteSearch
from reviewdesk.sources.files import glob_paths
from reviewdesk.sources.scratch import materialize, scratch_path
from reviewdesk.sources.sheets import csv_reader
from reviewdesk.sources.tables import Source, Tables, open_tables
from reviewdesk.sources.versions import VersionedFolder

# Any cell of a returned keyword sheet may have been edited, so all columns are read as strings.
_RETURNED_SHEET_SCHEMA = (
    "created_at string, link string, assignee string, note string, count string, "
    "user string, how_solved string, assessor string, assessing string"
)

_LINE_COLUMNS = ["sheet_id", "created_at", "link", "count", "how_solved"]

# A spreadsheet may save a timestamp as is or truncate it to seconds or minutes (in microseconds).
_TRUNCATED_TIMES_EXPR = "array(at, at - at % 1000000, at - at % 60000000)"


def multi_task_users(
    spark: SparkSession, source: Source, keyword: str = NoteSearch.keyword
) -> DataFrame:
    """Return the end users who submit multi-task questions and how often they do so."""
    questions = (
        open_tables(spark, source)
        .questions.filter("user_id_external IS NOT NULL")
        .withColumns(
            {"multi": contains_keyword(keyword), "day": business_day("created_at")}
        )
    )
    return (
        questions.groupBy("user_id_external")
        .agg(
            expr("count(*) AS questions"),
            expr("count_if(multi) AS multi_task"),
            expr("count_if(multi) / count(*) AS share"),
            expr("count(DISTINCT IF(multi, day, NULL)) AS multi_task_days"),
            expr("max(IF(multi, created_at, NULL)) AS last_at"),
        )
        .filter("multi_task > 0")
    )


def multi_task_pay_basis(
    spark: SparkSession, source: Source, keyword: str = NoteSearch.keyword
) -> DataFrame:
    """Count answered multi-task questions per methodist and month, by review result."""
    tables = open_tables(spark, source)
    answers = (
        tables.statuses.filter(is_own_answer(METHODIST))
        .filter("assignee IS NOT NULL AND created_at IS NOT NULL")
        .select(
            "assignee", business_month("created_at").alias("month"), "question_uuid"
        )
        .distinct()
    )
    questions = tables.questions.select(
        col("uuid").alias("question_uuid"),
        when(contains_keyword(keyword), review_label()).alias("label"),
    )
    return (
        skew_join(answers, questions, ["question_uuid"], "inner")
        .groupBy("assignee", "month")
        .agg(
            expr("count(*) AS answered"),
            expr("count(label) AS multi_task"),
            expr("count_if(label = 'checked') AS checked"),
            expr("count_if(label = 'edited') AS edited"),
            expr("count_if(label = '-') AS unchecked"),
        )
    )


def read_returned_sheets(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Read the manually completed keyword sheets from the CSV files in ``sheets_dir``.

    ``sheet_id`` is the CRC-32 of the file name.
    """
    paths = glob_paths(spark, f"{sheets_dir}/*.[cC][sS][vV]")
    if not paths:
        raise FileNotFoundError(f"there is no sheet in {sheets_dir}")
    lines = (
        csv_reader(spark, any_line_end=True).schema(_RETURNED_SHEET_SCHEMA).load(paths)
    )
    created_at = expr("try_cast(created_at AS TIMESTAMP_NTZ)")
    return lines.withColumns(
        {"created_at": created_at, "sheet_id": crc32("_metadata.file_name")}
    )


def reconcile(answers: DataFrame, lines: DataFrame) -> DataFrame:
    """Match returned lines to answers and add ``tasks`` and ``verdict``, keeping unmatched rows.

    ``answers`` is the sheet as originally exported. A line matches the earliest answer with the
    same link and timestamp, allowing for truncation to seconds or minutes. Only the line's count
    is used, so editing a name does not affect pay. The verdict is the first that applies:

    - ``missing``: the answer has no returned line;
    - ``unmatched``: the line matches no answer;
    - ``blank``, or ``unreadable`` if the count is not one to four digits after trimming spaces;
    - ``disputed``: the answer's valid lines, across all sheets, have conflicting counts;
    - ``ok``.
    """
    exported = materialize(
        answers.selectExpr("link", "created_at AS answered_at", "assignee"), "sent"
    )
    answer_lookup = (
        exported.withColumn("at", to_microseconds("answered_at"))
        .withColumn("saved", expr(f"explode({_TRUNCATED_TIMES_EXPR})"))
        .groupBy(col("link").alias("bare_link"), "saved")
        .agg(expr("min(struct(answered_at, assignee)) AS answer"))
    )
    keyed_lines = lines.select(*_LINE_COLUMNS).withColumns(
        {"bare_link": trim("link"), "saved": to_microseconds("created_at")}
    )
    task_count_expr = (
        r"try_cast(regexp_extract(count, r'^ *([0-9]{1,4}) *\z') AS INT) AS tasks"
    )
    joined = skew_join(keyed_lines, answer_lookup, ["bare_link", "saved"], "left")
    joined = materialize(
        joined.selectExpr(*_LINE_COLUMNS, "answer.*", task_count_expr), "lines"
    )
    returned_answers = (
        joined.filter("answered_at IS NOT NULL")
        .groupBy("answered_at")
        .agg(expr("min(tasks) < max(tasks) AS disputed"))
    )
    classified_lines = skew_join(
        joined, returned_answers, ["answered_at"], "left"
    ).selectExpr(
        *joined.columns,
        """CASE WHEN answered_at IS NULL THEN 'unmatched'
                WHEN coalesce(trim(count), '') = '' THEN 'blank'
                WHEN tasks IS NULL THEN 'unreadable'
                WHEN disputed THEN 'disputed'
                ELSE 'ok' END AS verdict""",
    )
    missing_answers = exported.join(returned_answers, "answered_at", "left_anti")
    return classified_lines.unionByName(
        missing_answers, allowMissingColumns=True
    ).fillna({"verdict": "missing"})


def compute_monthly_pay(
    reconciled: DataFrame, rates: DataFrame, offset_hours: float
) -> DataFrame:
    """Compute monthly pay per non-null assignee for the tasks beyond the first in each answer.

    An answer is ``counted`` if it has an ``ok`` line; otherwise it is ``disputed`` or ``unfilled``
    and is not paid. The latest rate as of the answer timestamp applies, with ties going to the
    higher rate. Rates with null fields are ignored, and ``unrated_tasks`` are not paid.
    """
    answers = materialize(
        reconciled.filter("assignee IS NOT NULL")
        .groupBy("assignee", "answered_at")
        .agg(
            expr("max(IF(verdict = 'ok', tasks, NULL)) AS tasks"),
            expr("bool_or(verdict = 'disputed') AS disputed"),
        ),
        "answers",
    )
    return (
        asof_join(answers, rates.dropna(), ["assignee"], "answered_at", "valid_from")
        .withColumn("extra", expr("greatest(tasks - 1L, 0L)"))
        .groupBy("assignee", business_month("answered_at", offset_hours).alias("month"))
        .agg(
            expr("count(*) AS answers"),
            expr("count(tasks) AS counted"),
            expr("count_if(disputed) AS disputed"),
            expr("count_if(tasks IS NULL AND NOT disputed) AS unfilled"),
            expr("sum(extra) AS extra_tasks"),
            expr("sum(IF(cents_per_task IS NULL, extra, 0)) AS unrated_tasks"),
            expr("coalesce(sum(extra * cents_per_task), 0) AS pay_cents"),
        )
    )


def filled_sheet_reconciliation(
    spark: SparkSession,
    source: Source,
    returned_dir: str | None = None,
    search: NoteSearch = NoteSearch(),
    links: LinkPrefixes = LinkPrefixes(),
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Reconcile returned keyword sheets with the exported answers, giving each line a verdict.

    Sheets are read from the CSV files in ``returned_dir`` if given, or from the ``filled_sheet``
    table. Rows that are not ``ok`` are also published to ``quarantine_dir`` for manual correction
    before payment.
    """
    reconciled = _load_and_reconcile_sheets(
        open_tables(spark, source), returned_dir, search, links
    )
    quarantine = VersionedFolder(
        spark, quarantine_dir or scratch_path(spark, "corrections")
    )
    quarantine.publish(reconciled.filter("verdict != 'ok'"))
    return reconciled


def multi_task_payroll(
    spark: SparkSession,
    source: Source,
    returned_dir: str | None = None,
    search: NoteSearch = NoteSearch(),
    links: LinkPrefixes = LinkPrefixes(),
) -> DataFrame:
    """Compute each methodist's monthly pay for extra tasks from the completed keyword sheets.

    Sheets are read from the CSV files in ``returned_dir`` (which may be the export directory) if
    given, or from the ``filled_sheet`` table. Rates come from the ``pay_rate`` table.
    """
    tables = open_tables(spark, source)
    reconciled = _load_and_reconcile_sheets(tables, returned_dir, search, links)
    return compute_monthly_pay(reconciled, tables.pay_rates, search.utc_offset_hours)


def _load_and_reconcile_sheets(
    tables: Tables, returned_dir: str | None, search: NoteSearch, links: LinkPrefixes
) -> DataFrame:
    spark = tables.questions.sparkSession
    lines = (
        read_returned_sheets(spark, returned_dir)
        if returned_dir
        else tables.filled_sheets
    )
    return reconcile(note_search(spark, tables, search, links), lines)
