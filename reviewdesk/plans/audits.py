"""Data quality checks that report the rows other jobs would silently drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from reviewdesk.functions.days import business_day
from reviewdesk.functions.messages import parse_json_strict, extract_message_texts
from reviewdesk.functions.statuses import METHODIST, OPERATOR, is_reused
from reviewdesk.operators.joins import flag_matches, skew_join
from reviewdesk.operators.temporal import flag_within_interval
from reviewdesk.plans.loading import logged_states
from reviewdesk.plans.queue.cohorts import (
    cohort_start,
    flag_newcomer_days,
    to_tenure_intervals,
)
from reviewdesk.plans.queue.reviewed import get_reviewed_questions
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.schemas import (
    ASSESSMENTS,
    FEEDBACK,
    QUESTIONS,
    STAFF,
    STATUSES,
    VOTES,
)
from reviewdesk.sources.scratch import materialize, scratch_path
from reviewdesk.sources.tables import Source, open_tables
from reviewdesk.sources.versions import VersionedFolder

# Maps each parent (table, column) to the foreign key columns that reference it.
FOREIGN_KEYS = {
    (QUESTIONS, "uuid"): [
        (STATUSES, "question_uuid"),
        (ASSESSMENTS, "question_uuid"),
        (VOTES, "query_question_uuid"),
        (VOTES, "document_question_uuid"),
        (FEEDBACK, "cms_question_uuid"),
    ],
    (QUESTIONS, "attempt_uuid"): [(FEEDBACK, "attempt_uuid")],
    (STAFF, "name"): [(STATUSES, "assignee")],
    (STAFF, "uuid"): [(ASSESSMENTS, "author_uuid")],
}


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values in each foreign key column.

    Values are aggregated before the join, so a hot key contributes only one row per column.
    """
    tables = open_tables(spark, source)
    parent_dfs, child_dfs, zero_rows = [], [], []
    for target_id, ((parent, key), foreign_keys) in enumerate(FOREIGN_KEYS.items()):
        parent_dfs.append(
            tables[parent].selectExpr(f"{target_id} AS target", f"{key} AS value")
        )
        for child, column in foreign_keys:
            labels = (f"'{child}' AS table_name", f"'{column}' AS column_name")
            child_dfs.append(
                tables[child].selectExpr(
                    *labels, f"{target_id} AS target", f"{column} AS value"
                )
            )
            zero_rows.append(f"('{child}', '{column}', 0)")
    group_keys = ["table_name", "column_name"]
    counts = (
        reduce(DataFrame.union, child_dfs)
        .groupBy(*group_keys, "target", "value")
        .count()
    )
    flagged = flag_matches(
        counts, reduce(DataFrame.union, parent_dfs), ["target", "value"], "found"
    )
    # Add a zero count per column so that empty tables still appear in the result.
    zero_counts = spark.sql(f"VALUES {', '.join(zero_rows)}").toDF(*group_keys, "count")
    return (
        flagged.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(IF(value IS NOT NULL AND NOT found, count, 0)) AS orphan_rows"),
            expr("count(value) FILTER (WHERE NOT found) AS orphan_values"),
        )
    )


def status_tenure_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count status log rows per assignee, by whether their account and role were valid at the time.

    Findings: ``incomplete``, ``no_account``, ``outside_tenure``, ``other_role`` and ``ok``.
    """
    tables = open_tables(spark, source)
    tenures = to_tenure_intervals(tables.staff)
    status_log = tables.statuses.select("assignee", "assignee_role", "created_at")
    for flag_col, keys in (
        ("employed", ["assignee"]),
        ("in_role", ["assignee", "assignee_role"]),
    ):
        status_log = flag_within_interval(
            status_log, tenures, keys, "created_at", flag_col
        )
    finding = expr("""CASE WHEN assignee IS NULL OR created_at IS NULL THEN 'incomplete'
                WHEN NOT employed THEN 'outside_tenure'
                WHEN NOT in_role THEN 'other_role'
                ELSE 'ok' END AS finding""")
    totals = status_log.groupBy("assignee", finding).agg(
        expr("count(*) AS row_count"),
        expr("min(created_at) AS first_at"),
        expr("max(created_at) AS last_at"),
    )
    return flag_matches(totals, tenures, ["assignee"], "known").selectExpr(
        "assignee",
        "IF(finding = 'outside_tenure' AND NOT known, 'no_account', finding) AS finding",
        "row_count",
        "first_at",
        "last_at",
    )


def messages_validation(
    spark: SparkSession, source: Source, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate each question's JSON thread, and quarantine malformed and non-array threads.

    Verdicts: ``missing``, ``malformed``, ``not_array``, ``empty`` and ``ok``.
    """
    is_invalid = "verdict IN ('malformed', 'not_array')"
    results = materialize(
        open_tables(spark, source)
        .questions.select(
            "uuid", "messages", parse_json_strict("messages").alias("document")
        )
        .withColumn("members", extract_message_texts(col("document")))
        .selectExpr(
            "uuid",
            """CASE WHEN messages IS NULL THEN 'missing'
                    WHEN document IS NULL THEN 'malformed'
                    WHEN members IS NULL THEN 'not_array'
                    WHEN array_size(members) = 0 THEN 'empty'
                    ELSE 'ok' END AS verdict""",
            "array_size(members) AS elements",
            "array_size(array_compact(members)) AS texts",
            "messages",
        )
        .withColumn("messages", expr(f"IF({is_invalid}, messages, NULL)")),
        "threads",
    )
    quarantine = VersionedFolder(
        spark, quarantine_dir or scratch_path(spark, "quarantine")
    )
    quarantine.publish(results.filter(is_invalid).select("uuid", "verdict", "messages"))
    return results.drop("messages")


def question_state_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile question status, assignee and score with the logs, returning a row per mismatch."""
    tables = open_tables(spark, source)
    log_states = logged_states(tables.statuses).selectExpr(
        "question_uuid AS uuid", "status AS log_status", "assignee AS log_assignee"
    )
    reviewed = get_reviewed_questions(tables.assessments).selectExpr(
        "question_uuid AS uuid", "true AS reviewed"
    )
    return (
        tables.questions.join(log_states, "uuid", "left")
        .join(reviewed, "uuid", "left")
        .selectExpr(
            "uuid",
            """stack(5,
                'no_log', log_status IS NULL, NULL, NULL,
                'status_differs', log_status IS NOT NULL AND status IS DISTINCT FROM log_status,
                    status, log_status,
                'assignee_differs',
                    log_status IS NOT NULL AND assignee IS DISTINCT FROM log_assignee,
                    assignee, log_assignee,
                'scored_not_reviewed', correctness_score IS NOT NULL AND reviewed IS NULL,
                    NULL, NULL,
                'reviewed_not_scored', correctness_score IS NULL AND reviewed, NULL, NULL
            ) AS (finding, applies, own_value, logged_value)""",
        )
        .filter("applies")
        .drop("applies")
    )


def answer_routing_audit(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Count logged answers per day, by assigned cohort or exclusion reason."""
    tables = open_tables(spark, source)
    statuses = tables.statuses.withColumn(
        "day", business_day("created_at", policy.utc_offset_hours)
    )
    answers = skew_join(
        statuses.filter("status = 'answered'"),
        tables.questions.selectExpr("uuid AS question_uuid", "true AS known"),
        ["question_uuid"],
        "left",
    )
    day = col("day")
    role = col("assignee_role")
    is_newcomer_day = col("newcomer_day")
    route = (
        when(
            expr("question_uuid IS NULL OR assignee IS NULL OR day IS NULL"),
            "incomplete",
        )
        .when(isnull("known"), "unknown_question")
        .when(role.isNull() | ~role.isin(METHODIST, OPERATOR), "other_role")
        .when(is_reused(), "identical")
        .when(day < cohort_start(policy), "before_start")
        .when(is_newcomer_day & (role == METHODIST), "newcomer")
        .when(is_newcomer_day, "operator_on_newcomer_day")
        .when(day < policy.regular_lane_start, "history_only")
        .otherwise("regular")
    )
    return (
        flag_newcomer_days(answers, tables, policy)
        .groupBy("day", route.alias("route"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT question_uuid) AS questions"),
        )
    )
