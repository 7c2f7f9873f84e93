"""Ingestion jobs for validated raw tables, the day-partitioned status log and question states."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct

from reviewdesk.functions.days import to_interval
from reviewdesk.functions.statuses import is_closing
from reviewdesk.session import run_concurrently
from reviewdesk.sources.day_store import DayStore
from reviewdesk.sources.incremental import SingleRowTable
from reviewdesk.sources.schemas import (
    DECLARED_SCHEMAS,
    PRIMARY_KEYS,
    QUESTIONS,
    SCHEMAS,
    InvalidTableError,
    check_schema,
)
from reviewdesk.sources.scratch import materialize, scratch_path, scratch_scope
from reviewdesk.sources.tables import Source, Tables, open_tables, table_path
from reviewdesk.sources.versions import VersionedFolder

_STATE_SCHEMA = (
    "question_uuid string, status string, assignee string, "
    "changed_at timestamp_ntz, first_seen_at timestamp_ntz"
)


def validate_tables(tables: Tables) -> None:
    """Raise if a declared column is missing or mistyped, or a primary key is null or duplicated."""
    for table in SCHEMAS:
        check_schema(table, tables[table].schema)
    for table, key in PRIMARY_KEYS.items():
        violation = (
            tables[table]
            .groupBy(key)
            .count()
            .filter(f"{key} IS NULL OR count > 1")
            .first()
        )
        if violation:
            raise InvalidTableError(
                f"{table}: {key} must be filled and unique, "
                f"but {violation['count']} row(s) have {violation[key]!r}"
            )


def column_profile(spark: SparkSession, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of the given tables."""
    columns = [(table, *column) for table, df in dfs.items() for column in df.dtypes]
    # Unpivot same-typed columns together, keyed by index, so they share a shuffle without casts.
    stack_args_by_type = defaultdict(lambda: defaultdict(list))
    for index, (table, name, dtype) in enumerate(columns):
        stack_args_by_type[dtype][table].append(f"{index}, `{name}`")
    counts = [
        _count_values(
            dfs[table].selectExpr(
                f"stack({len(args)}, {', '.join(args)}) AS (number, value)"
            )
            for table, args in args_by_table.items()
        )
        for args_by_table in stack_args_by_type.values()
    ]
    labels = ", ".join(
        f"({i}, '{table}', '{name}')" for i, (table, name, _) in enumerate(columns)
    )
    return (
        spark.sql(f"VALUES {labels} AS labels (number, table_name, column_name)")
        .join(reduce(DataFrame.union, counts), "number", "left")
        .drop("number")
        .fillna(0)
    )


def _count_values(unpivoted_dfs: Iterable[DataFrame]) -> DataFrame:
    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs).groupBy("number", "value").count()
    )
    return value_counts.groupBy("number").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        expr("count(value) AS distinct_count"),
    )


def raw_table(spark: SparkSession, source: Source, table: str = QUESTIONS) -> DataFrame:
    """Read one raw table with its declared schema."""
    if table not in DECLARED_SCHEMAS:
        raise ValueError(f"table must be one of {', '.join(DECLARED_SCHEMAS)}")
    return open_tables(spark, source)[table]


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each raw table, as a quick completeness check on the input."""
    tables = open_tables(spark, source)
    row_counts = (
        tables[table].selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table in SCHEMAS
    )
    return reduce(DataFrame.union, row_counts)


def source_tables_load(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Validate and store the six raw tables, and return a column profile of the stored data.

    Nothing is written unless all six are valid. Each table replaces its previous version in
    ``<store_dir>/<table>``.
    """
    if not isinstance(source, Tables):
        # Check the file schemas, since reading with a declared schema fills missing columns with nulls.
        for table in SCHEMAS:
            check_schema(table, spark.read.parquet(table_path(source, table)).schema)
    tables = open_tables(spark, source)
    validate_tables(tables)
    store_dir = store_dir or scratch_path(spark, "store")
    write_tasks = (
        partial(
            VersionedFolder(spark, f"{store_dir}/{table}").publish,
            tables[table].to(schema),
        )
        for table, schema in SCHEMAS.items()
    )
    return column_profile(
        spark, dict(zip(SCHEMAS, run_concurrently(spark, *write_tasks)))
    )


def store_status_log(spark: SparkSession, source: Source, store_dir: str) -> DataFrame:
    """Write the full status log partitioned by business day, and summarise each day."""
    DayStore(spark, store_dir).load(open_tables(spark, source).statuses)
    return summarise_stored_days(spark, store_dir, date.min, date.max)


def reload_status_day(
    spark: SparkSession, source: Source, store_dir: str, day: date
) -> DataFrame:
    """Overwrite one business day of the stored status log, and summarise it."""
    DayStore(spark, store_dir).reload_day(open_tables(spark, source).statuses, day)
    return summarise_stored_days(spark, store_dir, day, day)


def summarise_stored_days(
    spark: SparkSession, store_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Return counts and first/last timestamps per day and status, for an inclusive date range."""
    return (
        DayStore(spark, store_dir)
        .read(first_day, last_day)
        .groupBy("day", "status")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT question_uuid) AS questions"),
            expr("min(created_at) AS first_at"),
            expr("max(created_at) AS last_at"),
        )
    )


def logged_states(statuses: DataFrame) -> DataFrame:
    """Derive each question's latest status, assignee and first-seen time from the status log."""
    return _get_latest_state(_to_state_rows(statuses))


def _to_state_rows(statuses: DataFrame) -> DataFrame:
    """Map status log rows to the state schema, dropping those with null required fields."""
    return statuses.dropna(subset=["question_uuid", "status", "created_at"]).selectExpr(
        "question_uuid",
        "status",
        "assignee",
        "created_at AS changed_at",
        "created_at AS first_seen_at",
    )


def _get_latest_state(states: DataFrame) -> DataFrame:
    """Return the latest state per question, regardless of input order, batching or duplicates.

    Timestamp ties prefer a closing status, then the smallest status, then the smallest assignee.
    """
    sort_key = struct(
        -to_interval("changed_at"),
        ~is_closing(),
        "status",
        isnull("assignee"),
        "assignee",
        "changed_at",
    )
    return (
        states.groupBy("question_uuid")
        .agg(
            F.min(sort_key).alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        .selectExpr(
            "question_uuid",
            "latest.status",
            "latest.assignee",
            "latest.changed_at",
            "first_seen_at",
        )
    )


def question_state_upsert(
    spark: SparkSession, source: Source, table_dir: str | None = None
) -> DataFrame:
    """Upsert a status log batch into the table of current question states.

    Reads only the buckets containing the batch's questions and writes only changed states.
    The merge is idempotent and order-independent, so a failed load can simply be replayed.
    Returns the full table.
    """
    states = _to_state_rows(open_tables(spark, source).statuses)
    table_dir = table_dir or scratch_path(spark, "states")
    table = SingleRowTable(spark, table_dir, _STATE_SCHEMA, ["question_uuid"])
    with scratch_scope(spark):
        table.merge(materialize(states, "batch"), _get_latest_state)
    return table.read()
