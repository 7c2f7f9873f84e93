"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reviewdesk.operators.graphs import EDGES_PER_TASK_KEY
from reviewdesk.operators.skew import HOT_GROUP_ROWS_KEY
from reviewdesk.sources import schemas
from reviewdesk.sources.tables import table_path

TABLE_SCHEMAS = {
    "questions": schemas.QUESTIONS,
    "statuses": schemas.STATUSES,
    "staff": schemas.STAFF,
    "assessments": schemas.ASSESSMENTS,
    "votes": schemas.VOTES,
    "feedback": schemas.FEEDBACK,
    "filled_sheets": schemas.FILLED_SHEETS,
    "pay_rates": schemas.PAY_RATES,
}

# Forces small inputs through the code paths intended for large or skewed data.
FORCE_SPLIT_CONF = {
    HOT_GROUP_ROWS_KEY: "3",
    EDGES_PER_TASK_KEY: "6",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_rows(spark):
    """Yield a function that returns the number of rows shuffled in the block.

    Automatic broadcast joins are disabled so that joins run as they would on large tables.
    """
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield _start_metric_counter(spark, "shuffleRecordsWritten")


def count_rows_read(spark, action):
    """Return the number of rows read by all scans during ``action()``, including scratch tables."""
    get_rows_read = _start_metric_counter(spark, "recordsRead")
    action()
    return get_rows_read()


def _start_metric_counter(spark, metric):
    source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    counter = source.head().metricRegistry().getCounters()[metric]
    initial_count = counter.getCount()
    return lambda: counter.getCount() - initial_count


def precompute_selected_tests(request, run_job):
    """Precompute ``run_job(name)`` for each selected test that uses the requesting fixture.

    Returns completed futures keyed by name. Jobs on small data spend most of their time waiting,
    so running a few concurrently speeds up tests that cover every job.
    """

    def run_and_collect(name):
        df = run_job(name)
        df.collect()
        return df

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_and_collect, name) for name in names}


def at(timestamp):
    return datetime.fromisoformat(timestamp) if timestamp else None


def question(question_id, asked=None, scores=(None, None), **columns):
    correctness, design = scores
    return {
        "uuid": question_id,
        "created_at": at(asked),
        "correctness_score": correctness,
        "design_score": design,
        "popularity": 0,
        **columns,
    }


def status(
    question_id, assignee, timestamp, value="answered", role="methodist", reason=None
):
    return {
        "question_uuid": question_id,
        "assignee": assignee,
        "assignee_role": role,
        "status": value,
        "status_reason": reason,
        "created_at": at(timestamp),
    }


def make_account(account_id, name, role="methodist", opened="2021-01-01", closed=None):
    return {
        "uuid": account_id,
        "name": name,
        "role": role,
        "created_at": at(opened),
        "deleted_at": at(closed),
    }


def assessment(question_id, author=None, verdict="accepted"):
    return {
        "question_uuid": question_id,
        "assessor_status": verdict,
        "author_uuid": author,
    }


def vote(query, document, relevance=1, order=None):
    return {
        "query_question_uuid": query,
        "document_question_uuid": document,
        "relevance": relevance,
        "vote_order": order,
    }


def make_rating(question_id, timestamp, score=0, **columns):
    return {
        "cms_question_uuid": question_id,
        "created_at": at(timestamp),
        "score": score,
        **columns,
    }


def write_tables(data_dir, **rows):
    """Append one Parquet file to each given table, and create any missing tables as empty."""
    for short_name, table in TABLE_SCHEMAS.items():
        path = Path(table_path(data_dir, table))
        if short_name in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(schemas.DECLARED_SCHEMAS[table])
            arrow_table = pa.Table.from_pylist(list(rows.get(short_name, [])), schema)
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS.values():
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_duckdb_rows(data_dir, sql):
    return run_duckdb_query(data_dir, sql)[1]


def collect_rows(df, *columns):
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal: floats within 1e-9, other values exactly."""

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_sorted_floats(rows):
        keyed_floats = [
            (repr(mask_floats(row)), [v for v in row if isinstance(v, float)])
            for row in rows
        ]
        return [value for _, values in sorted(keyed_floats) for value in values]

    assert Counter(map(mask_floats, actual)) == Counter(map(mask_floats, expected))
    assert extract_sorted_floats(actual) == pytest.approx(
        extract_sorted_floats(expected), rel=1e-9, abs=1e-9
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` is non-empty and has the same columns and rows as the query result."""
    columns, expected = run_duckdb_query(data_dir, sql)
    assert expected, "the data gives no rows, so the comparison would prove nothing"
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
