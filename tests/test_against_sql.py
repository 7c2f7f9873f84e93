"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from reviewdesk.catalog import discover_jobs
from reviewdesk.operators import temporal
from reviewdesk.plain_sql import plain_sql, list_statement_names
from reviewdesk.plans import agreement
from tests.support import (
    FORCE_SPLIT_CONF,
    assert_matches_sql,
    fetch_duckdb_rows,
    collect_rows,
    precompute_selected_tests,
    session_settings,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]

# Streaming jobs run on the edge-case data in the streaming tests, which also cover restarts.
BATCH_JOBS = [name for name in JOBS_WITH_SQL if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def sample_results(request, spark, samples):
    return precompute_selected_tests(
        request, lambda name: JOBS[name](spark, str(samples / "sf0.01"))
    )


@pytest.fixture(scope="module")
def split_results(request, spark, awkward):
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, FORCE_SPLIT_CONF
    ):
        patch.setattr(temporal, "MAX_JOINED_INTERVALS", 1)
        patch.setattr(agreement, "BLOCK_SIZE", 2)
        return precompute_selected_tests(
            request, lambda name: JOBS[name](spark, awkward)
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(sample_results, samples, name):
    assert_matches_sql(
        sample_results[name].result(), samples / "sf0.01", plain_sql(name)
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_on_edge_cases_with_forced_group_splits(
    split_results, awkward, name
):
    assert_matches_sql(split_results[name].result(), awkward, plain_sql(name))


@pytest.mark.parametrize(
    "name", ["review_queue", "complaint_feed", "staff_by_seniority"]
)
def test_sorted_reports_match_sql_row_order(spark, awkward, name):
    assert collect_rows(JOBS[name](spark, awkward)) == fetch_duckdb_rows(
        awkward, plain_sql(name)
    )
