"""Tests that jobs handle empty input tables."""

import inspect

import pytest

from reviewdesk.catalog import discover_jobs
from tests.support import precompute_selected_tests, write_tables

# Reports that return a fixed number of rows regardless of input.
FIXED_ROW_COUNTS = {
    "clearance_summary": 2,
    "question_volume_forecast": 42,
    "reference_integrity_audit": 8,
    "source_tables_load": 40,
    "table_sizes": 6,
}


def can_run_with_defaults(job):
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return all(parameter.default is not parameter.empty for parameter in extra_params)


JOBS = {
    name: job for name, job in discover_jobs().items() if can_run_with_defaults(job)
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return precompute_selected_tests(request, lambda name: JOBS[name](spark, input_dir))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_or_zeros(empty_results, name):
    rows = empty_results[name].result().collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for row in rows:
        assert None not in row
        assert not any(value for value in row if isinstance(value, int | float))
