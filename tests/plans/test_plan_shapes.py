"""Check that the main reports push down filters, prune columns and avoid single partitions."""

import re

import pytest

from reviewdesk import QueuePolicy, Tables
from reviewdesk.plans.notes import note_search
from reviewdesk.plans.queue import cohorts
from reviewdesk.plans.queue.lanes import review_queue
from reviewdesk.plans.users import user_history
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def folder(spark, samples):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield samples / "sf0.001"


def find_table_scans(df, table):
    lines = get_executed_plan(df).splitlines()
    return [
        line for line in lines if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", [review_queue, note_search, user_history])
def test_plan_has_no_single_partition_nested_loop_or_python_udf(spark, folder, job):
    plan = get_executed_plan(job(spark, folder))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan
    )


def test_note_search_pushes_down_filters_and_prunes_question_body(spark, folder):
    sheet_df = note_search(spark, folder)
    status_scans = find_table_scans(sheet_df, "cms_question_status")
    assert status_scans
    for scan in status_scans:
        assert "GreaterThanOrEqual(created_at,2021-12-31T21:00)" in scan
        assert "EqualTo(status,answered)" in scan
    (question_scan,) = find_table_scans(sheet_df, "cms_question")
    assert "body_searchable" not in question_scan


def test_user_history_pushes_down_user_filter_and_prunes_messages(spark, folder):
    scans = find_table_scans(user_history(spark, folder), "cms_question")
    assert scans
    assert all(
        "EqualTo(user_id_external," in scan and "messages" not in scan for scan in scans
    )


def get_operators_above_scans(df, column):
    """Return the join types and aggregates above each scan containing ``column``, bottom-up."""

    def walk(node, ancestors):
        name, children = node.nodeName(), node.children()
        if name in ("Join", "Aggregate"):
            ancestors = [str(node.joinType()) if name == "Join" else name, *ancestors]
        if children.isEmpty() and column in node.schema().fieldNames():
            yield ancestors
        for index in range(children.size()):
            yield from walk(children.apply(index), ancestors)

    return list(walk(df._jdf.queryExecution().optimizedPlan(), []))


def test_user_history_joins_feedback_before_aggregating(spark, folder):
    paths = get_operators_above_scans(user_history(spark, folder), "cms_question_uuid")
    assert {path[0] for path in paths} == {"Inner"}


@pytest.mark.parametrize("column", ["author_uuid", "messages"])
def test_note_search_prefilters_assessments_and_threads_with_semi_join(
    spark, folder, column
):
    assert {
        path[0]
        for path in get_operators_above_scans(note_search(spark, folder), column)
    } == {"LeftSemi"}


def test_cohort_tasks_scans_status_log_twice_for_all_four_cohorts(
    spark, folder, monkeypatch
):
    # Disable materialization so the scan for newcomer days appears in the same plan.
    monkeypatch.setattr(cohorts, "materialize", lambda df, label: df)
    tasks_df = cohorts.cohort_tasks(Tables.from_parquet(spark, folder), QueuePolicy())
    assert len(find_table_scans(tasks_df, "cms_question_status")) == 2
