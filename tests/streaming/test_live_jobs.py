"""Tests that streaming results are correct under out-of-order input, restarts and retries."""

import random
import threading
import time

import pytest

from reviewdesk.catalog import discover_jobs
from reviewdesk.operators.skew import HOT_GROUP_ROWS_KEY
from reviewdesk.plain_sql import plain_sql
from reviewdesk.sources.incremental import AppendTable, KeyedTable
from reviewdesk.streaming import (
    StreamSettings,
    activity,
    alerts,
    queue,
    read_live_table,
    review,
)
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_account,
    assert_matches_sql,
    assert_same_rows,
    assessment,
    at,
    question,
    collect_rows,
    precompute_selected_tests,
    session_settings,
    status,
    vote,
    write_tables,
)

# The tables that each job reads as streams.
UPSERT_JOBS = {
    "stream_newcomer_days": ["statuses"],
    "stream_note_matches": ["statuses"],
    "stream_open_complaints": ["feedback"],
    "stream_overdue_questions": ["questions", "statuses"],
    "stream_review_coverage": ["statuses", "assessments"],
    "stream_review_queue": ["statuses", "assessments", "feedback"],
    "stream_staff_daily_counts": ["statuses"],
    "stream_work_sessions": ["statuses"],
}
APPEND_JOBS = {
    "stream_answer_complaints": ["statuses", "feedback"],
    "stream_status_ingest": ["statuses"],
}
STREAMING_JOBS = UPSERT_JOBS | APPEND_JOBS


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands rows, resumes a job from its state, and returns the result."""

    def land_and_run(job, **rows):
        landing_dir = write_tables(tmp_path / "landing", **rows)
        return job(
            spark, landing_dir, StreamSettings(state_dir=str(tmp_path / "state"))
        )

    with session_settings(
        spark, {HOT_GROUP_ROWS_KEY: "5", "spark.sql.shuffle.partitions": "3"}
    ):
        yield land_and_run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_with_restarts_match_sql(
    deliver, tmp_path, monkeypatch, name
):
    job = discover_jobs()[name]
    rows = generate_edge_case_tables()
    for table in STREAMING_JOBS[name]:
        random.Random(8).shuffle(rows[table])

    def get_batch(index):
        return {table: rows[table][index::3] for table in STREAMING_JOBS[name]}

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped between the write and its checkpoint")

    deliver(job, **rows | get_batch(0))
    if name != "stream_status_ingest":
        patch_target = (
            (KeyedTable, "upsert") if name in UPSERT_JOBS else (AppendTable, "append")
        )
        original_write = getattr(*patch_target)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped between"
        ):
            patch.setattr(*patch_target, write_and_fail)
            deliver(job, **get_batch(1))
    else:
        deliver(job, **get_batch(1))
    deliver(job, **get_batch(2))
    result_df = deliver(job)
    assert_matches_sql(result_df, tmp_path / "landing", plain_sql(name))
    stored_df = read_live_table(result_df.sparkSession, tmp_path / "state")
    assert_same_rows(
        collect_rows(stored_df, *result_df.columns), collect_rows(result_df)
    )


@pytest.fixture(scope="module")
def resumed_results(request, spark, samples, tmp_path_factory):
    state_root = tmp_path_factory.mktemp("states")

    def run_twice(name):
        settings = StreamSettings(str(state_root / name))
        discover_jobs()[name](spark, str(samples / "sf0.001"), settings)
        return discover_jobs()[name](spark, str(samples / "sf0.001"), settings)

    return precompute_selected_tests(request, run_twice)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_resumes_with_single_file_sources(resumed_results, samples, name):
    assert_matches_sql(
        resumed_results[name].result(), samples / "sf0.001", plain_sql(name)
    )


def test_invalid_rows_are_quarantined(spark, deliver, tmp_path):
    valid_row = status("q1", None, "2022-03-01")
    invalid_row = status("q2", "ann", None)
    deliver(activity.stream_status_ingest, statuses=[valid_row, invalid_row])
    valid_df = deliver(activity.stream_status_ingest, statuses=[valid_row])
    assert collect_rows(valid_df, "question_uuid") == [("q1",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "state" / "quarantine"))
    assert collect_rows(quarantine_df, "question_uuid") == [("q2",)]


def test_late_event_merges_two_sessions(deliver):
    def run_work_sessions(*times):
        rows = [status("q", "ann", f"2022-03-01 {time}") for time in times]
        return collect_rows(
            deliver(activity.stream_work_sessions, statuses=rows), "events"
        )

    assert run_work_sessions("10:00", "11:00") == [(1,), (1,)]
    assert run_work_sessions("10:30") == [(3,)]


def test_late_arriving_earlier_day_evicts_last_newcomer_day(deliver):
    def run_newcomer_days(days, **static_tables):
        rows = [status("q", "ann", f"2022-03-0{day} 10:00") for day in days]
        result_df = deliver(review.stream_newcomer_days, statuses=rows, **static_tables)
        return {num: day.day for _, day, num in collect_rows(result_df)}

    assert run_newcomer_days([3, 5, 7], staff=[make_account("s1", "ann")]) == {
        1: 3,
        2: 5,
        3: 7,
    }
    assert run_newcomer_days([1]) == {1: 1, 2: 3, 3: 5}


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_on_time_close(deliver):
    def run_overdue_alerts(**rows):
        return collect_rows(
            deliver(alerts.stream_overdue_questions, **rows), "uuid", "closed_at"
        )

    assert run_overdue_alerts(questions=[question("q", "2022-03-01 10:00")]) == []
    assert (
        run_overdue_alerts(statuses=[status(None, None, "2022-03-01 11:00", None)])
        == []
    )
    assert run_overdue_alerts(
        statuses=[status(None, None, "2022-03-01 11:01", None)]
    ) == [("q", None)]
    late_close_time = "2022-03-01 12:00"
    assert run_overdue_alerts(statuses=[status("q", "ann", late_close_time)]) == [
        ("q", at(late_close_time))
    ]
    assert (
        run_overdue_alerts(statuses=[status("q", "ann", "2022-03-01 11:00", "failed")])
        == []
    )


def test_review_removes_question_and_its_duplicates_from_queue(deliver):
    def run_review_queue(**rows):
        return collect_rows(
            deliver(queue.stream_review_queue, **rows), "assignee", "uuid"
        )

    assignments = [("ann", "q1"), ("bob", "q2"), ("eve", "q3")]
    initial_queue = run_review_queue(
        questions=[question("q1", popularity=3), question("q2"), question("q3")],
        statuses=[status(q, name, "2022-03-10", "failed") for name, q in assignments],
        votes=[vote("q2", "q1")],
    )
    assert_same_rows(initial_queue, [*assignments, ("popular question", "q1")])
    assert run_review_queue(assessments=[assessment("q1")]) == [("eve", "q3")]


def test_static_table_is_reloaded_between_runs(deliver):
    def run_note_matches(question_id):
        # The note text is synthetic.
        question_row = question(question_id, messages='[{"text": "many"}]')
        answer_row = status(question_id, "ann", "2022-03-01")
        matches_df = deliver(
            activity.stream_note_matches,
            questions=[question_row],
            statuses=[answer_row],
        )
        return sorted(collect_rows(matches_df, "question_uuid"))

    assert run_note_matches("q1") == [("q1",)]
    assert run_note_matches("q2") == [("q1",), ("q2",)]


def test_replay_runs_in_multiple_micro_batches(spark, samples, monkeypatch):
    versions, original_upsert = [], KeyedTable.upsert

    def spy_upsert(table, rows, version):
        versions.append(version)
        return original_upsert(table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    activity.stream_staff_daily_counts(spark, samples / "sf0.001")
    assert versions == [0, 1, 2]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"state/checkpoints/batches/commits/{batch_id}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    row = status("q", "ann", "2022-03-01")
    results = []
    landing_dir = write_tables(tmp_path / "landing", statuses=[row])
    settings = StreamSettings(str(tmp_path / "state"), interval="1 second")
    worker = threading.Thread(
        target=lambda: results.append(
            activity.stream_staff_daily_counts(spark, landing_dir, settings)
        )
    )
    worker.start()
    try:
        wait_for_batch(0)
        assert collect_rows(read_live_table(spark, settings.state_dir), "events") == [
            (1,)
        ]
        write_tables(landing_dir, statuses=[row])
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        worker.join()
    assert collect_rows(results[0], "events") == [(2,)]
