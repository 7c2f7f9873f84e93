"""Tests that a streaming job's I/O per micro-batch scales with batch size, not history size."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reviewdesk.catalog import discover_jobs
from reviewdesk.plain_sql import plain_sql
from reviewdesk.sources.incremental import AppendTable, KeyedTable
from reviewdesk.streaming import StreamSettings, alerts, queue, read_queue_head
from tests.support import (
    FORCE_SPLIT_CONF,
    make_account,
    assert_matches_sql,
    assessment,
    at,
    question,
    make_rating,
    collect_rows,
    count_rows_read,
    session_settings,
    shuffled_rows,
    status,
    write_tables,
)

HISTORY_SIZE = 3000
START = at("2022-03-08")


def make_history_tables():
    timestamps = [str(START + timedelta(minutes=15 * n)) for n in range(HISTORY_SIZE)]
    return {
        "questions": [
            question(f"q{n}", timestamps[n], popularity=1, attempt_uuid="a")
            for n in range(HISTORY_SIZE)
        ],
        "statuses": [
            status(f"q{n}", f"person{n % 300}", timestamps[n])
            for n in range(HISTORY_SIZE)
        ],
    }


def get_file_row_counts(directory):
    return {
        file: pq.read_metadata(file).num_rows
        for file in directory.rglob("part-*.parquet")
    }


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = [scan for scan in scans if scan.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that lands rows, runs a job, and returns (result, rows written)."""
    state_dir = tmp_path / "state"
    full_reads = []
    original_read = KeyedTable.read
    for table_cls in (AppendTable, KeyedTable):
        monkeypatch.setattr(
            table_cls,
            "read",
            lambda table: full_reads.append(table) or original_read(table),
        )

    def land_and_run(job, **rows):
        files_before = get_file_row_counts(state_dir)
        landing_dir = write_tables(tmp_path / "landing", **rows)
        full_reads.clear()
        result_df = job(spark, landing_dir, StreamSettings(str(state_dir)))
        assert (
            len(full_reads) == 1
        ), "only the result that the job returns is read whole"
        return result_df, sum(
            n
            for file, n in get_file_row_counts(state_dir).items()
            if file not in files_before
        )

    return land_and_run


@pytest.mark.parametrize(
    "name",
    [
        "stream_review_queue",
        "stream_review_coverage",
        "stream_overdue_questions",
        "stream_work_sessions",
    ],
)
def test_single_status_row_writes_few_rows_without_full_state_scan(deliver, name):
    deliver(discover_jobs()[name], **make_history_tables())
    _, rows_written = deliver(
        discover_jobs()[name], statuses=[status("q7", "person8", "2022-04-09")]
    )
    assert 0 < rows_written <= 5


def test_change_at_head_of_long_lane_writes_few_rows(spark, deliver, tmp_path):
    def make_complaint(question_num, timestamp):
        return make_rating(f"q{question_num}", timestamp, attempt_uuid="a")

    def collect_lane(queue_df, lane):
        return sorted(
            collect_rows(queue_df.filter(f"assignee = '{lane}'"), "num", "uuid")
        )

    job = queue.stream_review_queue
    latest_num = HISTORY_SIZE - 1
    feedback = [
        make_complaint(n, str(START + timedelta(minutes=n)))
        for n in range(1, HISTORY_SIZE)
    ]
    deliver(job, questions=make_history_tables()["questions"], feedback=feedback)
    queue_df, rows_written = deliver(job, assessments=[assessment(f"q{latest_num}")])
    assert rows_written <= 5
    assert collect_lane(queue_df, "popular question") == [
        (n, f"q{latest_num - n}") for n in range(1, HISTORY_SIZE)
    ]
    _, rows_written = deliver(
        job, feedback=[make_complaint(0, "2022-02-01"), make_complaint(1, "2022-04-01")]
    )
    assert rows_written <= 5
    head_df = read_queue_head(spark, tmp_path / "state", first=2)
    assert collect_lane(head_df, "negative feedback") == [(1, "q0"), (2, "q2")]


def test_lookup_scans_few_rows_and_compaction_does_not_rewrite_old_rows(
    spark, tmp_path
):
    table = KeyedTable(
        spark, tmp_path, "key string, amount bigint", ["key"], max_folders=2
    )

    def make_df(count):
        return spark.range(count, numPartitions=1).selectExpr(
            "md5(string(id)) key", "id amount"
        )

    for count in (100_000, 1, 2, 3):
        table.upsert(make_df(count))
    assert sum(get_file_row_counts(tmp_path).values()) < 100_020
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.look_up(make_df(5).select("key"))
        assert 0 < count_scanned_rows(matched_df) < 6000
    assert sorted(collect_rows(matched_df, "amount")) == [(n,) for n in range(5)]


def test_lookup_across_most_buckets_does_not_shuffle_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key string, amount bigint", ["key"])

    def make_df(count, amount_expr="id"):
        ids_df = spark.range(count, numPartitions=1)
        return ids_df.selectExpr("md5(string(id)) AS key", f"{amount_expr} AS amount")

    table.upsert(make_df(200_000))
    table.upsert(make_df(100, "-id"), withdraw=make_df(200))
    with shuffled_rows(spark) as get_shuffled_count:
        matched_rows = collect_rows(
            table.look_up(make_df(5000).select("key")), "amount"
        )
    assert sorted(matched_rows) == [(n,) for n in (*range(-99, 1), *range(200, 5000))]
    assert get_shuffled_count() < 40_000


def test_late_answers_count_only_within_error_lookback_window(deliver, tmp_path):
    # The regular lane starts on 7 March, and that day's lookback window starts on 20 February.
    def make_answers(day):
        return [status(f"{day}/{n}", "ann", f"2022-{day} 10:00") for n in range(40)]

    job = queue.stream_review_queue
    days = ("03-07", "02-20", "02-19")
    queue_sizes = []
    questions = [
        question(row["question_uuid"], scores=(99, 99))
        for d in days
        for row in make_answers(d)
    ]
    write_tables(tmp_path / "landing", questions=questions)
    for day in days:
        queue_df, _ = deliver(job, statuses=make_answers(day))
        assert_matches_sql(
            queue_df, tmp_path / "landing", plain_sql("stream_review_queue")
        )
        queue_sizes.append(queue_df.count())
    assert queue_sizes[0] != queue_sizes[1] == queue_sizes[2]


def test_status_rows_are_not_rescanned_for_other_streams_in_batch(spark, deliver):
    answers = [
        status("q1", "ann", str(START + timedelta(seconds=n)))
        for n in range(HISTORY_SIZE)
    ]
    rows = {
        "questions": [question(name, attempt_uuid="a") for name in ("q1", "q2", "q3")],
        "statuses": answers,
        "assessments": [assessment("q2")],
        "feedback": [make_rating("q3", "2022-03-09", attempt_uuid="a")],
    }
    # Status rows are read three times: on ingestion, for newcomer days and for tasks.
    assert (
        count_rows_read(spark, lambda: deliver(queue.stream_review_queue, **rows))
        < 4 * HISTORY_SIZE
    )


def test_day_without_tasks_is_retracted_and_invalid_rows_have_no_effect(
    deliver, tmp_path
):
    def run_and_check_queue(**rows):
        queue_df, _ = deliver(queue.stream_review_queue, **rows)
        assert_matches_sql(
            queue_df, tmp_path / "landing", plain_sql("stream_review_queue")
        )
        return sorted(collect_rows(queue_df, "assignee", "uuid"))

    # Synthetic rows with missing keys and timestamps. Every status row is also duplicated.
    invalid_rows = [status(None, "ann", "2022-01-10"), status("q1", None, "2022-01-10")]
    invalid_rows += [status("q1", "ann", None), status("unknown", "ann", "2022-01-10")]
    assert run_and_check_queue(
        staff=[make_account("s1", "ann")],
        questions=[question(name, attempt_uuid="a") for name in ("q1", "q2", "q3")],
        statuses=[status("q1", "ann", "2022-01-10"), *invalid_rows] * 2,
        assessments=[assessment("q2"), assessment("q2"), assessment(None)],
    ) == [("ann", "q1")]
    # Three earlier days reclassify 10 January as a regular day, long before that lane starts.
    earlier_statuses = [
        status("q3", "ann", f"2022-01-0{day}", "assigned") for day in (1, 2, 3)
    ]
    complaints = [
        make_rating(name, "2022-03-09", attempt_uuid="a") for name in ("q2", "q3", None)
    ]
    assert run_and_check_queue(
        statuses=earlier_statuses * 2, feedback=complaints * 2
    ) == [("negative feedback", "q3")]


def test_complaints_are_deduplicated_within_and_across_batches(deliver):
    job = alerts.stream_answer_complaints
    feedback = [make_rating("q", "2022-03-01 11:00")] * 3
    assert [deliver(job, feedback=feedback)[1] for _ in range(2)] == [1, 0]


def test_key_that_becomes_skewed_after_restart_is_split_across_tasks(
    spark, deliver, tmp_path
):
    job = alerts.stream_answer_complaints
    answers = [status("hot", f"person{n}", "2022-03-01 10:00") for n in range(2000)]
    low_skew_threshold_conf = FORCE_SPLIT_CONF | {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, low_skew_threshold_conf):
        deliver(job, statuses=answers[:2])
        deliver(job, statuses=answers)
        matches_df, _ = deliver(
            job, feedback=[make_rating("hot", "2022-03-01 11:00")] * 2
        )
    assert sorted(collect_rows(matches_df, "assignee")) == sorted(
        (row["assignee"],) for row in answers
    )
    for table in ("events", "result"):
        rows_per_task = get_file_row_counts(tmp_path / "state" / table).values()
        assert (
            sum(rows_per_task) >= 2000 and max(rows_per_task) < sum(rows_per_task) / 3
        )
