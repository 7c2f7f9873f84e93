"""Tests for queue policy comparisons, daily backlog simulation and error-rate backtesting."""

from collections import defaultdict
from datetime import date
from math import ceil

import pytest

from reviewdesk import QueuePolicy, Tables
from reviewdesk.plain_sql import plain_sql
from reviewdesk.plans.queue import cohorts, lanes, outlook
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_account,
    assert_same_rows,
    assessment,
    at,
    fetch_duckdb_rows,
    question,
    make_rating,
    collect_rows,
    count_rows_read,
    shuffled_rows,
    status,
    vote,
    write_tables,
)

# String replacements that apply the proposed settings to the queue's reference SQL.
PROPOSED_SQL_REPLACEMENTS = {
    "INTERVAL 3 HOUR": "INTERVAL 5 HOUR",
    "2022-01-19 21:00:00": "2022-01-19 19:00:00",
    "2031-12-31": "2022-03-10",
    "2022-03-07": "2022-01-18",
    "2022-03-01": "2022-02-15",
    "DATE '2021-12-24'": """CASE cohort WHEN 'newcomer' THEN DATE '2022-01-10'
                                        WHEN 'regular' THEN DATE '2022-01-14'
                                        ELSE DATE '2022-02-01' END""",
}


@pytest.mark.parametrize(
    ("setting", "expected"),
    [
        ({"newcomer_start": date(2022, 3, 11)}, {"regular": 10, "failed": 10}),
        ({"regular_start": date(2022, 3, 11)}, {"newcomer": 10, "failed": 10}),
        ({"failed_start": date(2022, 3, 11)}, {"newcomer": 10, "regular": 10}),
        ({"utc_offset_hours": 5.5}, {"newcomer": 11, "regular": 11, "failed": 11}),
        ({"open_tenure_end": at("2022-03-10")}, {"regular": 10, "failed": 10}),
    ],
)
def test_each_setting_affects_only_its_own_rule(spark, make_tables, setting, expected):
    event_time = "2022-03-10 18:30"
    folder = make_tables(
        staff=[make_account("s1", "ann")],
        questions=[question("q")],
        statuses=[
            *(status("q", name, event_time) for name in ("ann", "bob")),
            status("q", "bob", event_time, "failed"),
        ],
    )
    tasks = collect_rows(
        cohorts.task_cohorts(spark, folder, QueuePolicy(**setting)), "cohort", "day"
    )
    assert {cohort: day.day for cohort, day in tasks} == expected


def test_settings_impact_matches_reference_sql(spark, samples):
    folder = samples / "sf0.01"
    current_sql = proposed_sql = plain_sql("queue_entries")
    for old, new in PROPOSED_SQL_REPLACEMENTS.items():
        proposed_sql = proposed_sql.replace(old, new)
    entries_by_key = defaultdict(lambda: ([], []))
    for policy_index, sql in enumerate((current_sql, proposed_sql)):
        for lane, assignee, uuid, num, priority, _ in fetch_duckdb_rows(folder, sql):
            entries_by_key[lane, assignee, uuid][policy_index].append((priority, num))
    expected = []
    for key, entries_by_policy in entries_by_key.items():
        priorities, nums = zip(
            *(min(entries, default=(None, None)) for entries in entries_by_policy)
        )
        expected.append((*key, *map(len, entries_by_policy), *priorities, *nums))
    assert_same_rows(
        collect_rows(outlook.review_settings_impact(spark, folder)), expected
    )


def test_settings_impact_scans_assessments_votes_and_feedback_once(spark, make_tables):
    rows_per_table = 2000
    folder = make_tables(
        questions=[question("q", attempt_uuid="a")],
        assessments=[assessment("other")] * rows_per_table,
        votes=[vote("other", "copy")] * rows_per_table,
        feedback=[make_rating("q", "2022-03-01", attempt_uuid="a")] * rows_per_table,
    )
    rows_read = count_rows_read(
        spark, lambda: outlook.review_settings_impact(spark, folder).collect()
    )
    assert 3 * rows_per_table <= rows_read < 5 * rows_per_table


@pytest.mark.parametrize("complaint_start", [date(2021, 12, 1), date(2022, 3, 10)])
def test_multi_policy_queues_match_single_policy_queues(
    spark, awkward, complaint_start
):
    tables = Tables.from_parquet(spark, awkward)
    other_policy = QueuePolicy(
        complaint_start=complaint_start, utc_offset_hours=5.5, newcomer_days=1
    )
    policies = QueuePolicy(), other_policy
    combined_rows = collect_rows(lanes.queue_entries(tables, *policies))
    for policy_index, policy in enumerate(policies):
        policy_rows = [row[1:-1] for row in combined_rows if row[-1] == policy_index]
        assert_same_rows(
            policy_rows, collect_rows(lanes.review_queue(spark, tables, policy))
        )


def test_each_queue_ranks_complaints_after_its_own_cutoff(spark, make_tables):
    # The complaint cutoff on 19 January is 21:00 by default and 19:00 under the proposed policy.
    times = [
        ("q1", "18:59"),
        ("q2", "19:00"),
        ("q3", "20:00"),
        ("q3", "21:00"),
        (None, "22:00"),
    ]
    feedback = [
        make_rating(q, f"2022-01-19 {time}", attempt_uuid="a") for q, time in times
    ]
    folder = make_tables(
        questions=[question("top", popularity=1, attempt_uuid="a")],
        # Synthetic rows: one has a null question ID, one a null timestamp, and all are duplicated.
        feedback=[*feedback, make_rating("q1", None, attempt_uuid="a")] * 2,
    )
    impact_df = outlook.review_settings_impact(spark, folder)
    assert sorted(
        collect_rows(
            impact_df, "uuid", "old_entries", "new_entries", "old_num", "new_num"
        )
    ) == [
        ("q2", 0, 1, None, 1),
        ("q3", 1, 1, 1, 2),
        ("top", 1, 1, 1, 1),
    ]


def test_schedule_matches_daily_reruns_of_worklist_sql(spark, make_tables):
    folder = make_tables(**generate_edge_case_tables())
    expected = []
    worklists = []
    actual = collect_rows(outlook.review_backlog_schedule(spark, folder))
    while worklist := {
        row[1]: row[0]
        for row in fetch_duckdb_rows(folder, plain_sql("review_worklist"))
    }:
        worklists.append(worklist)
        reviewed = [
            uuid
            for uuid, position in worklist.items()
            if position <= ceil(len(worklists[0]) / 5)
        ]
        expected += [
            (q, len(worklists), worklist[q], len(worklist), worklists[0].get(q))
            for q in reviewed
        ]
        write_tables(folder, assessments=map(assessment, reviewed))
    assert len(worklists) > 2
    assert_same_rows(actual, expected)


def test_additional_schedule_days_do_not_shuffle_reviewed_questions(spark, make_tables):
    reviewed = [f"old{n}" for n in range(5000)]
    pending = ["q1", "q2", "q3"]
    folder = make_tables(
        questions=map(question, reviewed + pending),
        statuses=[status(q, "ann", "2022-03-10", "failed") for q in reviewed + pending],
        assessments=map(assessment, reviewed),
        votes=map(vote, reviewed, reviewed[1:]),
    )

    def run_schedule(capacity):
        with shuffled_rows(spark) as get_shuffle_count:
            schedule_df = outlook.review_backlog_schedule(
                spark, folder, daily_capacity=capacity
            )
            return sorted(collect_rows(schedule_df)), get_shuffle_count()

    (_, one_day_shuffled), (schedule, three_day_shuffled) = run_schedule(
        3
    ), run_schedule(1)
    assert schedule == [("q1", 1, 1, 3, 1), ("q2", 2, 1, 2, 2), ("q3", 3, 1, 1, 3)]
    assert three_day_shuffled - one_day_shuffled < len(reviewed)


def test_backtest_deviation_equal_to_margin_is_neither_worse_nor_better(
    spark, make_tables
):
    # A past error rate of 6 gives a forecast of 6. The next day's rates are 10, 10.3, 2 and 1.7.
    scores = {
        "on": (96, 76),
        "worse": (96, 75),
        "also on": (98, 98),
        "better": (98, 99),
    }
    folder = make_tables(
        questions=[
            question("past", scores=(97, 87)),
            *(question(q, scores=scores[q]) for q in scores),
        ],
        statuses=[
            *(status("past", name, "2022-03-01") for name in scores),
            *(status(name, name, "2022-03-02") for name in scores),
        ],
    )
    assert_same_rows(
        collect_rows(outlook.expected_error_backtest(spark, folder)),
        [
            ("methodist", "unknown", 4, 4, None, 6.0, 0, 0),
            ("methodist", "to_6", 4, 4, 6.0, 6.0, 1, 1),
        ],
    )
