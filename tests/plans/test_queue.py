"""Check the review queue against hand-computed results."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from reviewdesk import QueuePolicy, Tables
from reviewdesk.plain_sql import plain_sql
from reviewdesk.plans.queue import (
    assignments,
    cohorts,
    complaints,
    lanes,
    planning,
    publishing,
    quotas,
    reviewed,
)
from reviewdesk.sources.versions import read_published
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
    status,
    vote,
)


@pytest.fixture
def small_team(make_tables):
    overrides = {
        "q01": {"popularity": 9, "scores": (100, 100)},
        "q02": {"popularity": None},
        "q03": {"popularity": 5},
        "q07": {"attempt_uuid": "a07"},
    }
    ids = [f"q{number:02d}" for number in range(1, 11)]
    return make_tables(
        staff=[make_account("s1", "ann"), make_account("s2", "bob", "operator")],
        questions=[question(q, "2022-03-01", **overrides.get(q, {})) for q in ids],
        statuses=[
            status("q08", "ann", "2022-03-08 10:00", "failed"),
            *(status(q, "bob", "2022-03-09 22:00", role="operator") for q in ids[5:7]),
            *(status(q, "ann", "2022-03-10 10:00") for q in ids[:5]),
            *(status(q, "ann", "2022-03-11 10:00", "canceled") for q in ids[8:]),
        ],
        assessments=[assessment("q01", "s2")],
        votes=[vote("q10", "q01")],
        feedback=[make_rating("q07", "2022-03-12 10:00", attempt_uuid="a07")],
    )


def test_queue_returns_expected_rows_in_order(spark, small_team):
    assert collect_rows(lanes.review_queue(spark, small_team)) == [
        ("ann", "q02", 1, at("1998-12-31"), 20.0),
        ("ann", "q03", 2, at("1998-12-31"), 20.0),
        ("ann", "q04", 3, at("1998-12-31"), 20.0),
        ("negative feedback", "q07", 1, at("1999-12-31"), 0.0),
        ("ann", "q08", 1, at("2022-03-08"), 0.0),
        ("bob", "q06", 1, at("2022-03-10"), 0.0),
        ("ann", "q09", 1, at("2022-03-11"), 0.0),
        ("popular question", "q03", 1, at("2032-12-31"), 0.0),
    ]


def test_policy_overrides_cutoffs_and_shares(spark, small_team):
    policy = QueuePolicy(
        newcomer_share=0.4,
        min_regular_share=1,
        failed_share=0,
        complaint_start=date(2022, 3, 13),
        canceled_start=date(2022, 3, 12),
    )
    queued = collect_rows(lanes.review_queue(spark, small_team, policy), "uuid")
    assert queued == [("q02",), ("q06",), ("q07",), ("q03",)]


@pytest.mark.parametrize(
    "nonsense",
    [
        {"newcomer_share": 1.2},
        {"margin": 0},
        {"methodist_tiers": ((11, 0.1), (6, 0.2))},
    ],
)
def test_invalid_policy_raises_value_error(nonsense):
    with pytest.raises(ValueError, match=next(iter(nonsense))):
        QueuePolicy(**nonsense)


def test_queue_is_sorted_on_sample_data(spark, samples):
    queue = collect_rows(
        lanes.review_queue(spark, samples / "sf0.001"), *lanes.QUEUE_ORDER
    )
    assert len(queue) > 100 and queue == sorted(queue)


def test_review_propagates_to_confirmed_duplicates_within_one_hop(spark, make_tables):
    folder = make_tables(
        assessments=[assessment("a", verdict=""), assessment("opened", verdict=None)],
        votes=[
            *(vote("a", "next"), vote("next", "two hops"), vote("previous", "a")),
            *(vote("a", "overturned"), vote("a", "overturned", 0, order=2)),
            *(vote("a", "reverse refused"), vote("reverse refused", "a", 0, order=2)),
            *(vote("a", "late yes", order=2), vote("opened", "beside opened")),
        ],
    )
    assessed_ids = {
        q for (q,) in collect_rows(reviewed.assessed_extended(spark, folder))
    }
    assert assessed_ids == {"a", "next", "previous", "reverse refused"}


def test_complaint_requires_matching_attempt_but_not_matching_question(
    spark, make_tables
):
    nil_uuid = "00000000-0000-0000-0000-000000000000"
    folder = make_tables(
        questions=[
            question("q1", attempt_uuid="a"),
            question("q2", attempt_uuid=nil_uuid),
        ],
        feedback=[
            make_rating(
                "unknown",
                "2022-01-19 21:00",
                attempt_uuid="a",
                comment_group="too late",
            ),
            make_rating("early", "2022-01-19 20:59", attempt_uuid="a"),
            make_rating(
                "slow", "2022-02-01", attempt_uuid="a", comment_group="Too late"
            ),
            make_rating("q2", "2022-02-01", attempt_uuid=nil_uuid),
            make_rating("q1", "2022-02-01", attempt_uuid="other"),
        ],
    )
    assert collect_rows(complaints.negative_feedback(spark, folder), "uuid") == [
        ("unknown",)
    ]


def test_newcomer_days_are_active_days_within_tenure(spark, make_tables):
    days = [1, 2, 5, 9, 10]
    folder = make_tables(
        staff=[make_account("s1", "ann", opened="2022-03-02 10:00")],
        questions=[question(f"q{day}") for day in [*days, 99]],
        statuses=[
            *(status(f"q{day}", "ann", f"2022-03-{day:02d} 10:00") for day in days),
            status("q99", "ann", "2022-03-05 11:00", role="operator"),
        ],
    )
    assert dict(
        collect_rows(cohorts.task_cohorts(spark, folder), "question_uuid", "cohort")
    ) == {
        "q1": "regular",
        "q2": "newcomer",
        "q5": "newcomer",
        "q9": "newcomer",
        "q10": "regular",
    }


def test_trailing_error_window_covers_previous_fifteen_days(spark, make_tables):
    scores_by_day = {
        4: (0, 0),
        5: (80, None),
        12: (None, 0),
        19: (100, 100),
        20: (0, 0),
    }
    folder = make_tables(
        questions=[
            question(f"q{day}", scores=scores) for day, scores in scores_by_day.items()
        ],
        statuses=[
            status(f"q{day}", "ann", f"2022-03-{day:02d} 10:00")
            for day in scores_by_day
        ],
    )
    history_df = quotas.trailing_mistake(spark, folder).filter(
        "day = DATE '2022-03-20'"
    )
    assert collect_rows(history_df, "qty_solved", "mistake") == [(3, 7.0)]


def test_two_roles_on_same_day_get_separate_quotas(spark, make_tables):
    folder = make_tables(
        questions=[question("q1"), question("q2")],
        statuses=[
            status("q1", "bob", "2022-03-10 10:00", role="operator"),
            status("q2", "bob", "2022-03-10 11:00"),
        ],
    )
    assert collect_rows(lanes.lane_regular(spark, folder), "uuid", "num") == [
        ("q1", 1),
        ("q1", 1),
    ]


def test_regular_lane_quota_uses_history_before_start_date(spark, make_tables):
    today_ids = ["q1", "q2", "q3"]
    folder = make_tables(
        questions=[question("q0", scores=(90, 90)), *map(question, today_ids)],
        statuses=[
            status("q0", "ann", "2022-03-06 10:00"),
            *(status(q, "ann", "2022-03-07 10:00") for q in today_ids),
        ],
    )
    assert_same_rows(
        collect_rows(lanes.lane_regular(spark, folder), "uuid"),
        [(q,) for q in today_ids],
    )


def test_refresh_reports_all_changes_and_publishes_current_queue(
    spark, make_tables, tmp_path
):
    rows = generate_edge_case_tables()
    cutoff = at("2022-03-20 12:00")
    rows["questions"] += [
        question("displaced", "2022-03-20"),
        question("top", popularity=9),
    ]
    rows["statuses"] += [
        status("displaced", "zed", "2022-03-20"),
        status("top", "zed", str(cutoff)),
    ]
    rows_before_cutoff = {
        name: [
            row
            for row in rows[name]
            if row["created_at"] and row["created_at"] < cutoff
        ]
        for name in ("questions", "statuses", "feedback")
    }
    folder = make_tables(**rows)
    table_dir = str(tmp_path / "queue")
    queues = [
        fetch_duckdb_rows(source_dir, plain_sql("review_queue"))
        for source_dir in (make_tables(**rows | rows_before_cutoff), folder)
    ]
    min_ranks = defaultdict(lambda: [None, None])
    for version, queue in enumerate(queues):
        for assignee, uuid, num, priority, _ in sorted(queue, key=lambda row: -row[2]):
            min_ranks[assignee, uuid, priority][version] = num

    initial_changes_df = publishing.review_queue_refresh(
        spark, Tables.from_parquet(spark, folder).before(cutoff), table_dir
    )
    assert set(collect_rows(initial_changes_df, "change")) == {("added",)}
    changes = collect_rows(publishing.review_queue_refresh(spark, folder, table_dir))
    assert_same_rows(
        [row[:5] for row in changes], [(*key, *nums) for key, nums in min_ranks.items()]
    )
    change_types = Counter(
        (old is None, new is None, old == new, change)
        for *_, old, new, change in changes
    )
    assert set(change_types) == {
        (True, False, False, "added"),
        (False, True, False, "removed"),
        (False, False, False, "moved"),
        (False, False, True, "same"),
    }
    publishing.publish_queue(spark, folder, table_dir)
    assert_same_rows(collect_rows(read_published(spark, table_dir)), queues[1])


def test_refresh_filters_out_answers_before_lookback_window(
    spark, make_tables, tmp_path
):
    answer_count = 3000
    folder = make_tables(
        questions=[question("q")],
        statuses=[
            *(
                status("q", f"person{n}", "2022-02-19 10:00")
                for n in range(answer_count)
            ),
            status("q", "ann", "2022-03-07 10:00"),
        ],
    )
    rows_read = count_rows_read(
        spark, lambda: publishing.review_queue_refresh(spark, folder, tmp_path)
    )
    # The status log is scanned twice: once for newcomer days and once for tasks.
    assert rows_read < 3 * answer_count
    assert collect_rows(read_published(spark, tmp_path), "assignee", "uuid") == [
        ("ann", "q")
    ]


def test_refresh_keeps_relevant_history_and_ignores_null_and_duplicate_rows(
    spark, make_tables, tmp_path
):
    # The regular lane starts on 7 March, so its lookback begins on the business day 20 February.
    times = {"ann": "2022-02-19 21:00", "bob": "2022-02-19 20:59"}
    past_ids, today_ids = (
        [f"{prefix}{n}" for n in range(40)] for prefix in ("past", "today")
    )
    statuses = [
        *(status(q, name, time) for name, time in times.items() for q in past_ids),
        *(status(q, name, "2022-03-07 10:00") for name in times for q in today_ids),
        status("past0", "new", "2022-01-10"),
        status("past0", "bob", "2022-01-10", "failed"),
    ]
    # Synthetic rows with null keys and timestamps. Every status row is also duplicated.
    statuses += [status(None, "ann", "2022-03-07"), status("past0", None, "2022-03-07")]
    statuses += [status("past0", "ann", None)]
    folder = make_tables(
        staff=[make_account("s1", "new")],
        questions=[question(q, scores=(99, 99)) for q in past_ids + today_ids],
        statuses=statuses * 2,
    )
    publishing.review_queue_refresh(spark, folder, tmp_path / "queue")
    published = collect_rows(read_published(spark, tmp_path / "queue"))
    assert_same_rows(published, fetch_duckdb_rows(folder, plain_sql("review_queue")))
    counts_by_assignee = Counter(row[0] for row in published if row[1] in today_ids)
    assert counts_by_assignee["ann"] != counts_by_assignee["bob"]
    assert sorted(row[0] for row in published if row[1] in past_ids) == ["bob", "new"]


def test_every_task_has_review_outcome(spark, small_team):
    outcomes = collect_rows(
        planning.task_review_outcomes(spark, small_team), "question_uuid", "outcome"
    )
    assert dict(outcomes) == {
        **dict.fromkeys(["q02", "q03", "q04", "q06", "q08", "q09"], "queued"),
        **dict.fromkeys(["q05", "q07"], "beyond_quota"),
        "q01": "reviewed",
        "q10": "duplicate_reviewed",
    }


def test_round_robin_skips_assessors_who_worked_on_question(spark, either_strategy):
    exclusions = {"q1": "b", "q2": "bbc", "q3": "abc", "q4": "", "q5": "ab"}
    assigned_df = assignments.assign_round_robin(
        spark.createDataFrame(
            list(enumerate(exclusions, 1)), "position long, uuid string"
        ),
        spark.createDataFrame([(name,) for name in "cabb"], "assessor string"),
        spark.createDataFrame(
            [(q, name) for q in exclusions for name in exclusions[q]],
            "uuid string, assessor string",
        ),
    )
    assert sorted(collect_rows(assigned_df)) == [
        (1, "q1", "a", 0),
        (2, "q2", "a", 2),
        (3, "q3", None, 3),
        (4, "q4", "a", 0),
        (5, "q5", "c", 1),
    ]
