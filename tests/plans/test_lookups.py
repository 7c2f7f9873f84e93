"""Check join, ranking and JSON lookups against hand-computed results on synthetic rows."""

from datetime import date

import pytest

from reviewdesk.catalog import discover_jobs
from tests.support import (
    make_account,
    assert_same_rows,
    assessment,
    at,
    question,
    make_rating,
    precompute_selected_tests,
    status,
    write_tables,
)

THREAD = (
    '[{"kind": "note", "text": "Many: 3 sums"}, {"kind": "note"}, {"kind": "chat"}]'
)

TABLES = {
    "staff": [
        make_account("s1", "ann"),
        make_account("s2", "bob", closed="2022-03-01 12:00"),
    ],
    "questions": [
        question(
            "q1",
            "2022-03-01 08:00",
            (90, 80),
            popularity=5,
            status="new",
            messages=THREAD,
        ),
        question(
            "q2",
            "2022-03-01 20:59",
            popularity=5,
            status="failed",
            messages='{"text": 1}',
        ),
        question("q3", "2022-03-01 21:00", popularity=1, messages='[{"text": "many"}]'),
        question(
            "q4", None, popularity=None, status="returned", messages='[{"text": "cut'
        ),
    ],
    "statuses": [
        status("q1", "ann", "2022-03-01 09:00", "assigned"),
        *[status("q1", "ann", "2022-03-01 10:00")] * 2,
        status("q2", "ann", "2022-03-01 20:59", role="operator"),
        status("q3", "ann", "2022-03-01 21:00", "assigned"),
        status("q2", "ann", "2022-03-16 10:00"),
        status("gone", "ann", "2022-03-17 10:00"),
        status("q2", "bob", "2022-03-01 12:00"),
        status("q3", "bob", "2022-03-01 12:01", "failed"),
        status(None, None, None, None),
    ],
    "assessments": [
        *(assessment(q, "s1") for q in ("q1", "q2", "q4")),
        assessment("q3", "unknown", None),
    ],
    "feedback": [
        make_rating("q1", "2022-03-02", 1),
        make_rating("q1", "2022-03-02", 0),
        make_rating("q2", "2022-03-02", 0),
        *[make_rating("q2", "2022-03-03", 1)] * 2,
        make_rating("gone", None, 1),
    ],
}


def march_date(day):
    return date(2022, 3, day)


# Lookup name -> (space-separated columns to compare, expected rows).
EXPECTED = {
    "scored_answers": (
        "assignee correctness_score design_score",
        [("ann", 90, 80)] * 2,
    ),
    "two_role_days": (
        "assignee day as_methodist as_operator",
        [("ann", march_date(1), 1, 1)],
    ),
    "newcomer_day_work": ("assignee", [("ann",)] * 6 + [("bob",)] * 2),
    "named_assessments": ("assessor", [("ann",)] * 3 + [(None,)]),
    "unlogged_questions": ("uuid", [("q4",)]),
    "days_without_closings": ("assignee day", [("ann", march_date(2))]),
    "abandoned_assignments": ("question_uuid assignee", [("q3", "ann")]),
    "praised_questions": ("uuid", [("q1",), ("q2",)]),
    "work_outside_tenure": ("assignee status", [("bob", "failed")]),
    "trailing_answer_volume": (
        "assignee day answered answered_before",
        [
            ("ann", march_date(1), 2, 0),
            ("ann", march_date(16), 1, 2),
            ("ann", march_date(17), 1, 1),
            ("bob", march_date(1), 1, 0),
        ],
    ),
    "last_touched": (
        "uuid touched_at",
        [
            ("q1", at("2022-03-01 10:00")),
            ("q2", at("2022-03-16 10:00")),
            ("q3", at("2022-03-01 21:00")),
            ("q4", None),
        ],
    ),
    "latest_ratings": ("cms_question_uuid score", [("q1", 0), ("q2", 1)]),
    "methodist_working_days": (
        "assignee day num",
        [("ann", march_date(d), n) for n, d in enumerate((1, 2, 16, 17), 1)]
        + [("bob", march_date(1), 1)],
    ),
    "daily_popularity_ranks": (
        "day uuid num",
        [(march_date(1), "q1", 1), (march_date(1), "q2", 2), (march_date(2), "q3", 1)],
    ),
    "waiting_line": ("uuid place", [("q1", 1), ("q3", 2), ("q4", 3)]),
    "busiest_staff": (
        "assignee answered num",
        [("ann", 2, 1), ("bob", 1, 2), ("ann", 1, 1), ("ann", 1, 1)],
    ),
    "second_opinion_picks": ("author_uuid question_uuid num", [("s1", "q4", 1)]),
    "message_kinds": (
        "kind elements questions",
        [("note", 2, 1), ("chat", 1, 1), (None, 1, 1)],
    ),
    "opening_notes": (
        "uuid note",
        [("q1", "Many: 3 sums"), ("q2", None), ("q3", "many"), ("q4", None)],
    ),
    "stated_task_counts": (
        "uuid note tasks",
        [("q1", "many: 3 sums", 3), ("q3", "many", None)],
    ),
}


@pytest.fixture(scope="module")
def lookup_results(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("lookups"), **TABLES)
    return precompute_selected_tests(
        request, lambda name: discover_jobs()[name](spark, folder)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_lookup_returns_expected_rows(lookup_results, name):
    columns, expected = EXPECTED[name]
    rows = lookup_results[name].result().collect()
    assert_same_rows(
        [tuple(row[column] for column in columns.split()) for row in rows], expected
    )
