"""Tests for user history lookups and weekly cohort retention."""

from datetime import date

import pytest

from reviewdesk import LinkPrefixes
from reviewdesk.plans import audience, loading, users
from reviewdesk.plans.lookups.questions import waiting_line
from tests.support import get_executed_plan, question, make_rating, collect_rows, status

# Synthetic user ID that would break a query built by string concatenation.
SQL_INJECTION_USER = "o'neil' OR '1'='1"


@pytest.fixture
def folder(make_tables):
    return make_tables(
        questions=[
            question("old", "2022-01-01", user_id_external=SQL_INJECTION_USER),
            question("new", "2022-02-01", user_id_external=SQL_INJECTION_USER),
            question("undated", None, user_id_external=SQL_INJECTION_USER),
            question(
                "someone else's",
                "2022-03-01",
                user_id_external=SQL_INJECTION_USER.upper(),
            ),
        ],
        feedback=[make_rating("old", "2022-05-01", user_input="wrong")] * 2,
    )


def test_history_is_sorted_newest_first_with_one_row_per_rating(
    spark, folder, either_strategy
):
    history = collect_rows(
        users.user_history(spark, folder, SQL_INJECTION_USER), "uuid", "user_input"
    )
    assert history == [
        ("undated", None),
        ("new", None),
        ("old", "wrong"),
        ("old", "wrong"),
    ]
    assert collect_rows(users.user_history(spark, folder, "nobody")) == []


def test_questions_with_null_fields_are_not_dropped(spark, make_tables):
    chat_fields = {"user_type_external": "chat"}
    folder = make_tables(
        questions=[
            question(
                "a",
                "2022-03-01",
                (100, 100),
                user_id_external="7",
                status="failed",
                **chat_fields
            ),
            question("b", "2022-03-02", (0, 5), status="new", **chat_fields),
            question("c", None, (100, None)),
        ]
    )
    linked_df = users.linked_questions(
        spark, folder, LinkPrefixes("q/", (("chat", "u/"),))
    )
    assert sorted(collect_rows(linked_df, "link", "user")) == [
        ("q/a", "u/7"),
        ("q/b", None),
        ("q/c", "-"),
    ]
    labels = collect_rows(users.labelled_questions(spark, folder), "uuid", "assessing")
    assert dict(labels) == {"a": "checked", "b": "edited", "c": "-"}
    statuses = collect_rows(loading.raw_table(spark, folder), "uuid", "status")
    assert dict(statuses) == {"a": "failed", "b": "new", "c": None}
    assert dict(collect_rows(waiting_line(spark, folder), "uuid", "place")) == {
        "b": 1,
        "c": 2,
    }


def test_stored_history_lookup_uses_partition_pruning(spark, folder, tmp_path):
    table_dir = str(tmp_path / "histories")
    users.user_history_all(spark, folder, table_dir)
    history_df = users.look_up_history(spark, table_dir, SQL_INJECTION_USER)
    assert collect_rows(history_df) == collect_rows(
        users.user_history(spark, folder, SQL_INJECTION_USER)
    )
    assert "PartitionFilters: [isnotnull(shard" in get_executed_plan(history_df)


def test_retention_assigns_cohort_by_first_question_and_skips_empty_weeks(
    spark, make_tables
):
    question_rows = [
        ("a2", "2022-03-06 20:59", "ann"),
        ("a1", "2022-03-06 20:59", "ann"),
        ("a3", "2022-03-06 21:00", "ann"),
        ("b1", "2022-03-01", "bob"),
        ("e1", "2022-03-22", "eve"),
        ("undated", None, "eve"),
        ("nameless", "2022-03-15", None),
    ]
    folder = make_tables(
        questions=[
            question(q, time, user_id_external=user) for q, time, user in question_rows
        ],
        statuses=[status(q, "zoe", None) for q in ("a1", "a2", "b1", "b1", "undated")],
        feedback=[
            make_rating(q, None, comment_group="Too late") for q in ("a1", "b1", "e1")
        ],
    )
    week_1 = date(2022, 2, 28)
    week_2 = date(2022, 3, 7)
    week_4 = date(2022, 3, 21)
    assert sorted(collect_rows(audience.asker_retention(spark, folder))) == [
        (week_1, "complained", week_1, 2, 2, 3, 1.0),
        (week_1, "complained", week_2, 2, 1, 1, 0.5),
        (week_1, "complained", week_4, 2, 0, 0, 0.0),
        (week_4, "unanswered", week_4, 1, 1, 1, 1.0),
    ]
