"""Synthetic tables sampled from edge-case values, so nulls, ties and boundary values are common."""

import random
from datetime import datetime, timedelta

# Start times of business days with special rules, a run of working days,
# and a time that falls in the DST gap of the test session's time zone.
_BASE_TIMESTAMPS = [
    datetime(2021, 12, 23, 21),
    datetime(2021, 12, 31, 21),
    datetime(2022, 1, 19, 21),
    datetime(2022, 2, 28, 21),
    datetime(2022, 3, 31, 21),
    *(datetime(2022, 3, day, 21) for day in (6, 7, 8, 21, 22)),
    datetime(2022, 3, 13, 2, 30),
]
_LOCAL_OFFSET = timedelta(hours=3)
_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes) + micros * _MICROSECOND
    for minutes in (0, 30, 60, 24 * 60)
    for micros in (-1, 0, 0, 1)
]

# Some of these threads are deliberately malformed.
_THREADS = [
    '[{"text": "MANY tasks"}, {"text": "too many,\\r\\n \\"really\\" "}]',
    '[5, {"text": "Germany 100%"}, {"kind": "image"}, {"text": null}]',
    '[{"text": "\\u004dany photo"}, {"text": 42}, {"text": true}]',
    '[{"text": "Срочно task_1"}, {"quote": {"text": "many"}}, {"Text": "many"}]',
    '[{"text": "many"}',
    '[{"text": "many"}] x',
    '{"text": "many"}',
    "[]",
    "null",
    "",
]


def generate_edge_case_tables(seed=0):
    """Generate rows for all tables, keyed by the names that ``write_tables`` expects."""
    rng = random.Random(seed)
    question_ids = [f"q{i:03d}" for i in range(150)]
    account_ids = [f"u{i}" for i in range(14)]
    names = ["ann", "bob", "Ann", "bob ", "Вера", "popular question"]
    attempt_ids = [
        "00000000-0000-0000-0000-000000000000",
        *(f"a{n}" for n in range(40)),
    ]

    def nullable_choice(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def skewed_choice(values):
        return (
            values[0] if rng.random() < 1 / 3 else nullable_choice(*values, "unknown")
        )

    def random_timestamp():
        return nullable_choice(
            rng.choice(_BASE_TIMESTAMPS) + rng.choice(_BOUNDARY_OFFSETS)
        )

    def generate_with_duplicates(make_row, size):
        rows = [make_row() for _ in range(size)]
        return rows + rng.choices(rows, k=size // 5)

    def make_question(question_id):
        return {
            "uuid": question_id,
            "attempt_uuid": nullable_choice(*attempt_ids),
            "created_at": random_timestamp(),
            "popularity": nullable_choice(-1, 0, 1, 1, 7),
            "correctness_score": nullable_choice(None, None, None, 0, 92, 97, 100, 100),
            "design_score": nullable_choice(None, None, None, 0, 82, 87, 100, 100),
            "messages": skewed_choice(_THREADS),
            "user_id_external": skewed_choice(["1000000007", "o'neil", "", "7"]),
            "user_type_external": nullable_choice("app", "chat", "web", "App"),
            "assignee": skewed_choice(names),
            "status": nullable_choice("new", "answered", "failed"),
            "body_searchable": nullable_choice("", "two plus two", "ДВА плюс два?"),
            "assessor_status": nullable_choice(None, "accepted"),
            "answer_id": nullable_choice(*range(60)),
            "import_type": nullable_choice(
                None, None, None, None, "with-answer", "question-only"
            ),
        }

    def make_status():
        return {
            "question_uuid": skewed_choice(question_ids),
            "assignee": skewed_choice(names),
            "assignee_role": nullable_choice(
                *["methodist"] * 5, "operator", "operator", "Methodist"
            ),
            "status": nullable_choice(
                *["answered"] * 4, "assigned", "failed", "canceled", "Answered"
            ),
            "status_reason": nullable_choice(
                *[None] * 5, "IDENTICAL", "identical ", ""
            ),
            "created_at": random_timestamp(),
        }

    def make_account(account_id):
        return {
            "uuid": account_id,
            "name": nullable_choice(*names),
            "role": nullable_choice("methodist", "methodist", "operator", "assessor"),
            "created_at": random_timestamp(),
            "deleted_at": rng.choice([None, random_timestamp()]),
        }

    def make_assessment():
        return {
            "question_uuid": skewed_choice(question_ids[::3]),
            "assessor_status": nullable_choice(
                "accepted", "accepted", "corrected", "", None
            ),
            "author_uuid": skewed_choice(account_ids),
        }

    def make_vote():
        start = rng.randrange(len(question_ids) - 3)
        adjacent_ids = question_ids[start : start + 3]
        return {
            "query_question_uuid": nullable_choice(*adjacent_ids),
            "document_question_uuid": nullable_choice(
                *adjacent_ids * 4, question_ids[1], "unknown"
            ),
            "relevance": nullable_choice(0, 1, 1),
            "vote_order": nullable_choice(None, 1, 2, 3),
        }

    def make_rating():
        return {
            "cms_question_uuid": skewed_choice(question_ids),
            "attempt_uuid": nullable_choice(*attempt_ids, "unknown"),
            "created_at": random_timestamp(),
            "score": nullable_choice(0, 0, 1),
            "comment_group": nullable_choice(
                None, "Too late", "too late", "Wrong answer"
            ),
            "user_input": nullable_choice(
                None, "", "???", "far too SLOW", "wrong sign,\nwrong sum"
            ),
            "score_description": nullable_choice("helped", "did not help"),
        }

    def make_sheet_row():
        answer = rng.choice(tables["statuses"])
        timestamp = answer["created_at"] or _BASE_TIMESTAMPS[0]
        return {
            "created_at": nullable_choice(
                timestamp,
                timestamp.replace(second=0, microsecond=0),
                timestamp + _LOCAL_OFFSET,
            ),
            "link": nullable_choice(
                f"https://cms.example/question/{answer['question_uuid']} "
            ),
            "count": nullable_choice(
                "3", " 03 ", "3", "0", "120", "", " ", "+3", "3\n", "9" * 30
            ),
        }

    def make_pay_rate():
        return {
            "assignee": nullable_choice(*names),
            "valid_from": random_timestamp(),
            "cents_per_task": nullable_choice(0, 5, 999),
        }

    tables = {
        "questions": [make_question(question_id) for question_id in question_ids],
        "statuses": generate_with_duplicates(make_status, 1500),
        "staff": [make_account(account_id) for account_id in account_ids],
        "assessments": generate_with_duplicates(make_assessment, 100),
        "votes": generate_with_duplicates(make_vote, 350),
        "feedback": generate_with_duplicates(make_rating, 250),
    }
    tables["filled_sheets"] = generate_with_duplicates(make_sheet_row, 900)
    tables["pay_rates"] = generate_with_duplicates(make_pay_rate, 25)
    return tables
