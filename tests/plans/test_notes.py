"""Tests for the keyword search sheet and the payroll derived from it. All data is synthetic."""

import csv
import json
from datetime import date

import pytest

from reviewdesk import LinkPrefixes, NoteSearch
from reviewdesk.plans import notes, payroll
from reviewdesk.sources.versions import read_published
from tests.support import make_account, assessment, at, question, collect_rows, status

LINKS = LinkPrefixes(question_prefix="q/", channel_prefixes=(("chat", "chat/"),))


def make_thread_json(*texts):
    return json.dumps([{"text": text} for text in texts])


@pytest.fixture
def two_at_once(make_tables):
    user_fields = {"user_id_external": "u1", "user_type_external": "chat"}
    return make_tables(
        staff=[make_account("s1", "zoe"), make_account("s2", "bob")],
        questions=[
            question(
                "q1",
                scores=(100, 100),
                messages=make_thread_json("too many", "MANY, ok"),
                **user_fields,
            ),
            question("q2", messages=make_thread_json("Germany", "50% done")),
        ],
        statuses=[
            status("q1", None, "2022-03-10 10:00"),
            status("q1", "ann", "2022-03-10 10:00"),
            status("q2", "ann", "2022-03-10 10:00"),
        ],
        assessments=[
            assessment("q1", "s1"),
            assessment("q1", "s2", None),
            assessment("q1"),
        ],
    )


def test_deduplicates_answers_by_timestamp_and_reports_dropped_answer(
    spark, two_at_once
):
    answered_at = at("2022-03-10 10:00")
    assert collect_rows(notes.note_search(spark, two_at_once, links=LINKS)) == [
        (answered_at, "q/q1", "ann", "many, ok", "", "chat/u1", "", "bob", "checked")
    ]
    missed_df = notes.note_search_missed_answers(spark, two_at_once)
    assert collect_rows(missed_df) == [(answered_at, "q2", "ann", "q1")]


def test_keyword_and_date_range_are_configurable(spark, two_at_once):
    def search_day(day):
        search = NoteSearch("0% D", date(2022, 3, day), date(2022, 3, day))
        return collect_rows(
            notes.note_search(spark, two_at_once, search), "note", "user", "assessor"
        )

    assert search_day(10) == [("50% done", "-", None)]
    assert search_day(11) == []


def test_payroll_reads_reexported_sheet_edited_in_place(spark, two_at_once, tmp_path):
    sheet_dir = tmp_path / "sheet"
    with pytest.raises(FileNotFoundError, match="no sheet"):
        payroll.multi_task_payroll(spark, two_at_once, str(sheet_dir))
    for _ in range(2):
        exported_df = notes.note_sheet_export(
            spark, two_at_once, sheet_dir=str(sheet_dir)
        )
    assert collect_rows(exported_df) == collect_rows(
        notes.note_search(spark, two_at_once)
    )
    (csv_path,) = sheet_dir.rglob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    with open(csv_path, "w", newline="") as file:
        filled_row = row | {"count": "4", "created_at": row["created_at"].split(".")[0]}
        csv.writer(file).writerows([filled_row.keys(), filled_row.values()])
    payroll_df = payroll.multi_task_payroll(spark, two_at_once, str(sheet_dir))
    assert collect_rows(payroll_df, "assignee", "counted", "extra_tasks") == [
        ("ann", 1, 3)
    ]


def test_truncated_timestamps_match_earliest_answer_and_effective_rates_apply(
    spark, make_tables
):
    answer_times = {
        "ann": "10:00:01.7",
        "bob": "10:00:40.2",
        "eve": "11:00:00.1",
        "joe": "12:30:59.9",
    }
    sheet_rows = [
        ("q/busy", "10:00:01", "2"),
        ("q/busy", "10:00", "02"),
        ("q/busy ", "11:00:00.1", "103"),
        ("q/busy", "14:00", "9"),
        ("q/busy", None, "9"),
        ("q/sole", "12:30", "3"),
        ("q/sole", "12:31", "9"),
    ]
    rates = [("ann", "09:00", 100), ("ann", "10:00:01.7", 250), ("ann", "10:01", 900)]
    rates += [
        ("eve", "08:00", 10),
        ("eve", "08:00", 20),
        ("eve", "09:00", None),
        ("joe", None, 1),
    ]

    def to_timestamp(time):
        return time and at(f"2022-03-10 {time}")

    folder = make_tables(
        questions=[
            question(q, messages=make_thread_json("many")) for q in ("busy", "sole")
        ],
        statuses=[
            status("sole" if name == "joe" else "busy", name, f"2022-03-10 {time}")
            for name, time in answer_times.items()
        ],
        filled_sheets=[
            {"link": q, "created_at": to_timestamp(t), "count": n}
            for q, t, n in sheet_rows
        ],
        pay_rates=[
            {
                "assignee": name,
                "valid_from": to_timestamp(time),
                "cents_per_task": cents,
            }
            for name, time, cents in rates
        ],
    )
    march = date(2022, 3, 1)
    assert sorted(
        collect_rows(payroll.multi_task_payroll(spark, folder, links=LINKS))
    ) == [
        ("ann", march, 1, 1, 0, 0, 1, 0, 250),
        ("bob", march, 1, 0, 0, 1, 0, 0, 0),
        ("eve", march, 1, 1, 0, 0, 102, 0, 2040),
        ("joe", march, 1, 1, 0, 0, 2, 2, 0),
    ]


def test_payroll_uses_only_valid_undisputed_counts_of_exported_answers(
    spark, make_tables, tmp_path
):
    cases = {
        "checked": ((100, 100), [" 3 ", "3", ""]),
        "edited": ((90, 100), ["2"]),
        "unchecked": ((None, None), ["4"]),
        "false alarm": ((100, 100), ["0"]),
        "blank": ((100, 100), [" "]),
        "not returned": ((100, 100), []),
        "in words": ((100, 100), ["two"]),
        "too large": ((100, 100), ["30000"]),
        "disputed": ((100, 100), ["2", "5"]),
    }
    times = {
        name: f"2022-03-10 10:0{minute}:00.000001" for minute, name in enumerate(cases)
    }
    folder = make_tables(
        questions=[
            question(q, scores=cases[q][0], messages=make_thread_json("many"))
            for q in cases
        ],
        statuses=[status(q, "ann", times[q]) for q in cases],
    )
    sheet_rows = [(times[q], f"q/{q}", count) for q in cases for count in cases[q][1]]
    sheet_rows.append(("2022-03-11 10:00:00", "q/never issued", "9"))
    sheet_dir = tmp_path / "returned"
    sheet_dir.mkdir()
    # Mimic a spreadsheet export (UTF-8 with BOM), with the assignee and label tampered with.
    with open(sheet_dir / "sheet.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(notes.note_search(spark, folder).columns)
        for time, link, count in sheet_rows:
            writer.writerow(
                [time, link, "eve", "many,\nreally", count, "-", "", "", "checked"]
            )

    payroll_df = payroll.multi_task_payroll(spark, folder, str(sheet_dir), links=LINKS)
    assert payroll_df.columns[2:7] == [
        "answers",
        "counted",
        "disputed",
        "unfilled",
        "extra_tasks",
    ]
    assert collect_rows(payroll_df) == [("ann", date(2022, 3, 1), 9, 4, 1, 4, 6, 6, 0)]

    settings = {"links": LINKS, "quarantine_dir": str(tmp_path / "corrections")}
    reconciled_df = payroll.filled_sheet_reconciliation(
        spark, folder, str(sheet_dir), **settings
    )
    assert reconciled_df.count() == len(sheet_rows) + 1
    assert sorted(
        collect_rows(read_published(spark, tmp_path / "corrections"), "verdict", "link")
    ) == [
        ("blank", "q/blank"),
        ("blank", "q/checked"),
        *[("disputed", "q/disputed")] * 2,
        ("missing", "q/not returned"),
        ("unmatched", "q/never issued"),
        ("unreadable", "q/in words"),
        ("unreadable", "q/too large"),
    ]
