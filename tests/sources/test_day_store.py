"""Tests for the day-partitioned status log store."""

from datetime import date

from reviewdesk import Tables
from reviewdesk.sources.day_store import DayStore
from tests.support import assert_same_rows, collect_rows, status

SUNDAY, MONDAY, TUESDAY = (date(2022, 3, day) for day in (6, 7, 8))


def test_reload_day_overwrites_only_target_partition(spark, make_tables, tmp_path):
    def make_status_df(*rows):
        return Tables.from_parquet(spark, make_tables(statuses=rows)).statuses

    def read_stored_rows():
        return collect_rows(store.read(SUNDAY, TUESDAY), "question_uuid", "day")

    store = DayStore(spark, tmp_path / "store")
    monday_row = status("old", "ann", "2022-03-06 21:00")
    store.load(
        make_status_df(
            status("kept", "ann", "2022-03-06 20:59"),
            monday_row,
            monday_row,
            status("?", "ann", None),
        )
    )
    assert_same_rows(
        read_stored_rows(), [("kept", SUNDAY), ("old", MONDAY), ("old", MONDAY)]
    )
    assert all(
        "day=2022-03-07" in file for file in store.read(MONDAY, MONDAY).inputFiles()
    )

    corrected_df = make_status_df(
        status("new", "ann", "2022-03-07"), status("later", "ann", "2022-03-08")
    )
    store.reload_day(corrected_df, MONDAY)
    assert_same_rows(read_stored_rows(), [("kept", SUNDAY), ("new", MONDAY)])

    store.reload_day(corrected_df, TUESDAY)
    store.reload_day(make_status_df(), MONDAY)
    assert_same_rows(read_stored_rows(), [("kept", SUNDAY), ("later", TUESDAY)])
    assert collect_rows(store.read_undated(), "question_uuid") == [("?",)]

    store.load(make_status_df(monday_row))
    assert read_stored_rows() == [("old", MONDAY)]
