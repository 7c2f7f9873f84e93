"""Tests for load validation, question state upserts and quarantining of invalid threads."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from reviewdesk.plain_sql import plain_sql
from reviewdesk.plans import audits, loading
from reviewdesk.sources.schemas import STAFF, InvalidTableError
from reviewdesk.sources.tables import table_path
from reviewdesk.sources.versions import read_published
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_account,
    assert_matches_sql,
    assert_same_rows,
    question,
    collect_rows,
    shuffled_rows,
    status,
)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("role"), "cms_user: column role is missing"),
        (
            lambda table: table.set_column(
                3, "created_at", table["created_at"].cast("string")
            ),
            "cms_user: column created_at is string, not timestamp_ntz",
        ),
        (lambda table: table.take([0, 0]), r"cms_user: uuid .* 2 row\(s\) have 's1'"),
        (
            lambda table: table.take([0, None]),
            r"cms_user: uuid .* 1 row\(s\) have None",
        ),
    ],
)
def test_invalid_table_fails_load_before_any_write(
    spark, make_tables, tmp_path, damage, message
):
    folder = make_tables(staff=[make_account("s1", "ann")])
    (file,) = pq.ParquetDataset(table_path(folder, STAFF)).files
    pq.write_table(damage(pq.read_table(file)), file)
    with pytest.raises(InvalidTableError, match=message):
        loading.source_tables_load(spark, folder, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_load_is_idempotent(spark, make_tables, tmp_path):
    folder = make_tables(staff=[make_account("s1", "ann")])
    store_dir = str(tmp_path / "store")
    first_load = collect_rows(loading.source_tables_load(spark, folder, store_dir))
    assert_same_rows(
        collect_rows(loading.source_tables_load(spark, folder, store_dir)), first_load
    )
    assert collect_rows(read_published(spark, f"{store_dir}/{STAFF}"), "name") == [
        ("ann",)
    ]


def test_reloading_one_day_leaves_status_summary_unchanged(spark, awkward, tmp_path):
    store_dir = str(tmp_path / "days")
    day = date(2022, 3, 7)
    summary_df = loading.store_status_log(spark, awkward, store_dir)
    assert_matches_sql(summary_df, awkward, plain_sql("daily_status_summary"))
    reloaded = collect_rows(loading.reload_status_day(spark, awkward, store_dir, day))
    assert_same_rows(
        reloaded, [row for row in collect_rows(summary_df) if row[0] == day]
    )
    after_reload_df = loading.summarise_stored_days(
        spark, store_dir, date.min, date.max
    )
    assert_same_rows(collect_rows(after_reload_df), collect_rows(summary_df))


def test_state_upsert_handles_out_of_order_and_replayed_batches(
    spark, make_tables, tmp_path
):
    status_log = generate_edge_case_tables()["statuses"]
    random.Random(7).shuffle(status_log)
    for batch in (2, 0, 2, 1):
        batch_dir = make_tables(statuses=status_log[batch::3])
        states_df = loading.question_state_upsert(
            spark, batch_dir, str(tmp_path / "states")
        )
    assert_matches_sql(
        states_df, make_tables(statuses=status_log), plain_sql("logged_states")
    )


def test_replayed_batch_writes_no_rows_and_shuffles_each_row_once(
    spark, make_tables, tmp_path
):
    row_count, table_dir = 5000, tmp_path / "states"
    for day in ("2022-03-02", "2022-03-01"):
        batch_dir = make_tables(
            statuses=[status(f"q{n}", "ann", day) for n in range(row_count)]
        )
        before_replay = collect_rows(
            loading.question_state_upsert(spark, batch_dir, str(table_dir))
        )
    with shuffled_rows(spark) as get_shuffle_count:
        states_df = loading.question_state_upsert(spark, batch_dir, str(table_dir))
    # The limit allows for the batch, two stored versions and the batch's bucket list.
    assert get_shuffle_count() < 4 * row_count
    assert spark.read.parquet(f"{table_dir}/changes/*").count() == 2 * row_count
    assert_same_rows(collect_rows(states_df), before_replay)


def test_invalid_threads_are_quarantined_unchanged(spark, make_tables, tmp_path):
    # One synthetic thread per validation verdict.
    threads = {
        "ok": "[1]",
        "empty": "[]",
        "missing": None,
        "malformed": "[1",
        "not_array": "null",
    }
    folder = make_tables(
        questions=[question(q, messages=text) for q, text in threads.items()]
    )
    verdicts_df = audits.messages_validation(
        spark, folder, str(tmp_path / "quarantine")
    )
    assert_same_rows(
        collect_rows(verdicts_df, "uuid", "verdict"), [(name, name) for name in threads]
    )
    assert_same_rows(
        collect_rows(read_published(spark, tmp_path / "quarantine")),
        [(name, name, threads[name]) for name in ("malformed", "not_array")],
    )
