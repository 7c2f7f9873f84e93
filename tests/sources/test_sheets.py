"""Tests that CSV sheets round-trip without data loss."""

from pathlib import Path

import pytest

from reviewdesk.sources.sheets import read_sheet, write_sheet
from tests.support import assert_same_rows, at, collect_rows

# Synthetic cell values that CSV readers commonly misparse.
EDGE_CASE_CELLS = [
    *(None, "", " ", " a ", "\t", "null", "\\N", "#x", "a,b"),
    *('"', '""', '",', 'a"\n"b', "\\", '\\"', "a\\"),
    *(
        "\n",
        "\r",
        "a\r\nb",
        "a\x00b",
        "\N{BYTE ORDER MARK}a",
        "Привет 😀",
        "x" * 100_000,
    ),
]


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    timestamps = [None, at("2022-03-13 02:30:00.000001")]
    rows = [
        (cell, timestamp, cell) for cell in EDGE_CASE_CELLS for timestamp in timestamps
    ]
    sheet_df = spark.createDataFrame(
        rows, "first string, created_at timestamp_ntz, last string"
    )
    output_dir = write_sheet(sheet_df, tmp_path)
    assert_same_rows(collect_rows(read_sheet(spark, tmp_path, sheet_df.schema)), rows)
    for file in Path(output_dir).glob("*.csv"):
        assert file.read_bytes().startswith(b"first,created_at,last\n")


def test_second_export_replaces_first(spark, tmp_path):
    write_sheet(spark.range(3), tmp_path)
    (tmp_path / "sheet-of-my-own.csv").write_text("id\n7\n")
    write_sheet(spark.range(2), tmp_path)
    assert_same_rows(collect_rows(read_sheet(spark, tmp_path, "id long")), [(0,), (1,)])

    def read_cells(pattern):
        lines_per_file = (
            file.read_text().split()[1:] for file in tmp_path.rglob(pattern)
        )
        return sorted(cell for lines in lines_per_file for cell in lines)

    assert read_cells("*.csv") == ["0", "1", "7"]
    assert read_cells("_replaced/*.old") == ["0", "1", "2"]


def test_read_sheet_rejects_mismatched_header(spark, tmp_path):
    write_sheet(spark.range(3), tmp_path)
    with pytest.raises(Exception, match="header does not conform"):
        read_sheet(spark, tmp_path, "amount long").collect()
