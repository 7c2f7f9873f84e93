"""Tests for skew-safe window functions against a sort-based Python reference."""

from collections import defaultdict

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, desc_nulls_first

from reviewdesk.operators import windows
from reviewdesk.operators.skew import find_hot_groups
from tests.support import (
    FORCE_SPLIT_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)

SCHEMA = "key string, rank int, value int, id int"
NULLABLE_SMALL_INTS = st.none() | st.integers(0, 5)
TABLE_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, "a", "b"]),
        NULLABLE_SMALL_INTS,
        NULLABLE_SMALL_INTS,
    ),
    min_size=15,
    max_size=60,
).map(lambda rows: [(*row, row_id) for row_id, row in enumerate(rows)])
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def order():
    return [desc_nulls_first("rank"), "id"]


def sort_in_window_order(rows):
    return sorted(rows, key=lambda row: (row[1] is not None, -(row[1] or 0), row[3]))


def with_preceding_rows(rows):
    preceding_by_key = defaultdict(list)
    for row in sort_in_window_order(rows):
        yield row, list(preceding_by_key[row[0]])
        preceding_by_key[row[0]].append(row)


@HYPOTHESIS_SETTINGS
@given(rows=TABLE_STRATEGY)
@example(rows=[])
def test_row_numbers(spark, rows):
    with session_settings(spark, FORCE_SPLIT_CONF):
        df = spark.createDataFrame(rows, SCHEMA)
        grouped_rows = collect_rows(windows.add_row_number(df, ["key"], order(), "n"))
        global_rows = collect_rows(windows.add_global_row_number(df, order(), "n"))
    assert_same_rows(
        grouped_rows,
        [(*row, len(preceding) + 1) for row, preceding in with_preceding_rows(rows)],
    )
    assert_same_rows(
        global_rows,
        [
            (*row, row_number)
            for row_number, row in enumerate(sort_in_window_order(rows), 1)
        ],
    )


@HYPOTHESIS_SETTINGS
@given(rows=TABLE_STRATEGY)
def test_preceding_max(spark, rows):
    with session_settings(spark, FORCE_SPLIT_CONF):
        df = spark.createDataFrame(rows, SCHEMA)
        actual = collect_rows(
            windows.add_preceding_max(df, ["key"], order(), "value", "best")
        )
    expected = [
        (
            *row,
            max(
                (other[2] for other in preceding if other[2] is not None), default=None
            ),
        )
        for row, preceding in with_preceding_rows(rows)
    ]
    assert_same_rows(actual, expected)


def test_find_hot_groups_flags_only_oversized_groups(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    is_hot = find_hot_groups(df, ["key"])
    assert collect_rows(df.filter(is_hot).distinct()) == [(None,)]
    assert find_hot_groups(df.dropna(), ["key"]) is None


def test_hot_group_of_duplicate_rows_is_split_across_tasks(spark):
    duplicates_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "'hot' AS key", "1 AS value"
    )
    numbered_df = windows.add_row_number(duplicates_df, ["key"], ["value"], "n")
    assert collect_rows(numbered_df.selectExpr("count(DISTINCT n)", "max(n)")) == [
        (200_000, 200_000)
    ]
    slice_sizes_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(size for _, size in collect_rows(slice_sizes_df)) <= 50_000


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 3000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = windows.top_n_per_group(df, ["key"], [desc("id")], 2, "n")
    assert_same_rows(
        collect_rows(top_df), [(0, 2998, 1), (0, 2996, 2), (1, 2999, 1), (1, 2997, 2)]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert windows.top_n_per_group(df, ["key"], ["id"], 1200, "n").count() == 2400
