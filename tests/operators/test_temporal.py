"""Tests for temporal operators against nested-loop reference implementations."""

import random
from datetime import date, datetime, timedelta

import pytest

from reviewdesk.operators import temporal
from tests.support import assert_same_rows, collect_rows

KEYS = ["hot"] * 4 + ["a", "b"]


def test_asof_join(spark, either_strategy):
    rng = random.Random(1)
    events = [(rng.choice([*KEYS, "alone"]), rng.randrange(30)) for _ in range(80)]
    updates = [
        (rng.choice(KEYS), rng.randrange(5, 30), rng.choice("xyz")) for _ in range(12)
    ]
    joined_df = temporal.asof_join(
        spark.createDataFrame(events, "key string, happened int"),
        spark.createDataFrame(updates, "key string, marked int, detail string"),
        ["key"],
        "happened",
        "marked",
    )

    def get_latest_update(key, time):
        candidates = [
            update[1:] for update in updates if update[0] == key and update[1] <= time
        ]
        return max(candidates, default=(None, None))

    assert_same_rows(
        collect_rows(joined_df), [event + get_latest_update(*event) for event in events]
    )


@pytest.mark.parametrize(
    ("intervals_made", "longest"),
    [
        (12, 6),
        (3 * temporal.MAX_JOINED_INTERVALS, 6),
        (3 * temporal.MAX_JOINED_INTERVALS, 150),
    ],
    ids=["few", "many apart", "many nested"],
)
def test_flag_within_interval(spark, either_strategy, intervals_made, longest):
    rng = random.Random(2)
    max_time = 4 * intervals_made
    starts = [rng.randrange(max_time) for _ in range(intervals_made)]
    intervals = [
        (rng.choice(KEYS), start, start + rng.randint(-1, longest)) for start in starts
    ]
    intervals_with_nulls = [
        (None, 0, max_time),
        ("hot", None, max_time),
        ("hot", 0, None),
    ]
    events = [
        (rng.choice([*KEYS, "alone", None]), rng.randrange(max_time))
        for _ in range(300)
    ]
    flagged_df = temporal.flag_within_interval(
        spark.createDataFrame([*events, ("hot", None)], "key string, happened int"),
        spark.createDataFrame(
            intervals + intervals_with_nulls, "key string, valid_from int, valid_to int"
        ),
        ["key"],
        "happened",
        "inside",
    )
    expected = [
        (
            key,
            time,
            any(
                key == interval_key and start <= time <= end
                for interval_key, start, end in intervals
            ),
        )
        for key, time in events
    ]
    assert_same_rows(collect_rows(flagged_df), [*expected, ("hot", None, False)])


@pytest.mark.parametrize("days", [1, 15])
def test_compute_trailing_sums(spark, days):
    rng = random.Random(3)
    row_keys = {
        (
            rng.choice(KEYS),
            rng.randrange(12),
            date(2022, 1, 1) + timedelta(rng.randrange(70)),
        )
        for _ in range(150)
    }
    rows = [(*row_key, rng.randrange(100)) for row_key in sorted(row_keys)]
    df = spark.createDataFrame(rows, "key string, item int, day date, amount long")
    actual = collect_rows(
        temporal.compute_trailing_sums(df, ["key"], "item", ["amount"], days),
        *("key", "day", "items", "amount", "trailing_items", "trailing_amount"),
    )

    def compute_totals(key, day, day_offsets):
        window_rows = [
            row for row in rows if row[0] == key and (day - row[2]).days in day_offsets
        ]
        return len({row[1] for row in window_rows}), sum(row[3] for row in window_rows)

    expected = [
        (
            key,
            day,
            *compute_totals(key, day, [0]),
            *compute_totals(key, day, range(1, days + 1)),
        )
        for key, day in {(row[0], row[2]) for row in rows}
    ]
    assert_same_rows(actual, expected)


def test_merge_spans_uses_inclusive_gap_and_handles_nested_spans(spark):
    def make_spans(*rows):
        base_time = datetime(2022, 1, 1)
        return [
            (
                key,
                base_time + timedelta(minutes=start),
                base_time + timedelta(minutes=end),
                events,
            )
            for key, start, end, events in rows
        ]

    input_spans = make_spans(
        ("a", 0, 100, 1),
        ("a", 5, 10, 2),
        ("a", 130, 130, 4),
        ("a", 161, 170, 8),
        ("b", 0, 0, 16),
    )
    schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, events long"
    merged_df = temporal.merge_spans(
        spark.createDataFrame(input_spans, schema),
        ["key"],
        timedelta(minutes=30),
        ["events"],
    )
    assert_same_rows(
        collect_rows(merged_df),
        make_spans(("a", 0, 130, 7), ("a", 161, 170, 8), ("b", 0, 0, 16)),
    )
