"""Tests for the question volume forecast."""

from collections import Counter
from datetime import date, timedelta

import pytest

from reviewdesk import Tables
from reviewdesk.models.forecast import question_volume_forecast
from tests.support import (
    assert_same_rows,
    at,
    fetch_duckdb_rows,
    question,
    collect_rows,
)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.30), ("sf0.1", 0.18)])
def test_holdout_daily_error_is_within_tolerance(spark, samples, scale, allowed):
    forecast = collect_rows(question_volume_forecast(spark, samples / scale))
    actuals = fetch_duckdb_rows(
        samples / scale,
        """SELECT if(user_type_external IN ('app', 'chat'), user_type_external, 'other'),
                  (created_at + INTERVAL 3 HOUR)::DATE AS day, count(*)
           FROM cms_question WHERE day BETWEEN '2022-03-28' AND '2022-04-10' GROUP BY 1, 2""",
    )
    assert len(forecast) == 42
    assert_same_rows([row[:3] for row in forecast if row[2]], actuals)
    daily_errors = Counter()
    for _, day, observed, predicted in forecast:
        daily_errors[day] += predicted - observed
    assert sum(map(abs, daily_errors.values())) <= allowed * sum(
        row[2] for row in actuals
    )


def test_holdout_data_does_not_leak_into_forecast(spark, samples):
    tables = Tables.from_parquet(spark, samples / "sf0.01")
    with_holdout, without_holdout = (
        collect_rows(question_volume_forecast(spark, source).drop("actual"))
        for source in (tables, tables.before(at("2022-03-27 21:00")))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_reproduces_weekly_seasonality_from_short_history(spark, make_tables):
    weekday_counts = [4, 6, 6, 5, 3, 0, 1]
    days = [date(2022, 3, 7) + timedelta(offset) for offset in range(21)]
    questions = [
        question(f"{day}/{i}", str(day), user_type_external="app")
        for day in days
        for i in range(weekday_counts[day.weekday()])
    ]
    forecast = collect_rows(
        question_volume_forecast(spark, make_tables(questions=questions))
    )
    for channel, day, _, predicted in forecast:
        assert predicted == pytest.approx(
            weekday_counts[day.weekday()] if channel == "app" else 0
        )


def test_spike_early_in_history_affects_forecast(spark, make_tables):
    baseline = [
        question(str(day), str(date(2021, 11, 1) + timedelta(day)))
        for day in range(147)
    ]
    spike = [question(f"burst{i}", "2021-11-02") for i in range(30)]
    baseline_total, total_with_spike = (
        sum(
            row[3]
            for row in collect_rows(
                question_volume_forecast(spark, make_tables(questions=rows))
            )
        )
        for rows in (baseline, baseline + spike)
    )
    assert baseline_total == pytest.approx(14) and total_with_spike < 13


def test_unknown_channels_map_to_other_and_forecast_is_clamped_at_zero(
    spark, make_tables
):
    questions = [
        *(question(f"burst{i}", "2022-03-07") for i in range(50)),
        question("undated", None, user_type_external="app"),
        question("no channel", "2022-03-27 21:00"),
        question("misspelt", "2022-03-28 20:59", user_type_external="App"),
    ]
    forecast = collect_rows(
        question_volume_forecast(spark, make_tables(questions=questions))
    )
    assert [row for row in forecast if any(row[2:])] == [
        ("other", date(2022, 3, 28), 2, 0.0)
    ]
