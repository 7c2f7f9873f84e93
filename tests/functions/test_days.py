"""Tests for business day and duration functions."""

from datetime import date

import pytest

from reviewdesk.functions import days
from tests.support import at, collect_rows, session_settings


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_business_day_starts_at_9pm_in_any_session_time_zone(spark, zone):
    timestamps = [
        (at("2022-03-06 20:59:59.999999"),),
        (at("2022-03-06 21:00"),),
        (None,),
    ]
    monday = date(2022, 3, 7)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = collect_rows(
            spark.createDataFrame(timestamps, "t timestamp_ntz"),
            days.business_day("t"),
            days.business_week("t"),
            days.in_business_day_range("t", monday),
            days.in_business_day_range("t", date(2022, 3, 1), date(2022, 3, 6)),
        )
    assert actual == [
        (date(2022, 3, 6), date(2022, 2, 28), False, True),
        (monday, monday, True, False),
        (None, None, None, None),
    ]


def test_seconds_between_truncates_fractions_and_ignores_dst(spark):
    rows = [(at("2022-03-13 02:30"), at("2022-03-13 03:30:00.9"))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert collect_rows(df, days.seconds_between("a", "b")) == [(3600,)]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    literal = days.timestamp_literal(at("2022-03-20 15:00+03:00"))
    assert collect_rows(spark.range(1), literal) == [(at("2022-03-20 12:00"),)]
