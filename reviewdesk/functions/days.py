"""Business day and duration expressions, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, trunc

from reviewdesk.policy import UTC_OFFSET_HOURS

UTC_OFFSET = timedelta(hours=UTC_OFFSET_HOURS)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``TIMESTAMP_NTZ`` literal. Naive values are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def business_day(timestamp_col: str, offset_hours: float = UTC_OFFSET_HOURS) -> Column:
    """Return the business day of a UTC timestamp."""
    return (col(timestamp_col) + timedelta(hours=offset_hours)).cast("date")


def business_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp's business day."""
    return trunc(business_day(timestamp_col), "week")


def business_month(
    timestamp_col: str, offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Truncate the timestamp's business day to the first day of the month."""
    return trunc(business_day(timestamp_col, offset_hours), "month")


def in_business_day_range(
    timestamp_col: str,
    first_day: date,
    last_day: date | None = None,
    offset_hours: float = UTC_OFFSET_HOURS,
) -> Column:
    """Check whether the timestamp's business day is in an inclusive range, open-ended by default.

    The offset is applied to the bounds rather than the column to allow predicate pushdown.
    """
    offset = timedelta(hours=offset_hours)
    start = timestamp_literal(datetime.combine(first_day, time.min) - offset)
    if last_day is None:
        return col(timestamp_col) >= start
    end = timestamp_literal(datetime.combine(last_day, time.max) - offset)
    return col(timestamp_col).between(start, end)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``.

    ``timestampdiff`` uses the session time zone and would be off by an hour across a DST change.
    """
    return (col(end_col) - col(start_col)).cast("bigint")


def to_interval(timestamp_col: str) -> Column:
    """Convert the timestamp to an interval since year 1, so it can be negated and divided."""
    return col(timestamp_col) - timestamp_literal(datetime.min)


def period_index(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` containing the timestamp."""
    return call_function("div", to_interval(timestamp_col), lit(duration))


def to_microseconds(timestamp_col: str) -> Column:
    """Convert the timestamp to microseconds since year 1."""
    return period_index(timestamp_col, timedelta(microseconds=1))
