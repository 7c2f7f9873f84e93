"""Temporal joins and aggregations that avoid a per-key Cartesian product."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    isnotnull,
    lead,
    least,
    struct,
    unix_date,
    zeroifnull,
)

from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import add_preceding_max
from reviewdesk.sources.scratch import materialize

# Maximum intervals per key for a range join; above this, a sort-based sweep is used instead.
MAX_JOINED_INTERVALS = 64


def asof_join(
    events: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    record_time_col: str,
) -> DataFrame:
    """Join each event to its key's latest record at or before it, with nulls if there is none.

    Both sides are unioned into one timeline per key, so the cost is a sort rather than
    events times records. Keys and timestamps must not be null. Timestamp ties are broken by
    the greatest values in the record's remaining columns.
    """
    value_cols = [
        name for name in records.columns if name not in (*keys, record_time_col)
    ]
    points = records.select(
        *keys,
        col(record_time_col).alias("_at"),
        struct(record_time_col, *value_cols).alias("_value"),
    )
    return _add_running_max(events, points, keys, event_time_col).select(
        *events.columns, "_best.*"
    )


def flag_within_interval(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name``: whether the event's ``time_col`` falls within an interval for its key.

    ``intervals`` has the keys, ``valid_from`` and ``valid_to``, both inclusive. Overlapping
    intervals do not duplicate events, and nulls never match.
    """
    intervals = intervals.select(*keys, "valid_from", "valid_to").dropna()
    if _exceeds_interval_join_limit(intervals, keys):
        # Intervals contained in an earlier one are redundant, and are often the majority.
        with_max_end = add_preceding_max(
            intervals, keys, ["valid_from"], "valid_to", "_reach"
        )
        pruned = with_max_end.filter("_reach IS NULL OR valid_to > _reach").drop(
            "_reach"
        )
        intervals = materialize(pruned, "intervals")
        if _exceeds_interval_join_limit(intervals, keys):
            return _sweep_intervals(events, intervals, keys, time_col, name)
    return _join_intervals(events, intervals, keys, time_col, name)


def _exceeds_interval_join_limit(intervals: DataFrame, keys: Sequence[str]) -> bool:
    return (
        not intervals.groupBy(*keys)
        .count()
        .filter(f"count > {MAX_JOINED_INTERVALS}")
        .isEmpty()
    )


def _sweep_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
) -> DataFrame:
    """Flag events at or before the maximum ``valid_to`` of the intervals started by their time."""
    starts = intervals.withColumnsRenamed({"valid_from": "_at", "valid_to": "_value"})
    with_max_end = _add_running_max(events, starts, keys, time_col)
    return with_max_end.withColumn(name, expr(f"(`{time_col}` <= _best) IS TRUE")).drop(
        "_best"
    )


def _join_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
) -> DataFrame:
    """Flag events with a range join, trimming overlaps so that at most one interval matches."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = skew_join(
        events,
        intervals.withColumn("_claimed", F.max("valid_to").over(preceding_window)),
        keys,
        "left",
        f"`{time_col}` >= valid_from AND `{time_col}` <= valid_to AND (`{time_col}` <= _claimed) IS NOT TRUE",
    )
    return joined.select(*events.columns, isnotnull("valid_to").alias(name))


def _add_running_max(
    events: DataFrame, points: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``_best``: the maximum ``_value`` of the key's points with ``_at`` <= the event time."""
    timeline = events.selectExpr(
        "*", f"`{time_col}` AS _at", "true AS _is_event"
    ).unionByName(
        points.selectExpr("*", "false AS _is_event"), allowMissingColumns=True
    )
    with_running_max = add_preceding_max(
        materialize(timeline, "timeline"), keys, ["_at", "_is_event"], "_value", "_best"
    )
    return with_running_max.filter("_is_event").drop("_at", "_is_event", "_value")


def compute_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    item_col: str,
    measures: Sequence[str],
    days: int,
) -> DataFrame:
    """Return totals for each key's active days and for the preceding ``days`` calendar days.

    ``rows`` has one row per keys, ``item_col`` and ``day``. The result has one per keys and day:
    ``items`` and each measure for the day itself, and ``trailing_items`` (an exact distinct
    count) and ``trailing_<measure>`` for the trailing window.

    To avoid a self-join, each item emits +1 on each of its days and -1 when it next occurs or
    leaves the window. The running sum of those deltas is the distinct count. No window
    partition holds more than one row per calendar day.
    """
    next_day = lead("day").over(Window.partitionBy(*keys, item_col).orderBy("day"))
    deltas = (
        rows.withColumn("_until", least(date_add("day", days), next_day))
        .withColumn("_step", expr("explode(array(1, -1))"))
        .withColumn("day", expr("IF(_step = 1, day, _until)"))
    )
    daily = deltas.groupBy(*keys, "day").agg(
        expr("sum(_step) AS _change"),
        expr("count_if(_step = 1) AS items"),
        *(expr(f"sum(IF(_step = 1, `{name}`, 0)) AS `{name}`") for name in measures),
    )
    day_window = Window.partitionBy(*keys).orderBy("_day_number")
    trailing_window = day_window.rangeBetween(-days, -1)
    totals = {
        f"trailing_{name}": F.sum(name).over(trailing_window) for name in measures
    }
    totals["trailing_items"] = F.sum("_change").over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.withColumn("_day_number", unix_date("day"))
        .withColumns({name: zeroifnull(total) for name, total in totals.items()})
        .filter("items > 0")
        .drop("_change", "_day_number")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``started_at`` to ``ended_at``) that are at most ``max_gap`` apart.

    ``measures`` are summed. All spans for a key share one window partition, so pre-aggregate
    raw events to one span per time bucket; the time range then bounds the partition size.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    merge_cutoff = (
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    return (
        spans.withColumn("_opens", col("started_at") > merge_cutoff)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("_span")
    )
