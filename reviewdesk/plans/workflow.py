"""Question workflow metrics: turnaround, backlog, status transitions and handling time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, percentile_approx, struct

from reviewdesk.functions.days import business_day, business_month, seconds_between
from reviewdesk.functions.feedback import is_lateness_complaint
from reviewdesk.functions.statuses import is_closing
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.temporal import asof_join
from reviewdesk.operators.windows import add_preceding_max
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, Tables, open_tables


def _with_first_status(
    tables: Tables, status_filter: Column, output_col: str
) -> DataFrame:
    """Return non-null (uuid, asked_at) rows with the time each first matched ``status_filter``."""
    questions = tables.questions.selectExpr("uuid", "created_at AS asked_at").dropna()
    events = tables.statuses.filter(status_filter).selectExpr(
        "question_uuid AS uuid", "created_at"
    )
    first_events = (
        skew_join(events, questions, ["uuid"], "inner")
        .filter("created_at >= asked_at")
        .groupBy("uuid")
        .agg(F.min("created_at").alias(output_col))
    )
    return questions.join(first_events, "uuid", "left")


def answer_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily time-to-answer statistics and lateness complaint counts.

    The median and 90th percentile are exact. They are computed from a histogram of wait times
    with one-second bins, whose size doesn't grow with the number of questions.
    """
    tables = open_tables(spark, source)
    lateness_complaints = (
        tables.feedback.filter(is_lateness_complaint())
        .selectExpr("cms_question_uuid AS uuid", "true AS called_late")
        .distinct()
    )
    histogram = (
        _with_first_status(tables, expr("status = 'answered'"), "answered_at")
        .join(lateness_complaints, "uuid", "left")
        .groupBy(
            business_day("asked_at").alias("day"),
            seconds_between("asked_at", "answered_at").alias("wait"),
        )
        .agg(
            expr("count(*) AS asked"),
            expr("count(answered_at) AS waits"),
            expr("count(called_late) AS late"),
        )
    )
    ranked = _add_cumulative_wait_counts(materialize(histogram, "waits"))
    return ranked.groupBy("day").agg(
        expr("sum(asked) AS questions"),
        expr("sum(waits) AS answered"),
        expr("min(wait) FILTER (WHERE 100 * rank >= 50 * total) AS p50_seconds"),
        expr("min(wait) FILTER (WHERE 100 * rank >= 90 * total) AS p90_seconds"),
        expr("max(wait) AS max_seconds"),
        expr("sum(late) AS too_late"),
    )


def _add_cumulative_wait_counts(histogram: DataFrame) -> DataFrame:
    """Add each day's wait count as ``total`` and the cumulative count by wait time as ``rank``.

    Pre-aggregating by hour limits each window partition to 3,600 one-second bins, or one row
    per hour, regardless of daily volume.
    """
    binned = histogram.withColumn("hour", expr("wait DIV 3600"))
    day_window = Window.partitionBy("day")
    hour_window = Window.partitionBy("day", "hour")
    hourly_totals = (
        binned.groupBy("day", "hour")
        .agg(expr("sum(waits) AS size"))
        .withColumn(
            "earlier", F.sum("size").over(day_window.orderBy("hour")) - col("size")
        )
        .withColumn("total", F.sum("size").over(day_window))
    )
    rank = col("earlier") + F.sum("waits").over(hour_window.orderBy("wait"))
    return binned.join(hourly_totals, ["day", "hour"], "left").withColumn("rank", rank)


def open_questions_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count questions opened, closed and still open at the end of each business day."""
    lifetimes = _with_first_status(
        open_tables(spark, source), is_closing(), "closed_at"
    )
    daily_counts = (
        lifetimes.selectExpr(
            "stack(2, asked_at, true, closed_at, false) AS (moment, opens)"
        )
        .filter("moment IS NOT NULL")
        .groupBy(business_day("moment").alias("busy_day"))
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS closed"))
    )
    # An unpartitioned window is safe here: the input has at most one row per day.
    date_window = Window.orderBy("busy_day")
    return (
        daily_counts.withColumns(
            {
                "open_at_end": F.sum(expr("opened - closed")).over(date_window),
                "next_day": lead("busy_day").over(date_window),
            }
        )
        .selectExpr(
            "*", "explode(sequence(busy_day, coalesce(next_day - 1, busy_day))) AS day"
        )
        .selectExpr(
            "day",
            "IF(day = busy_day, opened, 0) AS opened",
            "IF(day = busy_day, closed, 0) AS closed",
            "open_at_end",
        )
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and duration of each status transition, to find rework and bottlenecks.

    Closing statuses sort last on timestamp ties. Duplicate events are counted once.
    """
    events = (
        open_tables(spark, source)
        .statuses.dropna(subset=["question_uuid", "created_at", "status"])
        .select("question_uuid", "created_at", is_closing().alias("closing"), "status")
    )
    order = ["created_at", "closing", "status"]
    with_previous = add_preceding_max(
        events.withColumn("event", struct(*order)),
        ["question_uuid"],
        order,
        "event",
        "previous",
    )
    return (
        with_previous.filter("previous != event")
        .withColumn("seconds", seconds_between("previous.created_at", "created_at"))
        .groupBy(expr("previous.status AS from_status"), expr("status AS to_status"))
        .agg(
            expr("count(*) AS moves"),
            expr("count(DISTINCT question_uuid) AS questions"),
            expr("avg(seconds) AS mean_seconds"),
            expr("max(seconds) AS max_seconds"),
        )
    )


def approx_handling_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the time from assignment to answer.

    The result has one row per role and month. ``rank_error`` is the maximum relative rank error.
    """
    task_keys = ["question_uuid", "assignee"]
    events = open_tables(spark, source).statuses.dropna(
        subset=[*task_keys, "created_at"]
    )
    answers = (
        events.filter("status = 'answered' AND assignee_role IS NOT NULL")
        .select(*task_keys, "assignee_role", "created_at")
        .distinct()
    )
    assigned = events.filter("status = 'assigned'").selectExpr(
        *task_keys, "created_at AS taken_at"
    )
    quantiles = percentile_approx(
        seconds_between("taken_at", "created_at"), [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return (
        asof_join(answers, assigned, task_keys, "created_at", "taken_at")
        .filter("taken_at IS NOT NULL")
        .groupBy("assignee_role", business_month("created_at").alias("month"))
        .agg(expr("count(*) AS answers"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
