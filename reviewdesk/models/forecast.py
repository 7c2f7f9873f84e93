"""Forecast daily question volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from reviewdesk.functions.days import business_day
from reviewdesk.sources.tables import Source, open_tables

# Channels that are forecast separately; all the rest are forecast together as "other".
_CHANNELS = ("app", "chat")


def question_volume_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2022, 3, 28),
    days: int = 14,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Return forecast and actual question counts per channel and day, from ``first_day``.

    The forecast is a linear trend fitted to the weekly means of all earlier days, multiplied by
    a day-of-week seasonality factor and the channel's share. Weights decay exponentially with
    age, halving every ``half_life_weeks``. Trend and seasonality are pooled across channels to
    reduce noise in the forecasts for low-volume channels.
    """
    daily_counts = _daily_counts(open_tables(spark, source).questions, first_day, days)
    # From here on there is one row per channel and calendar day.
    weight = when(col("week") < 0, F.pow(2.0, col("week") / half_life_weeks))

    def weighted_mean(value_expr: str, *partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return try_divide(
            F.sum(weight * expr(value_expr)).over(window), F.sum(weight).over(window)
        )

    mean_cols = {
        "weekday_mean": weighted_mean("actual", weekday("day")),
        "channel_mean": weighted_mean("actual", "channel"),
        "mean": weighted_mean("actual"),
        "centre": weighted_mean("week"),
    }
    covariance = weighted_mean("(week - centre) * (actual - weekday_mean)")
    fitted = daily_counts.withColumns(mean_cols).withColumn(
        "slope",
        try_divide(covariance, weighted_mean("(week - centre) * (week - centre)")),
    )
    return fitted.filter("week >= 0").selectExpr(
        "channel",
        "day",
        "actual",
        """greatest(
               (mean + coalesce(slope, 0) * ((ahead - 3) / 7 - centre))
                   * try_divide(weekday_mean, mean) * try_divide(channel_mean, mean),
               0) AS forecast""",
    )


def _daily_counts(questions: DataFrame, first_day: date, days: int) -> DataFrame:
    """Count questions per channel and day over the full history, filling gaps with zero.

    ``ahead`` and ``week`` are the offsets from ``first_day`` in days and weeks.
    """
    last_day = first_day + timedelta(days=days - 1)
    user_type = col("user_type_external")
    observed_counts = (
        questions.groupBy(
            business_day("created_at").alias("day"),
            when(user_type.isin(*_CHANNELS), user_type)
            .otherwise("other")
            .alias("channel"),
        )
        .count()
        .filter(col("day") <= last_day)
    )
    date_spine = (
        observed_counts.select(least(F.min("day"), lit(first_day)).alias("start"))
        .select(explode(sequence("start", lit(last_day))).alias("day"))
        .select("day", explode(lit([*_CHANNELS, "other"])), lit(0))
    )
    return (
        observed_counts.union(date_spine)
        .groupBy("channel", "day")
        .agg(expr("sum(count) AS actual"))
        .withColumn("ahead", datediff("day", lit(first_day)))
        .withColumn("week", expr("floor(ahead / 7)"))
    )
