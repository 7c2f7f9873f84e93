"""User activity metrics: active users, heavy users and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from reviewdesk.functions.days import business_day, business_week
from reviewdesk.functions.feedback import is_negative
from reviewdesk.operators.joins import flag_matches
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, rolling 15-day and cumulative distinct user counts."""
    daily_sketches = (
        open_tables(spark, source)
        .questions.filter("user_id_external IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(business_day("created_at").alias("day"))
        .agg(
            expr("count(*) AS questions"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id_external"), _SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned windows only process one sketch per calendar day.
    day_window = Window.orderBy(unix_date("day"))
    merged = hll_union_agg("sketch")
    return daily_sketches.select(
        "day",
        "questions",
        hll_sketch_estimate("sketch").alias("users_day"),
        hll_sketch_estimate(merged.over(day_window.rangeBetween(-14, 0))).alias(
            "users_15_days"
        ),
        hll_sketch_estimate(merged.over(day_window)).alias("users_to_date"),
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find users with at least ``min_share`` of all questions, such as shared or scripted logins.

    A frequent-items sketch produces a bounded candidate set with no false negatives.
    A second scan computes exact counts for the candidates and groups all other users together.
    """
    user_ids = open_tables(spark, source).questions.select("user_id_external").dropna()
    # At most 2 / min_share rows, so it is safe to broadcast.
    candidates = user_ids.freqItems(
        ["user_id_external"], support=min_share / 2
    ).selectExpr("explode(user_id_external_freqItems) AS candidate")
    counts = (
        user_ids.join(
            broadcast(candidates), expr("user_id_external = candidate"), "left"
        )
        .groupBy(col("candidate").alias("user_id_external"))
        .agg(expr("count(*) AS questions"))
    )
    return (
        counts.selectExpr("*", "sum(questions) OVER () AS total_questions")
        .filter("user_id_external IS NOT NULL")
        .filter(expr("questions / total_questions") >= min_share)
    )


def asker_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for user cohorts, defined by first week and first-question outcome.

    ``experience`` is ``unanswered`` if the first question was never answered, ``complained`` if it
    received any negative rating, and ``answered`` otherwise. Each cohort has a row for every week
    with any questions, starting from its first week. ``users`` is the cohort size and ``active``
    is the number of its users who asked a question that week.
    """
    tables = open_tables(spark, source)
    user_col = "user_id_external"
    join_keys = ["question_uuid"]
    cohort_keys = ["first_week", "experience"]
    first_in_week = "min(struct(created_at, uuid)).uuid AS question_uuid"
    first_overall = f"min(struct(week AS first_week, question_uuid)) OVER (PARTITION BY {user_col}) AS first"
    # Aggregate by week before applying the window so that heavy users don't skew its partitions.
    weekly = (
        tables.questions.filter(f"{user_col} IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(user_col, business_week("created_at").alias("week"))
        .agg(expr("count(*) AS questions"), expr(first_in_week))
        .selectExpr("week", "questions", first_overall)
        .select("week", "questions", "first.*")
    )
    answers = tables.statuses.filter("status = 'answered'")
    complaints = (
        tables.feedback.filter(is_negative())
        .select("cms_question_uuid")
        .toDF(*join_keys)
    )
    flagged = flag_matches(weekly, answers, join_keys, "answered")
    experience = "IF(answered, IF(complained, 'complained', 'answered'), 'unanswered') experience"
    activity = materialize(
        flag_matches(flagged, complaints, join_keys, "complained")
        .groupBy("first_week", expr(experience), "week")
        .agg(expr("count(*) AS active"), expr("sum(questions) AS questions")),
        "activity",
    )
    # The data is now small: at most three rows per (first_week, week) pair.
    all_weeks = activity.agg(collect_set("week")).scalar()
    return (
        activity.filter("week = first_week")
        .select(*cohort_keys, col("active").alias("users"), all_weeks.alias("weeks"))
        .selectExpr(
            *cohort_keys,
            "explode(filter(weeks, week -> week >= first_week)) AS week",
            "users",
        )
        .join(activity, [*cohort_keys, "week"], "left")
        .fillna(0)
        .selectExpr("*", "active / users AS retention")
    )
