"""Performance metrics for the staff who answer questions and the assessors who review them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from reviewdesk.functions import scores
from reviewdesk.functions.days import business_day, business_month
from reviewdesk.functions.feedback import is_negative
from reviewdesk.functions.statuses import METHODIST, OPERATOR, is_own_answer
from reviewdesk.operators.effects import fit_crossed_effects
from reviewdesk.operators.joins import flag_matches, skew_join
from reviewdesk.plans.queue.cohorts import get_methodist_days, add_day_number
from reviewdesk.plans.queue.reviewed import reviews, with_assessor_names
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, Tables, open_tables

_QUESTION_KEYS = ["question_uuid"]


def _get_question_scores(tables: Tables) -> DataFrame:
    return tables.questions.selectExpr(
        "uuid AS question_uuid", "correctness_score", "design_score"
    )


def staff_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active days, volume, review scores and complaints per staff member."""
    tables = open_tables(spark, source)
    activity = (
        tables.statuses.filter("assignee IS NOT NULL AND created_at IS NOT NULL")
        .withColumn("day", business_day("created_at"))
        .groupBy("assignee", trunc("day", "month").alias("month"), "question_uuid")
        .agg(
            # Use a day-of-month bitmask to count distinct days without a second pass.
            expr("bit_or(shiftleft(1L, dayofmonth(day))) AS day_bits"),
            expr("bool_or(status = 'answered') AS answered"),
            expr("bool_or(status = 'failed') AS failed"),
            expr("bool_or(status = 'canceled') AS canceled"),
        )
    )
    complaints = tables.feedback.filter(is_negative()).selectExpr(
        "cms_question_uuid AS question_uuid"
    )
    questions = flag_matches(
        _get_question_scores(tables), complaints, _QUESTION_KEYS, "complained"
    )
    return (
        skew_join(activity, questions, _QUESTION_KEYS, "inner")
        .groupBy("assignee", "month")
        .agg(
            expr("bigint(bit_count(bit_or(day_bits))) AS active_days"),
            expr("count_if(answered) AS answered"),
            expr("count_if(failed) AS failed"),
            expr("count_if(canceled) AS canceled"),
            expr("avg(correctness_score) FILTER (WHERE answered) AS mean_correctness"),
            expr("avg(design_score) FILTER (WHERE answered) AS mean_design"),
            expr("count_if(answered AND complained) AS complained"),
        )
    )


def newcomer_ramp(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Return the methodist count and error rate by active day number.

    Use this to check whether the newcomer period is long enough.
    """
    tables = open_tables(spark, source)
    terms = scores.score_terms()
    day = business_day("created_at", policy.utc_offset_hours).alias("day")
    answers = (
        tables.statuses.filter(is_own_answer(METHODIST))
        .select("assignee", day, "question_uuid")
        .distinct()
    )
    daily_totals = (
        skew_join(answers, _get_question_scores(tables), _QUESTION_KEYS, "inner")
        .groupBy("assignee", "day")
        .agg(
            expr("count(*) AS answers"),
            *(F.sum(terms[name]).alias(name) for name in terms),
        )
    )
    return (
        add_day_number(get_methodist_days(tables.statuses, tables.staff, policy))
        .join(daily_totals, ["assignee", "day"], "left")
        .groupBy(col("num").alias("day_num"))
        .agg(
            expr("count(*) AS methodists"),
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("answers", *terms)
            ),
        )
        .withColumn("mistake", scores.mistake(policy.correctness_weight))
        .select("day_num", "methodists", "answers", "scored", "mistake")
    )


def assessor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return review volume, strictness and self-review count per assessor."""
    tables = open_tables(spark, source)
    reviewed = (
        reviews(tables.assessments)
        .filter("author_uuid IS NOT NULL")
        .select("author_uuid", "question_uuid")
        .distinct()
    )
    answers = tables.statuses.filter("status = 'answered'").selectExpr(
        "question_uuid", "assignee AS assessor"
    )
    named_reviews = with_assessor_names(reviewed, tables.staff)
    flagged = flag_matches(
        named_reviews, answers, ["question_uuid", "assessor"], "own_answer"
    )
    return (
        skew_join(flagged, _get_question_scores(tables), _QUESTION_KEYS, "left")
        .withColumn("label", scores.review_label())
        .groupBy("author_uuid", "assessor")
        .agg(
            expr("count(*) AS reviewed"),
            expr("count_if(label = 'checked') AS checked"),
            expr("count_if(label = 'edited') AS edited"),
            expr("avg(correctness_score) AS mean_correctness"),
            expr("count_if(own_answer) AS self_reviewed"),
        )
    )


def staff_assessor_effects(
    spark: SparkSession, source: Source, penalty: float = 5.0
) -> DataFrame:
    """Fit crossed effects to separate staff answer quality from assessor strictness.

    ``penalty`` shrinks each score towards the overall mean, as if that many average reviews
    were added.
    """
    tables = open_tables(spark, source)
    reviewed = reviews(tables.assessments).selectExpr(
        "question_uuid", "author_uuid AS assessor"
    )
    scored = tables.questions.selectExpr(
        "uuid AS question_uuid", "assignee AS staff", "correctness_score"
    )
    observations = skew_join(
        reviewed.dropna().distinct(), scored.dropna(), _QUESTION_KEYS, "inner"
    )
    effects = fit_crossed_effects(
        observations, "staff", "assessor", "correctness_score", penalty
    )
    return effects.toDF("side", "person", "observations", "adjusted_score")


def staff_error_intervals(
    spark: SparkSession, source: Source, z_score: float = 1.96
) -> DataFrame:
    """Identify staff whose error rate differs significantly from the team's.

    Returns the share of scored answers below full correctness per assignee and month, with its
    Wilson score interval. ``standing`` is ``unclear`` when the interval contains the team's
    share, which avoids drawing conclusions from small samples.
    """
    tables = open_tables(spark, source)
    answers = (
        tables.statuses.filter(is_own_answer(METHODIST, OPERATOR))
        .select(
            "assignee", business_month("created_at").alias("month"), "question_uuid"
        )
        .dropna()
        .distinct()
    )
    scored = _get_question_scores(tables).filter("correctness_score IS NOT NULL")
    monthly = materialize(
        skew_join(answers, scored, _QUESTION_KEYS, "inner")
        .groupBy("assignee", "month")
        .agg(
            expr("count(*) AS scored"),
            expr("count_if(correctness_score < 100) AS marked_down"),
        ),
        "monthly",
    )
    baseline = monthly.groupBy("month").agg(
        expr("sum(marked_down) / sum(scored) AS team_share")
    )
    low, high = scores.wilson_interval("marked_down", "scored", z_score)
    return (
        skew_join(monthly, baseline, ["month"], "inner")
        .withColumns({"low": low, "high": high})
        .selectExpr(
            *monthly.columns,
            "marked_down / scored AS share",
            "low",
            "high",
            "team_share",
            """CASE WHEN low > team_share THEN 'worse'
                    WHEN high < team_share THEN 'better'
                    ELSE 'unclear' END AS standing""",
        )
    )
