"""Risk models for answer errors, user complaints, and failed or cancelled questions."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    floor,
    length,
    log2,
    struct,
)

from reviewdesk.functions.days import seconds_between
from reviewdesk.functions.feedback import is_negative
from reviewdesk.functions.statuses import is_closing
from reviewdesk.functions.text import words
from reviewdesk.models.classifier import (
    TRAINING_END,
    target_encode_terms,
    fit_and_score,
    split_by_time,
)
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.tables import Source, Tables, open_tables


def _to_category_term(value: Column) -> Column:
    """Wrap a categorical value in a single-term array; a null value gives a null term."""
    return array(value.cast("string"))


def _to_log_bucket_term(amount: Column) -> Column:
    """Bucket ``amount`` on a log2 scale so that its effect can be non-linear."""
    return _to_category_term(floor(log2(amount + 1)))


def _text_features() -> dict[str, Column]:
    return {
        "words": array_distinct(words("body_searchable")),
        "length": _to_log_bucket_term(length("body_searchable")),
    }


def _answer_features() -> dict[str, Column]:
    return {
        **_text_features(),
        "author": _to_category_term(col("answered_by")),
        "handling": _to_log_bucket_term(seconds_between("taken_at", "answered_at")),
        "rework": _to_category_term(struct("was_returned", "was_answered_before")),
    }


def _get_answered_questions(tables: Tables) -> DataFrame:
    """Return each answered question with its latest answer and status history as of that answer."""
    status_log = tables.statuses.selectExpr(
        "question_uuid AS uuid", "status", "assignee", "created_at"
    )
    latest_answers = (
        status_log.filter("status = 'answered' AND created_at IS NOT NULL")
        .groupBy("uuid")
        .agg(expr("max(struct(created_at, assignee)) AS answer"))
        .selectExpr(
            "uuid", "answer.created_at AS answered_at", "answer.assignee AS answered_by"
        )
    )
    history = (
        skew_join(status_log, latest_answers, ["uuid"], "inner")
        .filter("created_at <= answered_at")
        .groupBy(*latest_answers.columns)
        .agg(
            expr("max(created_at) FILTER (WHERE status = 'assigned') AS taken_at"),
            expr("bool_or(status = 'returned') AS was_returned"),
            expr(
                "bool_or(status = 'answered' AND created_at < answered_at) AS was_answered_before"
            ),
        )
    )
    return history.join(tables.questions, "uuid")


def _predict_risk(
    examples: DataFrame, passthrough_cols: list[str], features: Mapping[str, Column]
) -> DataFrame:
    terms = examples.select(
        *passthrough_cols,
        "training",
        *(features[name].alias(name) for name in features)
    )
    encoded = target_encode_terms(terms, "uuid", list(features))
    return fit_and_score(encoded, list(features), "risk").select(
        *passthrough_cols, "risk"
    )


def answer_error_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that an assessor scores each post-cutoff answer below 100.

    Used to review the riskiest answers first. Features are the question text, answer author,
    handling time and whether the answer was reworked.
    """
    answers = _get_answered_questions(open_tables(spark, source)).selectExpr(
        "*", "int(correctness_score < 100) AS label"
    )
    examples = split_by_time(answers, "answered_at", training_end)
    return _predict_risk(examples, ["uuid", "answered_at", "label"], _answer_features())


def complaint_risk_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of a complaint about each post-cutoff answer, given it is rated.

    Used to check risky answers in advance. Features are those of :func:`answer_error_model`,
    plus the channel and the user's wait time.
    """
    tables = open_tables(spark, source)
    labels = tables.feedback.groupBy(expr("cms_question_uuid AS uuid")).agg(
        F.max(is_negative().cast("int")).alias("label")
    )
    answers = _get_answered_questions(tables).join(labels, "uuid", "left")
    features = {
        **_answer_features(),
        "wait": _to_log_bucket_term(seconds_between("created_at", "answered_at")),
        "channel": _to_category_term(col("user_type_external")),
    }
    examples = split_by_time(answers, "answered_at", training_end)
    return _predict_risk(examples, ["uuid", "answered_at", "label"], features)


def question_failure_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that staff fail or cancel each post-cutoff question from its text."""
    tables = open_tables(spark, source)
    labels = (
        tables.statuses.filter(is_closing())
        .groupBy(expr("question_uuid AS uuid"))
        .agg(expr("max(int(status != 'answered')) AS label"))
    )
    examples = split_by_time(
        tables.questions.join(labels, "uuid", "left"), "created_at", training_end
    )
    return _predict_risk(examples, ["uuid", "label"], _text_features())
