"""Classify complaint text into predefined groups and discover themes they do not cover."""

from datetime import datetime
from itertools import chain

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    md5,
    sort_array,
    split,
)

from reviewdesk.functions.days import business_week, timestamp_literal
from reviewdesk.functions.feedback import is_negative
from reviewdesk.functions.text import words
from reviewdesk.models.classifier import TRAINING_END
from reviewdesk.models.topics import find_themes
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables

_LANGUAGES = ("english", "russian")


def _get_complaints_with_text(feedback: DataFrame) -> DataFrame:
    return feedback.filter(is_negative()).filter(
        "created_at IS NOT NULL AND user_input != ''"
    )


def _with_text_id(rows: DataFrame) -> DataFrame:
    """Add ``text_id``, which is the same for rows with the same set of ``terms``."""
    return rows.withColumn("text_id", md5(array_join(sort_array("terms"), " ")))


def complaint_group_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the group of each ungrouped or post-cutoff complaint from its text.

    Helps separate ungrouped complaints about lateness from those about quality. The model is
    naive Bayes, trained on the words of grouped complaints created before ``training_end``.
    """
    complaints = _get_complaints_with_text(open_tables(spark, source).feedback).select(
        "cms_question_uuid",
        "created_at",
        "user_input",
        lower("comment_group").alias("label"),
        array_distinct(words("user_input")).alias("terms"),
    )
    is_training = isnotnull("label") & (
        col("created_at") < timestamp_literal(training_end)
    )
    training_df = materialize(
        complaints.filter(is_training).select("label", "terms"), "examples"
    )
    scoring_df = _with_text_id(complaints.filter(~is_training))
    texts = scoring_df.select("text_id", "terms").dropDuplicates(["text_id"])
    return skew_join(
        scoring_df, _predict_naive_bayes(training_df, texts), ["text_id"], "left"
    ).select(
        "cms_question_uuid", "created_at", "user_input", "label", "predicted_group"
    )


def _predict_naive_bayes(training_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``predicted_group`` per ``text_id``, using Laplace (add-one) smoothing.

    No group is predicted if the training set is empty. Counts stay in a DataFrame, so there is
    no limit on the number of words or groups. Log probabilities are summed as fixed-point
    integers (scaled by 1e6), which makes the result independent of summation order.

    A text is scored against each group that shares a word with it. For all other groups the
    cost depends only on the text's term count, so only the lowest-cost one is considered.
    """
    # The empty term is a sentinel that counts examples. It also adds one to every text's length.
    terms = training_df.selectExpr("label", "explode(array_append(terms, '')) AS term")
    term_counts = materialize(terms.groupBy("term", "label").count(), "term-counts")
    vocabulary = term_counts.select("term").distinct()
    group_stats = term_counts.groupBy("label").agg(
        expr(f"bigint(1e6 * ln(sum(count) + {vocabulary.count()})) AS per_term"),
        expr("2 * bigint(1e6 * ln(max(count) + 1)) AS prior"),
    )
    terms = texts.selectExpr("text_id", "explode(terms) AS term")
    known_terms = materialize(
        skew_join(terms, vocabulary, ["term"], "left_semi"), "known-terms"
    )
    occurrences = known_terms.select("text_id").union(texts.select("text_id"))
    text_lengths = occurrences.groupBy("text_id").agg(expr("count(*) AS n_terms"))
    match_scores = (
        skew_join(known_terms, term_counts, ["term"], "inner")
        .groupBy("text_id", "label")
        .agg(expr("sum(bigint(1e6 * ln(count + 1))) AS gain"))
        .join(text_lengths, "text_id")
    )
    matched_candidates = skew_join(
        match_scores, group_stats, ["label"], "inner"
    ).selectExpr(
        "text_id", "struct(n_terms * per_term - prior - gain AS cost, label) AS offer"
    )
    fallback_expr = (
        "struct(n_terms * rival.per_term - rival.prior AS cost, rival.label AS label)"
    )
    fallback_candidates = text_lengths.withColumn(
        "rivals", _collect_pareto_optimal_groups(group_stats)
    ).selectExpr(
        "text_id", f"array_min(transform(rivals, rival -> {fallback_expr})) AS offer"
    )
    predicted_group = expr("min(offer).label AS predicted_group")
    return (
        matched_candidates.union(fallback_candidates)
        .groupBy("text_id")
        .agg(predicted_group)
    )


def _collect_pareto_optimal_groups(group_stats: DataFrame) -> Column:
    """Collect the groups that are Pareto-optimal in ``prior`` and ``per_term`` cost into an array.

    The array stays small: a prior is determined by the group's example count, so n examples
    give fewer than sqrt(2n) distinct priors.
    """
    best_per_prior = group_stats.groupBy("prior").agg(
        expr("min(struct(per_term, label, prior)) AS rival")
    )
    running_min = F.min("rival.per_term").over(Window.orderBy(desc("prior")))
    pareto_front = best_per_prior.withColumn("record", running_min).filter(
        "rival.per_term = record"
    )
    return pareto_front.agg(collect_list("rival")).scalar()


def complaint_themes(
    spark: SparkSession,
    source: Source,
    themes: int = 8,
    seed: int = 1,
    refinements: int = 5,
) -> DataFrame:
    """Find recurring themes in complaint text and aggregate them by week.

    Returns one row per week and ``theme``, with the theme's top ``keywords``, its number of
    ``complaints``, how many of those have no predefined group (``ungrouped``), and its ``share``
    of the weekly total. Complaints that share no informative word with any theme get a null
    theme. Results are deterministic for the same complaints and ``seed``.
    """
    complaints = materialize(
        _get_complaints_with_text(open_tables(spark, source).feedback)
        .select("cms_question_uuid", "created_at", "comment_group", "user_input")
        .distinct()
        .select(
            business_week("created_at").alias("week"),
            "comment_group",
            array_except(words("user_input"), _stop_words()).alias("terms"),
        ),
        "complaints",
    )
    complaints = _with_text_id(complaints)
    texts = complaints.groupBy("text_id").agg(
        expr("any_value(terms) AS terms"), expr("count(*) AS copies")
    )
    weekly_counts = (
        skew_join(
            complaints,
            find_themes(texts, themes, seed, refinements),
            ["text_id"],
            "left",
        )
        .groupBy("week", "theme", "keywords")
        .agg(
            expr("count(*) AS complaints"),
            expr("count_if(comment_group IS NULL) AS ungrouped"),
        )
    )
    week_total = F.sum("complaints").over(Window.partitionBy("week"))
    return weekly_counts.withColumn("share", col("complaints") / week_total)


def _stop_words() -> Column:
    stop_words = chain.from_iterable(
        map(StopWordsRemover.loadDefaultStopWords, _LANGUAGES)
    )
    return split(lit(" ".join(stop_words)), " ")
