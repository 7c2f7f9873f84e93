"""Tests for the binary classifiers: ROC AUC on a time-based holdout, and no label leakage."""

import pytest
from pyspark.sql.functions import col, isnotnull, when

from reviewdesk import Tables
from reviewdesk.models.risks import (
    answer_error_model,
    complaint_risk_model,
    question_failure_model,
)
from reviewdesk.models.similarity import duplicate_vote_model
from reviewdesk.operators.joins import flag_matches
from reviewdesk.plain_sql import plain_sql
from reviewdesk.sources.schemas import FEEDBACK, QUESTIONS, STATUSES, VOTES
from tests.support import (
    assert_same_rows,
    fetch_duckdb_rows,
    question,
    collect_rows,
    status,
)

LATER_ANSWERS_SQL = """
    FROM cms_question
    JOIN (SELECT question_uuid, max(created_at) AS answered_at FROM cms_question_status
          WHERE status = 'answered' GROUP BY 1) ON question_uuid = uuid
    WHERE answered_at >= '2022-03-15'"""

# Reference queries for the holdout rows that each model must score, with their labels.
SCORED_ROWS_SQL = {
    answer_error_model: f"SELECT uuid, answered_at, (correctness_score < 100)::INT {LATER_ANSWERS_SQL}",
    complaint_risk_model: f"""
        SELECT uuid, answered_at,
               (SELECT bool_or(score = 0)::INT FROM cms_feedback WHERE cms_question_uuid = uuid)
        {LATER_ANSWERS_SQL}""",
    question_failure_model: """
        SELECT uuid, (SELECT CASE WHEN bool_or(s.status IN ('failed', 'canceled')) THEN 1
                                  WHEN bool_or(s.status = 'answered') THEN 0 END
                      FROM cms_question_status s WHERE question_uuid = uuid)
        FROM cms_question WHERE created_at >= '2022-03-15'""",
    duplicate_vote_model: f"""
        SELECT DISTINCT a.uuid, b.uuid,
               ((a.uuid, b.uuid) IN ({plain_sql("confirmed_duplicates")}))::INT
        FROM cms_job_duplicate
        JOIN cms_question a ON a.uuid = query_question_uuid
        JOIN cms_question b ON b.uuid = document_question_uuid
        WHERE a.uuid != b.uuid AND relevance IN (0, 1) AND coalesce(vote_order, 1) = 1
          AND a.created_at >= '2022-03-15'""",
}


def compute_roc_auc(scored_df):
    labelled_pdf = scored_df.dropna(subset="label").toPandas()
    positive_ranks = labelled_pdf[scored_df.columns[-1]].rank()[
        labelled_pdf["label"] == 1
    ]
    n_positive = len(positive_ranks)
    n_negative = len(labelled_pdf) - len(positive_ranks)
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize(
    ("model", "scale", "floor"),
    [
        (answer_error_model, "sf0.01", 0.60),
        (answer_error_model, "sf0.1", 0.68),
        (complaint_risk_model, "sf0.01", 0.60),
        (complaint_risk_model, "sf0.1", 0.68),
        (question_failure_model, "sf0.01", 0.57),
        (question_failure_model, "sf0.1", 0.61),
        (duplicate_vote_model, "sf0.01", 0.80),
        (duplicate_vote_model, "sf0.1", 0.80),
    ],
)
def test_holdout_roc_auc_meets_threshold(spark, samples, model, scale, floor):
    assert compute_roc_auc(model(spark, samples / scale)) >= floor


@pytest.mark.parametrize("model", SCORED_ROWS_SQL)
def test_returns_label_and_probability_for_every_holdout_row(spark, awkward, model):
    scored_rows = collect_rows(model(spark, awkward))
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        fetch_duckdb_rows(awkward, SCORED_ROWS_SQL[model]),
    )
    assert scored_rows and all(0 <= row[-1] <= 1 for row in scored_rows)


@pytest.mark.parametrize(
    ("model", "table", "key", "column", "value"),
    [
        (answer_error_model, QUESTIONS, "uuid", "correctness_score", 0),
        (complaint_risk_model, FEEDBACK, "cms_question_uuid", "score", 0),
        (question_failure_model, STATUSES, "question_uuid", "status", "failed"),
        (duplicate_vote_model, VOTES, "query_question_uuid", "relevance", 0),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, samples, model, table, key, column, value
):
    tables = Tables.from_parquet(spark, samples / "sf0.001")
    before_df = model(spark, tables)
    flagged_df = flag_matches(
        tables[table], before_df.select(before_df[0].alias(key)), [key], "scored"
    )
    outcome = when(col("scored") & isnotnull(column), value).otherwise(col(column))
    relabelled_df = flagged_df.withColumn(column, outcome).drop("scored")
    after_df = model(spark, tables.replacing({table: relabelled_df}))
    assert set(collect_rows(after_df)) != set(collect_rows(before_df))
    assert_same_rows(
        collect_rows(after_df.drop("label")), collect_rows(before_df.drop("label"))
    )


def test_identical_bodies_get_same_risk_score(spark, awkward, either_strategy):
    tables = Tables.from_parquet(spark, awkward)
    scored_df = question_failure_model(spark, tables).join(tables.questions, "uuid")
    risks = set(collect_rows(scored_df, "body_searchable", "risk"))
    assert len(risks) == len(dict(risks)) > 1


def test_single_class_training_data_falls_back_to_base_rate(spark, make_tables):
    data_dir = make_tables(
        questions=[question("a", "2022-03-01"), question("b", "2022-03-02")]
        + [question("later", "2022-03-20")],
        statuses=[status("a", "ann", "2022-03-01"), status("b", "ann", "2022-03-02")],
    )
    assert collect_rows(question_failure_model(spark, data_dir)) == [
        ("later", None, 0.25)
    ]
