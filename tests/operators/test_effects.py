"""Tests for crossed effects against a direct solution of the ridge normal equations."""

import random
from collections import Counter

import numpy as np
import pytest

from reviewdesk.operators.effects import fit_crossed_effects
from reviewdesk.plans.staff import staff_assessor_effects
from tests.support import fetch_duckdb_rows, collect_rows


def assert_matches_exact_solution(effects_df, observations, penalty=5):
    counts = Counter(
        level
        for staff, assessor, _ in observations
        for level in (("staff", staff), ("assessor", assessor))
    )
    level_index = {level: i for i, level in enumerate(counts)}
    design = np.zeros((len(observations), len(level_index)))
    for row, (staff, assessor, _) in zip(design, observations):
        row[[level_index["staff", staff], level_index["assessor", assessor]]] = 1
    values = np.array([value for *_, value in observations], dtype=float)
    normal_matrix = design.T @ design + penalty * np.eye(len(level_index))
    expected = values.mean() + np.linalg.solve(
        normal_matrix, design.T @ (values - values.mean())
    )

    actual = collect_rows(effects_df)
    assert {row[:2]: row[2] for row in actual} == counts
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        dict(zip(level_index, expected)), abs=1e-6
    )


def fit(spark, observations):
    df = spark.createDataFrame(observations, "staff string, assessor string, score int")
    return fit_crossed_effects(df, "staff", "assessor", "score", penalty=5)


def test_disconnected_teams_with_hot_pair_and_shared_level_names(spark):
    rng = random.Random(5)
    observations = [("bot", "bot", 40)] * 20_000 + [("bot", "a0", 100)]
    for team, mean_score in (("a", 90), ("b", 60)):
        observations += [
            (
                f"{team}{rng.randrange(8)}",
                f"{team}{rng.randrange(3)}",
                mean_score + rng.randint(-9, 9),
            )
            for _ in range(2000)
        ]
    assert_matches_exact_solution(fit(spark, observations), observations)


def test_constant_scores_give_zero_effects(spark):
    observations = [("ann", "x", 80), ("bob", "y", 80)]
    assert_matches_exact_solution(fit(spark, observations), observations)


def test_staff_assessor_effects_match_exact_solution(spark, either_data):
    observations = fetch_duckdb_rows(
        either_data,
        """SELECT assignee, author_uuid, correctness_score
           FROM (SELECT DISTINCT question_uuid, author_uuid FROM cms_question_assessor_status
                 WHERE COLUMNS(*) IS NOT NULL)
           JOIN cms_question ON uuid = question_uuid
           WHERE assignee IS NOT NULL AND correctness_score IS NOT NULL""",
    )
    assert_matches_exact_solution(
        staff_assessor_effects(spark, either_data), observations
    )
