"""Boundary tests for review labels, error rates and quotas."""

import pytest

from reviewdesk import QueuePolicy
from reviewdesk.functions import scores
from tests.support import collect_rows

POLICY = QueuePolicy()


def evaluate(spark, column, schema, rows):
    return [
        value for (value,) in collect_rows(spark.createDataFrame(rows, schema), column)
    ]


def test_review_labels(spark):
    cases = {
        (100, 100): "checked",
        (100, 99): "edited",
        (2**31 - 1, 1): "edited",
        (0, 0): "-",
        (100, None): "-",
    }
    schema = "correctness_score int, design_score int"
    assert evaluate(spark, scores.review_label(), schema, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize("answers", [1, 7, 10**12 + 1])
def test_mistake_score_is_exact_at_tier_boundaries_for_any_volume(spark, answers):
    means = [(97, 87), (92, 82), (96, 56), (100, 100)]
    sums = [
        (answers, answers * correctness, answers, answers * design)
        for correctness, design in means
    ]
    schema = "scored long, correctness_sum long, designed long, design_sum long"
    actual = evaluate(spark, scores.mistake(0.7), schema, [*sums, (1, 90, 0, 0)])
    assert actual == [6.0, 11.0, 16.0, 0.0, None]


def test_expected_error_rates(spark):
    cases = {
        ("methodist", 6.0): 0.06,
        ("methodist", 6.01): 0.11,
        ("methodist", 16.0): 0.16,
        ("methodist", 16.01): 0.20,
        ("methodist", None): None,
        ("operator", 9.9): 0.10,
        ("operator", 25.0): 0.25,
        ("operator", None): None,
    }
    rate = scores.expected_error_rate(POLICY)
    assert evaluate(spark, rate, "role string, mistake double", list(cases)) == list(
        cases.values()
    )


def test_sample_share_decreases_with_volume_and_is_null_on_division_by_zero(spark):
    cases = {
        (0.06, 1): 1.0,
        (0.06, 100): 0.368436,
        (0.20, 1000): 0.140896,
        (1.0, 2): 0.0,
        (1.0, 1): None,
        (0.06, 0): None,
    }
    actual = evaluate(
        spark, scores.sample_share("p", "n", POLICY), "p double, n long", list(cases)
    )
    assert actual == pytest.approx(list(cases.values()), abs=1e-6)


def test_floating_point_error_does_not_inflate_quotas(spark):
    totals = [(100,), (101,), (10**15,)]
    fixed_quotas = evaluate(
        spark, scores.fixed_quota(0.07), "total_solved long", totals
    )
    assert fixed_quotas == [7, 8, 7 * 10**13]
    daily_rows = [(100, 0.14), (100, 0.1401), (30, None), (31, 0.01)]
    schema = "total_solved long, fraction double"
    assert evaluate(spark, scores.adaptive_quota(0.1), schema, daily_rows) == [
        14,
        15,
        3,
        4,
    ]
