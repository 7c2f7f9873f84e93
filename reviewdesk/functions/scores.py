"""Review labels, error rates and sample sizes."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, greatest, lit, sqrt, try_divide, when

from reviewdesk.functions.statuses import METHODIST
from reviewdesk.policy import QueuePolicy

# Floating-point tolerance: a quota this close to an integer is not rounded up to the next one.
_QUOTA_TOLERANCE = 1e-9

# Each answer's contribution to the error rate aggregates. A design score counts only when
# the answer also has a correctness score.
_SCORE_TERMS = {
    "scored": "IF(correctness_score IS NULL, 0, 1)",
    "correctness_sum": "coalesce(correctness_score, 0)",
    "designed": "IF(correctness_score IS NULL OR design_score IS NULL, 0, 1)",
    "design_sum": "IF(correctness_score IS NULL, 0, coalesce(design_score, 0))",
}


def review_label() -> Column:
    """Return ``checked`` for a perfect score, ``edited`` for any other positive total, else ``-``."""
    return expr(
        """CASE WHEN bigint(correctness_score) + design_score = 200 THEN 'checked'
                WHEN bigint(correctness_score) + design_score > 0 THEN 'edited'
                ELSE '-' END"""
    )


def percent_assessed() -> Column:
    """Return ``assessed`` as a percentage of ``total_solved``.

    Dividing first gives equal ratios exactly the same value, so they tie when sorted.
    """
    return expr("assessed / total_solved * 100")


def score_terms(times: str = "1") -> dict[str, Column]:
    """Return an answer's additive score columns, weighted by ``times``; see :func:`mistake`."""
    return {
        name: expr(f"bigint({term}) * ({times})") for name, term in _SCORE_TERMS.items()
    }


def mistake(correctness_weight: float) -> Column:
    """Compute the error rate as 100 minus the weighted mean scores, from summed :func:`score_terms`.

    The result is null unless both mean scores exist. It is computed as one exact fraction: in
    floating point, scores of 97 and 87 give slightly more than 6, which would put the person
    in the wrong tier.
    """
    numerator, denominator = mistake_fraction(correctness_weight)
    return expr(
        f"({numerator} DIV {denominator}) + double({numerator} % {denominator}) / double({denominator})"
    )


def mistake_fraction(correctness_weight: float) -> tuple[str, str]:
    """Return SQL for the integer numerator and nullable denominator of :func:`mistake`."""
    weight, total_weight = Fraction(str(correctness_weight)).as_integer_ratio()
    n_correctness, n_design = (
        f"CAST({count_col} AS DECIMAL(38, 0))" for count_col in ("scored", "designed")
    )
    numerator = (
        f"({weight} * {n_design} * (100 * {n_correctness} - correctness_sum)"
        f" + {total_weight - weight} * {n_correctness} * (100 * {n_design} - design_sum))"
    )
    return numerator, f"nullif({total_weight} * {n_correctness} * {n_design}, 0)"


def expected_error_rate(policy: QueuePolicy) -> Column:
    """Return the expected error proportion from ``role`` and the past ``mistake`` percentage."""
    past_error_pct = col("mistake")
    tier_rate = lit(policy.methodist_top_rate)
    for threshold, rate in reversed(policy.methodist_tiers):
        tier_rate = when(past_error_pct <= threshold, rate).otherwise(tier_rate)
    operator_rate = greatest(past_error_pct / 100, lit(policy.operator_min_rate))
    role_rate = when(col("role") == METHODIST, tier_rate).otherwise(operator_rate)
    return when(past_error_pct.isNotNull(), role_rate)


def sample_share(rate_col: str, population_col: str, policy: QueuePolicy) -> Column:
    """Return the sampling fraction needed to estimate a proportion near ``rate_col``.

    This is the sample size with finite-population correction (Cochran, Sampling Techniques,
    1977) divided by the population size. The result is null on division by zero.
    """
    proportion = col(rate_col)
    population_size = col(population_col)
    uncorrected_size = (
        policy.z_score**2 * proportion * (1 - proportion) / policy.margin**2
    )
    corrected_size = try_divide(
        uncorrected_size, 1 + try_divide(uncorrected_size - 1, population_size)
    )
    return try_divide(corrected_size, population_size)


def fixed_quota(share: float) -> Column:
    """Return ``share`` of ``total_solved``, rounded up to whole tasks using exact arithmetic."""
    return ceil(col("total_solved") * Decimal(str(share))).cast("bigint")


def adaptive_quota(min_share: float) -> Column:
    """Return the quota for the row's ``fraction``, using ``min_share`` if it is lower or null."""
    sample_size = ceil(expr("total_solved * fraction") - _QUOTA_TOLERANCE)
    return greatest(sample_size, fixed_quota(min_share))


def wilson_interval(
    successes_col: str, trials_col: str, z_score: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion; exactly 0 or 1 at the extremes."""
    successes = col(successes_col)
    trials = col(trials_col)
    z_squared = z_score**2
    margin = z_score * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    lower, upper = (
        (successes + z_squared / 2 + sign * margin) / (trials + z_squared)
        for sign in (-1, 1)
    )
    return when(successes == 0, 0.0).otherwise(lower), when(
        successes == trials, 1.0
    ).otherwise(upper)
