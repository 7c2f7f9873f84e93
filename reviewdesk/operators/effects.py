"""Ridge regression on two crossed factors of arbitrary cardinality."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

_MAX_ITERATIONS = 1_000


def fit_crossed_effects(
    df: DataFrame,
    first_factor: str,
    second_factor: str,
    value_col: str,
    penalty: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit ``value = mean + first factor effect + second factor effect`` with L2 regularisation.

    Minimises the squared errors plus ``penalty`` times the squared effects. Returns one row
    per ``factor`` (a column name) and ``level``, with its ``observations`` and its
    ``estimate``: the mean plus its effect, within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    observed = (
        df.select(first_factor, second_factor, value_col)
        .toDF("a", "b", "value")
        .dropna()
    )
    cells = materialize(
        observed.groupBy("a", "b").agg(
            expr("count(*) AS n"), expr("double(sum(value)) AS total")
        ),
        "cells",
    )
    mean = cells.selectExpr("sum(total) / sum(n)").first()[0]
    centred = cells.withColumn("y", col("total") - col("n") * lit(mean))
    if mean is None:
        second_effects = cells.selectExpr("b", "n AS observations", "total AS effect")
    else:
        second_effects = _solve_second_factor(centred, penalty, tolerance)
    first_effects = (
        skew_join(centred, second_effects.select("b", "effect"), ["b"], "inner")
        .groupBy("a")
        .agg(
            expr("sum(n) AS observations"),
            expr(f"sum(y - n * effect) / (sum(n) + {penalty}D) AS effect"),
        )
    )

    def to_estimates(effects: DataFrame, factor: str, level_col: str) -> DataFrame:
        estimate = (col("effect") + lit(mean)).alias("estimate")
        return effects.select(
            lit(factor).alias("factor"),
            col(level_col).alias("level"),
            "observations",
            estimate,
        )

    return to_estimates(first_effects, first_factor, "a").union(
        to_estimates(second_effects, second_factor, "b")
    )


def _compute_residuals(cells: DataFrame, penalty: float) -> DataFrame:
    """Fit factor ``a`` to the cells' ``y`` and sum the residuals per level of ``b``."""
    fitted = cells.groupBy("a").agg(expr(f"sum(y) / (sum(n) + {penalty}D) AS fitted"))
    return (
        skew_join(cells, fitted, ["a"], "inner")
        .groupBy("b")
        .agg(expr("sum(n) AS observations"), expr("sum(y - n * fitted) AS leftover"))
    )


def _solve_second_factor(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations for the effects of ``b``, with ``a`` eliminated.

    Backfitting converges very slowly once levels have many observations, so this uses
    diagonally preconditioned conjugate gradient. The Chronopoulos and Gear (1989) variant needs
    only one reduction per iteration, which is observed while the state is materialized.
    """
    state = _compute_residuals(cells, penalty).selectExpr(
        "b",
        "observations",
        "0D AS effect",
        "leftover AS residual",
        "0D AS move",
        "0D AS impact",
    )
    state = materialize(state, "effects")
    preconditioned = f"residual / (observations + {penalty}D)"
    prev_gamma = prev_alpha = None
    for _ in range(_MAX_ITERATIONS):
        matvec_input = skew_join(cells, state, ["b"], "inner").selectExpr(
            "a", "b", "n", f"n * {preconditioned} AS y"
        )
        metrics = Observation()
        state = materialize(
            state.join(
                _compute_residuals(matvec_input, penalty).drop("observations"), "b"
            )
            .selectExpr(
                "*",
                f"{preconditioned} AS guess",
                f"leftover + {penalty}D * {preconditioned} AS response",
            )
            .observe(
                metrics,
                expr("sum(residual * guess) AS gain"),
                expr("sum(response * guess) AS curvature"),
                expr("max(abs(residual)) AS worst"),
            ),
            "effects",
        )
        gamma, curvature, max_residual = (
            metrics.get[name] for name in ("gain", "curvature", "worst")
        )
        # The system is diagonally dominant by at least `penalty`, which bounds every error.
        if max_residual <= tolerance * penalty:
            return state.select("b", "observations", "effect")
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (
            curvature - beta * gamma / prev_alpha if prev_gamma else curvature
        )
        state = state.selectExpr(
            "b",
            "observations",
            f"effect + {alpha}D * (guess + {beta}D * move) AS effect",
            f"residual - {alpha}D * (response + {beta}D * impact) AS residual",
            f"guess + {beta}D * move AS move",
            f"response + {beta}D * impact AS impact",
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(
        f"effects did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
    )
