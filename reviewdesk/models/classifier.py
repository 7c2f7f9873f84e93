"""Feature encoding and logistic regression shared by the binary classifiers.

Both take *examples*: rows with a ``label`` of 0, 1 or null and a ``training`` flag.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from reviewdesk.functions.days import timestamp_literal
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

# Models train on data before this cutoff (UTC) and score data from the cutoff onwards.
TRAINING_END = datetime(2022, 3, 15)

_NUM_FOLDS = 5

# Smoothing weight, in pseudo-examples, that shrinks a term's label rate towards the base rate.
_PRIOR_EXAMPLES = 30


def split_by_time(df: DataFrame, time_col: str, training_end: datetime) -> DataFrame:
    """Flag labelled rows before ``training_end`` as ``training``; keep later rows for scoring."""
    flagged = df.withColumn("training", col(time_col) < timestamp_literal(training_end))
    return flagged.filter("NOT training OR (training AND label IS NOT NULL)")


def target_encode_terms(
    examples: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    """Replace each term array in ``features`` with its terms' mean effect on the label.

    Effects are stored in a DataFrame, so there is no limit on the number of distinct terms.
    Training rows are encoded out-of-fold to prevent target leakage.
    """
    examples = materialize(examples, "examples")
    base_rate = examples.filter("training").selectExpr("avg(label)").first()[0] or 0.0
    stack_args = ", ".join(f"{index}, `{name}`" for index, name in enumerate(features))
    occurrences = examples.selectExpr(
        key_col,
        "label",
        f"IF(training, int(pmod(xxhash64(`{key_col}`), {_NUM_FOLDS})), {_NUM_FOLDS}) AS fold",
        f"stack({len(features)}, {stack_args}) AS (feature, terms)",
    ).selectExpr("* EXCEPT (terms)", "explode_outer(terms) AS term")
    # Fixed-point values (scaled by 1e6) sum identically in any order, so equal inputs score equally.
    out_of_fold_exprs = (
        f"""bigint(1e6 * sum(IF(fold = {fold}, 0, label - {base_rate}D))
                   / (count_if(fold != {fold}) + {_PRIOR_EXAMPLES}))"""
        for fold in range(_NUM_FOLDS + 1)
    )
    effects = materialize(
        occurrences.filter(f"fold < {_NUM_FOLDS}")
        .groupBy("feature", "term")
        .agg(expr(f"array({', '.join(out_of_fold_exprs)}) AS effects")),
        "effects",
    )
    encoded = (
        skew_join(occurrences, effects, ["feature", "term"], "left")
        .selectExpr(key_col, "feature", "coalesce(effects[fold], 0) AS effect")
        .groupBy(key_col)
        .agg(
            *(
                expr(f"avg(effect) FILTER (WHERE feature = {index}) / 1e6 AS `{name}`")
                for index, name in enumerate(features)
            )
        )
    )
    return examples.drop(*features).join(encoded, key_col)


def fit_and_score(
    examples: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Fit a logistic regression and return the non-training rows with their scores.

    ``output_col`` holds the probability of label 1. ``features`` must be non-null numeric
    columns. If the training set lacks either class, every row gets the smoothed base rate.
    """
    examples = materialize(examples, "features")
    training_df = examples.filter("training")
    scoring_df = examples.filter("NOT training")
    n_examples, n_positive = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positive in (0, n_examples):
        return scoring_df.withColumn(
            output_col, lit((n_positive + 1) / (n_examples + 2))
        )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=1 / n_examples, tol=1e-4).fit(assembled)
    log_odds = sum(
        (
            col(feature) * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        start=lit(model.intercept),
    )
    # Round to six decimals to mask floating-point noise from summing gradients in task order.
    return scoring_df.withColumn(output_col, F.round(1 / (1 + exp(-log_odds)), 6))
