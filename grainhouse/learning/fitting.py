"""Fit and evaluate linear models on a small number of feature columns.

Fitted models are returned as column expressions, so scoring is part of the query plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit

from grainhouse.sources.scratch import materialize_measured

# Ridge (L2) penalty as an equivalent sample size: it stabilizes small fits and has little effect on large ones.
_PRIOR_EXAMPLES = 5


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[Column, float]:
    """Fit a logistic regression on a boolean label. Return the probability expression and the positive label rate."""
    train_df, num_examples, positive_rate, label_varies = _prepare_training_set(
        examples, feature_cols, label_col
    )
    if not label_varies:
        positive_rate = 0.5 if positive_rate is None else positive_rate
        return (
            lit((positive_rate * num_examples + 1) / (num_examples + 2)),
            positive_rate,
        )
    model = LogisticRegression(regParam=_PRIOR_EXAMPLES / num_examples, tol=1e-5).fit(
        train_df
    )
    return (
        1
        / (
            1
            + exp(-_linear_predictor(model.intercept, model.coefficients, feature_cols))
        ),
        positive_rate,
    )


def fit_value(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column | None:
    """Fit a linear regression. Return the prediction expression, or ``None`` if there are no examples."""
    train_df, num_examples, label_mean, label_varies = _prepare_training_set(
        examples, feature_cols, label_col
    )
    if not label_varies:
        return lit(label_mean) if num_examples else None
    model = LinearRegression(
        regParam=_PRIOR_EXAMPLES / num_examples, solver="normal"
    ).fit(train_df)
    return _linear_predictor(model.intercept, model.coefficients, feature_cols)


def mean_squared_errors(
    df: DataFrame, label_col: str, predictions: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute the mean squared error of each named prediction."""
    label = col(label_col).cast("double")
    mse_exprs = (
        avg(F.pow(expr.cast("double") - label, 2)).alias(name)
        for name, expr in predictions.items()
    )
    return df.agg(*mse_exprs).first().asDict()


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one, with ties counting half."""
    scored_df = df.select(
        col(label_col).cast("double").alias("label"),
        col(score_col).cast("double").alias("rawPrediction"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored_df)


def _prepare_training_set(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[DataFrame, int, float | None, bool]:
    """Return the materialized training set, its row count, its mean label and whether the label varies."""
    materialized_df, metrics = materialize_measured(
        examples.select(*feature_cols, col(label_col).cast("double").alias("label")),
        size=count("*"),
        mean=avg("label"),
        varies=F.min("label") < F.max("label"),
    )
    train_df = materialized_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), "label"
    )
    return train_df, metrics["size"], metrics["mean"], bool(metrics["varies"])


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    return sum(
        (float(weight) * col(name) for weight, name in zip(coefficients, feature_cols)),
        lit(intercept),
    )
