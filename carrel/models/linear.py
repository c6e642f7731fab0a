"""Linear models that are fitted with MLlib and applied as plain column expressions.

Unlike tree ensembles they involve no sampling, so the same rows give the same model regardless of
ordering or partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, exp, lit

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_L2_PENALTY = 1e-4
_IRLS_ITERATIONS = 3


class LinearModel(NamedTuple):
    """A fitted linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Sequence[float]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Sequence[Column]) -> Column:
        """Return a logistic model's predicted probability, from 0 to 1."""
        return 1 / (exp(-self.predict(features)) + 1)


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit weighted least squares in one pass. If the input is empty, the model predicts 0."""
    if df.isEmpty():
        return LinearModel(0.0, [0.0] * len(features))
    estimator = LinearRegression(
        regParam=_L2_PENALTY, standardization=False, solver="normal", weightCol="weight"
    )
    model = estimator.fit(
        _assemble_training_data(df, features, label, lit(weight).alias("weight"))
    )
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def fit_robust(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    scale: float,
) -> LinearModel:
    """Fit a linear model with Cauchy loss, where a residual of ``scale`` halves a row's weight."""
    model = fit_linear(df, features, label, weight)
    for _ in range(_IRLS_ITERATIONS):
        scaled_residual = (label - model.predict(features)) / scale
        model = fit_linear(df, features, label, weight / (1 + scaled_residual**2))
    return model


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    positives, negatives = df.agg(count_if(label), count_if(~label)).first()
    if not positives or not negatives:
        return LinearModel(
            math.log((positives + 1) / (negatives + 1)), [0.0] * len(features)
        )
    # With few features, IRLS needs far fewer passes than gradient-based solvers.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY)
    model = estimator.fit(_assemble_training_data(df, features, label))
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, *extra_columns: Column
) -> DataFrame:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return df.select(
        vector.alias("features"), label.cast("double").alias("label"), *extra_columns
    )
