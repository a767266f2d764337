"""Linear models, fitted by MLlib and returned as column expressions, so that scoring is a projection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import finite, null_to_zero

# Distributed floating-point sums vary in their last digits between runs; rounding makes scores reproducible.
ROUNDING_DIGITS = 6


def held_out() -> Column:
    """Return whether an item is in the 20% holdout set, which is excluded from training for unbiased evaluation."""
    return F.col("itemid").endswith("0") | F.col("itemid").endswith("1")


def safe_log(value: Column) -> Column:
    """Return the natural log of a finite, positive value, or null otherwise."""
    return F.log(finite(value))


def _fit_linear_predictor(
    train_df: DataFrame, label: Column, features: Sequence[Column], estimator: Estimator
) -> Column:
    # Pair each feature with a missing-value indicator so the model learns an imputed value for it.
    inputs = [
        column.cast("double")
        for feature in features
        for column in (null_to_zero(feature), feature.isNull())
    ]
    model = estimator.fit(
        train_df.select(
            label.alias("label"), array_to_vector(F.array(*inputs)).alias("features")
        )
    )
    weights = (
        round(float(weight), ROUNDING_DIGITS) for weight in model.coefficients.toArray()
    )
    terms = (weight * value for weight, value in zip(weights, inputs, strict=True))
    return sum(terms, F.lit(round(model.intercept, ROUNDING_DIGITS)))


def fit_log_ridge_regression(
    train_df: DataFrame, target: str, features: Sequence[Column]
) -> Column:
    """Fit ridge regression on the log of a positive target and return the prediction on the original scale.

    Only rows with a finite, positive target are used for training; if there are none, the prediction is null.
    Predictions are clipped to the range of the training targets. Features must be finite or null.
    """
    label = safe_log(F.col(target))
    labelled_df = train_df.filter(label.isNotNull())
    min_target, max_target = labelled_df.agg(F.min(target), F.max(target)).first()
    if min_target is None or math.isclose(min_target, max_target):
        return F.lit(min_target).cast("double")
    log_prediction = _fit_linear_predictor(
        labelled_df, label, features, LinearRegression(solver="normal", regParam=0.001)
    )
    return F.greatest(
        F.lit(min_target), F.least(F.exp(log_prediction), F.lit(max_target))
    )


def fit_logistic_regression(
    train_df: DataFrame, target: str, features: Sequence[Column]
) -> Column:
    """Fit logistic regression on rows with a non-null boolean target and return the predicted probability.

    Falls back to the smoothed base rate unless both classes are present.
    """
    labelled_df = train_df.filter(F.isnotnull(target))
    row_count, positive_count = labelled_df.agg(
        F.count("*"), F.count_if(target)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(regParam=10 / row_count, tol=1e-4)
    return 1 / (
        1
        + F.exp(
            -_fit_linear_predictor(
                labelled_df, F.col(target).cast("double"), features, estimator
            )
        )
    )
