"""Linear models, fitted by MLlib and returned as column expressions, so that scoring is plain SQL."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough L2 regularization to keep the fit stable with constant or perfectly separating features.
_RIDGE_PENALTY = 1e-3


def fit_linear_regression(
    training: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a linear regression and return its prediction expression, or 0 if the training set is empty."""
    if training.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
        _assemble_training_data(training, features, target)
    )
    return _linear_predictor(model, features)


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a logistic regression and return its probability expression, or a constant if a class is absent."""
    positives, total = training.agg(F.count_if(target), F.count("*")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
        _assemble_training_data(training, features, target)
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _assemble_training_data(
    training: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    return assembled.select("features", F.col(target).cast("double").alias("label"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    terms = [
        f"{float(weight)}D * {name}"
        for weight, name in zip(model.coefficients, features)
    ]
    return F.expr(" + ".join([f"{model.intercept}D", *terms]))
