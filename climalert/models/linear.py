"""Linear models fitted with MLlib and returned as column expressions over their features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, stddev_pop

# Regularisation strength in equivalent training rows, so its effect shrinks as the data grows.
PENALTY_ROWS = 10


def fit_ridge(training: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit a no-intercept ridge regression and return its prediction, or 0 for a constant target."""
    row_count, target_stddev = training.agg(count("*"), stddev_pop(target)).first()
    if not target_stddev:
        return lit(0.0)
    regression = LinearRegression(
        regParam=PENALTY_ROWS / row_count, fitIntercept=False, solver="normal"
    )
    model = regression.fit(_assemble_training_data(training, features, target))
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_log_odds(
    training: DataFrame, features: Sequence[str], label: Column
) -> Column | None:
    """Fit a regularised logistic regression and return its log odds; None if a class is missing."""
    positives, negatives = training.agg(count_if(label), count_if(~label)).first()
    if not (positives and negatives):
        return None
    regression = LogisticRegression(
        regParam=PENALTY_ROWS / (positives + negatives), tol=1e-4
    )
    model = regression.fit(_assemble_training_data(training, features, label))
    return _weighted_sum(features, model.coefficients, model.intercept)


def _assemble_training_data(
    training: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    df = training.select(*features, label.cast("double").alias("label"))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (col(name) * float(weight) for name, weight in zip(features, weights))
    return sum(terms, lit(float(intercept)))
