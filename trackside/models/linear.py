"""Linear and logistic regression over named feature columns, and forecast evaluation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.workspace import cached

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))


@dataclass(frozen=True)
class Forecast:
    """Held-out predictions, the fitted model, and error metrics for the model and baselines."""

    predictions: DataFrame
    model: LinearModel
    errors: Mapping[str, float | None]


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str = "gaussian",
) -> LinearModel:
    """Fit a least-squares model, or a logistic regression with ``family="binomial"``.

    Unlabelled rows are skipped; if no rows remain, the model always scores 0. Each pass over the
    data only sums a small matrix, so the result does not depend on partitioning.
    """
    labelled = examples.filter(all_not_null(label_col)).withColumn(
        label_col, F.col(label_col).cast("double")
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    with cached(
        assembler.transform(labelled).select("features", label_col)
    ) as train_df:
        if train_df.isEmpty():
            return LinearModel(0.0, {})
        estimator = GeneralizedLinearRegression(
            family=family, labelCol=label_col, regParam=_RIDGE
        )
        model = estimator.fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


def evaluate(
    name: str, predictions: DataFrame, model: LinearModel, **metrics: Column
) -> Forecast:
    """Compute and log ``metrics``, given as aggregate expressions over ``predictions``."""
    metrics_row = predictions.agg(
        *(metric.alias(key) for key, metric in metrics.items())
    ).first()
    log.info("%s, held-out errors: %s", name, metrics_row.asDict())
    return Forecast(predictions, model, metrics_row.asDict())


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a feature to ``[low, high]`` so outliers cannot distort a fit, treating null as 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0)), F.lit(low)), F.lit(high)
    ).cast("double")
