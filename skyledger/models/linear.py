"""Least-squares models with a holdout period.

Models are fitted with the normal equations, so training takes a fixed number of passes over the data.
Predictions are plain column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import DAY

HOLDOUT_DAYS = 28
# Just enough L2 regularization to keep the equations solvable when features are constant or collinear.
RIDGE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return the prediction as an expression over the model's feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    default_prediction: float = 0.0,
) -> LinearModel:
    """Regress ``label`` on finite feature columns. With no examples, the model predicts ``default_prediction``."""
    training = examples.select(*features, label.cast("double").alias("label"))
    if (first_row := training.first()) is None:
        return LinearModel(default_prediction, {})
    # The solver rejects a constant label.
    if training.filter(F.col("label") != first_row.label).isEmpty():
        return LinearModel(first_row.label, {})
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training
    )
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def holdout_start(observations: DataFrame, days: int = HOLDOUT_DAYS) -> int:
    """Return the start, in epoch seconds, of the ``days`` calendar days ending on the table's latest day."""
    latest_dt = observations.agg(F.max("dt")).first()[0] or 0
    return (latest_dt // DAY - days + 1) * DAY


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
