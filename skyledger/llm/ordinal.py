"""Cumulative-link regression on sparse features (McCullagh, "Regression models for ordinal data", 1980).

All grades share one weight per feature, and ordered thresholds split the weighted sum into grades:
``P(grade > k) = sigmoid(weights @ features - thresholds[k])``. With two grades this is logistic regression.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import map_text_slices, list_array, lengths_to_offsets
from skyledger.llm.frames import text_bytes

_BATCH_BYTES = 2 << 20


class Features(NamedTuple):
    """A sparse feature matrix: ``columns`` and ``values`` in row-major order, with per-row entry ``counts``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_table(cls, matrix: np.ndarray) -> "Features":
        """Build sparse features from a dense matrix."""
        n_rows, n_columns = matrix.shape
        return cls(
            np.tile(np.arange(n_columns), n_rows),
            matrix.ravel(),
            np.full(n_rows, n_columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = weights[self.columns]
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        products *= self.values
        sums[non_empty] = np.add.reduceat(
            products, lengths_to_offsets(self.counts)[:-1][non_empty]
        )
        return sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with shared weights and ``n_grades - 1`` ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: Features) -> np.ndarray:
        """Return each row's tail probabilities ``P(grade >= k)`` for ``k >= 1``, which sum to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, grad), history = objective(params), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(grad))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -grad @ direction < 1e-5 * (1 + loss):
            break
        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * grad @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - grad) > 0:
            history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def fit_ordinal(
    features: Features,
    grades: np.ndarray,
    n_grades: int,
    dimension: int,
    penalty: float,
    max_iter: int = 150,
) -> OrdinalModel:
    """Fit grades 0 to ``n_grades - 1`` by maximum likelihood with L2 regularization (``penalty / 2 * ||weights||^2``).

    Thresholds are parameterized as an initial value plus positive gaps, so they stay ordered. A featureless
    pseudo-count of 0.5 per grade keeps them finite for unseen grades; without examples all grades are equally likely.
    """
    is_active = np.bincount(features.columns, minlength=dimension) > 0
    active_columns = np.flatnonzero(is_active)
    columns = (np.cumsum(is_active) - 1)[features.columns]
    features = Features(
        columns,
        features.values,
        np.append(features.counts, np.zeros(n_grades, np.int64)),
    )
    sample_weights = np.append(np.ones(len(grades)), np.full(n_grades, 0.5))
    grades = np.append(grades, np.arange(n_grades))

    def compute_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[: len(active_columns)]
        raw_thresholds = params[len(active_columns) :]
        cutpoints = np.concatenate(
            [[-np.inf], compute_thresholds(raw_thresholds), [np.inf]]
        )
        scores = features.times(weights)
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        gap = np.maximum(np.diff(cutpoints), 1e-12)[grades]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gap))
        )
        lower_term = sample_weights * _sigmoid(-lower_margin)
        upper_term = sample_weights * _sigmoid(-upper_margin)
        gap_term = sample_weights * np.exp(-gap) / -np.expm1(-gap)
        grad_thresholds = (
            np.bincount(grades, lower_term + gap_term)[1:]
            - np.bincount(grades, upper_term + gap_term)[:-1]
        )
        grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        grad_weights = np.bincount(
            columns,
            np.repeat(upper_term - lower_term, features.counts) * features.values,
            len(active_columns),
        )
        return sample_weights @ losses + penalty / 2 * weights @ weights, np.append(
            grad_weights + penalty * weights, grad_raw_thresholds
        )

    best_params = _minimize_lbfgs(
        objective, np.zeros(len(active_columns) + n_grades - 1), max_iter
    )
    weights = np.zeros(dimension)
    weights[active_columns] = best_params[: len(active_columns)]
    return OrdinalModel(weights, compute_thresholds(best_params[len(active_columns) :]))


def sample_examples(
    documents: DataFrame,
    ratings: DataFrame,
    featurize: Callable[[pa.Array], Features],
    max_examples: int,
    max_entries: int,
) -> tuple[Features, np.ndarray]:
    """Collect features and grades for a deterministic pseudo-random sample of the documents graded in ``ratings``.

    Features are computed from full texts on the executors. At most ``max_examples`` rows, with at most ``max_entries``
    entries in total, are collected to the driver for fitting.
    """

    def compute_entries(texts: pa.Array) -> pa.Array:
        features = featurize(texts)
        fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
        return list_array(
            pa.StructArray.from_arrays(fields, ["column", "value"]), features.counts
        )

    @F.arrow_udf("array<struct<column: int, value: float>>")
    def entries_udf(texts: pa.Array) -> pa.Array:
        return map_text_slices(compute_entries, texts, _BATCH_BYTES)

    sampling_key = F.xxhash64("doc_id")
    sampled_ratings = (
        ratings.select("doc_id", "grade")
        .dropna()
        .orderBy(sampling_key, "grade")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .select(
            sampling_key.alias("draw"),
            F.col("grade").cast("long"),
            entries_udf(text_bytes()).alias("entries"),
        )
        .orderBy("draw", "grade", "entries")
        .limit(max_examples)
        .withColumn("held", F.sum(F.size("entries")).over(Window.orderBy("draw")))
        .filter(F.col("held") <= max_entries)
        .toArrow()
    )
    entries = examples["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    return (
        Features(columns, values, entries.value_lengths().to_numpy()),
        examples["grade"].to_numpy(),
    )
