"""Logistic regression on low-dimensional dense features, without an intercept.

Examples have fixed-length ``features`` and a 0/1 ``label``. The L2-regularized objective is
``(total_loss + penalty * sum(weights**2) / 2) / n_examples``. Each step makes one pass over the
table to aggregate the loss, the gradient and, for Newton's method, the Hessian.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.functions.arrays import dot
from quillwort.functions.numeric import logistic_loss, sigmoid
from quillwort.models.descent import GradientDescent, logistic_terms
from quillwort.plans.batches import to_matrix
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.workspace import cached

log = logging.getLogger(__name__)


class FitResult(NamedTuple):
    """The final weights and the objective at each pass. ``objectives`` is empty for empty input."""

    weights: np.ndarray
    objectives: list[float]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add each example's ``margin``, ``probability`` of label 1, ``predicted`` and ``loss``."""
        margin = F.col("margin")
        return examples.withColumn(
            "margin", dot("features", F.lit(self.weights))
        ).select(
            "*",
            sigmoid(margin).alias("probability"),
            (margin > 0).cast("int").alias("predicted"),
            logistic_loss(margin, F.col("label")).alias("loss"),
        )


def fit_by_newton(
    examples: DataFrame,
    size: int,
    penalty: float,
    tolerance: float,
    max_steps: int = 50,
) -> FitResult:
    """Take full Newton steps from zero until the objective changes by less than ``tolerance``."""
    weights = np.zeros(size)
    objectives = []
    n_sums = 2 + size + size**2
    with cached(examples.select("features", "label")) as train_df:
        while (
            sums := sum_vectors(train_df, partial(_loss_terms, weights, True), n_sums)
        ) is not None:
            (n, loss), gradient, hessian = np.split(sums, [2, 2 + size])
            objectives.append(float((loss + penalty * weights @ weights / 2) / n))
            log.info(
                "objective after %d Newton steps: %.12f",
                len(objectives) - 1,
                objectives[-1],
            )
            converged = (
                len(objectives) >= 2
                and abs(objectives[-1] - objectives[-2]) < tolerance
            )
            if converged or len(objectives) > max_steps:
                break
            regularized_hessian = hessian.reshape(size, size) + penalty * np.eye(size)
            weights = weights - np.linalg.solve(
                regularized_hessian, gradient + penalty * weights
            )
    return FitResult(weights, objectives)


def fit_by_gradient_descent(
    examples: DataFrame, size: int, descent: GradientDescent
) -> FitResult:
    """Run gradient descent from zero. Needs more passes than Newton's method, but cheaper ones."""

    def compute_loss(weights: np.ndarray) -> tuple[int, float, np.ndarray]:
        sums = sum_vectors(train_df, partial(_loss_terms, weights, False), 2 + size)
        return sums[0], sums[1], sums[2:]

    result = FitResult(np.zeros(size), [])
    with cached(examples.select("features", "label")) as train_df:
        if not train_df.isEmpty():
            for weights, epochs in descent.steps(compute_loss, result.weights):
                result = FitResult(weights, [epoch.loss for epoch in epochs])
    return result


def _loss_terms(
    weights: np.ndarray, with_hessian: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        x = to_matrix(batch["features"]).astype(np.float64)
        labels = batch["label"].to_numpy()
        loss, probabilities = logistic_terms(x @ weights, labels)
        hessian = (
            (x.T * (probabilities * (1 - probabilities))) @ x if with_hessian else []
        )
        yield np.concatenate(
            [[len(labels), loss], (probabilities - labels) @ x, np.ravel(hessian)]
        )
