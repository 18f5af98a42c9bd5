"""Online logistic regression that trains incrementally without rereading earlier batches.

Earlier examples are summarised by a Gaussian posterior over the weights (the Laplace
approximation). Each new batch updates it with Newton steps, using one aggregation per step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 100

# Convergence tolerance: stop once a step's predicted log-likelihood gain falls below this value.
_NEGLIGIBLE_GAIN = 0.5

# Maximum change per weight in one step, to limit overshoot. Halved whenever the direction reverses.
_LONGEST_STEP = 2.0


@dataclass(frozen=True)
class OnlineLogistic:
    """Model weights (intercept first) and their precision matrix. All fields serialise to JSON."""

    features: list[str]
    weights: list[float]
    precision: list[list[float]]
    examples: int = 0

    @classmethod
    def untrained(cls, features: Sequence[str]) -> "OnlineLogistic":
        """Create a model that predicts a probability of 0.5 for every row."""
        size = len(features) + 1
        return cls(list(features), [0.0] * size, np.eye(size).tolist())

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return self._predict(np.array(self.weights))

    def learn(self, rows: DataFrame, label: str) -> "OnlineLogistic":
        """Return a model updated on ``rows``. They are scanned repeatedly, so persist them first."""
        prior_mean = np.array(self.weights)
        precision = np.array(self.precision)
        weights = prior_mean
        max_step = _LONGEST_STEP
        prev_step = np.zeros_like(prior_mean)
        for _ in range(_MAX_NEWTON_STEPS):
            count, gradient, neg_hessian = self._derivatives(rows, label, weights)
            gradient -= precision @ (weights - prior_mean)
            step = np.linalg.solve(precision + neg_hessian, gradient)
            max_step /= 2 if step @ prev_step < 0 else 1
            weights = weights + step / max(1.0, np.abs(step).max() / max_step)
            prev_step = step
            if gradient @ step / 2 < _NEGLIGIBLE_GAIN:
                break
        else:
            raise ArithmeticError(
                f"the weights did not settle in {_MAX_NEWTON_STEPS} Newton steps"
            )
        return OnlineLogistic(
            self.features,
            weights.tolist(),
            (precision + neg_hessian).tolist(),
            self.examples + count,
        )

    def _inputs(self) -> list[Column]:
        return [F.lit(1.0), *map(F.col, self.features)]

    def _predict(self, weights: np.ndarray) -> Column:
        return 1 / (
            1 + F.exp(-sum(float(w) * x for w, x in zip(weights, self._inputs())))
        )

    def _derivatives(
        self, rows: DataFrame, label: str, weights: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the row count, and the gradient and negative Hessian of the log-likelihood."""
        inputs, prob = self._inputs(), F.col("chance")
        residual = F.col(label).cast("double") - prob
        variance = prob * (1 - prob)
        upper_idx = np.triu_indices(len(inputs))
        count, gradient, upper_values = (
            rows.withColumn("chance", self._predict(weights))
            .agg(
                F.count("*"),
                F.array(*(F.sum(residual * x) for x in inputs)),
                F.array(
                    *(
                        F.sum(variance * inputs[i] * inputs[j])
                        for i, j in zip(*upper_idx)
                    )
                ),
            )
            .first()
        )
        neg_hessian = np.zeros((len(inputs), len(inputs)))
        if count == 0:
            return 0, np.zeros(len(inputs)), neg_hessian
        neg_hessian[upper_idx] = neg_hessian[upper_idx[::-1]] = upper_values
        return count, np.array(gradient), neg_hessian
