"""Full-batch gradient descent with an adaptive learning rate and a Spark-evaluated objective."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

RATE_GROWTH, RATE_CUT = 1.1, 0.5

# Maps weights to (number of examples, total loss, gradient of the total loss).
LossFunction = Callable[[np.ndarray], tuple[int, float, np.ndarray]]


class EpochStats(NamedTuple):
    """The objective before an epoch's update, and the learning rate used for that update."""

    epoch: int
    loss: float
    rate: float


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent hyperparameters and update rule.

    The objective is ``(total_loss + penalty * sum(weights**2) / 2) / n_examples``. The learning
    rate is reduced after an epoch whose objective increased, and raised otherwise; updates are
    never rolled back. Training stops once the objective changes by less than ``tolerance``.
    """

    rate: float = 0.5
    tolerance: float = 0.00005
    penalty: float = 0.0
    max_epochs: int = 300

    def steps(
        self,
        loss_fn: LossFunction,
        weights: np.ndarray,
        completed_epochs: Sequence[EpochStats] = (),
    ) -> Iterator[tuple[np.ndarray, list[EpochStats]]]:
        """Resume after ``completed_epochs``, yielding the weights and history after each epoch."""
        epochs = list(completed_epochs)
        while not self.has_finished(epochs):
            weights, epochs = self.step(weights, epochs, loss_fn(weights))
            yield weights, epochs

    def step(
        self,
        weights: np.ndarray,
        epochs: Sequence[EpochStats],
        loss_terms: tuple[int, float, np.ndarray],
    ) -> tuple[np.ndarray, list[EpochStats]]:
        """Run one epoch, given the ``loss_terms`` of a :data:`LossFunction` at these weights."""
        n, total_loss, gradient = loss_terms
        objective = float((total_loss + self.penalty * (weights**2).sum() / 2) / n)
        epoch = EpochStats(len(epochs), objective, self._next_rate(epochs))
        log.info("epoch %d: loss %.6f, rate %.6g", *epoch)
        return weights - epoch.rate * (gradient + self.penalty * weights) / n, [
            *epochs,
            epoch,
        ]

    def has_finished(self, epochs: Sequence[EpochStats]) -> bool:
        """Return whether the objective has converged or ``max_epochs`` has been reached."""
        converged = (
            len(epochs) >= 2 and abs(epochs[-1].loss - epochs[-2].loss) < self.tolerance
        )
        return converged or len(epochs) >= self.max_epochs

    def _next_rate(self, epochs: Sequence[EpochStats]) -> float:
        if not epochs:
            return float(self.rate)
        loss_increased = len(epochs) >= 2 and epochs[-1].loss > epochs[-2].loss
        return epochs[-1].rate * (RATE_CUT if loss_increased else RATE_GROWTH)


def logistic_terms(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and each row's probability of label 1, avoiding overflow."""
    softplus = np.logaddexp(0, margins)
    return (softplus - labels * margins).sum(), np.exp(margins - softplus)
