"""Optimizer update rules. A ``state`` array stacks the weights, then the optimizer's moments."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from quillwort.models.networks.settings import TrainingSettings

ADAGRAD_INITIAL_ACCUMULATOR = 0.1
ADAM_BETAS = (0.9, 0.999)

Gradient = np.ndarray | float


class Optimizer(NamedTuple):
    """An in-place ``update(state, gradient, settings, step)`` rule, where ``step`` is 1-based."""

    update: Callable[[np.ndarray, Gradient, TrainingSettings, int], None]
    n_planes: int


def _adagrad(
    state: np.ndarray, gradient: Gradient, settings: TrainingSettings, _step: int
) -> None:
    weights, accumulator = state
    accumulator += gradient**2
    weights -= (
        settings.rate * gradient / np.sqrt(ADAGRAD_INITIAL_ACCUMULATOR + accumulator)
    )


def _adam(
    state: np.ndarray, gradient: Gradient, settings: TrainingSettings, step: int
) -> None:
    (weights, first_moment, second_moment), (beta1, beta2) = state, ADAM_BETAS
    first_moment += (1 - beta1) * (gradient - first_moment)
    second_moment += (1 - beta2) * (gradient**2 - second_moment)
    bias_corrected_rate = settings.rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
    weights -= (
        bias_corrected_rate * first_moment / (np.sqrt(second_moment) + settings.epsilon)
    )


OPTIMIZERS = {"adagrad": Optimizer(_adagrad, 2), "adam": Optimizer(_adam, 3)}
