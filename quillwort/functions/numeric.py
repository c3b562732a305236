"""Numerically stable scalar expressions that avoid precision loss and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest n whose factorial fits in a bigint.
_MAX_EXACT_FACTORIAL = 20


def rounded_ratio(count: Column, total: Column, places: int = 2) -> Column:
    """Return the ratio of two counts as a decimal rounded half up, or null if ``total`` is 0."""
    scale = 10**places
    numerator = count.cast("decimal(20,0)") * (2 * scale) + total
    scaled_ratio = F.call_function("div", numerator, F.nullif(total * 2, F.lit(0)))
    return (scaled_ratio.cast("decimal(20,0)") / scale).cast(
        f"decimal({10 + places},{places})"
    )


def sigmoid(margin: Column) -> Column:
    """Convert a logistic margin to the probability of the positive class."""
    return 1 / (1 + F.exp(-margin))


def logistic_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(margin)) - label * margin`` without overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) - label * margin + F.log1p(F.exp(-F.abs(margin)))
    )


def log_factorial(n: Column) -> Column:
    """Compute ``ln(n!)`` exactly for small n, else to double precision with Stirling's series."""
    x = n.cast("double")
    series = F.lit(0.0)
    for denominator in (-1680, 1260, -360, 12):
        series = series / (x * x) + 1 / denominator
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + series / x
    return F.when(n <= _MAX_EXACT_FACTORIAL, F.log(F.factorial(n))).otherwise(stirling)


def log_choose(n: Column, k: Column) -> Column:
    """Return the natural logarithm of the binomial coefficient."""
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def binomial_log_pmf(successes: Column, trials: Column, success_prob: Column) -> Column:
    """Return the binomial log-probability of ``successes``, or null if the probability is 0."""
    failures = trials - successes
    return (
        log_choose(trials, successes)
        + F.when(successes == 0, 0.0).otherwise(successes * F.log(success_prob))
        + F.when(failures == 0, 0.0).otherwise(failures * F.log1p(-success_prob))
    )
