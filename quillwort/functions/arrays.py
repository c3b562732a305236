"""Column expressions for dense numeric arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column | str) -> Column:
    """Return the sum of the elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def shares(values: Column | str) -> Column:
    """Normalize the array to sum to 1, or return null if its sum is 0."""
    return evaluate_once(
        array_sum(values),
        lambda total: F.when(
            total != 0, F.transform(values, lambda value: value / total)
        ),
    )


def binarize(values: Column | str) -> Column:
    """Map positive elements to 1 and all others to 0."""
    return F.transform(values, lambda value: F.when(value > 0, 1).otherwise(0))


def nonzero_indices(values: Column | str) -> Column:
    """Return the zero-based indices of the nonzero elements in ascending order."""
    return F.array_compact(
        F.transform(values, lambda value, idx: F.when(value != 0, idx))
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return F.sqrt(
        array_sum(F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2)))
    )


def is_finite_vector(values: Column | str, size: int) -> Column:
    """Check that the array has exactly ``size`` elements and none is null, NaN or infinite."""
    # Spark orders NaN above infinity, and array_contains returns null if it finds no match
    # in an array that contains a null.
    return (
        (F.size(values) == size)
        & (F.array_max(values) < float("inf"))
        & ~F.array_contains(values, float("-inf"))
    ).eqNullSafe(True)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_sum_exp(values: Column | str) -> Column:
    """Compute ``ln(sum(exp(value)))`` without overflow or underflow."""
    max_value = F.array_max(values)
    shifted_log_sum = F.log(
        array_sum(F.transform(values, lambda value: F.exp(value - max_value)))
    )
    return F.when(max_value > float("-inf"), max_value + shifted_log_sum).otherwise(
        max_value
    )


def softmax(logits: Column | str) -> Column:
    """Convert logits to class probabilities."""
    max_logit = F.array_max(logits)
    return shares(F.transform(logits, lambda logit: F.exp(logit - max_logit)))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Return the negative natural log of the probability of class ``label``."""
    return log_sum_exp(logits) - F.get(logits, label)
