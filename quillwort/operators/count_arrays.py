"""Sparse count arrays: tables with one column per axis and a count ``n``, omitting zeros."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.functions.arrays import evaluate_once

Selector = int | range | Sequence[int]
Slice = Mapping[str, Selector]


def in_slice(selectors: Slice) -> Column:
    """Return a predicate for a slice, given an index, range or index list per named axis."""
    return reduce(
        and_,
        (_selector_condition(F.col(a), s) for a, s in selectors.items()),
        F.lit(True),
    )


def slice_totals(cells: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Return each slice's ``slice_name`` and ``total`` (0 if empty) in a single scan."""
    totals = [
        F.coalesce(F.sum(F.when(in_slice(selectors), F.col("n"))), F.lit(0))
        for selectors in slices.values()
    ]
    totals_by_name = F.map_from_arrays(F.lit(list(slices)), F.array(*totals)).alias(
        "totals"
    )
    return cells.agg(totals_by_name).select(
        F.explode("totals").alias("slice_name", "total")
    )


def marginal(cells: DataFrame, axes: Sequence[str], **selectors: Selector) -> DataFrame:
    """Sum the counts in a slice into ``total``, grouped by the given axes."""
    return (
        cells.filter(in_slice(selectors)).groupBy(*axes).agg(F.sum("n").alias("total"))
    )


def dense_vector(position: Column, amount: Column, size: int) -> Column:
    """Aggregate rows with distinct positions into a zero-filled array of ``size`` amounts."""
    amounts_by_position = F.map_from_entries(F.collect_list(F.struct(position, amount)))

    def to_dense(amounts: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(size - 1))
        return F.transform(positions, lambda i: F.coalesce(amounts[i], F.lit(0)))

    return evaluate_once(amounts_by_position, to_dense)


def _selector_condition(axis: Column, selector: Selector) -> Column:
    if isinstance(selector, int):
        return axis == selector
    if isinstance(selector, range) and selector:
        low, high = sorted((selector[0], selector[-1]))
        return axis.between(low, high) & ((axis - low) % selector.step == 0)
    return axis.isin(list(selector))
