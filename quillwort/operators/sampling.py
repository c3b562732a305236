"""Uniform sampling with replacement that depends only on the seed and the set of rows.

The unique keys are sorted and indexed, and each draw number is hashed to one of those indices. The
remaining columns are joined back afterwards, for the sampled rows only.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.plans.numbering import add_row_numbers
from quillwort.plans.sizing import collect_if_small
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import store

MAX_CLASSES = 1000


class Sampler:
    """Deterministic sampler for rows with a unique ``key`` and a low-cardinality ``label``.

    Each draw method returns the sampled rows with a 0-based ``draw_no``. An empty input gives an
    empty sample.
    """

    def __init__(self, rows: DataFrame, key: str, label: str):
        self._key = key
        self._whole = rows
        self._contents = rows.drop(label)
        self._rows = add_row_numbers(
            rows.select(key, label), [label, key], "_at", start=0
        )
        ranges = self._rows.groupBy(label).agg(
            F.min("_at").alias("first"), F.count("*").alias("n")
        )
        collected = collect_if_small(ranges, MAX_CLASSES)
        if collected is None:
            raise ValueError(f"{label} has more than {MAX_CLASSES} values")
        class_ranges = collected.sort_by("first").to_pydict()
        self._firsts = class_ranges["first"]
        self._sizes = class_ranges["n"]
        self.size = sum(self._sizes)

    @cached_property
    def fingerprint(self) -> int | None:
        """A hash of all rows, used to match a checkpointed run to its input."""
        return self._whole.agg(F.bit_xor(F.xxhash64("*"))).first()[0]

    def draw(self, n: int, seed: int) -> DataFrame:
        """Sample ``n`` rows uniformly."""
        return self._fetch(
            n, F.col("id"), _uniform_index(F.lit(self.size), seed, "row")
        )

    def draw_per_class(self, n: int, seed: int) -> DataFrame:
        """Sample ``n`` rows from each class, numbering the draws within each class."""
        class_index = F.expr(f"id div {n}")
        return self._fetch(
            n * len(self._sizes), F.col("id") % n, self._member(class_index, seed)
        )

    def draw_balanced(self, n: int, seed: int) -> DataFrame:
        """Sample ``n`` rows, choosing uniformly among classes and then within the class."""
        class_index = _uniform_index(F.lit(len(self._sizes)), seed, "class")
        return self._fetch(n, F.col("id"), self._member(class_index, seed))

    def _member(self, class_index: Column, seed: int) -> Column:
        offset, size = (
            F.lit(values).cast("array<bigint>")[class_index]
            for values in (self._firsts, self._sizes)
        )
        return offset + _uniform_index(size, seed, "row")

    def _fetch(self, n: int, draw_no: Column, row_index: Column) -> DataFrame:
        draws = self._rows.sparkSession.range(n if self.size else 0)
        indices = draws.select(draw_no.alias("draw_no"), row_index.alias("_at"))
        sampled_keys = lookup_join(indices, self._rows, "_at").drop("_at")
        if self._contents.columns == [self._key]:
            return sampled_keys
        sampled_rows = lookup_join(self._contents, store(sampled_keys), self._key)
        return sampled_rows.select(
            *sampled_keys.columns, *self._contents.drop(self._key).columns
        )


def _uniform_index(upper_bound: Column, seed: int, namespace: str) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(f"{namespace} {seed}"), "id"),
        F.greatest(upper_bound, F.lit(1)),
    )
