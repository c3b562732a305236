"""PCA whitening of embeddings, using a frequency-weighted covariance matrix.

Vectors are deduplicated first, so even one that makes up a third of the table becomes a single row.
Its weight in the fit is either its number of occurrences or one; the latter keeps duplicated
content from biasing the components. Tasks compute partial products of their weighted, centred rows,
and only the summed d x d matrix reaches the driver. Each distinct vector is whitened once and
joined back to the input rows on its digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.llm.columns import packed, unpack_columns
from quillwort.plans.batches import to_list_array, to_matrix
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.sizing import create_df_from_columns
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import store

# Limits the size of the covariance matrix decomposed on the driver and of the broadcast projection.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The total ``weight``, weighted ``mean`` and weighted population ``covariance`` of vectors."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray


class DistinctVectors:
    """The deduplicated vectors of a DataFrame: ``table`` has ``digest``, ``vector`` and ``copies``.

    Rows whose vector is null or has a null or non-finite entry are dropped. Vectors shorter than
    the longest, even empty ones, are padded with ``fill``. Duplicate rows count towards ``copies``.
    """

    def __init__(self, rows: DataFrame, vector: Column | str, fill: float = 0):
        packed_df = packed(
            rows, vector=F.col(vector) if isinstance(vector, str) else vector
        )
        valid_df = packed_df.filter(_is_finite(packed_df.vector))
        self.dimensions = valid_df.agg(F.max(F.size("vector"))).first()[0] or 0
        if self.dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"cannot whiten {self.dimensions} dimensions, only {MAX_DIMENSIONS}"
            )
        digest = F.concat_ws(
            "-", *(F.hex(F.xxhash64(F.lit(seed), "vector")) for seed in (0, 1))
        )
        padded_df = valid_df.withColumn(
            "vector", _pad_vector(valid_df.vector, self.dimensions, fill)
        )
        self._rows = padded_df.select("row", digest.alias("digest"))
        counts_df = padded_df.groupBy("vector").agg(F.count("*").alias("copies"))
        self.table = store(counts_df.select(digest.alias("digest"), "vector", "copies"))

    def join_back(self, results_df: DataFrame) -> DataFrame:
        """Join the columns of ``results_df`` back to the valid input rows on ``digest``."""
        result_cols = {
            name: F.col(name) for name in results_df.columns if name != "digest"
        }
        return unpack_columns(
            lookup_join(self._rows, results_df, "digest"), **result_cols
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``components`` has one unit vector per row, by descending variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors: DistinctVectors, n_components: int, weight_by_count: bool = False
    ) -> "Whitening":
        """Fit the top principal components, weighting distinct vectors equally or by their count.

        Zero-variance directions cannot be whitened, so rank-deficient data may give fewer
        components, and fewer than two vectors give none. Each component's largest-magnitude entry
        is positive. Tied variances get an arbitrary orthogonal basis of their eigenspace.
        """
        if n_components < 1:
            raise ValueError(f"cannot whiten to {n_components} components")
        weight = F.col("copies") if weight_by_count else F.lit(1)
        size = vectors.dimensions
        _, mean, covariance = weighted_moments(vectors.table, "vector", weight, size)
        variances, eigenvectors = np.linalg.eigh(covariance)
        tolerance = max(size, 64) * np.finfo(float).eps * variances.max(initial=0)
        top_idx = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        components = eigenvectors.T[top_idx]
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(mean, components, variances[top_idx], float(np.trace(covariance)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`, with no loss of precision."""
        table = spark.read.parquet(path).toArrow().sort_by("component")
        vectors = to_matrix(table["vector"])
        variances = table["variance"].to_numpy()
        return cls(vectors[0], vectors[1:], variances[1:], float(variances[0]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table; component 0 holds the mean and total variance."""
        vectors = [self.mean.tolist(), *self.components.tolist()]
        variances = [self.total_variance, *self.variances.tolist()]
        schema = "component int, variance double, vector array<double>"
        create_df_from_columns(
            spark, schema, [*range(len(vectors))], variances, vectors
        ).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``whitened`` column computed from ``vector``, which must have the fitted dimensions."""
        projection = self.components.T / np.sqrt(self.variances)
        mean = self.mean
        projection_bc = rows.sparkSession.sparkContext.broadcast(projection)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (to_matrix(vectors) - mean) @ projection_bc.value
            return to_list_array(whitened.ravel(), np.full(*whitened.shape))

        return rows.withColumn("whitened", whiten("vector"))

    def apply(self, rows: DataFrame, vector: str, fill: float = 0) -> DataFrame:
        """Add ``whitened`` to arbitrary rows, such as data unseen during fitting, without a shuffle.

        No rows are dropped. The result is null if the vector is null, has a null or non-finite
        entry, or exceeds the fitted dimensions. Shorter vectors are padded with ``fill``.
        """
        packed_df = packed(rows, given=F.col(vector).cast("array<double>"))
        size = len(self.mean)
        is_valid = _is_finite(F.col("given")) & (F.size("given") <= size)
        vector_or_empty = F.when(F.col("fits"), F.col("given")).otherwise(F.array())
        padded_df = packed_df.withColumn("fits", is_valid).withColumn(
            "vector", _pad_vector(vector_or_empty, size, fill)
        )
        return unpack_columns(
            self.transform(padded_df), whitened=F.when(F.col("fits"), F.col("whitened"))
        )

    def identity_error(self, whitened_df: DataFrame, weight: Column) -> float:
        """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
        size = len(self.variances)
        covariance = weighted_moments(whitened_df, "whitened", weight, size).covariance
        return float(np.abs(covariance - np.eye(size)).max(initial=0))


def weighted_moments(
    rows: DataFrame, vector: str, weight: Column, size: int
) -> Moments:
    """Compute the weighted moments of vectors of length ``size``; all zeros for empty input.

    The first pass computes the mean. The second centres the vectors before multiplying, to avoid
    catastrophic cancellation far from the origin, and also corrects the mean's rounding error.
    """
    weighted_df = rows.select(
        F.col(vector).alias("vector"), weight.cast("double").alias("weight")
    )

    def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            weights = batch["weight"].to_numpy()
            yield np.append(weights.sum(), weights @ to_matrix(batch["vector"]))

    def compute_products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            centred = to_matrix(batch["vector"]) - initial_mean
            scaled = centred * batch["weight"].to_numpy()[:, None]
            yield np.vstack([scaled.sum(axis=0), scaled.T @ centred]).ravel()

    totals = sum_vectors(weighted_df, compute_sums, 1 + size) if size else None
    if totals is None:
        return Moments(0.0, np.zeros(size), np.zeros((size, size)))
    initial_mean = totals[1:] / totals[0]
    averages = (
        sum_vectors(weighted_df, compute_products, (1 + size) * size).reshape(-1, size)
        / totals[0]
    )
    correction = averages[0]
    return Moments(
        totals[0],
        initial_mean + correction,
        averages[1:] - np.outer(correction, correction),
    )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _pad_vector(vector: Column, size: int, fill: float) -> Column:
    return F.concat(vector, F.array_repeat(F.lit(fill), size - F.size(vector)))
