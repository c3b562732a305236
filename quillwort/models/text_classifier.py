"""A logistic regression text classifier on standardized TF-IDF features, without intercept.

Mean-centering would make every vector dense, so the rows stay sparse and standardization is folded
into the model: with ``v = weights / scale`` the margin is ``x.v - mean.v``, and the gradient is
computed from the sum of the residuals and the residual-weighted sum of the raw rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.models.descent import GradientDescent, EpochStats, logistic_terms
from quillwort.models.scaling import feature_stats
from quillwort.models.tfidf import TfidfModel, tfidf_rows
from quillwort.plans.batches import SparseRows, get_list_lengths
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.workspace import cached, materialize_and_measure
from quillwort.sources.filesystem import CommitLog

# Below this many entries, a task's startup overhead in each epoch exceeds its compute time.
MIN_TASK_ENTRIES = 250_000

_BLOCK_SCHEMA = "labels binary, sizes binary, column binary, value binary"


class TextClassifier:
    """A classifier backed by a dictionary ``table`` with ``mean``, ``scale`` and ``weight`` per word.

    The table is the whole model: write it to save the classifier, and pass it in to load one.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self.features = TfidfModel(table)

    def score(self, documents_df: DataFrame, threshold: float) -> DataFrame:
        """Replace ``words`` with ``margin`` and ``predicted`` (1 if the margin exceeds ``threshold``).

        No shuffle is needed, so the input may be a streaming DataFrame.
        """
        idf, mean, scale, weight = map(
            self.features.column, ("idf", "mean", "scale", "weight")
        )
        slopes, offset = _unstandardize_weights(weight, mean, scale)

        @F.arrow_udf("double")
        def compute_margin(indices: pa.Array, counts: pa.Array) -> pa.Array:
            return pa.array(_margins(tfidf_rows(indices, counts, idf), slopes, offset))

        scored_df = self.features.counts(documents_df).withColumn(
            "margin", compute_margin("indices", "counts")
        )
        predicted = (F.col("margin") > threshold).cast("int")
        return scored_df.withColumn("predicted", predicted).drop("indices", "counts")


def train_classifier(
    documents_df: DataFrame,
    optimizer: GradientDescent,
    checkpoint_dir: str | None = None,
) -> tuple[TextClassifier, list[EpochStats]]:
    """Fit the dictionary, scaling and weights on documents with ``words`` and a 0/1 ``label``.

    Each epoch computes the loss and gradient in one pass over cached sparse blocks. With a
    ``checkpoint_dir``, every epoch is checkpointed, and a later call resumes from the latest one.
    """
    spark = documents_df.sparkSession
    tfidf_model = TfidfModel.fit(documents_df)
    counts_df, metrics = materialize_and_measure(
        tfidf_model.counts(documents_df.select("label", "words")),
        documents=F.count("*"),
        entries=F.sum(F.size("indices")),
        fingerprint=F.bit_xor(F.xxhash64("label", "indices", "counts")),
    )
    stats = (
        feature_stats(tfidf_model.dictionary, tfidf_model.explode(counts_df))
        .toArrow()
        .sort_by("idx")
    )
    idf, mean, scale = (stats[name].to_numpy() for name in ("idf", "mean", "scale"))

    run_fingerprint = {**metrics, "rate": optimizer.rate, "penalty": optimizer.penalty}
    commit_log = CommitLog(spark, checkpoint_dir) if checkpoint_dir else None
    weights, epochs = np.zeros(len(idf)), []
    if commit_log and (checkpoint := commit_log.latest(run_fingerprint)):
        weights = np.array(checkpoint["weights"])
        epochs = [EpochStats(*epoch) for epoch in checkpoint["epochs"]]

    def compute_loss_and_gradient(
        coefficients: np.ndarray,
    ) -> tuple[int, float, np.ndarray]:
        terms_fn = partial(
            _loss_terms, *_unstandardize_weights(coefficients, mean, scale)
        )
        sums = sum_vectors(blocks_df, terms_fn, 2 + len(coefficients))
        return metrics["documents"], sums[0], (sums[2:] - sums[1] * mean) / scale

    if metrics["documents"]:
        coalesced_df = counts_df.coalesce(
            max(1, math.ceil(metrics["entries"] / MIN_TASK_ENTRIES))
        )
        with cached(
            coalesced_df.mapInArrow(partial(_pack_blocks, idf=idf), _BLOCK_SCHEMA)
        ) as blocks_df:
            for weights, epochs in optimizer.steps(
                compute_loss_and_gradient, weights, epochs
            ):
                if commit_log:
                    record = {
                        "run": run_fingerprint,
                        "epochs": epochs,
                        "weights": weights.tolist(),
                    }
                    commit_log.commit(len(epochs), record)
    return (
        TextClassifier(spark.createDataFrame(stats.append_column("weight", [weights]))),
        epochs,
    )


def _unstandardize_weights(
    weights: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the slopes and offset that give the same margins on unstandardized features."""
    slopes = weights / scale
    return slopes, float((mean * slopes).sum())


def _margins(rows: SparseRows, slopes: np.ndarray, offset: float) -> np.ndarray:
    return rows.row_sums(rows.value * slopes[rows.column]) - offset


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of raw buffers that later epochs can read without conversion."""
    for batch in batches:
        rows = tfidf_rows(batch["indices"], batch["counts"], idf)
        yield pa.record_batch(
            {
                "labels": [batch["label"].to_numpy().astype(np.int8).tobytes()],
                "sizes": [
                    get_list_lengths(batch["indices"]).astype(np.int32).tobytes()
                ],
                "column": [rows.column.astype(np.int32).tobytes()],
                "value": [rows.value.tobytes()],
            }
        )


def _loss_terms(
    slopes: np.ndarray, offset: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each block's loss, residual sum, and residual-weighted sum of each raw feature."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        labels = np.frombuffer(block["labels"], np.int8)
        sizes, col_indices = (
            np.frombuffer(block[name], np.int32) for name in ("sizes", "column")
        )
        row_indices = np.repeat(np.arange(len(labels)), sizes)
        rows = SparseRows(
            len(labels), row_indices, col_indices, np.frombuffer(block["value"])
        )
        loss, probabilities = logistic_terms(_margins(rows, slopes, offset), labels)
        residuals = probabilities - labels
        feature_sums = np.bincount(
            col_indices, rows.value * residuals[row_indices], len(slopes)
        )
        yield np.concatenate([[loss, residuals.sum()], feature_sums])
