"""Cross-validation of the text classifier, training all folds and hyperparameters together.

Each fold's vocabulary, document frequencies, scaling and weights are fitted on the other folds
only. Word counts are computed once over the union of the vocabularies, and words outside a fold's
vocabulary are excluded from its feature vectors. All models therefore share one cached count
matrix, and a single pass over it runs the next epoch of every model that is still training.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.models.descent import GradientDescent, logistic_terms
from quillwort.models.tfidf import DICTIONARY_SIZE, TfidfModel
from quillwort.operators.word_counts import word_counts
from quillwort.plans.batches import SparseRows
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.sizing import create_df_from_columns
from quillwort.plans.workspace import cached

# Capped because the weights of all models are sent to the tasks on every epoch.
MAX_WEIGHTS = 20_000_000
MIN_TASK_ENTRIES = 80_000

_BLOCK_TYPES = {
    "folds": np.int32,
    "labels": np.int8,
    "sizes": np.int32,
    "column": np.int32,
    "value": np.int32,
}
# Fold IDs, vocabulary mask and IDF matrix; both arrays are indexed by (fold, word). This is a plain
# tuple because executors cannot deserialize this package's classes from a broadcast variable.
_Dictionaries = tuple[list[int], np.ndarray, np.ndarray]


class ValidationResult(NamedTuple):
    """Mean unregularized logistic loss on one held-out fold."""

    descent: GradientDescent
    fold: int
    n_docs: int
    loss: float


class _FoldModel(NamedTuple):
    """A fold's vocabulary index, plus the margin's coefficients and offset on unscaled features."""

    dictionary: int
    slopes: np.ndarray
    offset: float


def cross_validate(
    documents: DataFrame, descents: Sequence[GradientDescent]
) -> list[ValidationResult]:
    """Evaluate each configuration on each ``fold`` of documents with ``words`` and a 0/1 ``label``.

    Fold IDs are integers. A single fold leaves no training data, so the result is empty.
    """
    spark = documents.sparkSession
    documents = documents.select("fold", "label", "words")
    with ScratchSpace(spark) as scratch:
        # Append an empty-string sentinel to every document; its document frequency is the fold size.
        with_sentinel = documents.withColumn("words", F.array_append("words", ""))
        fold_word_counts = scratch.store(word_counts(with_sentinel, "fold"))
        fold_sizes_df = fold_word_counts.filter("word = ''").select("fold", "df")
        if fold_sizes_df.count() * len(descents) * DICTIONARY_SIZE > MAX_WEIGHTS:
            raise ValueError(
                f"so many folds and settings would need over {MAX_WEIGHTS} weights"
            )
        sizes = dict(sorted(fold_sizes_df.collect()))
        if len(sizes) < 2 or not descents:
            return []

        words, dictionaries = _fit_dictionaries(fold_word_counts, sizes)
        union_model = TfidfModel(
            create_df_from_columns(
                spark, "word string, idx int", words, range(len(words))
            )
        )
        counts, metrics = scratch.store_and_measure(
            union_model.counts(documents), entries=F.sum(F.size("indices"))
        )
        coalesced = counts.coalesce(
            max(1, math.ceil(metrics["entries"] / MIN_TASK_ENTRIES))
        )
        schema = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
        with cached(coalesced.mapInArrow(_pack_blocks, schema)) as blocks:
            shared = spark.sparkContext.broadcast(dictionaries)
            return _train_and_validate(
                blocks, shared, np.array(list(sizes.values())), descents
            )


def _fit_dictionaries(
    fold_word_counts: DataFrame, sizes: dict[int, int]
) -> tuple[list[str], _Dictionaries]:
    def fit_vocabulary(fold: int) -> dict[str, int]:
        train_by_word = fold_word_counts.filter(
            (F.col("fold") != fold) & (F.col("word") != "")
        ).groupBy("word")
        totals = train_by_word.agg(F.sum("n").alias("n"), F.sum("df").alias("df"))
        top_words = totals.orderBy(F.desc("n"), "word").limit(DICTIONARY_SIZE).toArrow()
        return dict(zip(top_words["word"].to_pylist(), top_words["df"].to_pylist()))

    vocabularies = map_concurrently(
        fold_word_counts.sparkSession, fit_vocabulary, sizes
    )
    words = sorted(set().union(*vocabularies))
    doc_freq = np.array(
        [[vocab.get(word, 0) for word in words] for vocab in vocabularies]
    )
    n_training = sum(sizes.values()) - np.array(list(sizes.values()))
    idf = np.log(n_training[:, None] / np.maximum(doc_freq, 1)) * (doc_freq > 0)
    return words, (list(sizes), doc_freq > 0, idf)


def _train_and_validate(
    blocks: DataFrame,
    shared: Broadcast,
    sizes: np.ndarray,
    descents: Sequence[GradientDescent],
) -> list[ValidationResult]:
    folds, vocab_mask, _ = shared.value
    n_training = sizes.sum() - sizes
    mean, scale = _fit_scaling(blocks, shared, n_training[:, None])
    runs = [
        (descent, fold_idx) for fold_idx in range(len(folds)) for descent in descents
    ]
    states = {run: (np.zeros(vocab_mask[run[1]].sum()), []) for run in runs}

    def build_model(run: tuple[GradientDescent, int]) -> _FoldModel:
        coefficients = states[run][0] / scale[run[1]]
        return _FoldModel(run[1], coefficients, float(mean[run[1]] @ coefficients))

    while active_runs := [
        run for run in states if not run[0].has_finished(states[run][1])
    ]:
        models = list(map(build_model, active_runs))
        end_offsets = np.cumsum([2 + len(model.slopes) for model in models])
        totals = sum_vectors(
            blocks, partial(_training_loss_terms, shared, models), int(end_offsets[-1])
        )
        for (descent, fold_idx), sums in zip(
            active_runs, np.split(totals, end_offsets[:-1])
        ):
            gradient = (sums[2:] - sums[1] * mean[fold_idx]) / scale[fold_idx]
            loss_terms = int(n_training[fold_idx]), sums[0], gradient
            states[descent, fold_idx] = descent.step(
                *states[descent, fold_idx], loss_terms
            )

    trained_models = list(map(build_model, runs))
    losses = sum_vectors(
        blocks, partial(_validation_losses, shared, trained_models), len(runs)
    )
    return [
        ValidationResult(
            descent,
            folds[fold_idx],
            int(sizes[fold_idx]),
            float(loss / sizes[fold_idx]),
        )
        for (descent, fold_idx), loss in zip(runs, losses)
    ]


def _fit_scaling(
    blocks: DataFrame, shared: Broadcast, n_training: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each fold's feature means and sample standard deviations (1 for zero variance)."""
    _, vocab_mask, _ = shared.value
    sums = (
        sum_vectors(blocks, partial(_moment_sums, shared), 2 * vocab_mask.size)
        if vocab_mask.size
        else np.zeros(0)
    )
    total, sum_squares = sums.reshape(2, *vocab_mask.shape)
    variance = (sum_squares - total**2 / n_training) / np.maximum(n_training - 1, 1)
    stats = total / n_training, np.sqrt(np.where(variance > 0, variance, 1))
    return tuple(
        [row[fold_mask] for row, fold_mask in zip(stat, vocab_mask)] for stat in stats
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of raw buffers, so later epochs need no conversion."""
    for batch in batches:
        rows = SparseRows.from_lists(batch["indices"], batch["counts"])
        sizes = np.bincount(rows.row, minlength=rows.n_rows)
        arrays = (
            batch["fold"].to_numpy(),
            batch["label"].to_numpy(),
            sizes,
            rows.column,
            rows.value,
        )
        fields = zip(_BLOCK_TYPES.items(), arrays)
        yield pa.record_batch(
            {name: [array.astype(dtype).tobytes()] for (name, dtype), array in fields}
        )


class _CountBlock:
    """Sparse word counts for a batch of documents."""

    def __init__(self, buffers: dict[str, bytes], dictionaries: _Dictionaries):
        arrays = (
            np.frombuffer(buffers[name], dtype) for name, dtype in _BLOCK_TYPES.items()
        )
        self._folds, self._labels, self._sizes, self._column, self._count = arrays
        self._dictionaries = dictionaries

    def examples(
        self, at: int, held_out: bool = False
    ) -> tuple[SparseRows, np.ndarray]:
        """Return the training or held-out TF-IDF vectors and labels for fold index ``at``."""
        folds, vocab_mask, idf = self._dictionaries
        doc_mask = (self._folds == folds[at]) == held_out
        entries = np.flatnonzero(
            np.repeat(doc_mask, self._sizes) & vocab_mask[at][self._column]
        )
        row_idx = np.repeat(np.cumsum(doc_mask) - 1, self._sizes)[entries]
        word_idx = self._column[entries]
        rows = SparseRows(
            doc_mask.sum(),
            row_idx,
            (np.cumsum(vocab_mask[at]) - 1)[word_idx],
            self._count[entries],
        )
        tfidf = rows.value / rows.row_sums(rows.value)[row_idx] * idf[at][word_idx]
        return rows._replace(value=tfidf), self._labels[doc_mask]

    def scored(
        self, models: Sequence[_FoldModel], held_out: bool = False
    ) -> Iterator[tuple[SparseRows, float, np.ndarray]]:
        """Yield each model's feature vectors, total loss and residuals.

        Consecutive models for the same fold reuse the feature vectors.
        """
        current_fold_idx = None
        for fold_idx, coefficients, offset in models:
            if fold_idx != current_fold_idx:
                current_fold_idx, (rows, labels) = fold_idx, self.examples(
                    fold_idx, held_out
                )
            margins = rows.row_sums(rows.value * coefficients[rows.column]) - offset
            loss, probabilities = logistic_terms(margins, labels)
            yield rows, loss, probabilities - labels


def _blocks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[_CountBlock]:
    return (
        _CountBlock(buffers, shared.value)
        for batch in batches
        for buffers in batch.to_pylist()
    )


def _moment_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield, per block, every fold's training feature sums followed by the sums of squares."""
    _, vocab_mask, _ = shared.value
    for block in _blocks(shared, batches):
        sums = np.zeros((2, *vocab_mask.shape))
        for fold_idx, fold_mask in enumerate(vocab_mask):
            rows, _ = block.examples(fold_idx)
            sums[:, fold_idx, fold_mask] = [
                np.bincount(rows.column, rows.value**p, fold_mask.sum()) for p in (1, 2)
            ]
        yield sums.ravel()


def _training_loss_terms(
    shared: Broadcast, models: Sequence[_FoldModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield, per block, each model's loss, residual sum and residual-weighted feature sums."""
    for block in _blocks(shared, batches):
        terms = []
        for model, (rows, loss, residuals) in zip(models, block.scored(models)):
            products = rows.value * residuals[rows.row]
            feature_sums = np.bincount(rows.column, products, len(model.slopes))
            terms += [[loss, residuals.sum()], feature_sums]
        yield np.concatenate(terms)


def _validation_losses(
    shared: Broadcast, models: Sequence[_FoldModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for block in _blocks(shared, batches):
        yield np.array([loss for _, loss, _ in block.scored(models, held_out=True)])
