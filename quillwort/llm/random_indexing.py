"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled per text.

Every word has a sparse *index vector* with a few +1 and -1 entries, derived from its hash. Its
*context vector* is the sum of its neighbours' index vectors over the whole corpus. Context vectors
are stored in a fixed-size table with hash buckets for words and for word shapes (case, first and
last character, length), so even out-of-vocabulary words get a meaningful embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillwort.llm.columns import text_or_empty
from quillwort.llm.text_batches import (
    SMALL_BATCH_CONF,
    Words,
    byte_lengths,
    concatenated_bytes,
    mix64,
    start_offsets,
    split_text_batches,
    word_hashes,
)
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.workspace import default_settings

SHAPE_BUCKETS = 1 << 12
POOLING_BATCH_WORDS = 1 << 14


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of L2-normalized context vectors: word rows followed by shape rows."""

    table: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 64, word_rows: int = 1 << 15
    ) -> "WordVectors":
        """Compute context vectors over the corpus in a single pass with a tree aggregation."""
        size = (word_rows + SHAPE_BUCKETS) * dimensions

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in split_text_batches(batches):
                yield context_sums(Words.split(batch["text"]), word_rows, dimensions)

        texts = docs.select(text_or_empty().alias("text"))
        with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
            sums = sum_vectors(texts, compute_partial_sums, size, np.float32)
        return cls.from_sums(np.zeros(size) if sums is None else sums, dimensions)

    @classmethod
    def from_sums(cls, sums: np.ndarray, dimensions: int) -> "WordVectors":
        """Project out the mean direction, which frequent words dominate, and normalize the rows."""
        table = sums.reshape(-1, dimensions).astype(np.float64)
        mean_direction = _l2_normalize(table.sum(axis=0))
        return cls(
            _l2_normalize(
                table - np.outer(table @ mean_direction, mean_direction)
            ).astype(np.float32)
        )

    @property
    def n_features(self) -> int:
        """The length of a pooled vector."""
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, all zeros for a text with no words.

        The features are the mean word vector, the mean shape vector, the log word count, and two
        repetition signals: the log mean frequency of a vector and the similarity of adjacent words.
        """
        words = Words.split(texts)
        dimensions = self.table.shape[1]
        rows = _table_row_indices(
            _word_and_shape_hashes(words), len(self.table) - SHAPE_BUCKETS
        )[:, words.codes]
        sums = np.zeros((len(texts), 2, dimensions))
        similarity = np.zeros(len(texts))
        ones = np.ones(POOLING_BATCH_WORDS, np.float32)
        n_distinct = np.ones(len(texts))
        for i, text_rows in enumerate(
            np.split(rows, start_offsets(words.counts)[1:], axis=1)
        ):
            n_distinct[i] += np.count_nonzero(
                np.diff(np.sort(text_rows[0].astype(np.int32)))
            )
            for start in range(0, text_rows.shape[1], POOLING_BATCH_WORDS):
                vectors = self.table.take(
                    text_rows[:, start : start + POOLING_BATCH_WORDS], axis=0
                )
                sums[i] += ones[: vectors.shape[1]] @ vectors
                similarity[i] += np.vdot(vectors[0, 1:], vectors[0, :-1])
        n = np.maximum(words.counts, 1)
        means = sums.reshape(-1, 2 * dimensions) / n[:, None]
        return np.column_stack(
            [means, np.log1p(words.counts), np.log(n / n_distinct), similarity / n]
        )


def context_sums(words: Words, word_rows: int, dimensions: int) -> np.ndarray:
    """Return the partial context sums for a batch of texts, as a flattened table."""
    hashes = _word_and_shape_hashes(words)
    row_offsets = _table_row_indices(hashes, word_rows) * dimensions
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    left = words.codes[bigram_starts]
    right = words.codes[bigram_starts + 1]

    # Even counters accumulate the +1 entries of the index vectors, and odd counters the -1 entries.
    counters = np.zeros((word_rows + SHAPE_BUCKETS) * dimensions * 2, np.int32)
    for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
        salted_hashes = mix64(hashes + (side + 1))
        entries = (
            np.vstack([salted_hashes, salted_hashes >> 32]) % (2 * dimensions)
        ).astype(np.int64)
        counter_offsets = 2 * row_offsets[:, word]
        for entry in entries:
            np.add.at(
                counters, (counter_offsets + entry[neighbour]).ravel(), np.int32(1)
            )
    return counters[::2] - counters[1::2]


def _word_and_shape_hashes(words: Words) -> np.ndarray:
    """Return the word hash and the shape hash of each distinct word."""
    data = concatenated_bytes(words.distinct)
    lengths = byte_lengths(words.distinct)
    classes = np.array([_byte_class(chr(byte)) for byte in range(256)])
    first = classes[data[start_offsets(lengths)]]
    last = classes[data[np.cumsum(lengths) - 1]]
    shape = (first * 256 + last) * 64 + np.log2(lengths).astype(np.int64)
    for has_case in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shape = 2 * shape + has_case(words.distinct).to_numpy(zero_copy_only=False)
    return np.stack([word_hashes(words.distinct)[1], mix64(shape.astype(np.uint64))])


def _byte_class(char: str) -> int:
    """Map letters and non-ASCII bytes to ``a``, digits to ``0`` and other ASCII to itself."""
    return ord(
        "a" if char.isalpha() or not char.isascii() else "0" if char.isdigit() else char
    )


def _table_row_indices(hashes: np.ndarray, word_rows: int) -> np.ndarray:
    word_hash, shape_hash = hashes
    return np.stack(
        [word_hash % word_rows, word_rows + shape_hash % SHAPE_BUCKETS]
    ).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
