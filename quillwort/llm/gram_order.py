"""A global ordering of a corpus's n-grams by ascending approximate document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quillwort.llm.shingles import shingle_sets
from quillwort.llm.text_batches import (
    SMALL_BATCH_CONF,
    start_offsets,
    split_text_batches,
)
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.workspace import default_settings

N_COUNTERS = 1 << 20
# A sort key holds the frequency bucket in its high bits and this many low bits of the n-gram hash.
HASH_BITS = 58
MAX_FREQUENCY_BUCKET = 31
# Counts up to this many standard deviations above the median are treated as noise.
NOISE_DEVIATIONS = 3


@dataclass(frozen=True)
class GramOrder:
    """Assigns each n-gram a sort key that increases with its document frequency.

    Frequencies are estimated with hashed counters over all documents, so the broadcast has a fixed
    size. Estimation error can affect performance but never correctness: any ordering is valid as
    long as all sets use the same one.
    """

    shingle_words: int
    grades: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, shingle_words: int) -> "GramOrder":
        """Estimate n-gram document frequencies from every non-null ``text``."""
        if shingle_words < 1:
            raise ValueError(f"an n-gram cannot have {shingle_words} words")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in split_text_batches(batches):
                _, hashes = shingle_sets(batch["text"], shingle_words)
                yield np.bincount(
                    (hashes % N_COUNTERS).view(np.int64), minlength=N_COUNTERS
                )

        with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
            counts = sum_vectors(
                texts.select("text"), count_ngrams, N_COUNTERS, np.float32
            )
        counts = np.zeros(N_COUNTERS) if counts is None else counts
        median_count = np.median(counts)
        signal_to_noise = (counts - median_count) / (
            NOISE_DEVIATIONS * np.sqrt(median_count + 1)
        )
        freq_buckets = (
            np.ceil(np.log2(signal_to_noise.clip(1)))
            .clip(max=MAX_FREQUENCY_BUCKET)
            .astype(np.uint8)
        )
        return cls(
            shingle_words, texts.sparkSession.sparkContext.broadcast(freq_buckets)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram count and the n-gram keys, sorted within each text."""
        sizes, hashes = shingle_sets(texts, self.shingle_words)
        freq_buckets = self.grades.value[hashes % N_COUNTERS].astype(np.uint64)
        keys = freq_buckets << HASH_BITS | hashes % (1 << HASH_BITS)
        for text_keys in np.split(keys, start_offsets(sizes)[1:]):
            text_keys.sort()
        return sizes, keys
