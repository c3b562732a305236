"""Word n-gram (shingle) sets for a batch of texts, computed on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwort.llm.text_batches import GOLDEN_GAMMA, mix64, start_offsets, word_hashes
from quillwort.plans.batches import concat_ranges


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles per text and their concatenated 64-bit hashes.

    ASCII letters are lowercased. A text with some words, but fewer than ``shingle_words``, forms a
    single shingle.
    """
    (n_words, token_hashes), padding = (
        word_hashes(pc.ascii_lower(texts)),
        shingle_words - 1,
    )
    starts = start_offsets(n_words + padding)
    padded = np.zeros(len(token_hashes) + padding * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = token_hashes
    rolling_hashes = padded[: len(padded) - padding]
    for shift in range(1, padding + 1):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[shift : len(padded) - padding + shift]
        )
    counts = np.maximum(n_words - padding, n_words > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts, counts)])

    offsets = start_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return (
        np.diff(np.searchsorted(unique_indices, offsets), append=len(unique_indices)),
        hashes[unique_indices],
    )
