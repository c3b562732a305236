"""Executor-side utilities for processing Arrow batches of text as arrays of words.

Words repeat frequently, so expensive operations run once per distinct word in a batch.
"""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.plans.batches import concat_ranges, get_list_lengths

SLICE_BYTES = 4 << 20
# Batches can reach 64 MB by default, and both the JVM and the Python worker keep off-heap copies.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
DICTIONARY_BYTES = 16 << 20
WORD_SLICE_BYTES = 256 << 10
# 2**64 divided by the golden ratio: an odd multiplier that spreads small values across all bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded words: per-text word ``counts`` and ``codes`` that index ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = byte_lengths(trimmed) > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = get_list_lengths(word_lists)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            counts, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a 64-bit hash of every word, stable across tasks."""
    pad = np.full(8, ord(" "), np.uint8)
    data = np.concatenate(
        [pad[:1], concatenated_bytes(pc.utf8_replace_slice(texts, 0, 0, " ")), pad]
    )
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(bytes_left, 8)).view(
            np.uint64
        )

    hashes = read_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail)
    offset = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
    tail_blocks = (
        read_blocks(starts[word_idx] + offset, lengths[word_idx] - offset)
        + offset.view(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_words] += np.add.reduceat(mix64(tail_blocks), start_offsets(n_tail))
    word_offsets = np.searchsorted(starts, start_offsets(byte_lengths(texts) + 1) + 1)
    return np.diff(word_offsets, append=len(starts)), mix64(
        hashes + lengths.view(np.uint64) * GOLDEN_GAMMA
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def split_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split an array's bytes into consecutive binary values of the given lengths."""
    return _binary_array_from_offsets(
        data, np.append(0, np.cumsum(lengths)).astype(np.int32)
    )


def _binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding their last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(start_offsets(sizes) // limit, prepend=-1)).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that hold a bounded number of ``text`` bytes."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slices_by_size(byte_lengths(batch["text"]), SLICE_BYTES)
        )


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by :func:`split_text_batches`."""
    return df.mapInArrow(
        lambda batches: iter_and_release_memory(map(func, split_text_batches(batches))),
        schema,
    )


def iter_and_release_memory(results: Iterator) -> Iterator:
    """Yield the results, then release unused memory to the OS, since workers outlive tasks."""
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_arrow_udf(
    func: Callable[[pa.Array], Iterator[pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that yields a batch's results in consecutive chunks."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from iter_and_release_memory(func(batch))

    return F.arrow_udf(apply, return_type)


def flat_map_words(
    texts: pa.Array,
    spaces: bytes,
    func: Callable[[pa.Array], pa.ListArray],
    non_breaking: bytes = b"",
) -> Iterator[pa.ListArray]:
    """Map words to lists with ``func`` and concatenate them per text, yielding consecutive chunks.

    Each word includes its leading run of ``spaces``, so the words cover the whole text.
    A word never ends after a ``non_breaking`` byte, except at the end of its text.
    """
    for chunk in slices_by_size(byte_lengths(texts), DICTIONARY_BYTES):
        sizes = byte_lengths(texts[chunk])
        words, word_offsets = _split_words_with_spaces(
            concatenated_bytes(texts[chunk]), sizes, spaces, non_breaking
        )
        # Sort so that words with a common prefix are adjacent within a slice.
        order = pc.sort_indices(words.dictionary)
        sorted_words, inverse_order = words.dictionary.take(order).cast(
            pa.string()
        ), pc.sort_indices(order)
        word_slices = slices_by_size(byte_lengths(sorted_words), WORD_SLICE_BYTES)
        results = [func(sorted_words[word_slice]) for word_slice in word_slices]
        lookup = pa.concat_arrays(results or [pa.array([], pa.list_(pa.int32()))]).take(
            inverse_order
        )
        for text_slice in slices_by_size(sizes, SLICE_BYTES // 4):
            offsets = word_offsets[text_slice.start : text_slice.stop + 1]
            per_word = lookup.take(words.indices[offsets[0] : offsets[-1]])
            yield pa.ListArray.from_arrays(
                per_word.offsets.take(offsets - offsets[0]), per_word.values
            )


def _split_words_with_spaces(
    data: np.ndarray, sizes: np.ndarray, spaces: bytes, non_breaking: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the word offset of each text boundary."""
    is_word_start = np.zeros(len(data) + 1, bool)
    for space in spaces:
        is_word_start[:-1] |= data == space
    is_word_start[1:] &= ~is_word_start[:-1]
    for byte in non_breaking:
        is_word_start[1:] &= data != byte
    text_bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    is_word_start[text_bounds] = True
    word_bounds = np.flatnonzero(is_word_start).astype(np.int32)
    return _binary_array_from_offsets(
        data, word_bounds
    ).dictionary_encode(), np.searchsorted(word_bounds, text_bounds)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
