"""How many documents contain both of two words: the Gram matrix of the document-word matrix.

The pairs of a document never become rows. Each task multiplies a large chunk of documents by
itself and emits the summed counts, cut into bands of first words. A second stage folds each
band's chunks together. A word in every document is thus no hot key: it sends one row of the
matrix per chunk, like any other.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quillwort.plans.batches import (
    concat_ranges,
    get_list_lengths,
    flatten_lists,
    rank_in_runs,
)
from quillwort.plans.sizing import get_shuffle_partitions

MIN_BANDS = 64
CHUNK_WORDS = 4_000_000
BUFFER_PAIRS = 4_000_000

# A pair of word numbers is packed into one integer; pairs come with their counts.
PairCounts = tuple[np.ndarray, np.ndarray]
_WORD_BITS = 32
_PAIR_SCHEMA = "word_a int, word_b int, n_docs bigint"


def pair_counts(documents: DataFrame, words: str) -> DataFrame:
    """``word_a``, ``word_b`` and ``n_docs`` for every ``word_a <= word_b`` that share a document.

    ``words`` holds each document's distinct word numbers, ascending, as an array of int.
    """
    return _compute_cooccurrence(
        documents, words, upper_only=True, finish=pa.record_batch, schema=_PAIR_SCHEMA
    )


def top_cooccurring_words(documents: DataFrame, words: str, k: int) -> DataFrame:
    """For each ``word_a`` the ``k`` other words with the greatest ``n_docs``, with ``rank_no``.

    Ties go to the lower word number. ``words`` holds each document's distinct word numbers.
    """

    def keep_best(pairs: dict[str, np.ndarray]) -> pa.RecordBatch:
        first, counts = pairs["word_a"], pairs["n_docs"]
        others = np.flatnonzero(first != pairs["word_b"])
        ranked = others[np.lexsort((-counts[others], first[others]))]
        rank = rank_in_runs(first[ranked]).astype(np.int32) + 1
        best = {name: values[ranked[rank <= k]] for name, values in pairs.items()}
        return pa.record_batch({**best, "rank_no": rank[rank <= k]})

    schema = f"{_PAIR_SCHEMA}, rank_no int"
    return _compute_cooccurrence(
        documents, words, upper_only=False, finish=keep_best, schema=schema
    )


def _compute_cooccurrence(
    documents: DataFrame,
    words: str,
    upper_only: bool,
    finish: Callable[[dict[str, np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    n_bands = max(MIN_BANDS, get_shuffle_partitions(documents.sparkSession))

    def multiply_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            for band, (pairs, counts) in _band_counts(chunk, n_bands, upper_only):
                packed = {
                    "band": [band],
                    "pairs": [pairs.tobytes()],
                    "counts": [counts.tobytes()],
                }
                yield pa.record_batch(packed)

    def fold_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = _merge_counts(
            (
                np.frombuffer(part["pairs"], np.int64),
                np.frombuffer(part["counts"], np.int64),
            )
            for batch in batches
            for part in batch.to_pylist()
        )
        first, second = _unpack_pairs(pairs)
        yield finish({"word_a": first, "word_b": second, "n_docs": counts})

    parts = documents.select(words).mapInArrow(
        multiply_chunks, "band bigint, pairs binary, counts binary"
    )
    return parts.groupBy("band").applyInArrow(fold_band, schema)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ChunkedArray]:
    waiting, n_words = [], 0
    for batch in batches:
        waiting.append(batch.column(0))
        n_words += get_list_lengths(waiting[-1]).sum()
        if n_words >= CHUNK_WORDS:
            yield pa.chunked_array(waiting)
            waiting, n_words = [], 0
    if n_words:
        yield pa.chunked_array(waiting)


def _band_counts(
    chunk: pa.ChunkedArray, n_bands: int, upper_only: bool
) -> Iterator[tuple[int, PairCounts]]:
    """For each band, add up the documents in which its words occur."""
    words = flatten_lists(chunk).astype(np.int64)
    lengths = get_list_lengths(chunk)
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = np.arange(len(words)) if upper_only else ends - np.repeat(lengths, lengths)
    sizes = ends - starts

    def products(entries: np.ndarray) -> Iterator[PairCounts]:
        buffer_no = np.cumsum(sizes[entries]) // BUFFER_PAIRS
        for some in np.split(entries, np.flatnonzero(np.diff(buffer_no)) + 1):
            partners = words[concat_ranges(starts[some], sizes[some])]
            pairs = _pack_pairs(np.repeat(words[some], sizes[some]), partners)
            yield np.unique(pairs, return_counts=True)

    by_band = np.argsort(words % n_bands, kind="stable")
    bands, firsts = np.unique(words[by_band] % n_bands, return_index=True)
    for band, entries in zip(bands, np.split(by_band, firsts[1:])):
        yield band, _merge_counts(products(entries))


def _merge_counts(parts: Iterable[PairCounts]) -> PairCounts:
    """Add up the counts of equal pairs, holding little more than the distinct ones."""
    held, n_new = [], 0
    for part in parts:
        held.append(part)
        n_new += len(part[0])
        if n_new > max(BUFFER_PAIRS, len(held[0][0])):
            held, n_new = [_merge(held)], 0
    return _merge(held)


def _merge(parts: list[PairCounts]) -> PairCounts:
    if len(parts) == 1:
        return parts[0]
    pairs, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[starts], np.add.reduceat(counts[order], starts)


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << _WORD_BITS) + second


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    second = pairs.astype(np.int32)
    return ((pairs - second) >> _WORD_BITS).astype(np.int32), second
