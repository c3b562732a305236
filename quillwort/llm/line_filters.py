"""Candidate filters for an exact set-similarity join over lines. None produces false negatives.

With words sorted globally by ascending frequency, two similar sets must share a word in their
prefixes (prefix filter), early enough in both (positional filter), and have similar sizes
(length filter): Xiao, Wang, Lin and Yu, WWW 2008. A parity bitmap per set then gives a lower bound
on their symmetric difference: Sandes, Teodoro and Melo, Information Systems 2020.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.llm.set_joins import (
    Pairs,
    IntegerSets,
    columns_to_numpy,
    pairs_in_ranges,
    set_digests,
)
from quillwort.llm.text_batches import (
    byte_lengths,
    split_bytes,
    concatenated_bytes,
    start_offsets,
    split_text_batches,
    word_hashes,
)
from quillwort.plans.batches import concat_ranges, get_list_lengths, to_list_array
from quillwort.plans.reduction import sum_vectors

MAX_BITMAP_BITS = 2048
# Sentinel for ``next_word`` when the prefix covers the whole set.
NO_WORD = 0

LINE_SIGNATURE_SCHEMA = (
    "digest_a long, digest_b long, position long, text_hash long, line_no int, "
    "size int, bitmap binary, prefix array<long>, next_word long"
)


def estimate_word_frequencies(texts: DataFrame, num_counters: int) -> np.ndarray:
    """Count words in a fixed number of hash buckets, returning one log-scaled byte per bucket."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        totals = np.zeros(num_counters, np.float32)
        for batch in split_text_batches(batches):
            _, hashes = word_hashes(pc.ascii_lower(batch["text"]))
            np.add.at(totals, _counter_index(hashes, num_counters), np.float32(1))
        yield totals

    totals = sum_vectors(texts.select("text"), count_words, num_counters, np.float32)
    return (
        4 * np.log2(1 + (np.zeros(num_counters) if totals is None else totals))
    ).astype(np.uint8)


def compute_line_signatures(
    batch: pa.RecordBatch, frequencies: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Return one ``LINE_SIGNATURE_SCHEMA`` row for each line that contains a word."""
    lines = pc.split_pattern(batch["text"], "\n")
    n_words, all_hashes = word_hashes(pc.ascii_lower(lines.flatten()))
    words = pa.array(all_hashes).dictionary_encode()
    hashes = words.dictionary.to_numpy()
    frequency = frequencies[_counter_index(hashes, len(frequencies))]
    sort_keys = frequency.astype(np.uint64) << 56 | hashes >> 8
    by_frequency = np.argsort(sort_keys)
    rank = np.empty(len(hashes), np.int64)
    rank[by_frequency] = np.arange(len(hashes))
    sets = IntegerSets(n_words, rank.take(words.indices.to_numpy()))
    sorted_hashes = hashes[by_frequency][sets.elements]

    nonempty_idx = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[nonempty_idx]
    doc_idx = pc.list_parent_indices(lines).to_numpy()[nonempty_idx]
    numer, denom = threshold.as_integer_ratio()
    prefix_sizes = sizes * (denom - numer) // denom + 1
    prefixes = sorted_hashes[
        concat_ranges(sets.starts[nonempty_idx], prefix_sizes)
    ].view(np.int64)
    next_words = sorted_hashes.take(
        sets.starts[nonempty_idx] + prefix_sizes, mode="clip"
    ).view(np.int64)
    columns = {
        "position": batch["position"].take(doc_idx),
        "text_hash": batch["text_hash"].take(doc_idx),
        "line_no": (
            nonempty_idx - start_offsets(get_list_lengths(lines))[doc_idx]
        ).astype(np.int32),
        "size": sizes.astype(np.int32),
        "bitmap": _build_bitmaps(sorted_hashes, sizes),
        "prefix": to_list_array(prefixes, prefix_sizes),
        "next_word": np.where(prefix_sizes < sizes, next_words, NO_WORD),
    }
    return pa.record_batch(set_digests(sorted_hashes, sizes) | columns)


def reach(index_expr: str, threshold: Fraction) -> Column:
    """Return the maximum size of a matching set if the first shared word is at ``index_expr``."""
    numer, denom = threshold.as_integer_ratio()
    return F.expr(f"(size - {index_expr}) * {numer + denom}L div {numer} - size").alias(
        "reach"
    )


def candidate_pairs(
    tiles: pa.RecordBatch, order: np.ndarray, threshold: Fraction
) -> Iterator[Pairs]:
    """Pair each probe with the lines in its tile that pass all filters and are no later in ``order``.

    Each probe's pairs are contiguous and sorted by ascending bitmap distance.
    """
    tile, ids, is_probe, size, max_sizes = columns_to_numpy(
        tiles, "tile", "id", "is_probe", "size", "reach"
    )
    numer, denom = threshold.as_integer_ratio()
    size = size.astype(np.int64)
    tile_base = np.append(0, np.cumsum(tile[1:] != tile[:-1])) << 32
    by_size = np.argsort(tile_base + size, kind="stable")
    keys = (tile_base + size)[by_size]
    probes = by_size[is_probe[by_size]]
    starts = np.searchsorted(
        keys, (tile_base + (size * numer + denom - 1) // denom)[probes]
    )
    stops = np.searchsorted(
        keys, (tile_base + np.minimum(max_sizes, size.max()))[probes], "right"
    )

    bitmap_filter = _BitmapFilter(tiles["bitmap"])
    for a, sorted_idx in pairs_in_ranges(probes, starts, stops):
        b = by_size[sorted_idx]
        is_eligible = (
            (size[a] <= max_sizes[b]) & (order[b] <= order[a]) & (ids[a] != ids[b])
        )
        a, b = a[is_eligible], b[is_eligible]
        for distance_fn in (bitmap_filter.coarse_distance, bitmap_filter.distance):
            distance = distance_fn(a, b)
            within_bound = distance * (denom + numer) <= (size[a] + size[b]) * (
                denom - numer
            )
            a = a[within_bound]
            b = b[within_bound]
            distance = distance[within_bound]
        pair_order = np.lexsort((distance, a))
        yield a[pair_order], b[pair_order]


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return ((hashes >> 32) * num_counters >> 32).view(np.int64)


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a parity bitmap per set, with a power-of-two width of about one bit per element."""
    n_bits = np.clip(1 << np.ceil(np.log2(sizes)).astype(np.int64), 64, MAX_BITMAP_BITS)
    bit_positions = hashes.view(np.int64) & np.repeat(n_bits - 1, sizes)
    bit_positions += np.repeat(start_offsets(n_bits), sizes)
    flip_counts = np.bincount(bit_positions, minlength=n_bits.sum()).astype(np.uint8)
    return split_bytes(np.packbits(flip_counts & 1), n_bits // 8)


class _BitmapFilter:
    """Computes lower bounds on the size of the symmetric difference of two sets.

    XORing the halves of a bitmap gives the half-width bitmap, so any two widths can be compared.
    """

    def __init__(self, column: pa.Array):
        self._words = np.frombuffer(concatenated_bytes(column), np.uint64)
        self._widths = byte_lengths(column) // 8
        self._starts = start_offsets(self._widths)
        self._coarse = np.bitwise_xor.reduceat(self._words, self._starts)

    def coarse_distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._coarse[a] ^ self._coarse[b]).astype(np.int64)

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        widths = np.minimum(self._widths[a], self._widths[b])
        starts = start_offsets(widths)
        folded = np.zeros(widths.sum(), np.uint64)
        for side in (a, b):
            side_widths = self._widths[side]
            pair_idx = np.repeat(np.arange(len(side_widths)), side_widths)
            word_idx = concat_ranges(0 * side_widths, side_widths)
            words = self._words[self._starts[side][pair_idx] + word_idx]
            np.bitwise_xor.at(
                folded, starts[pair_idx] + (word_idx & (widths[pair_idx] - 1)), words
            )
        return np.add.reduceat(np.bitwise_count(folded), starts, dtype=np.int64)
