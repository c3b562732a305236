"""Hamming distances within one tile of valid DNA sequences, packed 64 bases per machine word.

Mismatch counts only increase, so a pair is pruned once it exceeds its sample's *bound*, the minimum
distance found so far. Pairs that equal the bound stay active because ties are counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwort.plans.batches import find_nonzero_indices

BLOCK_PAIRS = 1 << 18
INFINITE = 1 << 30
# Sparse comparison is cheaper once at most this fraction of a block's pairs is still active.
SPARSE_SHARE = 1 / 8


def nearest_entries(
    samples: pa.ChunkedArray, entries: pa.ChunkedArray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sample row, entry row and distance of each sample's nearest entries, by block.

    A sample is omitted if its nearest distance exceeds its value in ``bounds``.
    """
    sample_lengths = count_bases(samples)
    entry_lengths = count_bases(entries)
    widths = -(-sample_lengths // 64)
    bounds = np.minimum(bounds, sample_lengths).astype(np.int32)
    for width in np.unique(widths[widths > 0]):
        sample_rows = np.flatnonzero(widths == width)
        entry_rows = np.flatnonzero(entry_lengths >= sample_lengths[sample_rows].min())
        if not len(entry_rows):
            continue
        # Sort by length descending, so entries too short for a sample come last in its row.
        entry_rows = entry_rows[np.argsort(-entry_lengths[entry_rows], kind="stable")]
        n_eligible = np.searchsorted(
            -entry_lengths[entry_rows], -sample_lengths, "right"
        )
        sample_planes = _bit_planes(samples.take(sample_rows), width)
        entry_planes = _bit_planes(entries.take(entry_rows), width)
        block_size = max(1, BLOCK_PAIRS // len(entry_rows))
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(sample_rows), block_size)
        ):
            block_rows = sample_rows[block]
            limits = n_eligible[block_rows], bounds[block_rows]
            row, column, distance = _nearest_pairs(
                sample_planes[..., block], entry_planes, *limits
            )
            if len(row):
                yield block_rows[row], entry_rows[column], distance


def hamming_distances(
    samples: pa.ChunkedArray,
    sample: np.ndarray,
    entries: pa.ChunkedArray,
    entry: np.ndarray,
) -> np.ndarray:
    """Return the Hamming distance for each pair of row indices in ``sample`` and ``entry``."""
    lengths = count_bases(samples)[sample]
    distances = np.full(len(sample), INFINITE, np.int32)
    widths = -(-lengths // 64) * (count_bases(entries)[entry] >= lengths)
    for width in np.unique(widths[widths > 0]):
        pairs = np.flatnonzero(widths == width)
        sample_rows, sample_idx = np.unique(sample[pairs], return_inverse=True)
        entry_rows, entry_idx = np.unique(entry[pairs], return_inverse=True)
        sample_planes = _bit_planes(samples.take(sample_rows), width)
        entry_planes = _bit_planes(entries.take(entry_rows), width)
        distances[pairs] = 0
        for word in range(width):
            distances[pairs] += _mismatches(
                sample_planes[:, word, sample_idx], entry_planes[:, word, entry_idx]
            )
    return distances


def count_bases(bases: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each sequence, or 0 for null."""
    return pc.binary_length(bases).fill_null(0).to_numpy()


def _nearest_pairs(
    sample_planes: np.ndarray,
    other: np.ndarray,
    n_eligible: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find a block's nearest pairs word by word, switching from dense to sparse as pairs are pruned.

    ``other`` holds the bit planes of the entries.
    """
    width = sample_planes.shape[1]
    max_length = int(np.bitwise_count(sample_planes[2]).sum(axis=0).max())
    # Use the smallest dtype that holds an excluded pair's initial penalty plus its mismatches.
    distance = np.zeros(
        (len(bounds), other.shape[2]), np.min_scalar_type(2 * max_length + 1)
    )
    for n_entries in set(n_eligible.tolist()):
        distance[n_eligible == n_entries, n_entries:] = max_length + 1
    for n_compared in range(1, width + 1):
        distance += _mismatches(
            sample_planes[:, n_compared - 1, :, None], other[:, n_compared - 1]
        )
        if n_compared.bit_count() == 1 or n_compared == width:
            # Compute the full distance to the best entry so far to tighten the bound for the rest.
            best_entry = distance.argmin(axis=1)
            remaining = _mismatches(
                sample_planes[:, n_compared:], other[:, n_compared:, best_entry]
            ).sum(axis=0, dtype=np.int32)
            bounds = np.minimum(
                bounds, distance[np.arange(len(best_entry)), best_entry] + remaining
            )
        is_active = distance <= bounds.astype(distance.dtype)[:, None]
        if np.count_nonzero(is_active) <= SPARSE_SHARE * is_active.size:
            break
    row, column = find_nonzero_indices(is_active)
    distance = distance[row, column].astype(np.int32)
    for word in range(n_compared, width):
        distance += _mismatches(sample_planes[:, word, row], other[:, word, column])
        is_active = distance <= bounds[row]
        row = row[is_active]
        column = column[is_active]
        distance = distance[is_active]
    np.minimum.at(bounds, row, distance)
    is_nearest = distance == bounds[row]
    return row[is_nearest], column[is_nearest], distance[is_nearest]


def _mismatches(sample_planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Count mismatched bases per machine word between sample planes and entry planes ``other``."""
    (sample_high, sample_low, valid_mask), (entry_high, entry_low, _) = (
        sample_planes,
        other,
    )
    mismatch_bits = sample_high ^ entry_high
    mismatch_bits |= sample_low ^ entry_low
    mismatch_bits &= valid_mask
    return np.bitwise_count(mismatch_bits)


def _bit_planes(bases: pa.ChunkedArray, width: int) -> np.ndarray:
    """Pack the leading bases into 64-bit words, indexed by plane, word and sequence.

    Two bits of the ASCII code distinguish A, C, G and T; a third distinguishes bases from padding.
    """
    codes = (
        np.array(bases.to_pylist(), f"S{64 * width}")
        .view(np.uint8)
        .reshape(len(bases), -1)
    )
    planes = np.packbits([codes & bit for bit in (0x04, 0x02, 0x40)], axis=2)
    return np.ascontiguousarray(planes.view(np.uint64).transpose(0, 2, 1))
