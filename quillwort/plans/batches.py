"""Helpers for working with Arrow batches as NumPy arrays inside tasks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def get_list_lengths(column: ListColumn) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(column).reshape(len(column), -1)


def concat_tables(chunks: Sequence[Mapping[str, np.ndarray | ListColumn]]) -> pa.Table:
    """Concatenate chunks with the same schema; no chunks give an empty table that Spark skips."""
    return (
        pa.concat_tables(map(pa.table, chunks)).combine_chunks()
        if chunks
        else pa.table({})
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_split_indices(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Return split indices so that each chunk, excluding its first item, sums to under ``limit``."""
    return np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1


def find_nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same as ``np.nonzero`` for a 2-D mask, several times faster if it is sparse."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def rank_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values in sorted ``keys``."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def from_lists(cls, indices: ListColumn, values: ListColumn) -> "SparseRows":
        """Build a matrix from per-row lists of column indices and values."""
        row_ids = np.repeat(np.arange(len(indices)), get_list_lengths(indices))
        return cls(len(indices), row_ids, flatten_lists(indices), flatten_lists(values))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, by row."""
        return np.bincount(self.row, entry_values, self.n_rows).astype(
            np.float64, copy=False
        )
