"""Euclidean distances within one tile of sparse vectors ``(indices, weights)``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quillwort.plans.batches import (
    SparseRows,
    concat_ranges,
    concat_tables,
    rank_in_runs,
    find_nonzero_indices,
)

DECIMALS = 6
# A distance within this tolerance of a threshold may equal it once both are rounded.
DISTANCE_TOLERANCE = 2 * 10.0**-DECIMALS
BLOCK_PAIRS = 1 << 20
# Use the dense matrix product for words shared by at least this fraction of a tile's pairs.
DENSE_WORD_FRACTION = 0.005

NEAREST_SCHEMA = "query bigint, id bigint, name string, distance double"

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_in_tile(queries: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest documents by brute-force comparison of all pairs."""
    documents = documents.sort_by([("name", "descending"), ("id", "ascending")])
    query_ids = queries["id"].to_numpy()
    document_ids = documents["id"].to_numpy()
    results = []
    for row, column, sq_distances in _closest_pairs(
        queries, documents, min(k, len(document_ids))
    ):
        distance = np.sqrt(sq_distances.clip(0)).round(DECIMALS)
        top_k_idx = np.lexsort((distance, row))[rank_in_runs(row) < k]
        results.append(
            {
                "query": query_ids[row[top_k_idx]],
                "id": document_ids[column[top_k_idx]],
                "name": documents["name"].take(column[top_k_idx]),
                "distance": distance[top_k_idx],
            }
        )
    return concat_tables(results)


def kth_distances(queries: pa.Table, documents: pa.Table, k: int) -> np.ndarray:
    """Return each query's distance to its ``k``-th nearest document, or infinity if there is none."""
    if documents.num_rows < k:
        return np.full(queries.num_rows, np.inf)
    return np.concatenate(
        [_kth_distance(block, k) for _, block in squared_distances(queries, documents)]
    )


def _kth_distance(sq_distances: np.ndarray, k: int) -> np.ndarray:
    return np.sqrt(np.partition(sq_distances, k - 1, axis=1)[:, k - 1].clip(0))


def _closest_pairs(queries: pa.Table, documents: pa.Table, k: int) -> Iterator[Pairs]:
    """Yield (query row, document row, squared distance) for each query's top ``k``, with ties."""
    for block, sq_distances in squared_distances(queries, documents):
        row, column = find_nonzero_indices(
            sq_distances
            <= (_kth_distance(sq_distances, k)[:, None] + DISTANCE_TOLERANCE) ** 2
        )
        yield block.start + row, column, sq_distances[row, column]


def squared_distances(*sides: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from each block of left rows to all right rows.

    Frequent words use a dense BLAS product, and rare words use posting lists.
    """
    left, right = (
        SparseRows.from_lists(side["indices"], side["weights"]) for side in sides
    )
    n_words = max(left.column.max(initial=0), right.column.max(initial=0)) + 1
    left_counts, right_counts = (
        np.bincount(side.column, minlength=n_words) for side in (left, right)
    )
    dense_cost = (
        DENSE_WORD_FRACTION * left.n_rows * right.n_rows
        + (left.n_rows + right.n_rows) / 8
    )
    is_dense = left_counts * right_counts > dense_cost
    dense_left, dense_right = (_dense_columns(side, is_dense) for side in (left, right))
    left_sq_norms, right_sq_norms = (
        side.row_sums(side.value**2) for side in (left, right)
    )
    # Append two columns so that the same matrix product also adds both squared norms.
    dense_left = np.column_stack([-2 * dense_left, left_sq_norms, np.ones(left.n_rows)])
    dense_right = np.column_stack([dense_right, np.ones(right.n_rows), right_sq_norms])
    postings = np.argsort(right.column, kind="stable")
    posting_offsets = np.cumsum(right_counts) - right_counts
    n_postings = np.where(is_dense, 0, right_counts)

    block_size = max(1, BLOCK_PAIRS // right.n_rows)
    for start in range(0, left.n_rows, block_size):
        entries = slice(*np.searchsorted(left.row, [start, start + block_size]))
        sizes = n_postings[left.column[entries]]
        matched_postings = postings[
            concat_ranges(posting_offsets[left.column[entries]], sizes)
        ]
        pair_idx = (
            np.repeat((left.row[entries] - start) * right.n_rows, sizes)
            + right.row[matched_postings]
        )
        products = (
            np.repeat(-2 * left.value[entries], sizes) * right.value[matched_postings]
        )
        sq_distances = dense_left[start : start + block_size] @ dense_right.T
        np.add.at(sq_distances.reshape(-1), pair_idx, products)
        yield slice(start, start + block_size), sq_distances


def _dense_columns(matrix: SparseRows, column_mask: np.ndarray) -> np.ndarray:
    dense = np.zeros((matrix.n_rows, column_mask.sum()))
    entry_mask = column_mask[matrix.column]
    dense[
        matrix.row[entry_mask], (np.cumsum(column_mask) - 1)[matrix.column[entry_mask]]
    ] = matrix.value[entry_mask]
    return dense
