"""Traverse the :mod:`word_lists` of one tile, shrinking each search radius as neighbours are found.

Queries read their posting lists in windows of growing size. Each neighbour found may shrink a
radius, which reduces how far that query reads and how many pairs pass the distance bound.

Each pair is compared once in the whole search: at its first shared word, from the side with the
larger initial radius. The distance is then used to update the top-k of both sides.

A query whose posting lists cover much of a large tile skips the traversal. A brute-force matrix
product with all documents is cheaper in that case, and the query keeps only the pairs that it
would have been responsible for comparing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwort.operators.neighbours.sparse_kernel import (
    DECIMALS,
    DISTANCE_TOLERANCE,
    squared_distances,
)
from quillwort.plans.batches import (
    SparseRows,
    concat_ranges,
    find_split_indices,
    get_list_lengths,
    rank_in_runs,
    find_nonzero_indices,
)

FIRST_STRETCH, STRETCH_GROWTH = 32, 4
# Limits on the size of the dense query matrix and on the number of word lookups per step.
DENSE_WEIGHTS = 1 << 22
STEP_WORDS = 1 << 22
# More pairs per step make the arrays too large for the CPU cache.
STEP_PAIRS = 1 << 12
# With at least this many documents, a query does a full scan if its postings exceed this fraction.
MIN_SCANNED_DOCUMENTS = 4096
MAX_WALKED_SHARE = 1 / 8


def walk_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest documents found within the radius of each query in the tile."""
    tile = tile.sort_by([("name", "descending"), ("id", "ascending")])
    row, other, distance = _Walk(tile, k).run()
    id_columns = {"query": tile["id"].take(row), "id": tile["id"].take(other)}
    return pa.table(
        id_columns | {"name": tile["name"].take(other), "distance": distance}
    )


class _TopKNeighbours:
    """Each row's running top-k neighbours and search radius. Ties go to the lower row index."""

    def __init__(self, radius: np.ndarray, k: int):
        self.radius = radius.copy()
        self.distance = np.full((len(radius), k), np.inf)
        self.other = np.zeros((len(radius), k), np.int64)

    def offer(self, row: np.ndarray, other: np.ndarray, distance: np.ndarray) -> None:
        in_radius = distance <= self.radius[row]
        k = self.other.shape[1]
        rows = np.unique(row[in_radius])
        row = np.append(rows.repeat(k), row[in_radius])
        other = np.append(self.other[rows], other[in_radius])
        distance = np.append(self.distance[rows], distance[in_radius])
        order = np.lexsort((other, distance, row))
        top_idx = order[rank_in_runs(row[order]) < k].reshape(-1, k)
        self.distance[rows], self.other[rows] = distance[top_idx], other[top_idx]
        self.radius[rows] = np.minimum(
            self.radius[rows], self.distance[rows, -1] + DISTANCE_TOLERANCE
        )


class DenseRows:
    """A range of sparse rows as a dense matrix over only the words they use, to fit in cache."""

    def __init__(self, vectors: SparseRows, first: int, stop: int, n_words: int):
        entries = slice(*np.searchsorted(vectors.row, [first, stop]))
        used_words = np.unique(vectors.column[entries])
        # All other words map to column 0, which is all zeros.
        self._first = first
        self._width = len(used_words) + 1
        self._column = np.zeros(n_words, np.intp)
        self._column[used_words] = np.arange(1, self._width)
        self._weights = np.zeros((min(stop, vectors.n_rows) - first) * self._width)
        self._weights[self._cells(vectors.row[entries], 1, vectors.column[entries])] = (
            vectors.value[entries]
        )

    def weights(
        self, row: np.ndarray, sizes: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Look up the weights of ``words``, using ``row[i]`` for the next ``sizes[i]`` of them."""
        return self._weights.take(self._cells(row, sizes, words))

    def _cells(
        self, row: np.ndarray, sizes: np.ndarray | int, words: np.ndarray
    ) -> np.ndarray:
        flat_idx = self._column.take(words)
        flat_idx += ((row - self._first) * self._width).repeat(sizes)
        return flat_idx


class _Walk:
    """Posting list traversal for one tile. Off the diagonal, each block probes the other's lists."""

    def __init__(self, tile: pa.Table, k: int):
        self._table = pa.table({"indices": tile["words"], "weights": tile["weights"]})
        self._vectors = SparseRows.from_lists(tile["words"], tile["weights"])
        self._starts = np.append(0, np.cumsum(get_list_lengths(tile["words"])))
        self._longest = np.diff(self._starts).max()
        self._squares = self._vectors.row_sums(self._vectors.value**2)
        self._first_radius = tile["radius"].to_numpy()
        self._precedence = np.argsort(
            np.lexsort((tile["id"].to_numpy(), self._first_radius))
        )
        self._nearest = _TopKNeighbours(self._first_radius, k)

        self._row = np.repeat(
            np.arange(tile.num_rows), get_list_lengths(tile["listed"])
        )
        fields = pc.list_flatten(tile["listed"]).flatten()
        self._at, self._before, self._rest, is_probe = (
            field.to_numpy() for field in fields
        )
        word = self._vectors.column[self._starts[self._row] + self._at]
        self._is_high = is_high = tile["is_high"].to_numpy()
        self._list = 2 * word + (is_high[self._row] ^ (is_probe & is_high.any()))
        # Complex numbers sort by real part first, so ``list + before * 1j`` is a composite key.
        keys = self._list + 1j * self._before
        postings = np.flatnonzero(~is_probe)
        self._readers = np.flatnonzero(is_probe)
        self._postings = postings[np.argsort(keys[postings])]
        self._keys = keys[self._postings]
        self._documents = np.unique(self._row[postings])
        # Store in posting list order so that each window is contiguous in memory.
        fields = self._row, self._at, self._before, self._rest
        self._posted = [field[self._postings] for field in fields]

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the row, neighbour and distance of each top-k pair."""
        probes = self._readers
        n_words = self._vectors.column.max() + 1
        probe_lengths = self._ends(probes) - np.searchsorted(
            self._keys, self._list[probes]
        )
        n_postings = np.bincount(
            self._row[probes], probe_lengths.clip(0), self._vectors.n_rows
        )
        for side in (False, True):
            documents = self._documents[self._is_high[self._documents] == side]
            should_scan = n_postings > MAX_WALKED_SHARE * len(documents)
            should_scan &= self._is_high == (side ^ self._is_high.any())
            if len(documents) >= MIN_SCANNED_DOCUMENTS and should_scan.any():
                self._scan(np.flatnonzero(should_scan), documents)
                probes = probes[~should_scan[self._row[probes]]]

        batch_size = max(1, DENSE_WEIGHTS // n_words)
        probe_rows = self._row[probes]
        for first in np.unique(probe_rows // batch_size) * batch_size:
            dense = DenseRows(self._vectors, first, first + batch_size, n_words)
            probe_range = np.searchsorted(probe_rows, [first, first + batch_size])
            self._read_lists(probes[slice(*probe_range)], dense)
        filled_idx = np.nonzero(np.isfinite(self._nearest.distance))
        return (
            filled_idx[0],
            self._nearest.other[filled_idx],
            self._nearest.distance[filled_idx],
        )

    def _scan(self, rows: np.ndarray, documents: np.ndarray) -> None:
        radius = self._nearest.radius
        k = self._nearest.other.shape[1]
        for block, sq_distances in squared_distances(
            *map(self._table.take, (rows, documents))
        ):
            query_radius = radius[rows[block]]
            doc_radius = radius[documents]
            in_radius = (
                sq_distances <= (query_radius[:, None] + DISTANCE_TOLERANCE) ** 2
            )
            # Keep the k + 1 nearest, since one of them may be the row itself.
            for query_idx in np.flatnonzero(
                in_radius.sum(axis=1, dtype=np.int32) > 8 * k
            ):
                limit = np.sqrt(
                    max(
                        np.partition(sq_distances[query_idx, in_radius[query_idx]], k)[
                            k
                        ],
                        0,
                    )
                )
                in_radius[query_idx] = (
                    sq_distances[query_idx] <= (limit + DISTANCE_TOLERANCE) ** 2
                )
            if doc_radius.max() >= 0:
                in_radius |= sq_distances <= (doc_radius + DISTANCE_TOLERANCE) ** 2
            query_idx, doc_idx = find_nonzero_indices(in_radius)
            row = rows[block][query_idx]
            other = documents[doc_idx]
            distance = np.sqrt(sq_distances[query_idx, doc_idx].clip(0)).round(DECIMALS)
            owns_pair = self._precedence[row] > self._precedence[other]
            self._offer(row[owns_pair], other[owns_pair], distance[owns_pair])

    def _offer(self, row: np.ndarray, other: np.ndarray, distance: np.ndarray) -> None:
        self._nearest.offer(
            np.append(row, other), np.append(other, row), np.tile(distance, 2)
        )

    def _read_lists(self, probes: np.ndarray, dense: DenseRows) -> None:
        position = np.searchsorted(self._keys, self._list[probes])
        window_size = FIRST_STRETCH
        max_pairs = min(max(1, STEP_WORDS // self._longest), STEP_PAIRS)
        while len(probes):
            sizes = (self._ends(probes) - position).clip(0, window_size)
            for chunk in np.split(
                np.arange(len(sizes)), find_split_indices(sizes, max_pairs)
            ):
                posting_idx = concat_ranges(position[chunk], sizes[chunk])
                self._meet(probes[chunk].repeat(sizes[chunk]), posting_idx, dense)
            has_more = sizes == window_size
            probes = probes[has_more]
            position = position[has_more] + window_size
            window_size *= STRETCH_GROWTH

    def _ends(self, probes: np.ndarray) -> np.ndarray:
        """Return each probe's end offset, past which no posting can improve either side's top-k."""
        row = self._row[probes]
        radius = self._nearest.radius
        doc_radius = np.minimum(
            self._first_radius[row], radius[self._documents].max(initial=0)
        )
        keys = self._list[probes].astype(complex)
        keys.imag = np.maximum(radius[row], doc_radius) ** 2 - self._before[probes]
        return np.searchsorted(self._keys, keys, "right")

    def _meet(
        self, probes: np.ndarray, posting_idx: np.ndarray, dense: DenseRows
    ) -> None:
        other, at, before, rest = (field.take(posting_idx) for field in self._posted)
        row, radius = self._row[probes], self._nearest.radius
        lower_bound = self._before[probes] + before + (self._rest[probes] - rest) ** 2
        is_candidate = (
            lower_bound
            <= np.maximum(radius[row], radius[other]) ** 2 + DISTANCE_TOLERANCE
        )
        is_candidate &= self._precedence[row] > self._precedence[other]
        row, other, at = (field.compress(is_candidate) for field in (row, other, at))

        prefix_words = self._vectors.column.take(concat_ranges(self._starts[other], at))
        shared_idx = np.flatnonzero(dense.weights(row, at, prefix_words))
        is_first_match = np.ones(len(row), bool)
        is_first_match[np.searchsorted(np.cumsum(at), shared_idx, "right")] = False
        row, other, at = (field.compress(is_first_match) for field in (row, other, at))
        self._offer(row, other, self._distances(dense, row, other, at))

    def _distances(
        self, dense: DenseRows, row: np.ndarray, other: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Compute distances for pairs that share no word before offset ``at`` in ``other``."""
        sizes = self._starts[other + 1] - self._starts[other] - at
        entries = concat_ranges(self._starts[other] + at, sizes)
        products = dense.weights(row, sizes, self._vectors.column.take(entries))
        products *= self._vectors.value.take(entries)
        dots = np.add.reduceat(products, np.cumsum(sizes) - sizes)
        sq_distances = self._squares[row] + self._squares[other] - 2 * dots
        return np.sqrt(sq_distances.clip(0)).round(DECIMALS)
