"""Filter the :mod:`word_lists` of a large tile with matrix products before comparing any pairs.

Words are assigned round-robin to a few groups, and a vector's *sketch* is its norm per group. By
Cauchy-Schwarz, the dot product of two sketches is an upper bound on that of their vectors. A pair
only has to be found in the posting list of its first shared word, so lists are processed from the
last word to the first and the sketches are updated incrementally. The long posting lists of
low-weight words are therefore filtered with nearly exact sketches.

Sketches only prune pairs. Distances for the remaining pairs use the full vectors, in float64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwort.operators.neighbours import list_walk
from quillwort.operators.neighbours.sparse_kernel import DECIMALS, DISTANCE_TOLERANCE
from quillwort.plans.batches import (
    SparseRows,
    concat_ranges,
    find_split_indices,
    get_list_lengths,
    flatten_lists,
    rank_in_runs,
)

GROUPS = 190
STEP_READERS = 128
# Comparing more words per step makes the arrays too large for the CPU cache.
STEP_WORDS = 1 << 14
MAX_WAITING_PAIRS = 1 << 22
# Well above the relative error of a float32 dot product of two sketches.
MARGIN = 1e-4
# Screening only pays off if at most these multiples of a tile's pairs are checked and pass.
MAX_LISTED, MAX_PASSED = 2, 1 / 64


def screen_tile(left: pa.Table, right: pa.Table | None, k: int) -> pa.Table | None:
    """Return the ``k`` nearest documents in each query's radius, or None if screening is too slow.

    Each block probes the other's posting lists. If ``right`` is None, ``left`` probes its own.
    """
    left_block = _VectorBlock(left)
    right_block = left_block if right is None else _VectorBlock(right)
    directions = [(left_block, right_block)]
    results = []
    if right_block is not left_block and left["is_document"][0].as_py():
        directions.append((right_block, left_block))
    for queries, docs in directions:
        if (
            np.isinf(queries.radius).any()
            or (nearest := _PostingListScreen(queries, docs).nearest(k)) is None
        ):
            return None
        results.append(nearest)
    return pa.concat_tables(results)


class _VectorBlock:
    """The sparse vectors on one side of a tile.

    For each entry, ``before`` is the squared prefix norm and ``rest`` is the suffix norm.
    """

    def __init__(self, table: pa.Table):
        self.table = table
        self.lengths = get_list_lengths(table["words"])
        self.vectors = SparseRows.from_lists(table["words"], table["weights"])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.before = flatten_lists(table["before"])
        self.radius = table["radius"].to_numpy()
        self.squares = self.before[self.starts + self.lengths - 1]
        self.rest = np.sqrt(self.squares.repeat(self.lengths) - self.before)
        self.last_word = int(self.vectors.column[-1])
        band = self.band(self.vectors.column).astype(
            np.min_scalar_type(self.last_word // GROUPS)
        )
        self.bands = np.split(
            np.argsort(band, kind="stable"), np.cumsum(np.bincount(band))[:-1]
        )

    def band(self, word: np.ndarray) -> np.ndarray:
        """Return each word's band: a run of ``GROUPS`` words, numbered from the last word."""
        return (self.last_word - word) // GROUPS

    def sketches(self, *columns: np.ndarray | int) -> Iterator[np.ndarray]:
        """Yield the sketches after adding each band, with the fixed ``columns`` appended."""
        sketches = np.zeros((self.vectors.n_rows, GROUPS + len(columns)), np.float32)
        for col_idx, column in enumerate(columns, GROUPS):
            sketches[:, col_idx] = column
        for entries in self.bands:
            row, word, weight = (field.take(entries) for field in self.vectors[1:])
            flat_idx = row * sketches.shape[1] + word % GROUPS
            norms = np.sqrt(
                np.square(sketches.take(flat_idx), dtype=np.float64) + weight**2
            )
            # Round up so that errors accumulated across bands cannot underestimate a norm.
            sketches.put(flat_idx, norms * (1 + 2.0**-23))
            yield sketches


class _PostingListScreen:
    """Screens a block of queries with finite radii against another block's or its own postings.

    Each step compares a batch of queries with the longest prefix of one posting list that any of
    them needs.
    """

    def __init__(self, queries: _VectorBlock, docs: _VectorBlock):
        self._asking = queries
        self._held = docs
        self._limit = queries.radius**2 + DISTANCE_TOLERANCE
        probes, cutoff_keys, postings, posting_keys = self._in_list_order()
        word = queries.vectors.column[probes]
        first = np.searchsorted(posting_keys, np.arange(docs.last_word + 1))[word]
        end = np.searchsorted(posting_keys, cutoff_keys, "right")
        probes, word, first, end = (
            field[end > first] for field in (probes, word, first, end)
        )
        self._readers = queries.vectors.row[probes]
        self._postings = docs.vectors.row[postings]
        splits = np.append(
            np.flatnonzero(rank_in_runs(word) % STEP_READERS == 0), len(word)
        )
        start, stop = splits[:-1], splits[1:]
        self._steps = np.column_stack([start, stop, first[start], end[stop - 1]])
        self._band = queries.band(word[start])
        self._n_listed = (stop - start) @ (end[stop - 1] - first[start])

    def nearest(self, k: int) -> pa.Table | None:
        """Return the :func:`screen_tile` result for this direction."""
        queries = self._asking.table
        docs = self._held.table
        n_pairs = queries.num_rows * docs.num_rows
        n_passed = 0
        if self._n_listed > MAX_LISTED * n_pairs:
            return None
        tie_order = np.argsort(
            pc.sort_indices(docs, [("name", "descending"), ("id", "ascending")])
        )
        top_pairs = np.zeros(0, np.int64)
        distance = np.zeros(0)
        for pairs in self._candidates():
            if (n_passed := n_passed + len(pairs)) > MAX_PASSED * n_pairs:
                return None
            row, other = np.divmod(pairs, docs.num_rows)
            batch_distance = self._distances(row, other)
            in_radius = batch_distance <= self._asking.radius[row]
            if self._asking is self._held:
                in_radius &= row != other
            top_pairs, unique_idx = np.unique(
                np.append(top_pairs, pairs[in_radius]), return_index=True
            )
            distance = np.append(distance, batch_distance[in_radius])[unique_idx]
            row, other = np.divmod(top_pairs, docs.num_rows)
            top_idx = np.lexsort((tie_order[other], distance, row))[
                rank_in_runs(row) < k
            ]
            top_pairs = top_pairs[top_idx]
            distance = distance[top_idx]
        row, other = np.divmod(top_pairs, docs.num_rows)
        id_columns = {"query": queries["id"].take(row), "id": docs["id"].take(other)}
        return pa.table(
            id_columns | {"name": docs["name"].take(other), "distance": distance}
        )

    def _in_list_order(self) -> tuple[np.ndarray, ...]:
        """Return the probe entries, their cutoff keys, the postings and their keys, sorted by key.

        For any ``excess >= radius^2 - |a|^2``, the posting list bound gives ``|b|^2 <= excess`` or

            (|b|^2 - excess) / rest(b) <= max_rest - excess / max_rest,

        where ``max_rest = rest(a) + sqrt(radius^2 - before(a))``. The left side is a document's
        sort key within a posting list, and the right side is a query's cutoff.
        """
        queries, docs = self._asking, self._held
        excess = (self._limit - queries.squares).max(initial=0)
        slack = self._limit.repeat(queries.lengths) - queries.before
        probes = np.flatnonzero(slack > 0)
        max_rest = queries.rest[probes] + np.sqrt(slack[probes])
        word = queries.vectors.column[probes]
        cutoff_keys = _composite_sort_keys(word, max_rest**2 - excess, max_rest)
        numerator = (docs.squares - excess).repeat(docs.lengths)
        posting_keys = _composite_sort_keys(docs.vectors.column, numerator, docs.rest)
        max_cutoff = np.full(docs.last_word + 1, -1.0)
        np.maximum.at(max_cutoff, word, cutoff_keys)
        postings = np.flatnonzero(posting_keys <= max_cutoff.take(docs.vectors.column))
        postings = postings[np.argsort(posting_keys[postings])]
        order = np.argsort(cutoff_keys)
        return probes[order], cutoff_keys[order], postings, posting_keys[postings]

    def _candidates(self) -> Iterator[np.ndarray]:
        """Yield sorted batches of candidate pairs, as flat indices into the all-pairs matrix."""
        queries = self._asking
        docs = self._held
        pending = []
        n_pending = 0
        slack = self._limit * (1 + MARGIN) - queries.squares * (1 - MARGIN)
        # With two extra columns, a dot product is negative only if the distance exceeds the radius.
        sketch_pairs = zip(
            queries.sketches(slack / 2, 1),
            docs.sketches(1, docs.squares * (MARGIN - 1) / 2),
        )
        for band, (left, right) in enumerate(sketch_pairs):
            for start, stop, first, end in self._steps[self._band == band].tolist():
                query_rows = self._readers[start:stop]
                doc_rows = self._postings[first:end]
                products = left.take(query_rows, 0) @ right.take(doc_rows, 0).T
                if len(passed := (products.ravel() >= 0).nonzero()[0]):
                    query_idx, doc_idx = np.divmod(passed, end - first)
                    pending.append(
                        query_rows[query_idx] * len(right) + doc_rows[doc_idx]
                    )
                    n_pending += len(passed)
                if n_pending >= MAX_WAITING_PAIRS:
                    yield _sorted_unique(pending)
                    pending, n_pending = [], 0
        if pending:
            yield _sorted_unique(pending)

    def _distances(self, row: np.ndarray, other: np.ndarray) -> np.ndarray:
        queries = self._asking
        docs = self._held
        n_words = self._held.last_word + 1
        batch_size = max(1, list_walk.DENSE_WEIGHTS // n_words)
        dots = np.empty(len(row))
        for batch in np.split(
            np.arange(len(row)), np.flatnonzero(np.diff(row // batch_size)) + 1
        ):
            dense = list_walk.DenseRows(
                queries.vectors, row[batch[0]], row[batch[-1]] + 1, n_words
            )
            splits = find_split_indices(docs.lengths[other[batch]], STEP_WORDS)
            for chunk in np.split(batch, splits):
                sizes = docs.lengths[other[chunk]]
                entries = concat_ranges(docs.starts[other[chunk]], sizes)
                products = dense.weights(
                    row[chunk], sizes, docs.vectors.column.take(entries)
                )
                products *= docs.vectors.value.take(entries)
                dots[chunk] = np.add.reduceat(products, np.cumsum(sizes) - sizes)
        sq_distances = queries.squares[row] + docs.squares[other] - 2 * dots
        return np.sqrt(sq_distances.clip(0)).round(DECIMALS)


def _composite_sort_keys(
    word: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Return scalar keys that sort by word, then by ``numerator / denominator`` clipped at 0."""
    numerator = numerator.clip(0)
    return word + numerator / (2 * (numerator + denominator)).clip(np.finfo(float).tiny)


def _sorted_unique(parts: list[np.ndarray]) -> np.ndarray:
    ordered = np.sort(np.concatenate(parts))
    return ordered[np.diff(ordered, prepend=-1) > 0]
