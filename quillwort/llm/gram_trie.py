"""Prefix tries over ordered n-gram sets, probed to find similar sets.

Each set is stored as a path from its most frequent n-gram to its rarest, so common n-grams lie
near the root and a probe's overlap with them is computed once per subtree. An edge encodes a
*block* of 64 consecutively ranked n-grams as a bit mask. Each node stores the maximum number of
remaining n-grams and the minimum set size of its paths. A subtree is pruned as soon as the current
overlap, plus the smaller remaining count of the two sides, cannot reach the threshold.

Each task holds many small tries, which are built and traversed together, level by level.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from quillwort.llm.text_batches import slices_by_size
from quillwort.plans.batches import concat_ranges

# Maximum number of (probe, node) pairs in the frontier. May be exceeded by one probe's nodes.
MAX_FRONTIER = 1 << 17

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


class _TrieLevel(NamedTuple):
    """The nodes at one depth, sorted by ``parent``. A leaf has an empty mask and a single row."""

    parent: np.ndarray
    block: np.ndarray
    mask: np.ndarray
    most_left: np.ndarray
    least_size: np.ndarray
    first_row: np.ndarray


class NgramTries:
    """One trie per distinct ``tree`` value, indexing the sets of its rows listed in ``items``.

    ``keys`` is the concatenation of all sets, of which row i contributes ``sizes[i]`` entries.
    Rows with the same id contain the same set.
    """

    def __init__(
        self,
        tree: np.ndarray,
        ids: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
        items: np.ndarray,
    ):
        self._tree = np.unique(tree, return_inverse=True)[1]
        self._sizes = sizes
        self._n_items = np.bincount(self._tree[items], minlength=len(tree))
        self.n_visits = 0

        packed_ranks = _rank_shared_ngrams(self._tree, ids, sizes, keys)
        block_starts = np.flatnonzero(np.diff(packed_ranks >> 6, prepend=-1))
        bits = np.uint64(1) << (packed_ranks & 63).view(np.uint64)
        # Edges of all paths, packed as ``row << 32 | block``, after a sentinel that sorts first.
        self._edges = np.append(-1, packed_ranks[block_starts] >> 6)
        self._masks = np.append(
            np.uint64(0), np.bitwise_or.reduceat(bits, block_starts)
        )
        self._n_through = np.append(block_starts, len(packed_ranks))
        self._path_starts = np.searchsorted(
            self._edges, np.arange(len(sizes) + 1) << 32
        )
        self._levels = list(self._grow(items))

    def matches(self, probes: np.ndarray, threshold: Fraction) -> Iterator[Matches]:
        """Yield (probe, item, overlap) for similar items in earlier rows of each probe's trie."""
        for chunk in slices_by_size(self._n_items[self._tree[probes]], MAX_FRONTIER):
            yield from self._walk(probes[chunk], threshold)

    def _grow(self, rows: np.ndarray) -> Iterator[_TrieLevel]:
        parent, edge = self._tree[rows], self._path_starts[rows]
        while len(rows):
            has_ended = edge == self._path_starts[rows + 1]
            edge = edge - has_ended
            # Give each path its own leaf, since identical paths may represent different sets.
            block = np.where(has_ended, rows, self._edges[edge] & 0xFFFFFFFF)
            mask = self._masks[edge] * ~has_ended
            order = np.lexsort((mask, block, parent))
            rows, edge, *node_keys = (
                a[order] for a in (rows, edge, parent, block, mask)
            )
            is_new = np.append(
                True, np.any([a[1:] != a[:-1] for a in node_keys], axis=0)
            )
            node_starts = np.flatnonzero(is_new)
            yield _TrieLevel(
                *(a[node_starts] for a in node_keys),
                np.maximum.reduceat(self._left_after(rows, edge), node_starts),
                np.minimum.reduceat(self._sizes[rows], node_starts),
                np.minimum.reduceat(rows, node_starts),
            )
            active = ~has_ended[order]
            rows, parent, edge = (
                rows[active],
                np.cumsum(is_new)[active] - 1,
                edge[active] + 1,
            )

    def _walk(self, probe: np.ndarray, threshold: Fraction) -> Iterator[Matches]:
        node = self._tree[probe]
        overlap = np.zeros(len(probe), np.int64)
        for level in self._levels:
            first_child = np.searchsorted(level.parent, node)
            n_children = np.searchsorted(level.parent, node, "right") - first_child
            node = concat_ranges(first_child, n_children)
            probe = np.repeat(probe, n_children)
            overlap = np.repeat(overlap, n_children)
            self.n_visits += len(node)

            edge_key = probe << 32 | level.block[node]
            edge = np.searchsorted(self._edges, edge_key, "right") - 1
            block_overlap = np.bitwise_count(self._masks[edge] & level.mask[node])
            overlap += block_overlap * (self._edges[edge] == edge_key)
            max_overlap = overlap + np.minimum(
                self._left_after(probe, edge), level.most_left[node]
            )
            can_match = meets_threshold(
                max_overlap, self._sizes[probe] + level.least_size[node], threshold
            )
            can_match &= level.first_row[node] < probe
            probe = probe[can_match]
            node = node[can_match]
            overlap = overlap[can_match]
            if not len(probe):
                return
            if (is_leaf := level.mask[node] == 0).any():
                yield probe[is_leaf], level.first_row[node[is_leaf]], overlap[is_leaf]

    def _left_after(self, rows: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Return the number of n-grams remaining on each row's path after ``edge``."""
        return self._n_through[self._path_starts[rows + 1] - 1] - self._n_through[edge]


def _rank_shared_ngrams(
    tree: np.ndarray, ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Rank n-grams by descending key within each tree and return sorted ``row << 38 | rank``.

    An n-gram that occurs in only one set of its tree cannot contribute to any overlap. It is
    dropped, so that it neither splits a path nor counts towards a path's remaining n-grams.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((~keys, tree[row]))
    row, keys = row[order], keys[order]
    is_new = np.append(
        True, (keys[1:] != keys[:-1]) | (tree[row[1:]] != tree[row[:-1]])
    )
    starts = np.flatnonzero(is_new)
    ngram_idx = np.cumsum(is_new) - 1
    is_shared = np.minimum.reduceat(ids[row], starts) < np.maximum.reduceat(
        ids[row], starts
    )
    packed_ranks = row << 38 | (np.cumsum(is_shared) - 1)[ngram_idx]
    return np.sort(packed_ranks[is_shared[ngram_idx]])
