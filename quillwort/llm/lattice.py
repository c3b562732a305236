"""Batched Viterbi (max-plus) search for the best segmentation of every prefix of many words.

A path through a word is a sequence of vocabulary pieces. Its weight is the sum of the piece scores
and the weights of the junctions between adjacent pieces. For a unigram model every junction has
weight 0. For byte-pair encoding (BPE) a junction has weight -inf unless encoding the two pieces'
concatenated text yields exactly those two pieces. A sequence is the BPE output if and only if all
its junctions are valid, so exactly one path has a finite weight.

Words are represented as a *forest*: node ``i`` extends the prefix ``parent[i]`` by ``symbol[i]``. A
root is its own parent, and its symbol is ``~piece`` of the preceding piece or ``Vocabulary.start``.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quillwort.plans.batches import get_list_lengths, flatten_lists, to_list_array

SHARED_DEPTH = 16
BLOCK_NODES = 1 << 16
MAX_CACHED_JUNCTIONS = 600_000

Merges = Mapping[tuple[int, int], tuple[float, int]]


class BestPaths(NamedTuple):
    """Each node's best path: its weight, its last piece, and the node where that piece starts."""

    weight: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    is_root: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of pieces on each node's best path."""
        return path_sums(self.start, (~self.is_root).astype(np.int32))

    def backtrace(self, ends: np.ndarray) -> pa.ListArray:
        """Return the pieces on the best path to each node in ``ends``."""
        counts = self.counts()[ends]
        pieces = np.empty(counts.sum(), np.int32)
        positions = np.cumsum(counts)
        while (active := ~self.is_root[ends]).any():
            ends = ends[active]
            positions = positions[active] - 1
            pieces[positions], ends = self.piece[ends], self.start[ends]
        return to_list_array(pieces, counts)


class Vocabulary:
    """A vocabulary of pieces, each defined as a sequence of symbols (ids of atomic pieces).

    ``merges`` maps a pair of pieces to its rank and merged piece. The lowest rank is merged first,
    with ties broken leftmost first. Without ``merges``, segmentation depends only on the scores.
    """

    def __init__(
        self,
        piece_symbols: Mapping[int, Sequence[int]],
        scores: np.ndarray,
        merges: Merges | None,
    ):
        self.start, self._scores = ~len(scores), scores
        self._junctions = _JunctionWeightCache(piece_symbols, merges)
        # Trie of the reversed symbol sequences. State 0 is the root; transition n leads to n + 1.
        transitions, piece_by_state = {}, {}
        for piece, symbols in piece_symbols.items():
            state = 0
            for symbol in reversed(symbols):
                state = transitions.setdefault(
                    symbol << 32 | state, len(transitions) + 1
                )
            piece_by_state[state] = piece
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def best_paths(self, parent: np.ndarray, symbol: np.ndarray) -> BestPaths:
        """Compute the best path to every node, level by level. Ties go to the longer piece."""
        is_root = symbol < 0
        depth = path_sums(parent, (~is_root).astype(np.int32))
        canonical = _deduplicate_prefixes(parent, symbol, depth)
        parent, start = canonical[parent], np.arange(len(parent))
        nodes = np.flatnonzero((canonical == start) & ~is_root)
        nodes = nodes[np.argsort(depth[nodes], kind="stable")]
        weight = np.where(is_root, 0, -np.inf)
        piece = ~np.where(is_root, symbol, self.start)

        get_junction_weight = self._junctions.__getitem__
        for offset in range(0, len(nodes), BLOCK_NODES):
            edges = self._pieces_ending_at(
                nodes[offset : offset + BLOCK_NODES], parent, symbol
            )
            edges = edges[:, np.argsort(depth[edges[0]], kind="stable")]
            level_bounds = np.flatnonzero(
                np.diff(depth[edges[0]], prepend=-1, append=-1)
            )
            for low, high in pairwise(level_bounds.tolist()):
                dst, src, edge_piece = edges[:, low:high]
                junction_weights = np.fromiter(
                    map(get_junction_weight, (piece[src] << 32 | edge_piece).tolist()),
                    float,
                )
                path_weight = weight[src] + junction_weights + self._scores[edge_piece]
                np.maximum.at(weight, dst, path_weight)
                best = np.flatnonzero(path_weight == weight[dst])
                piece[dst[best]], start[dst[best]] = edge_piece[best], src[best]
        return BestPaths(weight[canonical], piece[canonical], start[canonical], is_root)

    def _pieces_ending_at(
        self, ends: np.ndarray, parent: np.ndarray, symbol: np.ndarray
    ) -> np.ndarray:
        """Return rows of end node, start node and piece for all matching pieces, shortest first."""
        node = ends
        state = np.zeros(len(ends), np.int64)
        matches = []
        while len(ends):
            state = self._steps.get_indexer(symbol[node] << 32 | state) + 1
            active = np.flatnonzero(state)
            ends = ends[active]
            node = parent[node[active]]
            state = state[active]
            piece = self._piece_at[state]
            matches.append(np.stack([ends, node, piece]).compress(piece >= 0, axis=1))
        return np.hstack(matches)


def path_sums(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` from each node up to its root by pointer doubling. Root values must be 0."""
    while not np.array_equal(grandparent := parent[parent], parent):
        values = values + values[parent]
        parent = grandparent
    return values


def expand_nodes(
    parent: np.ndarray, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each node into a chain with one node per element of its non-empty list.

    Return the new parent array, the flattened values and the last node of each chain.
    """
    lengths = get_list_lengths(lists)
    ends = np.cumsum(lengths) - 1
    new_parent = np.arange(-1, ends[-1])
    new_parent[ends - lengths + 1] = ends[parent]
    return new_parent, flatten_lists(lists).astype(np.int64), ends


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _deduplicate_prefixes(
    parent: np.ndarray, symbol: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Map nodes with the same prefix to one canonical node, for depths under ``SHARED_DEPTH``."""
    canonical = np.arange(len(parent))
    capped_depth = np.minimum(depth, SHARED_DEPTH).astype(np.uint8)
    levels = np.split(
        np.argsort(capped_depth, kind="stable"), np.cumsum(np.bincount(capped_depth))
    )
    for level_idx, level in enumerate(levels[:SHARED_DEPTH]):
        canonical_parent = canonical[parent[level]] if level_idx else 0
        codes, uniques = pd.factorize(symbol[level] * len(parent) + canonical_parent)
        node_by_code = np.empty(len(uniques), np.int64)
        node_by_code[codes] = level
        canonical[level] = node_by_code[codes]
    return canonical


class _JunctionWeightCache(dict):
    """Cache of junction weights, keyed by ``left << 32 | right`` and computed on first access."""

    def __init__(
        self, piece_symbols: Mapping[int, Sequence[int]], merges: Merges | None
    ):
        self._spellings = piece_symbols
        self._merges = merges
        self._histories = {}

    def __missing__(self, pair: int) -> float:
        if len(self) >= MAX_CACHED_JUNCTIONS:
            self.clear()
        is_valid = self._merges is None or self._holds(pair >> 32, pair & 0xFFFFFFFF)
        weight = self[pair] = 0.0 if is_valid else -math.inf
        return weight

    def _holds(self, left: int, right: int) -> bool:
        """Replay both pieces' merges and check that no merge across the junction takes priority."""
        right_history = self._history(right)
        if right_history[-1][1] != right:
            return False
        if left not in self._spellings:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                left_history[i],
                right_history[j],
            )
            cross_merge = self._merges.get((left_edge, right_edge))
            if (
                cross_merge
                and cross_merge[0] < left_rank
                and cross_merge[0] <= right_rank
            ):
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[float, int, int]]:
        """Return the merge steps for the piece's symbols in isolation.

        Each step holds the merge's rank, and the first and last pieces before that merge.
        """
        if piece not in self._histories:
            parts, steps = list(self._spellings[piece]), []
            while candidates := [
                (self._merges[pair][0], pos, self._merges[pair][1])
                for pos, pair in enumerate(pairwise(parts))
                if pair in self._merges
            ]:
                rank, pos, merged = min(candidates)
                steps.append((rank, parts[0], parts[-1]))
                parts[pos : pos + 2] = [merged]
            self._histories[piece] = [*steps, (math.inf, parts[0], parts[-1])]
        return self._histories[piece]
