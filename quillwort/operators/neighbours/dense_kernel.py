"""Euclidean distances within one tile of dense vectors, and between vectors and pivots."""

import math
from collections.abc import Iterator

import numpy as np

from quillwort.plans.batches import rank_in_runs

BLOCK_PAIRS = 1 << 18

# Upper bound on the relative rounding error of a squared distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-12


def nearest_distances(probes: np.ndarray, items: np.ndarray, k: int) -> np.ndarray:
    """Return each probe's ascending distances to its ``k`` nearest items, or to all if fewer.

    Dot products only select candidates, whose distances are recomputed from coordinate differences.
    If the candidates might have missed an item, the probe falls back to a brute-force comparison
    with all items, also using differences.
    """
    items = _limit_duplicates(items, k)
    n_candidates = min(k + 1, len(items))
    distances = []
    for block, lower_bounds in squared_distances(probes, items, -_ROUNDING_TOLERANCE):
        candidates = np.argpartition(lower_bounds, n_candidates - 1, axis=1)[
            :, :n_candidates
        ]
        sq_dists = np.sort(_squared_norms(items[candidates] - probes[block, None]))[
            :, :k
        ]
        cutoff = np.take_along_axis(lower_bounds, candidates[:, -1:], axis=1)[
            :, 0
        ].clip(0)
        for row in np.flatnonzero(
            ~(sq_dists[:, -1] <= cutoff) & (n_candidates < len(items))
        ):
            sq_dists[row] = np.sort(_squared_norms(items - probes[block][row]))[:k]
        distances.append(np.sqrt(sq_dists))
    return np.vstack(distances)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot and an upper bound on its ``k``-th pivot distance."""
    pivot_ids = np.empty(len(vectors), np.int64)
    radii = np.full(len(vectors), np.inf)
    for block, upper_bounds in squared_distances(vectors, pivots, _ROUNDING_TOLERANCE):
        pivot_ids[block] = upper_bounds.argmin(axis=1)
        if k <= len(pivots):
            radii[block] = np.sqrt(np.partition(upper_bounds, k - 1, axis=1)[:, k - 1])
    return pivot_ids, radii


def cells_within_radius(
    vectors: np.ndarray, radii: np.ndarray, pivots: np.ndarray, limit: int | None
) -> np.ndarray:
    """Return a mask of the pivots whose Voronoi cell may lie within each vector's radius.

    Cells are pruned by the distance to the hyperplane bisecting their pivot and the vector's
    nearest pivot. A vector with a finite radius keeps only its ``limit`` nearest pivots.
    """
    mask = np.empty((len(vectors), len(pivots)), bool)
    for block, sq_dists in squared_distances(vectors, pivots):
        pivot_ids, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
        pivot_sq_dists = np.vstack(
            [
                s
                for _, s in squared_distances(
                    pivots[pivot_ids], pivots, _ROUNDING_TOLERANCE
                )
            ]
        )
        radius = radii[block, None]
        excess = sq_dists - sq_dists.min(axis=1, keepdims=True)
        tolerance = (
            100
            * _ROUNDING_TOLERANCE
            * (sq_dists.max(axis=1, keepdims=True) + radius**2)
        )
        with np.errstate(invalid="ignore"):
            mask[block] = ~(
                excess > 2 * np.sqrt(pivot_sq_dists)[inverse] * radius + tolerance
            )
        if limit and limit < len(pivots):
            cutoff = np.partition(excess, limit - 1, axis=1)[:, [limit - 1]]
            mask[block] &= (excess <= cutoff) | np.isinf(radius)
    return mask


def squared_distances(
    probes: np.ndarray, items: np.ndarray, relative_error: float = 0.0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances to all items by probe block, biased by ``relative_error``.

    A negative bias gives a safe lower bound, and a positive one a safe upper bound.
    """
    centre = np.median(items[:: math.ceil(len(items) / 16)], axis=0)
    items = items - centre
    item_sq_norms = (1 + relative_error) * _squared_norms(items)
    block_size = max(1, BLOCK_PAIRS // max(len(items), 1024))
    for block in (
        slice(start, start + block_size) for start in range(0, len(probes), block_size)
    ):
        centred_probes = probes[block] - centre
        sq_dists = (-2 * centred_probes) @ items.T
        sq_dists += item_sq_norms
        sq_dists += (1 + relative_error) * _squared_norms(centred_probes)[:, None]
        yield block, sq_dists


def _limit_duplicates(items: np.ndarray, max_copies: int) -> np.ndarray:
    """Keep at most ``max_copies`` of each vector; further copies cannot be among the nearest."""
    row_bytes = np.ascontiguousarray(items).view(f"V{items[0].nbytes}").ravel()
    order = np.argsort(row_bytes)
    return items[order[rank_in_runs(row_bytes[order]) < max_copies]]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
