"""Prune candidate cells using low-dimensional sketches, before shuffling any full vectors.

A *sketch* is a point's leading principal components plus the norm of its residual, in float32. The
distance between two residuals lies between the difference and the sum of their norms, so sketches
give both lower and upper bounds on a distance. The upper bounds shrink a probe's radius, and its
full vector is sent only to cells with a lower bound within that radius. Results are exact for any
choice of axes; better axes give tighter bounds.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours.dense_kernel import squared_distances
from quillwort.operators.ranking import top_k_per_group
from quillwort.plans.batches import (
    concat_tables,
    get_list_lengths,
    flatten_lists,
    rank_in_runs,
    to_list_array,
    to_matrix,
    find_nonzero_indices,
)
from quillwort.plans.tiles import apply_in_tiles
from quillwort.plans.workspace import store

N_AXES = 31
SAMPLE_POINTS = 2048

# Upper bound on the rounding error of a sketch, relative to its norm.
_ROUNDING = 1e-6
_BOUNDS = "id bigint, cell bigint, home bigint, lower double, uppers array<double>"


def fit_sketch(points: DataFrame) -> Column:
    """Fit principal axes on a bounded sample and return a column with the sketch of ``vec``."""
    sample = to_matrix(
        points.orderBy(F.xxhash64("id")).limit(SAMPLE_POINTS).toArrow()["vec"]
    )
    centre = np.median(sample, axis=0)
    axes = np.linalg.svd((sample - centre).clip(-1e100, 1e100), full_matrices=False).Vh[
        :N_AXES
    ]

    @F.arrow_udf("array<float>")
    def sketch(vectors: pa.Array) -> pa.Array:
        projected = (centred := to_matrix(vectors) - centre) @ axes.T
        sketches = np.column_stack(
            [projected, np.linalg.norm(centred - projected @ axes, axis=1)]
        )
        return to_list_array(
            sketches.astype(np.float32).ravel(), np.full(*sketches.shape)
        )

    return sketch("vec")


def select_candidate_cells(
    probes: DataFrame, items: DataFrame, depth: int
) -> DataFrame:
    """Filter routed probes to the cells that may contain their ``depth`` nearest neighbours.

    In both inputs, ``vec`` must be a sketch. The result has columns ``(id, cell, homes)``.
    """
    bounds = store(
        apply_in_tiles(probes, items, partial(_bounds_in_tile, depth), _BOUNDS)
    )
    upper_bounds = bounds.select("id", F.explode("uppers").alias("radius"))
    radii = top_k_per_group(upper_bounds, ["id"], ["radius"], depth).filter(
        F.col("rank_no") == depth
    )
    candidates = bounds.join(radii, "id", "left").filter(
        "radius IS NULL OR lower <= radius"
    )
    return store(
        candidates.groupBy("id", "cell").agg(F.collect_set("home").alias("homes"))
    )


def _bounds_in_tile(depth: int, probes: pa.Table, items: pa.Table) -> pa.Table:
    """Compute distance bounds for each probe and each cell within the probe's ``bound``.

    Each row holds the minimum lower bound and the ``depth`` smallest upper bounds.
    """
    probe_sketches, item_sketches = (
        to_matrix(side["vec"]).astype(float) for side in (probes, items)
    )
    probe_rows = np.repeat(
        np.arange(probes.num_rows), get_list_lengths(probes["homes"])
    )
    probe_cells = flatten_lists(probes["homes"])
    item_cells = items["home"].to_numpy()
    results = []
    norms = np.linalg.norm(probe_sketches, axis=1)
    bound = probes["bound"].to_numpy()
    for cell in np.intersect1d(item_cells, probe_cells):
        rows = probe_rows[probe_cells == cell]
        members = item_sketches[item_cells == cell]
        error = _ROUNDING * (norms + np.linalg.norm(members, axis=1).max() + _ROUNDING)
        for block, sq_distances in squared_distances(probe_sketches[rows], members):
            probe_idx, member_idx = find_nonzero_indices(
                ~(sq_distances > (bound + error)[rows[block], None] ** 2)
            )
            row, sq_lower = rows[block][probe_idx], sq_distances[
                probe_idx, member_idx
            ].clip(0)
            sq_upper = sq_lower + 4 * probe_sketches[row, -1] * members[member_idx, -1]
            # Replace NaN bounds with 0 and inf so that an overflowed sketch prunes nothing.
            lower = np.fmax(np.sqrt(sq_lower) - error[row], 0)
            upper = np.fmin(np.sqrt(sq_upper) + error[row], np.inf)
            upper = upper[np.lexsort((upper, row))[rank_in_runs(row) < depth]]
            row, starts, counts = np.unique(row, return_index=True, return_counts=True)
            results.append(
                {name: probes[name].take(row) for name in ("id", "cell")}
                | {
                    "home": np.full(len(row), cell),
                    "lower": np.minimum.reduceat(lower, starts),
                }
                | {"uppers": to_list_array(upper, counts.clip(max=depth))}
            )
    return concat_tables(results)
