"""Partition dense vectors ``(id, vec)`` into small Voronoi cells around sampled pivots.

Each point is assigned to its nearest pivot (Lu et al., VLDB 2012). The top-level pivots are few
enough to broadcast. If the cells are still too large, each is subdivided with its own pivots, level
by level, and those pivots stay in DataFrames. Cell size therefore stays constant as the data grows,
at the cost of one more level per factor of ``FAN_OUT``. Neighbouring cells form a *pack* of about
one tile, so a probe is shuffled once per pack regardless of how many of its cells it searches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours.dense_kernel import (
    cells_within_radius,
    nearest_pivots,
)
from quillwort.operators.ranking import top_k_per_group
from quillwort.plans.batches import to_list_array, to_matrix
from quillwort.plans.tiles import Kernel, apply_in_tiles, fits_one_tile
from quillwort.plans.workspace import materialize

POINTS_PER_CELL = 512
CELLS_PER_PACK = 16
# A cell's pivots must fit into one tile, and be few enough for a map-side top-k.
FAN_OUT = 1000

_ROUTED = (
    "id bigint, vec array<double>, bound double, "
    "packs array<struct<pack: bigint, homes: array<bigint>>>"
)


class PivotTree:
    """An index that assigns points to cells and routes probes to nearby cells.

    ``members`` holds the assignments as ``(id, vec, bound, pack, cell)``. At least ``n_near``
    points lie within a member's ``bound``, which may be infinite.
    """

    def __init__(self, points: DataFrame, n_points: int, n_near: int):
        n_cells = math.ceil(n_points / POINTS_PER_CELL)
        n_levels = max(1, math.ceil(math.log(n_cells, FAN_OUT)))
        # Sample by a hash scaled to [0, 1] so that the pivots do not depend on row order.
        sample_key = F.xxhash64("id", F.lit("pivot")) / 2.0**64 + 0.5
        self.members = points.withColumn("bound", F.lit(math.inf))
        self._n_points = n_points
        self._levels: list[Broadcast | DataFrame] = []
        for level in range(1, n_levels + 1):
            n_pivots = round(n_cells ** (level / n_levels))
            if level == 1:
                candidates = points.filter(sample_key < (2 * n_pivots + 100) / n_points)
                root_pivots = candidates.orderBy(sample_key).limit(n_pivots).toArrow()
                pivots = points.sparkSession.sparkContext.broadcast(root_pivots)
            else:
                ranked = top_k_per_group(
                    self.members.drop("vec"), ["cell"], [sample_key], FAN_OUT
                )
                sampled = ranked.filter(
                    (F.col("rank_no") == 1) | (sample_key < n_pivots / n_points)
                )
                pivots = materialize(self.members.join(sampled, "id", "left_semi"))
            self._levels.append(pivots)
            self.members = _explode_cells(
                self._descend(self.members, pivots, partial(_assign_to_cells, n_near))
            )

    @property
    def n_packs(self) -> float:
        """The approximate number of packs."""
        return self._n_points / POINTS_PER_CELL / CELLS_PER_PACK

    def route(
        self,
        probes: DataFrame,
        ratio: float,
        n_cells: int | None,
        vec: Column | None = None,
    ) -> DataFrame:
        """Return one row per probe and pack (as ``cell``), with the cells to search in ``homes``.

        A cell is included if it is closer than the probe's ``bound`` divided by ``ratio``. If
        ``n_cells`` is set, a probe follows only its nearest :meth:`branches` at each level. If
        ``vec`` is set, it replaces the probe's vector in the output.
        """
        kernel = partial(_route_probes, ratio, n_cells and self.branches(n_cells))
        for pivots in self._levels[:-1]:
            probes = _explode_cells(self._descend(probes, pivots, kernel))
        routed = self._descend(probes, self._levels[-1], kernel)
        routed = routed if vec is None else routed.withColumn("vec", vec)
        return _explode_packs(routed).withColumnRenamed("pack", "cell")

    def branches(self, n_cells: int) -> int:
        """Return the number of pivots to follow per level to reach about ``n_cells`` cells."""
        return math.ceil(n_cells ** (1 / len(self._levels)))

    def _descend(
        self, rows: DataFrame, pivots: Broadcast | DataFrame, kernel: Kernel
    ) -> DataFrame:
        def route_at_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from kernel(pa.table(batch), pivots.value).to_batches()

        if isinstance(pivots, Broadcast):
            routed = rows.mapInArrow(route_at_root, _ROUTED)
        else:
            routed = apply_in_tiles(rows, pivots, kernel, _ROUTED)
        return routed if fits_one_tile(self._n_points) else materialize(routed)


def _explode_packs(routed: DataFrame) -> DataFrame:
    return routed.select("id", "vec", "bound", F.inline("packs"))


def _explode_cells(routed: DataFrame) -> DataFrame:
    return _explode_packs(routed).withColumn("cell", F.explode("homes")).drop("homes")


def _assign_to_cells(n_near: int, points: pa.Table, pivots: pa.Table) -> pa.Table:
    cells, centres = _deduplicate_pivots(pivots)
    pivot_idx, bounds = nearest_pivots(to_matrix(points["vec"]), centres, n_near)
    bounds = np.fmin(bounds, points["bound"].to_numpy())
    packs = cells[_group_pivots_into_packs(centres)]
    return _build_routed_table(
        points, bounds, np.arange(len(pivot_idx)), cells[pivot_idx], packs[pivot_idx]
    )


def _route_probes(
    ratio: float, limit: int | None, probes: pa.Table, pivots: pa.Table
) -> pa.Table:
    (cells, centres), bounds = _deduplicate_pivots(pivots), probes["bound"].to_numpy()
    row, pivot_idx = np.nonzero(
        cells_within_radius(to_matrix(probes["vec"]), bounds / ratio, centres, limit)
    )
    return _build_routed_table(
        probes,
        bounds,
        row,
        cells[pivot_idx],
        cells[_group_pivots_into_packs(centres)][pivot_idx],
    )


def _group_pivots_into_packs(centres: np.ndarray) -> np.ndarray:
    """Return, for each pivot, the index of the first pivot in its pack.

    Groups are bisected along their longest extent. If all cells would fit into a single pack, each
    gets its own instead, so that they are not all processed by one task.
    """
    if len(centres) <= CELLS_PER_PACK:
        return np.arange(len(centres))
    pack_labels = np.empty(len(centres), np.int64)
    groups = [np.arange(len(centres))]
    while groups:
        group = groups.pop()
        pack_labels[group] = group.min()
        if len(group) > CELLS_PER_PACK:
            offsets = centres[group] - centres[group].mean(axis=0)
            projections = offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()]
            groups += np.array_split(group[np.argsort(projections, kind="stable")], 2)
    return pack_labels


def _deduplicate_pivots(pivots: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell ids and vectors of distinct pivots, keeping the lowest id per vector."""
    pivots = pivots.sort_by("id")
    centres, first_idx = np.unique(to_matrix(pivots["vec"]), axis=0, return_index=True)
    return pivots["id"].to_numpy()[first_idx], centres


def _build_routed_table(
    points: pa.Table,
    bounds: np.ndarray,
    row: np.ndarray,
    cell: np.ndarray,
    pack: np.ndarray,
) -> pa.Table:
    """Return the points with their cells nested by pack, given the routes as parallel arrays."""
    row, pack, cell = np.stack([row, pack, cell])[:, np.lexsort((pack, row))].copy()
    starts = np.flatnonzero(
        np.append(True, (row[1:] != row[:-1]) | (pack[1:] != pack[:-1]))
    )
    cell_lists = to_list_array(cell, np.diff(starts, append=len(cell)))
    pack_structs = pa.StructArray.from_arrays(
        [pack[starts], cell_lists], ["pack", "homes"]
    )
    packs = to_list_array(
        pack_structs, np.bincount(row[starts], minlength=points.num_rows)
    )
    return pa.table(
        {"id": points["id"], "vec": points["vec"], "bound": bounds, "packs": packs}
    )
