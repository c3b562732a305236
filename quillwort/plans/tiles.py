"""Run pairwise comparisons within each cell, using salting to bound task size.

Nearest-neighbour searches route each probe to a few cells. A skewed cell is split into a grid of
tiles, each pairing one salt bucket of probes with one salt bucket of items. The kernel keeps only
the best matches per tile, so the compared pairs are never materialized as rows.

Inputs have an integer ``cell`` and an ``id`` that is unique within a cell. If row sizes vary
widely, a ``load`` column gives each row's weight, measured in rows. Computing cell sizes takes an
extra scan, unless ``max_load``, a known upper bound on one side of a cell, rules out skew.

Tiling replicates each row once per salt bucket of the other side. When there are only a few cells
and they grow with the tables (``max_load`` is ``UNBOUNDED``), :mod:`blocks` are used instead.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillwort.plans.blocks import apply_to_pairs, count_blocks, into_blocks
from quillwort.plans.sizing import get_total_cores, collect_if_small
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import store

TILE_ROWS = 8192
MAX_INLINE_CELLS = 64
# A block is re-read for every pair it belongs to, so it is sized to hold several tiles.
TILES_PER_BLOCK = 4
UNBOUNDED = math.inf

Kernel = Callable[[pa.Table, pa.Table], pa.Table]
BlockCache = dict[DataFrame, tuple[DataFrame, Column]]


def apply_in_tiles(
    probes: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: str,
    max_load: float | None = None,
    kept: BlockCache | None = None,
) -> DataFrame:
    """Apply ``kernel(probes, items)``, covering each probe-item pair in a cell exactly once.

    ``kept`` is a block cache: calls that share it partition the same ``items`` only once.
    """

    def run_tile(tile_probes: pa.Table, tile_items: pa.Table) -> pa.Table:
        if tile_probes.num_rows and tile_items.num_rows:
            return kernel(tile_probes, tile_items)
        return pa.table({})

    if max_load == UNBOUNDED:
        left, left_cell = _assign_blocks(
            probes, "left_block", get_total_cores(probes.sparkSession)
        )
        kept = {} if kept is None else kept
        if items not in kept:
            kept[items] = _assign_blocks(items, "right_block", 1)
        right, right_cell = kept[items]
        return apply_to_pairs(left, right, kernel, schema, left_cell == right_cell)
    left, right = _group_into_tiles([probes, items], max_load)
    return left.cogroup(right).applyInArrow(run_tile, schema)


def apply_in_salted_groups(
    df: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
    max_load: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each cell, or to each salt bucket of a skewed cell."""
    (grouped,) = _group_into_tiles([df], max_load)
    return grouped.applyInArrow(
        lambda group: kernel(group.drop_columns("_share0")), schema
    )


def block_rows() -> int:
    """Return the target load per block, in rows (see :mod:`blocks`)."""
    return TILES_PER_BLOCK * TILE_ROWS


def fits_one_tile(max_load: int | None) -> bool:
    """Return whether ``max_load`` fits in one tile, in which case inputs are scanned only once."""
    return max_load is not None and max_load <= TILE_ROWS


def _assign_blocks(
    df: DataFrame, name: str, target_blocks: int
) -> tuple[DataFrame, Column]:
    """Hash-partition each cell into blocks.

    Return the blocks and an expression that maps the block id in column ``name`` to its cell.
    """
    load = F.sum("load") if "load" in df.columns else F.count("*")
    block_id, block_cells = F.lit(0), []
    for cell, cell_load in sorted(df.groupBy("cell").agg(load).collect()):
        n_blocks = count_blocks(cell_load, block_rows(), target_blocks)
        hashed_block_id = len(block_cells) + F.pmod(F.xxhash64("id"), n_blocks)
        block_id = F.when(F.col("cell") == cell, hashed_block_id).otherwise(block_id)
        block_cells += [cell] * n_blocks
    cell_of_block = F.get(F.lit(block_cells).cast("array<bigint>"), name)
    return into_blocks(df, block_id, max(len(block_cells), 1)), cell_of_block


def _group_into_tiles(
    dfs: Sequence[DataFrame], max_load: int | None
) -> list[GroupedData]:
    """Salt each side by ``id``, replicate it across the other side's salts, and group by tile."""
    dfs = [df.withColumn("cell", F.expr("bigint(cell)")) for df in dfs]
    if fits_one_tile(max_load):
        dfs = [df.withColumn("_grid", F.lit(None).cast("array<bigint>")) for df in dfs]
    else:
        dfs = _add_tile_grids(dfs)
    grouped = []
    salt_columns = [f"_share{i}" for i in range(len(dfs))]
    for side_index, df in enumerate(dfs):
        salt_exprs = [
            (
                f"pmod(xxhash64(id), greatest(_grid[{i}], 1)) AS {name}"
                if i == side_index
                else f"explode(sequence(0L, greatest(_grid[{i}], 1) - 1)) AS {name}"
            )
            for i, name in enumerate(salt_columns)
        ]
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        columns = [f"`{name}` AS `{name}`" for name in df.columns if name != "_grid"]
        grouped.append(
            df.selectExpr(*columns, *salt_exprs).groupBy("cell", *salt_columns)
        )
    return grouped


def _add_tile_grids(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Add ``_grid``: the number of salt buckets per side for skewed cells, otherwise null."""
    load_dfs = (
        df.selectExpr(
            "cell", f"{i} AS side", "load" if "load" in df.columns else "1 AS load"
        )
        for i, df in enumerate(dfs)
    )
    loads = (F.expr(f"sum(if(side = {i}, load, 0))") for i in range(len(dfs)))
    n_salts = (F.ceil(load / TILE_ROWS) for load in loads)
    grids = (
        reduce(DataFrame.union, load_dfs)
        .groupBy("cell")
        .agg(F.array(*n_salts).alias("_grid"))
    )
    skewed_grids = store(grids.filter("array_max(_grid) > 1"))
    collected = collect_if_small(skewed_grids, MAX_INLINE_CELLS)
    if collected is None:
        return [lookup_join(df, skewed_grids, "cell", "left") for df in dfs]
    grid_by_cell = F.map_from_arrays(
        *(F.lit(column.to_pylist()) for column in collected.columns)
    )
    grid = F.try_element_at(grid_by_cell.cast("map<bigint, array<bigint>>"), "cell")
    return [df.withColumn("_grid", grid) for df in dfs]
