"""Tests for processing pairs of blocks without replicating rows."""

import pyarrow as pa

from quillwort.plans import blocks, tiles
from tests.support import get_physical_plan, tuples


def test_unbounded_cells_yield_all_pairs_without_replicating_rows(spark, monkeypatch):
    materialized, materialize = [], blocks.materialize
    monkeypatch.setattr(tiles, "TILE_ROWS", 5)
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )

    def cross_join(probes, items):
        pairs = [
            (a, b) for a in probes["id"].to_pylist() for b in items["id"].to_pylist()
        ]
        return pa.table(list(zip(*pairs)), ["a", "b"])

    input_df = spark.range(90).selectExpr("id", "id % 2 AS cell")
    pairs_df = tiles.apply_in_tiles(
        input_df, input_df, cross_join, "a long, b long", tiles.UNBOUNDED
    )
    assert tuples(pairs_df) == [(a, b) for a in range(90) for b in range(a % 2, 90, 2)]
    assert "Exchange" not in get_physical_plan(pairs_df)
    *sides, _ = materialized
    block_tables = [
        pa.ipc.open_stream(block).read_all()
        for side in sides
        for _, block in tuples(side)
    ]
    assert sum(map(len, block_tables)) == 2 * 90 and len(block_tables) >= 12
