"""Block nested-loop joins that shuffle each row only once.

A table is partitioned into *blocks* of bounded size, and each block is checkpointed as a single row
in its own partition. The Cartesian product of two such tables runs one task per pair of blocks,
which reads both from the shared directory. No data is duplicated on disk for any pair.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quillwort.plans.workspace import materialize

# Split a table further to use idle cores only while blocks stay at least this fraction full.
MIN_FILL = 1 / 32


def count_blocks(load: float, capacity: int, target_blocks: int = 1) -> int:
    """Return enough blocks to hold ``load``, raised to ``target_blocks`` as ``MIN_FILL`` allows."""
    return max(
        math.ceil(load / capacity),
        min(target_blocks, int(load / (capacity * MIN_FILL))),
        1,
    )


def into_blocks(rows: DataFrame, block: Column, n_blocks: int) -> DataFrame:
    """Serialize ``rows`` into one ``(block, rows)`` row per ``block`` id in ``[0, n_blocks)``.

    Empty blocks produce no row.
    """

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            serialized = [
                _serialize_table(
                    pa.Table.from_batches(non_empty).drop_columns("_block")
                )
            ]
            yield pa.record_batch(
                {"block": non_empty[0]["_block"][:1], "rows": serialized}
            )

    partitioned = rows.withColumn("_block", block.cast("int")).repartitionById(
        n_blocks, "_block"
    )
    return materialize(
        partitioned.mapInArrow(serialize_block, "block int, rows binary")
    )


def update_blocks(
    blocks: DataFrame,
    changes: DataFrame,
    n_blocks: int,
    update_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Replace each block with ``update_fn`` of its rows and the ``changes`` for its ``block`` id."""

    def update_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            combined = pa.Table.from_batches(non_empty)
            (rows,) = combined["rows"].drop_null()
            block_changes = combined.drop_columns("rows").filter(
                combined["rows"].is_null()
            )
            serialized = [
                _serialize_table(update_fn(_deserialize_table(rows), block_changes))
            ]
            yield pa.record_batch(
                {"block": non_empty[0]["block"][:1], "rows": serialized}
            )

    partitioned = blocks.unionByName(changes, allowMissingColumns=True).repartitionById(
        n_blocks, "block"
    )
    return materialize(partitioned.mapInArrow(update_block, blocks.schema))


def apply_to_pairs(
    left: DataFrame,
    right: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    where: Column | None = None,
) -> DataFrame:
    """Apply ``kernel`` to every pair of left and right blocks.

    ``where`` is an optional join condition on ``left_block`` and ``right_block``.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                if (result := kernel(*map(_deserialize_table, pair))).num_rows:
                    yield from result.to_batches()

    left = left.toDF("left_block", "left_rows")
    right = right.toDF("right_block", "right_rows")
    pairs = left.hint("shuffle_replicate_nl").join(right, where, "inner")
    # Materialize so that downstream actions do not recompute the Cartesian product.
    return materialize(
        pairs.select("left_rows", "right_rows").mapInArrow(apply_kernel, schema)
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(rows: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()
