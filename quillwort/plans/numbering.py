"""Row numbers and running totals over a global order, without a single-partition window.

The rows are range-partitioned and checkpointed, which fixes the partition boundaries. Each
partition then computes its local values and adds the total of all preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.plans.sizing import estimate_size_bytes, get_shuffle_partitions
from quillwort.plans.workspace import materialize, materialize_and_measure

MIN_SLICE_BYTES = 512 << 10

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers in the given order; the output partitions follow that order."""
    # Duplicate rows compress so well that AQE would coalesce them back into a single partition.
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        estimate_size_bytes(df) // MIN_SLICE_BYTES + 1,
    )
    partitioned = _range_partition_with_offsets(
        df, order_by, {output_col: F.lit(1)}, n_partitions
    )
    return partitioned.select(
        *df.columns, (F.col(output_col) + F.col("_row") + start).alias(output_col)
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each named non-null expression in ``amounts``."""
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.col(name) + F.sum(a).over(window)).alias(name) for name, a in amounts.items()
    ]
    return _range_partition_with_offsets(df, order_by, amounts).select(
        *df.columns, *totals
    )


def _range_partition_with_offsets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    n_partitions: int | None = None,
) -> DataFrame:
    # Use the source partition id as the last range key, so that many tied rows can span partitions.
    ordered = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            *([n_partitions] if n_partitions else []), *order_by, "_source"
        )
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_MASK).alias("_row"),
        )
    )
    partitioned, metrics = materialize_and_measure(ordered, last_slice=F.max("_slice"))
    if not metrics["last_slice"]:
        return partitioned.withColumns({name: F.lit(0) for name in amounts})

    # One row per shuffle partition, which keeps the global window and the broadcast small.
    sums = partitioned.groupBy("_slice").agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumns(
        {n: F.coalesce(F.sum(n).over(preceding), F.lit(0)) for n in amounts}
    )
    return partitioned.join(F.broadcast(materialize(offsets)), "_slice")
