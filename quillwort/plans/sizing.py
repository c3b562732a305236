"""Helpers for planning decisions based on data size and cluster size."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_TASK_BYTES = 256 << 10
ROW_GROUP_BYTES = 128 << 20


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_total_cores(spark)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, unique_key: str, task_bytes: int | None = None) -> DataFrame:
    """Repartition a scan that is too small to split, to parallelize expensive per-row work.

    A scan with at least one row group per core is already parallel and is returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    n_cores = get_total_cores(df.sparkSession)
    n_partitions = min(n_cores, math.ceil(size_bytes / (task_bytes or MIN_TASK_BYTES)))
    is_small = size_bytes < n_cores * ROW_GROUP_BYTES
    return (
        df.repartition(n_partitions, unique_key)
        if is_small and n_partitions > 1
        else df
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    collected = df.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def create_df_from_columns(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a small DataFrame, such as parameters or a report, from one sequence per column."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(struct)), struct
    )


def create_df_from_rows(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from one sequence per row; see :func:`create_df_from_columns`."""
    columns = zip(*rows) if rows else ([] for _ in StructType.fromDDL(schema))
    return create_df_from_columns(spark, schema, *columns)
