"""Tree aggregation of one fixed-length vector per partition, such as a gradient."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FAN_IN = 32
SEGMENT_SIZE = 1 << 19

_SEGMENT_SCHEMA = (
    StructType().add("start", "long").add("part", "long").add("values", "binary")
)

VectorGenerator = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def sum_vectors(
    df: DataFrame, vector_fn: VectorGenerator, size: int, dtype: type = np.float64
) -> np.ndarray | None:
    """Sum the vectors of length ``size`` that ``vector_fn`` yields; return None if there are none.

    Vectors are shuffled in segments. Each task receives at most ``FAN_IN`` of them, and the driver
    collects at most one segment's worth of data or one full vector, whichever is larger. Vectors
    are summed in partition order, so reruns and retries give bitwise identical results.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.asarray(vector, dtype) for vector in vector_fn(batches))
        partition_id = TaskContext.get().partitionId()
        for start in range(
            0, size if isinstance(total, np.ndarray) else 0, SEGMENT_SIZE
        ):
            values = total[start : start + SEGMENT_SIZE].tobytes()
            yield pa.record_batch(
                {"start": [start], "part": [partition_id], "values": [values]}
            )

    def sum_group(segments: pa.Table) -> pa.Table:
        ordered = segments.sort_by("part")["values"].to_pylist()
        total = sum(np.frombuffer(values, dtype) for values in ordered).tobytes()
        return pa.table(
            [segments["start"][:1], segments["branch"][:1], [total]],
            _SEGMENT_SCHEMA.names,
        )

    partials, n_partials = (
        df.mapInArrow(sum_partition, _SEGMENT_SCHEMA),
        df.rdd.getNumPartitions(),
    )
    while n_partials > max(1, min(FAN_IN, SEGMENT_SIZE // size)):
        n_partials = math.ceil(n_partials / FAN_IN)
        groups = partials.selectExpr("*", f"part div {FAN_IN} AS branch").groupBy(
            "start", "branch"
        )
        partials = groups.applyInArrow(sum_group, _SEGMENT_SCHEMA)
    segment_sums = [
        sum(np.frombuffer(values, dtype) for _, _, values in segments)
        for _, segments in groupby(sorted(partials.collect()), key=itemgetter(0))
    ]
    return np.concatenate(segment_sums) if segment_sums else None
