"""Deduplicate the rows of a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, regardless of how far apart they arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation and would send every duplicate of a
    hot key to one task, so each Arrow batch is deduplicated before the shuffle.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
