"""Co-partition lines with the parameter rows they need, using one partition per worker.

Parameters are stored as a table ``(parameter, row_no, ...)`` with one record per matrix row. They
reach tasks through the shuffle, never through the driver. The feed-forward network has an input
row per (character, position) pair, and each worker receives only the rows that its lines use.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.functions.characters import PAD_CODE, encode_char_bytes, one_hot_features
from quillwort.plans.batches import concat_ranges

# Lines are processed in chunks of about this many activations per layer.
CHUNK_ACTIVATIONS = 1 << 24


class InputLayout(NamedTuple):
    """The network architecture (``body``) and its padded line length (``positions``), if any."""

    body: str
    positions: int | None

    @property
    def has_sparse_input(self) -> bool:
        """Whether input rows are keyed by (character, position), with missing rows read as zero."""
        return self.body == "mlp"

    def deal(
        self, lines: DataFrame, param_rows: DataFrame, n_workers: int
    ) -> DataFrame:
        """Partition by ``worker``, sorting each worker's ``param_rows`` before its ``lines``.

        Each line's ``text`` is replaced by ``codes`` and ``length``. Lines are sorted by ``row_no``
        if present, then by length, then alphabetically.
        """
        workers = F.sequence(F.lit(0), F.lit(n_workers - 1))
        if self.has_sparse_input:
            features = F.explode(one_hot_features("text", self.positions)).alias(
                "row_no"
            )
            by_feature = lines.select("worker", features).groupBy("row_no")
            feature_workers = by_feature.agg(
                F.collect_set("worker").alias("readers")
            ).hint("shuffle_hash")
            param_rows = param_rows.join(feature_workers, "row_no", "left")
            workers = F.when(F.col("parameter") == "input", F.col("readers")).otherwise(
                workers
            )
        replicated = param_rows.withColumn("worker", F.explode(workers)).drop("readers")
        encoded = lines.withColumns(
            {"codes": encode_char_bytes("text"), "length": F.length("text")}
        )
        combined = replicated.unionByName(
            encoded.drop("text"), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(n_workers, "worker")
        sort_keys = F.asc_nulls_last("parameter"), "row_no", "length", "codes"
        return partitioned.sortWithinPartitions(*sort_keys)

    def input_rows(
        self, lines: pa.RecordBatch, width: int, depth: int | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of encoded lines as (line indices, input row ID at each position).

        Lines longer than ``positions`` are not truncated. ``width`` is the width of the consuming
        layer, which holds activations for all positions at once, or for only ``depth`` if given.
        """
        byte_lengths = pc.binary_length(lines["codes"]).to_numpy()
        line_lengths = (
            byte_lengths if self.positions is None else lines["length"].to_numpy()
        )
        padded_lengths = np.maximum(line_lengths, self.positions or 0)
        for length in np.unique(padded_lengths).tolist():
            if self.has_sparse_input and length != self.positions:
                raise ValueError(
                    "a line is longer than the feed-forward network's input"
                )
            bucket = np.flatnonzero(padded_lengths == length)
            chunk_size = max(
                1, CHUNK_ACTIVATIONS // max((depth or length or 1) * width, length)
            )
            for line_idx in np.split(
                bucket, range(chunk_size, len(bucket), chunk_size)
            ):
                codes = np.full((len(line_idx), length), PAD_CODE)
                starts = (
                    np.arange(1, len(line_idx) + 1) * length - line_lengths[line_idx]
                )
                code_bytes = b"".join(lines["codes"].take(line_idx).to_pylist())
                codes.put(
                    concat_ranges(starts, byte_lengths[line_idx]),
                    np.frombuffer(code_bytes, np.uint8),
                )
                if self.has_sparse_input:
                    codes = np.where(
                        codes == PAD_CODE, PAD_CODE, codes * length + np.arange(length)
                    )
                yield line_idx, codes

    def among(self, row_nos: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
        """Map :meth:`input_rows` IDs to indices in a matrix holding only the sorted ``row_nos``."""
        if not self.has_sparse_input:
            return input_ids
        return np.where(
            np.isin(input_ids, row_nos), np.searchsorted(row_nos, input_ids), PAD_CODE
        )


def split_parameters_and_lines(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict[str, pa.Table], Iterator[pa.RecordBatch]]:
    """Split a worker's partition into in-memory parameter tables and a stream of line batches."""
    param_batches, line_batches = [], []
    for batch in batches:
        n_param_rows = batch.num_rows - batch["parameter"].null_count
        param_batches.append(batch[:n_param_rows])
        if n_param_rows < batch.num_rows:
            line_batches.append(batch[n_param_rows:])
            break
    param_rows = pa.Table.from_batches(param_batches)
    param_tables = {}
    offset = 0
    for group in pc.value_counts(param_rows["parameter"]).to_pylist():
        param_tables[group["values"]] = param_rows.slice(offset, group["counts"])
        offset += group["counts"]
    return {"input": param_rows[:0]} | param_tables, chain(line_batches, batches)
