"""One training round as a single Spark plan: local steps on each worker, then parameter averaging.

The training *state* is a table ``(parameter, row_no, planes)``, where ``planes`` holds a row's
weights followed by its optimizer moments, as float32. One shuffle distributes the rows to the
workers. A second sends each worker's deltas to the shard that owns the row. Deltas are summed in
worker order, so results are bit-identical across task retries, clusters and resumed runs.

A worker only receives the input rows that its lines use. Momentum would still have updated its
copies of the other rows, so the shard computes that drift on the worker's behalf. The result is
equivalent to averaging full model replicas.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.functions.characters import PAD_CODE
from quillwort.models.networks.dealing import InputLayout, split_parameters_and_lines
from quillwort.models.networks.layers import Parameters, forward
from quillwort.models.networks.optimizers import OPTIMIZERS
from quillwort.models.networks.settings import TrainingSettings
from quillwort.plans.batches import ListColumn

# Shards are sized to receive about this many row versions (rows times workers).
VERSIONS_PER_SHARD = 512
# Sentinels: the parameter name of the aggregated metrics row, and the previous state's worker ID.
TALLIES, OLD_STATE = "tallies", -1

_STATE_SCHEMA = "parameter string, row_no bigint, planes binary"


class StepMetrics(NamedTuple):
    """A batch's mean cross-entropy and number of correct predictions, before its update."""

    step: int
    loss: float
    n_correct: int


def initial_state(weight_rows: DataFrame, optimizer: str) -> DataFrame:
    """Build the training state from a network's ``weight_rows``, with zero optimizer moments."""
    n_planes = OPTIMIZERS[optimizer].n_planes

    @F.arrow_udf("binary")
    def encode_planes(weights: pa.Array) -> pa.Array:
        planes = (row.values.to_numpy().astype(np.float32).tobytes() for row in weights)
        return pa.array([plane.ljust(n_planes * len(plane), b"\0") for plane in planes])

    return weight_rows.select(
        "parameter", "row_no", encode_planes("weights").alias("planes")
    )


def extract_weight_rows(state: DataFrame, optimizer: str) -> DataFrame:
    """Extract the network's weight rows from a training state, dropping the optimizer moments."""
    n_planes = OPTIMIZERS[optimizer].n_planes

    @F.arrow_udf("array<double>")
    def decode_weights(planes: pa.Array) -> pa.Array:
        rows = (
            np.frombuffer(row, np.float32).reshape(n_planes, -1)
            for row in planes.to_pylist()
        )
        return pa.array([row[0].astype(np.float64) for row in rows])

    weights = decode_weights("planes").alias("weights")
    return state.select("parameter", F.col("row_no").cast("int"), weights)


@dataclass(frozen=True)
class AveragingRound:
    """The local ``steps`` that workers run independently before their parameters are averaged."""

    layout: InputLayout
    settings: TrainingSettings
    steps: range

    def plan(self, state: DataFrame, samples: DataFrame) -> DataFrame:
        """Return the next state, plus a ``TALLIES`` row, from ``samples (draw_no, label, text)``."""
        batch_size = self.settings.batch_size
        n_workers = self.settings.n_workers
        start = self.steps.start * batch_size
        end = self.steps.stop * batch_size
        round_samples = samples.filter(F.col("draw_no").between(start, end - 1))
        worker_expr = f"int(draw_no % {batch_size} % {n_workers}) AS worker"
        lines = round_samples.selectExpr(
            "draw_no AS row_no", "label", "text", worker_expr
        )
        partitioned = self.layout.deal(lines, state, n_workers)
        deltas = partitioned.mapInArrow(
            self._local_steps, f"{_STATE_SCHEMA}, worker int"
        )
        versions = deltas.unionByName(state.withColumn("worker", F.lit(OLD_STATE)))
        shard_id = F.expr(f"row_no div {max(1, VERSIONS_PER_SHARD // n_workers)}")
        shards = versions.withColumn("shard", shard_id).groupBy("parameter", "shard")
        return shards.applyInArrow(lambda rows: self._average(rows), _STATE_SCHEMA)

    def read_tallies(self, encoded_metrics: bytes) -> tuple[list[StepMetrics], int]:
        """Decode the round's per-step metrics and the mean number of bytes returned per worker."""
        n_bytes, *sums = np.frombuffer(encoded_metrics).tolist()
        history = [
            StepMetrics(step, loss / self.settings.batch_size, round(n_correct))
            for step, loss, n_correct in zip(self.steps, sums[::2], sums[1::2])
        ]
        return history, round(n_bytes / self.settings.n_workers)

    def _local_steps(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        param_tables, line_batches = split_parameters_and_lines(batches)
        lines = pa.concat_batches(list(line_batches))
        settings = self.settings
        row_nos, start_state = self._local_copy(param_tables, lines)
        state = {name: planes.copy() for name, planes in start_state.items()}
        metrics = []
        weights = {name: planes[0] for name, planes in state.items()}
        lines_per_step = lines.num_rows // len(self.steps)
        update = OPTIMIZERS[settings.optimizer].update
        for i, step in enumerate(self.steps):
            gradients, step_metrics = self._gradients(
                weights, row_nos, lines.slice(i * lines_per_step, lines_per_step)
            )
            for name, planes in state.items():
                update(planes, gradients[name], settings, step + 1)
            metrics.extend(step_metrics)

        worker, n_bytes = lines["worker"][0], 0
        for name, planes in state.items():
            deltas = _reduce_precision(
                (planes - start_state[name]).swapaxes(0, 1), settings.change_bits
            )
            n_bytes += deltas.nbytes
            yield _to_record_batch(name, row_nos[name], deltas, worker)
        yield _to_record_batch(
            TALLIES, [0], np.array([[n_bytes, *metrics]], np.float64), worker
        )

    def _local_copy(
        self, param_tables: dict[str, pa.Table], lines: pa.RecordBatch
    ) -> tuple[dict[str, np.ndarray], Parameters]:
        """Return row numbers and planes by parameter, zero-initializing missing input rows."""
        row_nos = {
            name: rows["row_no"].to_numpy() for name, rows in param_tables.items()
        }
        state = {
            name: self._planes(rows["planes"])
            for name, rows in param_tables.items()
            if len(rows)
        }
        if self.layout.has_sparse_input:
            input_ids = np.vstack(
                [rows for _, rows in self.layout.input_rows(lines, width=1)]
            )
            unique_ids = np.unique(input_ids[input_ids != PAD_CODE])
            input_planes = np.zeros_like(state["bias"]).repeat(len(unique_ids), axis=1)
            input_planes[:, np.searchsorted(unique_ids, row_nos["input"])] = state.get(
                "input", 0
            )
            row_nos["input"], state["input"] = unique_ids, input_planes
        return row_nos, state

    def _gradients(
        self, weights: Parameters, row_nos: dict[str, np.ndarray], lines: pa.RecordBatch
    ) -> tuple[Parameters, np.ndarray]:
        """Return the gradients of the mean loss, plus the total loss and correct prediction count."""
        labels = lines["label"].to_numpy()
        gradients = dict.fromkeys(weights, 0)
        metrics = np.zeros(2)
        for line_idx, input_ids in self.layout.input_rows(lines, weights["bias"].size):
            codes = self.layout.among(row_nos["input"], input_ids)
            logits, backward = forward(self.layout.body, weights, codes)
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            label_mask = labels[line_idx, None] == np.arange(logits.shape[1])
            metrics += (
                -log_probs[label_mask].sum(),
                (logits.argmax(axis=1) == labels[line_idx]).sum(),
            )
            for name, chunk_gradient in backward(
                (np.exp(log_probs) - label_mask) / len(labels)
            ).items():
                gradients[name] += chunk_gradient
        if self.settings.max_gradient:
            norm = np.linalg.norm(
                [np.linalg.norm(gradient) for gradient in gradients.values()]
            )
            for gradient in gradients.values():
                gradient /= max(1, norm / self.settings.max_gradient)
        return gradients, metrics

    def _average(self, versions: pa.Table) -> pa.Table:
        versions = versions.sort_by([("worker", "ascending"), ("row_no", "ascending")])
        name = versions["parameter"][0].as_py()
        n_workers = self.settings.n_workers
        if name == TALLIES:
            total = sum(map(np.frombuffer, versions["planes"].to_pylist()))
            return pa.table(_to_record_batch(name, [0], total[None]))

        row_nos, row_idx = np.unique(versions["row_no"], return_inverse=True)
        n_old = np.searchsorted(versions["worker"], OLD_STATE, "right")
        deltas = self._planes(versions["planes"][n_old:], self.settings.change_bits)
        old_state = self._planes(versions["planes"][:n_old])
        start_state = np.zeros_like((old_state if n_old else deltas)[:, :1]).repeat(
            len(row_nos), axis=1
        )
        start_state[:, row_idx[:n_old]] = old_state
        total = np.zeros_like(start_state)
        n_idle = np.full(len(row_nos), n_workers)
        for row, delta in zip(row_idx[n_old:], deltas.swapaxes(0, 1)):
            total[:, row] += delta
            n_idle[row] -= 1
        total[:, n_idle > 0] += n_idle[n_idle > 0, None] * self._drift(
            start_state[:, n_idle > 0]
        )
        return pa.table(
            _to_record_batch(
                name, row_nos, (start_state + total / n_workers).swapaxes(0, 1)
            )
        )

    def _drift(self, start_state: np.ndarray) -> np.ndarray:
        """Return the delta from running the round's optimizer steps with a zero gradient."""
        state = start_state.copy()
        for step in self.steps:
            OPTIMIZERS[self.settings.optimizer].update(
                state, 0.0, self.settings, step + 1
            )
        return state - start_state

    def _planes(self, rows: ListColumn, bits: int = 32) -> np.ndarray:
        """Decode one parameter's rows into a float32 array indexed by (plane, row, column)."""
        n_planes = OPTIMIZERS[self.settings.optimizer].n_planes
        high_bits = np.frombuffer(b"".join(rows.to_pylist()), f"uint{bits}")
        values = (high_bits.astype(np.uint32) << (32 - bits)).view(np.float32)
        return values.reshape(len(rows), n_planes, -1 if len(rows) else 1).swapaxes(
            0, 1
        )


def _reduce_precision(values: np.ndarray, bits: int) -> np.ndarray:
    """Round each float32 to its most significant ``bits``; 16 bits gives bfloat16."""
    shift = 32 - bits
    return ((values.view(np.uint32) + (1 << shift >> 1)) >> shift).astype(f"uint{bits}")


def _to_record_batch(
    name: str,
    row_nos: np.ndarray | list[int],
    values: np.ndarray,
    worker: pa.Scalar | None = None,
) -> pa.RecordBatch:
    columns = {
        "parameter": pa.repeat(name, len(values)),
        "row_no": pa.array(row_nos, pa.int64()),
        "planes": pa.array([row.tobytes() for row in values], pa.binary()),
    }
    worker_column = {} if worker is None else {"worker": pa.repeat(worker, len(values))}
    return pa.record_batch(columns | worker_column)
