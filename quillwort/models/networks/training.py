"""Data-parallel training using local SGD with periodic model averaging (Stich, ICLR 2019).

Spark samples every batch from the full table and shards it across the workers. Each worker runs
``sync_every`` optimizer steps on its own shards, and then :mod:`averaging` merges their models,
amortizing one Spark job over many steps. With one worker this is plain mini-batch training.

Between rounds, parameters and optimizer moments are stored as a table on shared storage, so they
survive executor loss. The driver receives two numbers per step, regardless of the network's size.
"""

import logging
from dataclasses import asdict, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.models.networks.averaging import (
    TALLIES,
    AveragingRound,
    StepMetrics,
    initial_state,
    extract_weight_rows,
)
from quillwort.models.networks.network import Network
from quillwort.models.networks.settings import TrainingSettings
from quillwort.operators.sampling import Sampler
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.workspace import (
    materialize_and_measure,
    make_unique_path,
    make_unique_name,
)
from quillwort.sources.filesystem import CommitLog

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A trained network, the effective settings, and the metrics of every step.

    ``sync_bytes`` is the mean number of bytes sent per worker, in this run's largest round.
    """

    network: Network
    settings: TrainingSettings
    history: list[StepMetrics]
    sync_bytes: int = 0


def train(
    network: Network,
    sampler: Sampler,
    settings: TrainingSettings,
    checkpoint_dir: str | None = None,
) -> TrainingResult:
    """Train a new or pretrained network, with a fresh optimizer, on batches of ``(label, text)``.

    Classes are sampled with equal probability. With a ``checkpoint_dir``, the run saves checkpoints
    there and resumes from an existing one, with results bit-identical to an uninterrupted run.
    Always resume with the same initial network; different settings or data raise an error.
    """
    settings = replace(settings, body=network.layout.body, hidden=network.hidden)
    if not (sampler.size and settings.steps):
        return TrainingResult(network, settings, [])
    spark = network.rows.sparkSession
    checkpoints = checkpoint_dir and _CheckpointStore(
        spark, checkpoint_dir, _run_fingerprint(network, sampler, settings)
    )
    restored = checkpoints and checkpoints.load(settings.steps)
    state_df, history = restored or (
        initial_state(network.rows, settings.optimizer),
        [],
    )
    is_metrics_row = F.col("parameter") == TALLIES
    sync_bytes = 0
    stale_dfs = []
    metric_exprs = {"tallies": F.max(F.when(is_metrics_row, F.col("planes")))}

    with ScratchSpace(spark) as scratch:
        samples_df = sampler.draw_balanced(
            settings.steps * settings.batch_size, settings.seed
        )
        remaining_df = samples_df.filter(
            F.col("draw_no") >= len(history) * settings.batch_size
        )
        samples_df = scratch.store(remaining_df.sortWithinPartitions("draw_no"))
        for start in range(len(history), settings.steps, settings.sync_every):
            end = min(start + settings.sync_every, settings.steps)
            current_round = AveragingRound(network.layout, settings, range(start, end))
            plan, is_checkpoint = current_round.plan(
                state_df, samples_df
            ), checkpoints and _should_checkpoint(end, settings)
            if is_retained := is_checkpoint or end == settings.steps:
                path = (
                    checkpoints.new_path()
                    if is_checkpoint
                    else make_unique_path(spark, "network")
                )
                round_df, metrics = materialize_and_measure(plan, path, **metric_exprs)
            else:
                round_df, metrics = scratch.store_and_measure(plan, **metric_exprs)
            scratch.release(*stale_dfs)
            state_df, stale_dfs = round_df.filter(~is_metrics_row), (
                [] if is_retained else [round_df]
            )

            step_metrics, n_bytes = current_round.read_tallies(metrics["tallies"])
            history, sync_bytes = history + step_metrics, max(sync_bytes, n_bytes)
            if is_checkpoint:
                checkpoints.commit(path, history)
            log.info("%s step %d: loss %.4f, %d correct", settings.body, *history[-1])
    trained_network = replace(
        network, rows=extract_weight_rows(state_df, settings.optimizer)
    )
    return TrainingResult(trained_network, settings, history, sync_bytes)


def _should_checkpoint(n_steps: int, settings: TrainingSettings) -> bool:
    """Return whether ``n_steps`` ends a checkpoint interval or the run's last full round.

    A partial final round is never checkpointed, since a longer run would not average at that step.
    """
    n_rounds, remainder = divmod(n_steps, settings.sync_every)
    is_last_round = n_rounds == settings.steps // settings.sync_every
    return not remainder and (is_last_round or n_rounds % settings.commit_every == 0)


def _run_fingerprint(
    network: Network, sampler: Sampler, settings: TrainingSettings
) -> dict[str, Any]:
    """Return the values that must match for a run to resume from another run's checkpoint."""
    config = asdict(replace(settings, workers=settings.n_workers))
    del config["steps"], config["commit_every"]
    return config | {
        "positions": network.layout.positions,
        "lines": sampler.fingerprint,
    }


class _CheckpointStore:
    """Checkpoints of one run. Each record has a state path and the metrics since the previous one."""

    def __init__(self, spark: SparkSession, path: str, run: dict[str, Any]):
        self._spark = spark
        self._path = path
        self._run = run
        self._log = CommitLog(spark, path)
        self._n_saved = 0

    def load(self, max_steps: int) -> tuple[DataFrame, list[StepMetrics]] | None:
        """Return the state and history of the latest checkpoint within ``max_steps``, if any."""
        records, record = [], self._log.latest(self._run)
        self._n_saved = record["n_steps"] if record else 0
        while record:
            records += [record] if record["n_steps"] <= max_steps else []
            record = record["since"] and self._log.read(record["since"])
        if not records:
            return None
        state_df = self._spark.read.parquet(f"{self._path}/{records[0]['state']}")
        history = [
            StepMetrics(*step)
            for record in reversed(records)
            for step in record["steps"]
        ]
        return state_df.filter(F.col("parameter") != TALLIES), history

    def new_path(self) -> str:
        """Return a unique path for a new checkpoint, which is ignored until it is committed."""
        return f"{self._path}/{make_unique_name('state')}"

    def commit(self, path: str, history: list[StepMetrics]) -> None:
        """Commit the checkpoint at ``path``, unless one at the same or a later step exists."""
        if len(history) > self._n_saved:
            record = {
                "run": self._run,
                "state": path.rpartition("/")[2],
                "n_steps": len(history),
            }
            record |= {"since": self._n_saved, "steps": history[self._n_saved :]}
            self._log.commit(len(history), record)
            self._n_saved = len(history)
