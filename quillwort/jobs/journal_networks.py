"""Character-level neural networks that classify lines by source journal.

Networks train on the ``train`` folder and classify the ``test`` folder. The training jobs take
these options:

- ``output``: the directory for ``<network>.json``, which records the settings used and each step's
  loss and number of correct predictions;
- any field of :class:`quillwort.models.networks.settings.TrainingSettings`, such as ``hidden``,
  ``rate``, ``batch_size``, ``steps`` and ``seed``;
- ``per_network``: overrides of those fields by network name. Options given for all networks take
  precedence.

By default a network has 200 to 1,000 hidden units and trains for 10,000 steps, which takes hours;
see :mod:`quillwort.jobs.journal_trials` for short runs. No setting depends on table or cluster
size.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce
from statistics import fmean
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.arrays import cross_entropy
from quillwort.functions.characters import ALPHABET
from quillwort.jobs.journal_lines import (
    LABEL_BY_FILE,
    max_line_length,
    read_valid_lines,
)
from quillwort.models.networks.averaging import StepMetrics
from quillwort.models.networks.dealing import InputLayout
from quillwort.models.networks.network import Network
from quillwort.models.networks.settings import DEFAULT_SETTINGS
from quillwort.models.networks.training import TrainingResult, train
from quillwort.operators.sampling import Sampler
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import resolve_output_dir, store
from quillwort.sources.filesystem import HadoopDirectory
from quillwort.sources.tables import TableSource

log = logging.getLogger(__name__)

AVERAGED_STEPS = 10
LOGGED_STEPS = 20

_PREDICTION = ("line_id", "label", "predicted", "probabilities")
_SCORES = (
    "model string, line_id bigint, label int, predicted int, probabilities array<double>, "
    "loss double"
)
_STEPS = "model string, step int, hidden_units int, batch_size int, loss double, n_correct int"


def journal_mlp_classify(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Classify the test lines with an MLP that has one tanh layer over all character positions."""
    return _train_and_classify(spark, source, "mlp", options)


def journal_rnn_classify(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Classify the test lines using the final hidden state of a vanilla RNN."""
    return _train_and_classify(spark, source, "rnn", options)


def journal_skip_rnn_classify(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Classify the test lines with an RNN that has a skip connection spanning 11 time steps."""
    return _train_and_classify(spark, source, "skip_rnn", options)


def journal_lstm_classify(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Classify the test lines using the final output of a single-layer LSTM."""
    return _train_and_classify(spark, source, "lstm", options)


def journal_rnn_training_report(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Train the vanilla RNN and report per-batch and mean metrics for the last ten batches."""
    ((_, settings, history, _),) = _train(spark, source, ["rnn"], **options)
    rows = [
        (
            settings.steps - 1 - step,
            step,
            settings.batch_size,
            loss,
            correct,
            *_mean_final_metrics(history),
        )
        for step, loss, correct in history[-AVERAGED_STEPS:]
    ]
    schema = (
        "steps_left int, step int, batch_size int, loss double, n_correct int, "
        "avg_loss double, avg_correct double"
    )
    return create_df_from_rows(spark, schema, rows)


def journal_networks_compare(
    spark: SparkSession, source: TableSource, **options: Any
) -> DataFrame:
    """Train the skip RNN, MLP and LSTM, and compare their mean metrics over the final batches."""
    rows = []
    for _, settings, history, _ in _train(
        spark, source, ["skip_rnn", "mlp", "lstm"], **options
    ):
        loss, correct = _mean_final_metrics(history) if history else (None, None)
        accuracy = correct / settings.batch_size if history else None
        rows.append(
            (
                settings.body,
                settings.steps,
                settings.batch_size,
                loss,
                correct,
                accuracy,
            )
        )
    schema = (
        "model string, n_steps int, batch_size int, avg_loss double, avg_correct double, "
        "accuracy double"
    )
    return create_df_from_rows(spark, schema, rows)


def journal_network_weights(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    **options: Any,
) -> DataFrame:
    """Train all four networks and write their parameters to the table ``<output>/weights``.

    The table has one row ``(model, positions, parameter, row_no, weights)`` per matrix row. The
    MLP's input weights are zero for features absent from the training data, and those rows are
    omitted. If there are no training lines, no training happens and the table is empty.
    """
    output = resolve_output_dir(spark, output, "networks")
    trainings = _train(spark, source, list(DEFAULT_SETTINGS), output=output, **options)
    return store(_weights(spark, source, trainings), f"{output}/weights")


def journal_networks_resume(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    steps: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Train all four networks at their default sizes, with checkpoints so the run can be resumed.

    Returns the metrics of every step. Parameters, optimizer state and history are checkpointed
    under ``<output>/progress``. Rerunning with the same ``output`` resumes from the checkpoint,
    optionally with more ``steps``, and gives exactly the same result as an uninterrupted run. The
    settings and the ``weights`` table are written to ``<output>/after-<steps>``.
    """
    output = resolve_output_dir(spark, output, "networks")
    results_dir = HadoopDirectory(spark, f"{output}/after-{steps}")
    options = {
        "output": results_dir.path,
        "progress": f"{output}/progress",
        "steps": steps,
    }
    trainings = _train(spark, source, list(DEFAULT_SETTINGS), seed=seed, **options)
    if not results_dir.has("weights"):
        results_dir.write_table("weights", _weights(spark, source, trainings))
    rows = [
        (settings.body, step, settings.hidden, settings.batch_size, loss, n_correct)
        for _, settings, history, _ in trainings
        for step, loss, n_correct in history
    ]
    return create_df_from_rows(spark, _STEPS, rows)


def journal_networks_train_further(
    spark: SparkSession,
    source: TableSource,
    *,
    weights: str | None = None,
    new_weights: str | None = None,
    output: str | None = None,
    first: Mapping[str, Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Fine-tune saved networks, evaluating each on the train and test sets before and after.

    Training warm-starts from the table at ``weights`` with fresh optimizer state. The result is
    written to ``new_weights``, by default ``<output>/weights``. If ``weights`` is not given,
    :func:`journal_network_weights` creates the initial table under ``<output>/first``, using the
    options in ``first``.
    """
    output = resolve_output_dir(spark, output, "networks")
    if not weights:
        journal_network_weights(
            spark, source, output=f"{output}/first", **(first or {})
        )
    weights_df = spark.read.parquet(weights or f"{output}/first/weights")
    initial_networks = Network.from_table(weights_df)
    trainings = _train(
        spark,
        source,
        list(initial_networks),
        output=output,
        starts=initial_networks,
        **options,
    )
    tuned_df = reduce(
        DataFrame.union, (t.network.to_table() for t in trainings), weights_df.limit(0)
    )
    tuned_networks = Network.from_table(
        store(tuned_df, new_weights or f"{output}/weights")
    )

    lines = read_valid_lines(spark, source).filter("folder IN ('train', 'test')")
    networks_by_stage = {"before": initial_networks, "after": tuned_networks}

    def evaluate(stage: str) -> DataFrame:
        scores = _scores(
            spark, networks_by_stage[stage], lines, "folder", for_totals=True
        )
        return scores.groupBy("model", "folder").agg(
            F.count("*").alias("n_lines"),
            F.avg("loss").alias(f"loss_{stage}"),
            F.count_if(F.expr("predicted = label")).alias(f"correct_{stage}"),
        )

    metrics_before, metrics_after = map_concurrently(spark, evaluate, networks_by_stage)
    join_keys = ["model", "folder", "n_lines"]
    metric_cols = (
        f"{name}_{stage}" for name in ("loss", "correct") for stage in networks_by_stage
    )
    return metrics_before.join(metrics_after, join_keys).select(
        *join_keys, *metric_cols
    )


def journal_saved_networks_scoring(
    spark: SparkSession,
    source: TableSource,
    *,
    weights: str | None = None,
    output: str | None = None,
    **options: Any,
) -> DataFrame:
    """Score the test lines with every network in the table saved at ``weights``.

    If ``weights`` is not given, :func:`journal_network_weights` creates the table first. Scores are
    written to ``<output>/scores``, and each network's mean loss and accuracy to
    ``<output>/summary.json``.
    """
    output = resolve_output_dir(spark, output, "networks")
    if not weights:
        journal_network_weights(spark, source, output=output, **options)
    networks = Network.from_table(spark.read.parquet(weights or f"{output}/weights"))
    test_lines = read_valid_lines(spark, source).filter("folder = 'test'")
    scores = store(_scores(spark, networks, test_lines), f"{output}/scores")
    metrics_df = scores.groupBy("model").agg(
        F.avg("loss").alias("mean_loss"),
        F.expr("avg(int(predicted = label)) AS accuracy"),
    )
    summary = [row.asDict() for row in sorted(metrics_df.collect())]
    HadoopDirectory(spark, output).write_json("summary.json", summary)
    for metrics in summary:
        log.info(
            "%(model)s: mean loss %(mean_loss).4f, accuracy %(accuracy).4f", metrics
        )
    return scores


def journal_rnn_scoring(
    spark: SparkSession,
    source: TableSource,
    *,
    network: Network | str | None = None,
    body: str = "rnn",
) -> DataFrame:
    """Score every valid line with the given network, by default a deterministic 16-unit RNN.

    ``network`` may be the path of a saved weights table, in which case ``body`` selects the model.
    """
    if isinstance(network, str):
        network = Network.from_table(spark.read.parquet(network))[body]
    return _score_with_loss(
        network or _build_deterministic_network(spark), read_valid_lines(spark, source)
    )


def _score_with_loss(
    network: Network, lines: DataFrame, *carried: str, for_totals: bool = False
) -> DataFrame:
    scored = network.classify(lines, for_totals)
    return scored.select(
        *_PREDICTION, cross_entropy("logits", "label").alias("loss"), *carried
    )


def _scores(
    spark: SparkSession,
    networks: Mapping[str, Network],
    lines: DataFrame,
    *carried: str,
    for_totals: bool = False,
) -> DataFrame:
    """Union every network's scores for the lines, passing through ``carried`` string columns."""

    def score(body: str) -> DataFrame:
        scored = _score_with_loss(
            networks[body], lines, *carried, for_totals=for_totals
        )
        return scored.select(F.lit(body), "*")

    empty_df = create_df_from_rows(
        spark, _SCORES + "".join(f", {name} string" for name in carried), []
    )
    return reduce(DataFrame.union, map_concurrently(spark, score, networks), empty_df)


def _weights(
    spark: SparkSession, source: TableSource, trainings: Sequence[TrainingResult]
) -> DataFrame:
    """Build the weights table, with every row that more training on the same lines could update."""
    lines = read_valid_lines(spark, source).filter("folder = 'train'")
    tables = (
        t.network.covering(lines).to_table().filter(F.lit(bool(t.history)))
        for t in trainings
    )
    return reduce(DataFrame.union, tables)


def _train(
    spark: SparkSession,
    source: TableSource,
    bodies: Sequence[str],
    output: str | None = None,
    progress: str | None = None,
    starts: Mapping[str, Network] | None = None,
    per_network: Mapping[str, Mapping[str, Any]] | None = None,
    **changes: Any,
) -> list[TrainingResult]:
    lines = read_valid_lines(spark, source)
    max_length = max_line_length(lines)
    sampler = Sampler(
        lines.filter("folder = 'train'").drop("folder"), "line_id", "label"
    )
    output_dir = HadoopDirectory(spark, resolve_output_dir(spark, output, "networks"))

    def train_network(body: str) -> TrainingResult:
        settings = replace(
            DEFAULT_SETTINGS[body], **{**(per_network or {}).get(body, {}), **changes}
        )
        initial_network = (starts or {}).get(body) or Network.untrained(
            spark,
            InputLayout(body, max_length),
            settings.hidden,
            len(LABEL_BY_FILE),
            settings.seed,
        )
        result = train(
            initial_network, sampler, settings, progress and f"{progress}/{body}"
        )
        metadata = {
            "settings": asdict(result.settings),
            "sync_bytes": result.sync_bytes,
        }
        # A resumed run may already have written this file, with identical contents.
        if not (progress and output_dir.has(f"{body}.json")):
            steps = [step._asdict() for step in result.history]
            output_dir.write_json(f"{body}.json", metadata | {"steps": steps})
        for step in result.history[-LOGGED_STEPS:]:
            log.info(
                "%s step %d: loss %.4f, %d of %d correct",
                body,
                *step,
                settings.batch_size,
            )
        return result

    return map_concurrently(spark, train_network, bodies)


def _train_and_classify(
    spark: SparkSession, source: TableSource, body: str, options: dict[str, Any]
) -> DataFrame:
    (result,) = _train(spark, source, [body], **options)
    test_lines = read_valid_lines(spark, source).filter("folder = 'test'")
    return result.network.classify(test_lines).select(*_PREDICTION)


def _mean_final_metrics(history: Sequence[StepMetrics]) -> tuple[float, float]:
    final_steps = history[-AVERAGED_STEPS:]
    return fmean(step.loss for step in final_steps), fmean(
        step.n_correct for step in final_steps
    )


def _build_deterministic_network(spark: SparkSession, units: int = 16) -> Network:
    """Build an RNN with closed-form weights, so that its scores can be reproduced anywhere."""
    unit_ids = np.arange(1, units + 1)
    n_classes = len(LABEL_BY_FILE)
    parameters = {
        "input": np.sin(np.outer(np.arange(ALPHABET), unit_ids)) / 2,
        "state": np.cos(np.outer(unit_ids, unit_ids + 1)) / 5,
        "bias": np.zeros((1, units)),
        "output": np.sin(np.outer(unit_ids, np.arange(1, n_classes + 1))),
        "output_bias": np.zeros((1, n_classes)),
    }
    return Network.of(spark, InputLayout("rnn", None), parameters)
