"""Tests for table-backed training state: averaging, data transfer, resuming and fine-tuning."""

import json
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest

from quillwort.jobs import journal_networks
from quillwort.models.networks.averaging import AveragingRound
from quillwort.models.networks.dealing import InputLayout
from quillwort.models.networks.layers import forward
from quillwort.models.networks.network import Network
from quillwort.models.networks.optimizers import OPTIMIZERS
from quillwort.models.networks.settings import DEFAULT_SETTINGS, TrainingSettings
from quillwort.models.networks.training import train
from quillwort.plans.sizing import create_df_from_rows
from tests.small_networks import (
    SEQUENCE_LENGTH,
    TEXTS,
    make_network_inputs,
    make_population,
    make_random_network,
    make_random_parameters,
    softmax,
)
from tests.support import make_source, tuples

SHORT_TRAINING_SETTINGS = TrainingSettings(
    "mlp", 3, "adam", 0.01, batch_size=4, steps=5, workers=3, sync_every=2
)


@pytest.fixture(scope="module")
def population(spark):
    return make_population(spark, TEXTS)


@pytest.fixture
def journals(spark):
    folders = ["train"] * 4 + ["test", "elsewhere"]
    rows = [
        (folder, f"journal_{i % 5}.txt", TEXTS[i % 5])
        for i, folder in enumerate(folders)
    ]
    return make_source(spark, "journal_lines", rows + rows[:1])


@contextmanager
def results_of_at_most(spark, size):
    spark_conf = spark.sparkContext._jsc.sc().conf()
    spark_conf.set("spark.driver.maxResultSize", size)
    try:
        yield
    finally:
        spark_conf.remove("spark.driver.maxResultSize")


def train_dense_reference(parameters, samples):
    """Train with ``SHORT_TRAINING_SETTINGS`` in NumPy, giving each worker a full model replica."""
    state = {name: np.stack([p, 0 * p, 0 * p]) for name, p in parameters.items()}
    for steps in ((0, 1), (2, 3), (4,)):
        replicas = [
            {name: param_state.copy() for name, param_state in state.items()}
            for _ in range(3)
        ]
        for worker, replica in enumerate(replicas):
            for step in steps:
                _, labels, texts = zip(*samples[4 * step : 4 * step + 4][worker::3])
                weights = {
                    name: param_state[0] for name, param_state in replica.items()
                }
                logits, backward = forward(
                    "mlp", weights, make_network_inputs("mlp", texts)
                )
                gradients = backward(
                    (softmax(logits) - np.eye(4)[list(labels)]) / len(labels)
                )
                for name, param_state in replica.items():
                    OPTIMIZERS["adam"].update(
                        param_state, gradients[name], SHORT_TRAINING_SETTINGS, step + 1
                    )
        state = {
            name: np.mean([replica[name] for replica in replicas], axis=0)
            for name in state
        }
    return {name: param_state[0] for name, param_state in state.items()}


@pytest.mark.parametrize(("bits", "tolerance"), [(32, 1e-6), (16, 2e-4)])
def test_sparse_parameter_averaging_matches_dense_reference(
    spark, population, bits, tolerance
):
    parameters = make_random_parameters("mlp")
    zeros = 0 * parameters.pop("input")
    network = Network.of(spark, InputLayout("mlp", SEQUENCE_LENGTH), parameters)
    trained = train(
        network, population, replace(SHORT_TRAINING_SETTINGS, change_bits=bits)
    )

    samples = tuples(
        population.draw_balanced(20, SHORT_TRAINING_SETTINGS.seed).select(
            "draw_no", "label", "text"
        )
    )
    expected = train_dense_reference(parameters | {"input": zeros}, samples)
    rows = tuples(trained.network.rows)
    for name, row_no, weights in rows:
        assert np.allclose(weights, expected[name][row_no], rtol=0, atol=tolerance)
    updated_indices = np.flatnonzero(expected["input"].any(axis=1))
    assert [row_no for name, row_no, _ in rows if name == "input"] == list(
        updated_indices
    )


@pytest.mark.parametrize("body", ["rnn", "mlp"])
def test_no_state_passes_through_the_driver(spark, body, monkeypatch):
    lines_df = spark.range(40).selectExpr("md5(string(id)) AS text")
    population = make_population(spark, [row.text for row in lines_df.collect()])
    network = Network.untrained(spark, InputLayout(body, 32), hidden=1000, classes=4)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    with results_of_at_most(spark, "150k"):
        trained = train(
            network,
            population,
            replace(SHORT_TRAINING_SETTINGS, batch_size=30, steps=3),
        )
        assert trained.network.classify(lines_df).where("predicted >= 0").count() == 40
        with pytest.raises(Exception, match="maxResultSize"):
            trained.network.rows.collect()
    assert trained.sync_bytes > 20 * 150_000


def test_resuming_interrupted_or_shorter_run_is_bitwise_identical(
    spark, population, tmp_path, monkeypatch
):
    def run_training(
        steps, checkpoint_dir=str(tmp_path), lines=population, **overrides
    ):
        settings = replace(
            SHORT_TRAINING_SETTINGS,
            steps=steps,
            change_bits=16,
            commit_every=2,
            **overrides,
        )
        executed_steps.clear()
        trained = train(
            make_random_network(spark, "lstm"), lines, settings, checkpoint_dir
        )
        return trained.history, tuples(trained.network.rows)

    def interruptible_plan(self, *args):
        if self.steps.start in interrupt_steps:
            raise KeyboardInterrupt(interrupt_steps.pop())
        executed_steps.extend(self.steps)
        return original_plan(self, *args)

    original_plan = AveragingRound.plan
    executed_steps = []
    interrupt_steps = []
    monkeypatch.setattr(AveragingRound, "plan", interruptible_plan)
    full_run = run_training(9, checkpoint_dir=None)
    short_run = run_training(3)
    interrupt_steps.append(6)
    with pytest.raises(KeyboardInterrupt):
        run_training(9)
    assert executed_steps == [2, 3, 4, 5]
    assert run_training(9) == full_run and executed_steps == [4, 5, 6, 7, 8]
    assert run_training(3) == short_run and executed_steps == [2]
    for incompatible_kwargs in (
        {"seed": 1},
        {"lines": make_population(spark, TEXTS[::-1])},
    ):
        with pytest.raises(ValueError, match="was written for"):
            run_training(9, **incompatible_kwargs)


def test_resume_job_reports_each_step_once_and_writes_weights(
    spark, journals, tmp_path, monkeypatch
):
    for body, settings in DEFAULT_SETTINGS.items():
        monkeypatch.setitem(
            DEFAULT_SETTINGS,
            body,
            replace(settings, hidden=3, batch_size=2, sync_every=2),
        )
    resume = journal_networks.journal_networks_resume
    initial_rows, resumed_rows, rerun_rows = (
        tuples(resume(spark, journals, output=str(tmp_path), steps=n))
        for n in (2, 4, 4)
    )
    assert [row[:4] for row in resumed_rows] == [
        (b, n, 3, 2) for b in sorted(DEFAULT_SETTINGS) for n in range(4)
    ]
    assert (
        initial_rows == [row for row in resumed_rows if row[1] < 2]
        and rerun_rows == resumed_rows
    )
    assert (
        json.loads((tmp_path / "after-4/lstm.json").read_text())["settings"]["steps"]
        == 4
    )
    saved_networks = Network.from_table(
        spark.read.parquet(f"{tmp_path}/after-4/weights")
    )
    assert [
        (network.layout, network.hidden) for network in saved_networks.values()
    ] == [((body, SEQUENCE_LENGTH), 3) for body in sorted(DEFAULT_SETTINGS)]


def test_fine_tuning_starts_from_saved_weights_without_overwriting_them(
    spark, journals, tmp_path
):
    def read_rows(name):
        return tuples(spark.read.parquet(f"{tmp_path}/{name}"))

    fine_tune = journal_networks.journal_networks_train_further
    initial_options = {"hidden": 3, "batch_size": 1, "steps": 1}
    baseline_rows = tuples(
        fine_tune(spark, journals, output=tmp_path, first=initial_options, steps=0)
    )
    assert [row[:3] for row in baseline_rows] == [
        (body, *folder_count)
        for body in sorted(DEFAULT_SETTINGS)
        for folder_count in (("test", 1), ("train", 5))
    ]
    initial_weights = read_rows("first/weights")
    assert read_rows("weights") == initial_weights
    assert all(
        row[3] == pytest.approx(row[4], 1e-12) and row[5] == row[6]
        for row in baseline_rows
    )

    paths = {
        "weights": f"{tmp_path}/first/weights",
        "new_weights": f"{tmp_path}/second",
    }
    metrics_pdf = fine_tune(
        spark, journals, **paths, steps=12, batch_size=8, workers=2
    ).toPandas()
    assert sorted(metrics_pdf.loss_before) == pytest.approx(
        sorted(row[3] for row in baseline_rows)
    )
    assert metrics_pdf.query("folder == 'train'").eval("loss_after < loss_before").all()
    shapes = [
        [(*row[:4], len(row[4])) for row in rows]
        for rows in (initial_weights, read_rows("second"))
    ]
    assert shapes[0] == shapes[1] and read_rows("first/weights") == initial_weights


def test_resume_and_fine_tuning_return_no_rows_without_training_data(spark):
    source = make_source(spark, "journal_lines", [("test", "journal_1.txt", "a line")])
    assert journal_networks.journal_networks_resume(spark, source).isEmpty()
    assert journal_networks.journal_networks_train_further(spark, source).isEmpty()


def test_trains_and_scores_lines_with_only_out_of_vocabulary_characters(spark):
    network = Network.untrained(spark, InputLayout("mlp", 2), hidden=3, classes=4)
    trained = train(
        network,
        make_population(spark, ["中"]),
        replace(SHORT_TRAINING_SETTINGS, steps=2),
    )
    lines_df = create_df_from_rows(spark, "text string", [("中",), ("ab",)])
    assert tuples(trained.network.classify(lines_df).select("predicted")) == [
        (0,),
        (0,),
    ]
