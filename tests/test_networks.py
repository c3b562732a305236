import json
import math
from dataclasses import replace

import numpy as np
import pytest

from quillwort.jobs import journal_lines, journal_networks
from quillwort.models.networks.dealing import InputLayout
from quillwort.models.networks.layers import ARCHITECTURES, forward
from quillwort.models.networks.network import Network
from quillwort.models.networks.settings import DEFAULT_SETTINGS, TrainingSettings
from quillwort.models.networks.training import train
from quillwort.plans.sizing import create_df_from_rows
from tests.small_networks import (
    SEQUENCE_LENGTH,
    TEXTS,
    encode_text,
    make_network_inputs,
    matrices,
    make_population,
    make_random_network,
    make_random_parameters,
    softmax,
)
from tests.support import assert_same_rows, tuples

parametrize_bodies = pytest.mark.parametrize("body", ARCHITECTURES)


def compute_reference_logits(body, text):
    params = make_random_parameters(body)
    one_hot = np.array(encode_text(text))[:, None] == np.arange(256)
    if body == "mlp":
        return (
            np.tanh(one_hot.T.ravel() @ params["input"] + params["bias"])
            @ params["output"]
            + params["output_bias"]
        )
    states, cell = [np.zeros((1, 3))], 0
    for t, character in enumerate(one_hot, start=1):
        preactivation = (
            character @ params["input"]
            + states[t - 1] @ params["state"]
            + params["bias"]
        )
        if body == "skip_rnn":
            preactivation += (
                params["skip_start"] if t < 11 else states[t - 11]
            ) @ params["skip"]
        if body == "lstm":
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivation, 4, axis=1
            )
            cell = cell / (1 + np.exp(-forget_gate - 0.8)) + np.tanh(candidate) / (
                1 + np.exp(-input_gate)
            )
            states.append(np.tanh(cell) / (1 + np.exp(-output_gate)))
        else:
            states.append(np.tanh(preactivation))
    return states[-1] @ params["output"] + params["output_bias"]


@pytest.fixture(scope="module")
def population(spark):
    return make_population(spark, TEXTS)


@parametrize_bodies
def test_probabilities_match_reference_implementation(spark, body):
    network = make_random_network(spark, body)
    scored_df = network.classify(
        create_df_from_rows(spark, "text string", list(zip(TEXTS)))
    )
    expected = [
        (text, softmax(compute_reference_logits(body, text))[0].tolist())
        for text in TEXTS
    ]
    assert_same_rows(scored_df.select("text", "probabilities"), expected)


@parametrize_bodies
def test_gradients_match_finite_differences(body):
    rng = np.random.default_rng(1)
    parameters = make_random_parameters(body)
    codes = make_network_inputs(body, TEXTS)
    grad_logits = rng.normal(size=(len(TEXTS), 4))
    gradients = forward(body, parameters, codes)[1](grad_logits)
    for name, values in parameters.items():
        delta = rng.normal(0, 1e-6, values.shape)
        logits_plus, _ = forward(body, {**parameters, name: values + delta}, codes)
        logits_minus, _ = forward(body, {**parameters, name: values - delta}, codes)
        assert (gradients[name] * delta).sum() == pytest.approx(
            ((logits_plus - logits_minus) * grad_logits).sum() / 2, 1e-5
        )


@pytest.mark.parametrize("optimizer", ["adagrad", "adam"])
def test_single_worker_matches_sequential_minibatch_training(
    spark, population, optimizer, as_if_large
):
    settings = TrainingSettings(
        "rnn", 3, optimizer, 0.02, batch_size=25, steps=5, sync_every=2, workers=1
    )
    network = make_random_network(spark, "rnn")
    trained = train(network, population, settings)

    samples = tuples(
        population.draw_balanced(125, settings.seed).select("draw_no", "label", "text")
    )
    parameters = make_random_parameters("rnn")
    gradient_history = []
    history = []
    for step in range(5):
        _, labels, texts = zip(*samples[25 * step : 25 * step + 25])
        logits, backward = forward(
            "rnn", parameters, np.array([encode_text(text) for text in texts])
        )
        loss = -np.log(softmax(logits)[range(25), labels]).mean()
        history.append((step, loss, (logits.argmax(axis=1) == labels).sum()))
        gradient_history.insert(
            0, backward((softmax(logits) - np.eye(4)[list(labels)]) / 25)
        )
        for name in parameters:
            param_grads = np.array([gradients[name] for gradients in gradient_history])
            lags = np.arange(step + 1)
            if optimizer == "adagrad":
                update = param_grads[0] / np.sqrt(0.1 + (param_grads**2).sum(axis=0))
            else:
                grad_rms = np.sqrt(np.average(param_grads**2, 0, 0.999**lags))
                epsilon = 1e-8 / np.sqrt(1 - 0.999 ** len(lags))
                update = np.average(param_grads, 0, 0.9**lags) / (grad_rms + epsilon)
            parameters[name] = parameters[name] - settings.rate * update
    assert np.allclose(trained.history, history, atol=1e-4)
    for name, values in matrices(trained.network).items():
        assert np.allclose(values, parameters[name], atol=1e-4)


def test_worker_shards_cover_each_batch_exactly(spark, population):
    settings = replace(DEFAULT_SETTINGS["lstm"], rate=0.0, batch_size=50, steps=3)
    network = make_random_network(spark, "lstm")
    single_worker, multi_worker = (
        train(network, population, replace(settings, workers=n)) for n in (1, 3)
    )
    assert np.allclose(single_worker.history, multi_worker.history, atol=1e-5)


@parametrize_bodies
def test_duplicate_texts_get_identical_probabilities(spark, body):
    lines_df = spark.range(0, 2003, 1, 3).selectExpr("md5(string(id % 7)) AS text")
    network = Network.untrained(spark, InputLayout(body, 40), hidden=48, classes=5)
    assert (
        network.classify(lines_df).select("text", "probabilities").distinct().count()
        == 7
    )


def test_training_report_shows_last_ten_recorded_steps(spark, awkward, tmp_path):
    options = {
        "output": str(tmp_path),
        "hidden": 4,
        "steps": 13,
        "batch_size": 9,
        "seed": 5,
    }
    report_df = journal_networks.journal_rnn_training_report(spark, awkward, **options)
    training_log = json.loads((tmp_path / "rnn.json").read_text())
    assert [step["step"] for step in training_log["steps"]] == list(range(13))
    assert (training_log["settings"]["hidden"], training_log["settings"]["seed"]) == (
        4,
        5,
    )
    last_steps = [
        (step["loss"], step["n_correct"]) for step in training_log["steps"][3:]
    ]
    expected = [
        (9 - i, 3 + i, 9, *step, *np.mean(last_steps, axis=0))
        for i, step in enumerate(last_steps)
    ]
    assert_same_rows(report_df, expected)


def test_defaults_use_wide_network_regardless_of_input_size(spark, empty, tmp_path):
    journal_networks.journal_rnn_classify(spark, empty, output=str(tmp_path))
    saved_settings = json.loads((tmp_path / "rnn.json").read_text())["settings"]
    fields = ("hidden", "optimizer", "rate", "batch_size", "steps")
    assert [saved_settings[name] for name in fields] == [
        1000,
        "adagrad",
        0.02,
        100,
        10_000,
    ]


def test_model_is_independent_of_default_parallelism(spark, population, monkeypatch):
    settings = replace(DEFAULT_SETTINGS["mlp"], steps=3)
    trained = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trained.append(train(make_random_network(spark, "mlp"), population, settings))
    initial_weights = make_random_parameters("mlp")["input"]
    trained_weights = matrices(trained[0].network)["input"]
    assert trained[0].history == trained[1].history
    assert np.array_equal(trained_weights, matrices(trained[1].network)["input"])
    active_features = {
        code * SEQUENCE_LENGTH + pos
        for text in TEXTS
        for pos, code in enumerate(encode_text(text))
        if code >= 0
    }
    assert (
        set(np.flatnonzero(~np.isclose(initial_weights, trained_weights).all(axis=1)))
        == active_features
    )


def test_saved_weights_reproduce_trained_network_scores(
    spark, awkward, tmp_path, monkeypatch
):
    options = {"hidden": 2, "steps": 3}
    weights_df = journal_networks.journal_network_weights(
        spark, awkward, output=tmp_path, **options
    )
    assert {
        row.model for row in weights_df.select("model").distinct().collect()
    } == set(ARCHITECTURES)
    test_df = journal_lines.read_valid_lines(spark, awkward).filter("folder = 'test'")
    expected_df = journal_networks.journal_skip_rnn_classify(spark, awkward, **options)
    monkeypatch.delattr(journal_networks, "train")
    scoring_options = {"network": f"{tmp_path}/weights", "body": "skip_rnn"}
    scored_df = journal_networks.journal_rnn_scoring(spark, awkward, **scoring_options)
    scored_df = scored_df.join(test_df, "line_id", "left_semi")
    assert tuples(scored_df.select(*expected_df.columns)) == tuples(expected_df)


def test_scoring_with_default_network_matches_reference(spark, awkward):
    expected, units = [], range(16)
    for line_id, _, label, text in tuples(
        journal_lines.read_valid_lines(spark, awkward)
    ):
        h = [0.0] * 16
        for code in (ord(character) for character in text if ord(character) < 256):
            recurrent_input = [
                sum(h[i] * math.cos((i + 1) * (j + 2)) / 5 for i in units)
                for j in units
            ]
            h = [
                math.tanh(math.sin(code * (j + 1)) / 2 + recurrent_input[j])
                for j in units
            ]
        probs = softmax(
            [sum(h[j] * math.sin((j + 1) * (k + 1)) for j in units) for k in range(5)]
        )
        expected.append(
            (
                line_id,
                label,
                int(probs.argmax()),
                probs.tolist(),
                -math.log(probs[label]),
            )
        )
    assert_same_rows(journal_networks.journal_rnn_scoring(spark, awkward), expected)


def test_network_jobs_handle_empty_input(spark, empty):
    assert journal_networks.journal_rnn_training_report(spark, empty).count() == 0
    assert journal_networks.journal_mlp_classify(spark, empty).count() == 0
    assert journal_networks.journal_networks_compare(spark, empty).dropna().count() == 0
