"""Tests for recurrent network inference (forward pass only), using synthetic lines."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quillwort.models.networks import scoring
from quillwort.models.networks.dealing import InputLayout
from quillwort.models.networks.layers import SKIP_LAG, forward, initial_parameters
from tests.small_networks import TEXTS, make_network_inputs


def make_wide_parameters(body):
    parameters = initial_parameters(body, hidden=300, classes=5, seed=1)
    return {
        name: values.astype(np.float32).astype(np.float64)
        for name, values in parameters.items()
    }


@pytest.mark.parametrize("body", ["rnn", "skip_rnn", "lstm"])
def test_wide_network_inference_matches_training_logits_regardless_of_batching(body):
    texts = sorted([*TEXTS, "plain worms", "plain works"])
    parameters = make_wide_parameters(body)
    codes = make_network_inputs(body, texts)
    scorer = scoring.RecurrentScorer(body, parameters)
    logits = scorer.logits(codes)
    assert logits == pytest.approx(forward(body, parameters, codes)[0], abs=1e-12)
    unbatched_logits = np.vstack([scorer.logits(line[None]) for line in codes])
    assert unbatched_logits == pytest.approx(logits, abs=1e-12)


def test_hundreds_of_lines_fit_in_one_batch_for_widest_layer():
    lines = pa.record_batch({"codes": [b"a" * 50] * 400, "length": [50] * 400})
    assert len(list(InputLayout("lstm", 96).input_rows(lines, 4 * 800, SKIP_LAG))) == 1


@pytest.mark.parametrize("body", ["rnn", "lstm"])
def test_single_precision_falls_back_to_double_for_near_ties(body):
    parameters = make_wide_parameters(body)
    codes = make_network_inputs(body, TEXTS)
    logits = scoring.SinglePrecisionScorer(body, parameters).logits(codes)
    assert logits == pytest.approx(forward(body, parameters, codes)[0], abs=1e-5)
    parameters["output"] = parameters["output"][:, :1] + 1e-9 * parameters["output"]
    logits = scoring.SinglePrecisionScorer(body, parameters).logits(codes)
    assert logits == pytest.approx(forward(body, parameters, codes)[0], abs=1e-12)


@pytest.mark.parametrize("body", ["rnn", "skip_rnn", "lstm"])
def test_slicing_and_buffer_reuse_preserve_logits(body, monkeypatch):
    monkeypatch.setattr(scoring, "SLICE_BYTES", 20_000)
    parameters = make_wide_parameters(body)
    scorer = scoring.RecurrentScorer(body, parameters)
    for n_lines in (5, 37, 2, 18):
        codes = make_network_inputs(
            body, [f"ab {i % 3} {'x' * (i % 4)}{i}" for i in range(n_lines)]
        )
        assert scorer.logits(codes) == pytest.approx(
            forward(body, parameters, codes)[0], abs=1e-12
        )


def test_lstm_does_not_reallocate_full_batch_gates_per_timestep():
    codes = np.random.default_rng(0).integers(97, 123, (400, 6))
    scorer = scoring.RecurrentScorer("lstm", make_wide_parameters("lstm"))
    scorer.logits(codes)
    tracemalloc.start()
    scorer.logits(codes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    gate_bytes = 400 * 4 * 300 * 8
    assert peak_bytes < 1.5 * gate_bytes
