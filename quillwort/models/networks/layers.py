"""Forward and backward passes that each task runs on its slice of a batch.

Each architecture maps a matrix of character codes, one line per row, to one vector per line. It
returns that output with a backward function that maps the output gradient to parameter gradients.
The input layer acts as an embedding lookup in place of a full one-hot encoding: each code selects
a row of the input weights, and padding selects zeros.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from quillwort.functions.characters import ALPHABET, PAD_CODE

SKIP_LAG = 11
FORGET_BIAS = 0.8
INPUT_INIT_STD = 0.3
# Factor by which the initial recurrent weights scale the state's norm. Gains >= 1 are chaotic.
RECURRENT_GAIN = 0.5

Parameters = dict[str, np.ndarray]
ForwardPass = tuple[np.ndarray, Callable[[np.ndarray], Parameters]]


def initial_parameters(
    architecture: str, hidden: int, classes: int, seed: int
) -> Parameters:
    """Initialize zero biases and random weights, scaled to behave consistently across hidden sizes.

    The feed-forward network's input weights start at zero, so no rows are stored for them yet.
    """
    rng = np.random.default_rng(seed)
    width = 4 * hidden if architecture == "lstm" else hidden
    init_std = hidden**-0.5
    parameters = {
        "bias": np.zeros((1, width)),
        "output": rng.normal(0, init_std, (hidden, classes)),
        "output_bias": np.zeros((1, classes)),
    }
    if architecture != "mlp":
        parameters["input"] = rng.normal(0, INPUT_INIT_STD, (ALPHABET, width))
        parameters["state"] = rng.normal(0, RECURRENT_GAIN * init_std, (hidden, width))
    if architecture == "skip_rnn":
        parameters["skip"] = rng.normal(0, RECURRENT_GAIN * init_std, (hidden, width))
        parameters["skip_start"] = np.zeros((1, hidden))
    return parameters


def forward(architecture: str, p: Parameters, codes: np.ndarray) -> ForwardPass:
    """Return the class logits for each line, and the backward function."""
    features, backward_body = ARCHITECTURES[architecture](p, codes)

    def backward(d_logits: np.ndarray) -> Parameters:
        head_gradients = {
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }
        return {**backward_body(d_logits @ p["output"].T), **head_gradients}

    return features @ p["output"] + p["output_bias"], backward


class _PackedBatch:
    """A batch of left-padded lines, packed in time-major order with the padding stored only once.

    Before its first character, a line has the same state as an all-padding line. That padding line
    is row 0 at every position, and other lines are added as they start, roughly halving the work.
    """

    def __init__(self, codes: np.ndarray):
        started = np.logical_or.accumulate(codes != PAD_CODE, axis=1)
        self._order = np.argsort(-started.sum(axis=1), kind="stable")
        is_present = np.insert(started[self._order], 0, True, axis=0).T
        self._codes = np.insert(codes[self._order], 0, PAD_CODE, axis=0).T[is_present]
        self.positions = [
            slice(*bounds) for bounds in pairwise([0, *is_present.sum(axis=1).cumsum()])
        ]

    def project(self, p: Parameters) -> np.ndarray:
        """Look up input weights plus bias per packed row. ``PAD_CODE`` selects the bias-only row."""
        return np.vstack([p["input"] + p["bias"], p["bias"]])[self._codes]

    def project_back(self, d_preacts: np.ndarray) -> Parameters:
        """Backpropagate through :meth:`project` to the input weights and bias."""
        unique_codes = np.unique(self._codes[self._codes != PAD_CODE])
        d_input = np.zeros((ALPHABET, d_preacts.shape[1]), d_preacts.dtype)
        d_input[unique_codes] = (unique_codes[:, None] == self._codes).astype(
            d_preacts.dtype
        ) @ d_preacts
        return {"input": d_input, "bias": d_preacts.sum(axis=0)}

    def by_line(self, state: np.ndarray) -> np.ndarray:
        """Unpack one position's state into the original batch order."""
        return _expand_state(state, len(self._order) + 1)[np.argsort(self._order) + 1]

    def by_row(self, d_output: np.ndarray) -> np.ndarray:
        """Convert a :meth:`by_line` output gradient to packed order, with a row for every line."""
        return np.insert(d_output[self._order], 0, 0, axis=0)


def _feed_forward(p: Parameters, codes: np.ndarray) -> ForwardPass:
    line_idx, position = np.nonzero(codes != PAD_CODE)
    unique_codes, feature_idx = np.unique(
        codes[line_idx, position], return_inverse=True
    )
    multi_hot = np.zeros((len(codes), len(unique_codes)), p["input"].dtype)
    np.add.at(multi_hot, (line_idx, feature_idx), 1)
    output = np.tanh(multi_hot @ p["input"][unique_codes] + p["bias"])

    def backward(d_output: np.ndarray) -> Parameters:
        d_preact = d_output * (1 - output**2)
        d_input = np.zeros_like(p["input"])
        d_input[unique_codes] = multi_hot.T @ d_preact
        return {"input": d_input, "bias": d_preact.sum(axis=0)}

    return output, backward


def _recurrent(p: Parameters, codes: np.ndarray) -> ForwardPass:
    """Run a tanh RNN. ``skip`` weights add a connection from the state ``SKIP_LAG`` steps back."""
    packed = _PackedBatch(codes)
    activations = packed.project(p)
    lags = {"state": 1} | ({"skip": SKIP_LAG} if "skip" in p else {})
    lagged_states = {name: np.empty_like(activations) for name in lags}
    # The learned ``skip_start`` is used for all states before the initial zero state.
    max_lag = max(lags.values())
    states = [p.get("skip_start")] * (max_lag - 1) + [np.zeros_like(p["bias"])]
    for rows in packed.positions:
        preact = activations[rows]
        for name, lag in lags.items():
            lagged_states[name][rows] = _expand_state(states[-lag], len(preact))
            preact += lagged_states[name][rows] @ p[name]
        states.append(np.tanh(preact, out=preact))

    def backward(d_output: np.ndarray) -> Parameters:
        d_states = [np.zeros_like(state) for state in states]
        d_preacts = 1 - activations**2
        d_states[-1] += _expand_state_backward(packed.by_row(d_output), len(states[-1]))
        for t, rows in reversed(list(enumerate(packed.positions, max_lag))):
            d_preacts[rows] *= _flush_to_zero(d_states[t])
            for name, lag in lags.items() if d_preacts[rows].any() else ():
                d_states[t - lag] += (
                    _expand_state_backward(d_preacts[rows], len(states[t - lag]))
                    @ p[name].T
                )
        gradients = packed.project_back(d_preacts) | {
            name: lagged_states[name].T @ d_preacts for name in lags
        }
        return gradients | (
            {"skip_start": sum(d_states[: max_lag - 1])} if "skip" in p else {}
        )

    return packed.by_line(states[-1]), backward


def _long_short_term(p: Parameters, codes: np.ndarray) -> ForwardPass:
    """Run an LSTM. Weight columns hold the input, forget and output gates, then the candidate."""
    packed = _PackedBatch(codes)
    gates, hidden = packed.project(p), len(p["state"])
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    forget_gate += FORGET_BIAS
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so one tanh call computes the gates and the candidate.
    scale = np.repeat([0.5, 0.5, 0.5, 1], hidden).astype(gates.dtype)
    prev_states, prev_cells, tanh_cells = np.empty((3, len(gates), hidden), gates.dtype)
    state = cell = np.zeros((1, hidden), gates.dtype)
    for rows in packed.positions:
        prev_states[rows], prev_cells[rows] = (
            _expand_state(a, len(gates[rows])) for a in (state, cell)
        )
        preact = gates[rows] + prev_states[rows] @ p["state"]
        gates[rows] = np.tanh(preact * scale) * scale + (1 - scale)
        cell = forget_gate[rows] * prev_cells[rows] + input_gate[rows] * candidate[rows]
        state = output_gate[rows] * np.tanh(cell, out=tanh_cells[rows])

    def backward(d_output: np.ndarray) -> Parameters:
        d_state, d_state_d_cell = packed.by_row(d_output), output_gate * (
            1 - tanh_cells**2
        )
        d_cell, d_preacts = np.zeros_like(d_state), (1 - gates) * (
            gates + (2 * scale - 1)
        )
        d_preacts *= np.hstack([candidate, prev_cells, tanh_cells, input_gate])
        for rows in reversed(packed.positions):
            d_state, d_cell = (
                _expand_state_backward(d, len(gates[rows])) for d in (d_state, d_cell)
            )
            d_cell += d_state * d_state_d_cell[rows]
            d_preacts[rows] *= np.hstack([d_cell, d_cell, d_state, d_cell])
            d_state, d_cell = _flush_to_zero(
                d_preacts[rows] @ p["state"].T
            ), _flush_to_zero(d_cell * forget_gate[rows])
        return packed.project_back(d_preacts) | {"state": prev_states.T @ d_preacts}

    return packed.by_line(state), backward


def _expand_state(state: np.ndarray, n_rows: int) -> np.ndarray:
    """Expand to ``n_rows``, copying the padding line's state for lines that have not started."""
    return np.vstack(
        [state, np.broadcast_to(state[0], (n_rows - len(state), state.shape[1]))]
    )


def _expand_state_backward(gradient: np.ndarray, n_rows: int) -> np.ndarray:
    """Backpropagate through :func:`_expand_state`."""
    d_state = gradient[:n_rows].copy()
    d_state[0] += gradient[n_rows:].sum(axis=0)
    return d_state


def _flush_to_zero(gradient: np.ndarray) -> np.ndarray:
    """Round vanishing gradients to zero to avoid slow subnormal arithmetic on CPUs."""
    return (gradient + 1e-12) - 1e-12


ARCHITECTURES = {
    "mlp": _feed_forward,
    "rnn": _recurrent,
    "skip_rnn": _recurrent,
    "lstm": _long_short_term,
}
