"""Inference-only forward pass for tasks that score many lines with a recurrent network.

No activations are saved for backpropagation, so hundreds of lines can be batched into each product
with the recurrent weights. Hidden states are computed once per common prefix, including padding.
All other work runs on slices that fit in the CPU cache, and large buffers are reused.
"""

from collections import deque
from collections.abc import Iterator
from itertools import cycle

import numpy as np

from quillwort.models.networks.layers import FORGET_BIAS, SKIP_LAG, Parameters

# Logits within this tolerance of each other may swap order in single precision.
CLOSE_CALL = 1e-3
CACHED_PRODUCTS = 1024
# BLAS rounds remainder rows differently. Padding makes a line's result independent of its batch.
ROW_MULTIPLE = 16
SLICE_BYTES = 1 << 18


class RecurrentScorer:
    """A recurrent network scorer, initialized once and reused across chunks of lines."""

    def __init__(self, body: str, params: Parameters, dtype: type = np.float64):
        self._output = params["output"]
        self._output_bias = params["output_bias"]
        self._last_states = self._long_short_term if body == "lstm" else self._recurrent
        # ``PAD_CODE`` indexes the appended last row.
        inputs = np.vstack([params["input"] + params["bias"], params["bias"]])
        self._p = {
            name: matrix.astype(dtype)
            for name, matrix in (params | {"input": inputs}).items()
        }
        self._zero = np.zeros((1, len(params["state"])), dtype)
        if body == "lstm":
            for name in ("input", "state"):
                self._p[name][:, : 3 * self._zero.size] *= 0.5
        self._buffers: dict[str, list[np.ndarray]] = {}
        self._products: dict[tuple[str, bytes], np.ndarray] = {}

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """Return the class logits of each line. Sorted input maximizes prefix sharing."""
        is_new_prefix = np.ones(codes.shape, bool)
        is_new_prefix[1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
        positions = (
            (step_codes[mask], np.flatnonzero(mask), np.cumsum(mask) - 1)
            for step_codes, mask in zip(codes.T, is_new_prefix.T)
        )
        states = self._last_states(positions, np.zeros(len(codes), np.int64))
        return (
            _padded_matmul(states.astype(np.float64), self._output) + self._output_bias
        )

    def _recurrent(self, positions: Iterator[tuple], blank: np.ndarray) -> np.ndarray:
        """Return the final RNN hidden state of each line.

        Each item of ``positions`` holds the character code and first line index of every distinct
        prefix, followed by the prefix id of every line.
        """
        params = self._p
        lags = {"state": 1} | ({"skip": SKIP_LAG} if "skip" in params else {})
        max_lag = max(lags.values())
        history = deque(
            [(params.get("skip_start"), blank)] * (max_lag - 1) + [(self._zero, blank)],
            max_lag,
        )
        ring_buffer = np.empty((max_lag, len(blank), self._zero.size), self._zero.dtype)
        for (step_codes, first_lines, prefix_ids), states in zip(
            positions, cycle(ring_buffer)
        ):
            lagged = ((name, *history[-lag]) for name, lag in lags.items())
            projections = [
                (self._carried(prev_states, name), prev_ids)
                for name, prev_states, prev_ids in lagged
            ]
            for rows in _row_slices(len(first_lines), states):
                preactivation = params["input"].take(step_codes[rows], 0)
                for projection, prev_ids in projections:
                    preactivation += projection.take(prev_ids[first_lines[rows]], 0)
                np.tanh(preactivation, out=states[rows])
            history.append((states[: len(first_lines)], prefix_ids))
        states, prefix_ids = history[-1]
        return states[prefix_ids]

    def _long_short_term(
        self, positions: Iterator[tuple], blank: np.ndarray
    ) -> np.ndarray:
        state = self._zero
        cell = self._zero
        prev_ids = blank
        hidden = self._zero.size
        gate_slices = [
            slice(start, start + hidden) for start in range(0, 4 * hidden, hidden)
        ]
        states, *cell_buffers = np.empty((3, len(blank), hidden), state.dtype)
        for (step_codes, first_lines, prefix_ids), new_cell in zip(
            positions, cycle(cell_buffers)
        ):
            projection = self._carried(state, "state")
            parent_ids = prev_ids[first_lines]
            for rows in _row_slices(len(first_lines), projection):
                gates = projection.take(parent_ids[rows], 0)
                gates += self._p["input"].take(step_codes[rows], 0)
                # Gate pre-activations are halved, since 1 + tanh(x / 2) = 2 * sigmoid(x).
                gates[:, gate_slices[1]] += FORGET_BIAS / 2
                np.tanh(gates, out=gates)
                input_gate, forget_gate, output_gate = (
                    gates[:, cols] + 1 for cols in gate_slices[:3]
                )
                input_gate *= gates[:, gate_slices[3]]
                forget_gate *= cell.take(parent_ids[rows], 0)
                forget_gate += input_gate
                output_gate *= np.tanh(
                    np.multiply(forget_gate, 0.5, out=new_cell[rows])
                )
                np.multiply(output_gate, 0.5, out=states[rows])
            state = states[: len(first_lines)]
            cell = new_cell
            prev_ids = prefix_ids
        return state[prev_ids]

    def _carried(self, states: np.ndarray, name: str) -> np.ndarray:
        """Multiply ``states`` by the named weight matrix.

        The output buffer is reused, so the result is valid only until the next call for ``name``.
        """
        if len(states) > 1:
            weights = self._p[name]
            n_rows = len(states) + -len(states) % ROW_MULTIPLE
            if name not in self._buffers or len(self._buffers[name][0]) < n_rows:
                self._buffers[name] = [
                    np.zeros((n_rows, n), weights.dtype) for n in weights.shape
                ]
            padded, product = (buffer[:n_rows] for buffer in self._buffers[name])
            padded[: len(states)] = states
            return np.matmul(padded, weights, out=product)
        # Single-row states mostly come from padding, which every chunk repeats, so use an LRU cache.
        key = name, states.tobytes()
        cached_product = self._products.pop(key, None)
        self._products[key] = (
            _padded_matmul(states, self._p[name])
            if cached_product is None
            else cached_product
        )
        if len(self._products) > CACHED_PRODUCTS:
            del self._products[next(iter(self._products))]
        return self._products[key]


class SinglePrecisionScorer:
    """Scores in float32, as training does, and rescores near-ties for the top class in float64."""

    def __init__(self, body: str, params: Parameters):
        self._single = RecurrentScorer(body, params, np.float32)
        self._double = RecurrentScorer(body, params)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """Return :meth:`RecurrentScorer.logits`, accurate to about seven significant digits."""
        logits = self._single.logits(codes)
        is_near_tie = (logits >= logits.max(axis=1, keepdims=True) - CLOSE_CALL).sum(
            axis=1
        ) > 1
        if is_near_tie.any():
            logits[is_near_tie] = self._double.logits(codes[is_near_tie])
        return logits


def _row_slices(n_rows: int, like: np.ndarray) -> Iterator[slice]:
    step = max(1, SLICE_BYTES // like.strides[0])
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def _padded_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    padding = np.zeros((-len(rows) % ROW_MULTIPLE, rows.shape[1]), rows.dtype)
    return (np.vstack([rows, padding]) @ weights)[: len(rows)]
