"""Expectation maximization (EM) for per-group mixtures of two equally weighted binomials.

Trials are first aggregated into a histogram of outcomes, which is a sufficient statistic. A group
with a small histogram runs all its iterations in one task. Larger groups are sharded, and each
iteration makes one pass over the shards. Computation is done in log space to avoid underflow with
thousands of attempts per trial or a component with near-zero responsibility.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.batches import to_matrix
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import (
    materialize,
    materialize_and_count,
    make_unique_path,
    store,
)

OUTCOMES_PER_SHARD = 200_000

_OUTCOME = ("successes", "failures", "count")
_RATES = (
    "group string, iteration int, rate_a double, rate_b double, state array<double>"
)


def fit_binomial_mixtures(
    trials: DataFrame, start: tuple[float, float], iterations: int
) -> DataFrame:
    """Return ``rate_a`` and ``rate_b`` for each ``group`` after each ``iteration`` (1-based).

    ``trials`` has a string ``group`` and counts of ``successes`` and ``failures``, not both 0.
    """
    if not all(0 < rate < 1 for rate in start) or iterations < 1:
        raise ValueError(
            "start with rates strictly between 0 and 1, and iterate at least once"
        )
    # The state holds each component's log probabilities of success and failure.
    state = np.log([[rate, 1 - rate] for rate in start])
    histogram = materialize(trials.groupBy("group", "successes", "failures").count())
    n_shards = F.ceil(F.count("*") / OUTCOMES_PER_SHARD).alias("shards")
    large_groups, n_large_groups = materialize_and_count(
        histogram.groupBy("group").agg(n_shards).filter("shards > 1"),
        make_unique_path(trials.sparkSession, "groups"),
    )
    small_groups = lookup_join(histogram, large_groups, "group", "left_anti").groupBy(
        "group"
    )

    def fit_group(outcomes: pa.Table) -> pa.Table:
        states = [state]
        for _ in range(iterations):
            states.append(_m_step(_e_step(states[-1], outcomes), states[-1]))
        return _build_rates_table(outcomes["group"][0], 1, states[1:])

    rate_dfs = [small_groups.applyInArrow(fit_group, _RATES)]
    if n_large_groups:
        rate_dfs += _fit_in_shards(
            lookup_join(histogram, large_groups, "group"),
            large_groups,
            state,
            iterations,
        )
    return reduce(DataFrame.union, rate_dfs).drop("state")


def _fit_in_shards(
    histogram: DataFrame, groups: DataFrame, state: np.ndarray, iterations: int
) -> Iterator[DataFrame]:
    shard_id = F.pmod(F.xxhash64("successes", "failures"), F.col("shards"))
    outcomes_col = F.collect_list(F.struct(*_OUTCOME)).alias("outcomes")
    shards = store(
        histogram.groupBy("group", shard_id)
        .agg(outcomes_col)
        .select("group", "outcomes")
    )
    rates = groups.withColumn("state", F.lit(state.ravel().tolist()))
    for iteration in range(1, iterations + 1):
        expected_counts = lookup_join(
            shards, rates.select("group", "state"), "group"
        ).mapInArrow(
            _e_step_shards, "group string, state array<double>, sums array<double>"
        )
        rates = store(
            expected_counts.groupBy("group").applyInArrow(
                _make_m_step(iteration), _RATES
            )
        )
        yield rates


def _e_step_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = to_matrix(batch["state"]).reshape(-1, 2, 2)
        shards = (
            pa.Table.from_struct_array(shard.values) for shard in batch["outcomes"]
        )
        log_counts = [
            _e_step(state, outcomes).ravel() for state, outcomes in zip(states, shards)
        ]
        yield batch.select(["group", "state"]).append_column(
            "sums", pa.array(log_counts)
        )


def _make_m_step(iteration: int) -> Callable[[pa.Table], pa.Table]:
    def run_m_step(shards: pa.Table) -> pa.Table:
        log_counts = np.logaddexp.reduce(to_matrix(shards["sums"])).reshape(2, 2)
        state = _m_step(log_counts, to_matrix(shards["state"])[0].reshape(2, 2))
        return _build_rates_table(shards["group"][0], iteration, [state])

    return run_m_step


def _e_step(state: np.ndarray, outcomes: pa.Table) -> np.ndarray:
    """Return the log of each component's expected success and failure counts."""
    *counts, frequencies = (
        outcomes[name].to_numpy().astype(np.float64) for name in _OUTCOME
    )
    counts = np.array(counts)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        log_likelihood = np.where(counts > 0, counts * state[:, :, None], 0).sum(axis=1)
        log_responsibility = log_likelihood - np.logaddexp(*log_likelihood)
        return np.logaddexp.reduce(
            log_responsibility[:, None] + np.log(counts * frequencies), axis=2
        )


def _m_step(log_counts: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Return the next state. A component with zero responsibility keeps its probabilities."""
    log_totals = np.logaddexp.reduce(log_counts, axis=1, keepdims=True)
    return np.subtract(
        log_counts, log_totals, out=state.copy(), where=np.isfinite(log_totals)
    )


def _build_rates_table(
    group: pa.Scalar, first_iteration: int, states: list[np.ndarray]
) -> pa.Table:
    rate_a, rate_b = np.exp(states)[:, :, 0].T
    return pa.table(
        {
            "group": pa.repeat(group, len(states)),
            "iteration": np.arange(len(states), dtype=np.int32) + first_iteration,
            "rate_a": rate_a,
            "rate_b": rate_b,
            "state": [state.ravel() for state in states],
        }
    )
