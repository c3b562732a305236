import json
import math
from decimal import Decimal, localcontext

import numpy as np
import pytest

from quillwort.jobs import coins, embeddings
from quillwort.models import mixture
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, make_source, tuples


def get_valid_examples():
    examples = [
        (vector, label % 2)
        for _, vector, label in make_edge_case_tables()["embeddings"]
        if label is not None and np.isfinite(np.array(vector, float)).sum() == 64
    ]
    return [np.array(column, np.float32).astype(float) for column in zip(*examples)]


def test_newton_converges_to_optimum(spark, awkward, tmp_path, any_size):
    x, y = get_valid_examples()
    fit = np.array(
        tuples(embeddings.embedding_newton_fit(spark, awkward, output=str(tmp_path)))
    )
    weights, margins = fit[:, 1], x @ fit[:, 1]
    gradient = (1 / (1 + np.exp(-margins)) - y) @ x + 0.5 * weights
    objective = np.mean(np.logaddexp(0, margins) - y * margins) + weights @ weights / (
        4 * len(y)
    )
    assert abs(gradient).max() < 1e-6
    assert fit[:, 2] == pytest.approx(objective, rel=1e-12)

    history = json.loads((tmp_path / "objectives.json").read_text())
    assert history[0] == pytest.approx(np.log(2))
    assert list(abs(np.diff(history)) < 1e-9) == [False] * (len(history) - 2) + [True]


def test_predictions_are_consistent_with_fitted_weights(spark, awkward):
    weights = np.array(tuples(embeddings.embedding_newton_fit(spark, awkward)))[:, 1]
    scored = (
        embeddings.embedding_predictions(spark, awkward)
        .toPandas()
        .sort_values("vec_id")
    )
    x, y = get_valid_examples()
    assert np.allclose(scored.margin, x @ weights)
    label_probability = np.where(y, scored.probability, 1 - scored.probability)
    assert np.allclose(scored.loss, -np.log(label_probability))
    assert (scored.predicted == (scored.probability > 0.5)).all()


def test_optimizers_converge_to_same_objective(spark, awkward):
    history = tuples(
        embeddings.embedding_optimizers_compare(spark, awkward, penalty=50)
    )
    descent, newton = (
        [row[2] for row in history if row[0] == m] for m in ("descent", "newton")
    )
    assert len(newton) < len(descent)
    assert descent[-1] == pytest.approx(newton[-1], abs=1e-7)


def test_empty_training_set_yields_empty_results(spark, empty):
    assert embeddings.embedding_newton_fit(spark, empty).count() == 0
    assert embeddings.embedding_predictions(spark, empty).count() == 0
    assert embeddings.embedding_optimizers_compare(spark, empty).count() == 0


def compute_high_precision_rates(draws, iterations):
    """Yield the rates after each EM iteration, using Decimal arithmetic to avoid underflow."""

    def likelihood(rate, flips, heads):
        outcomes = ((rate, heads), (1 - rate, flips - heads))
        return math.prod(probability**count for probability, count in outcomes if count)

    rates = [Decimal("0.79"), Decimal("0.51")]
    with localcontext(prec=60, Emin=-(10**15)):
        for _ in range(iterations):
            weights = np.array(
                [[likelihood(rate, *draw) for draw in draws] for rate in rates]
            )
            flips, heads = (weights / weights.sum(axis=0) @ np.array(draws, object)).T
            rates = heads / flips
            yield tuple(map(float, rates))


@pytest.mark.parametrize("shard_size", [1, 1000], ids=["in shards", "in one task"])
def test_mixture_em_avoids_double_underflow(spark, shard_size, monkeypatch):
    monkeypatch.setattr(mixture, "OUTCOMES_PER_SHARD", shard_size)
    draws_by_bag = {
        "far from both": [(5000, 500), (5000, 520), (4000, 380), (5000, 500)],
        "only heads": [(3, 3), (5000, 5000)],
        "only tails": [(2, 0)],
        "extremes": [(5000, 5000), (5000, 0), (10, 4)],
    }
    rows = [(bag, *draw) for bag, draws in draws_by_bag.items() for draw in draws]
    source = make_source(spark, "coin_trials", rows)
    expected = [
        (bag, iteration, *rates)
        for bag, draws in draws_by_bag.items()
        for iteration, rates in enumerate(
            compute_high_precision_rates(draws, 4), start=1
        )
    ]
    assert_same_rows(coins.coin_mixture_em(spark, source, iterations=4), expected)


def test_draw_is_assigned_to_only_coin_with_nonzero_likelihood(spark):
    rows = [("x", 5000, 5000), ("x", 5000, 0)]
    source = make_source(spark, "coin_trials", rows)
    expected = [(0, 0.0, None, "a"), (1, None, 0.0, "b")]
    assert_same_rows(coins.coin_draw_assignments(spark, source), expected)
