import math
from random import Random

import numpy as np
import pytest

from quillwort.llm.top_k_search import no_random_access, quantize, top_k_inner_products
from quillwort.plans import tiles
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_candidates = list(candidates)
        other_candidates.remove((query_id, query))
        scored = [
            (-sum(map(math.prod, zip(query, vector))), n)
            for n, vector in other_candidates
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("spread", [1, 2, 100])
@pytest.mark.parametrize("k", [1, 5, 60])
def test_top_k_is_exact_with_many_ties(spread, k):
    items, queries = np.random.default_rng(k).integers(
        -spread, spread + 1, size=(2, 60, 4)
    )
    query_indices, item_indices, _ = no_random_access(queries, items, k)
    for i, scores in enumerate(queries @ items.T):
        assert list(item_indices[query_indices == i]) == list(
            np.flatnonzero(scores >= np.sort(scores)[-k])
        )


def test_scan_stops_early_when_remaining_items_cannot_reach_top_k():
    items = np.random.default_rng(0).integers(-9, 10, size=(800, 8))
    items[[5, 77, 300]] = 100
    _, item_indices, depths = no_random_access(np.ones((1, 8), int), items, 3)
    assert (item_indices.tolist(), depths.tolist()) == ([5, 77, 300], [100])


def test_lower_bound_from_previous_shard_reduces_scan_depth_and_lookups():
    queries, previous_items, items = np.random.default_rng(1).integers(
        -99, 100, size=(3, 2000, 32)
    )
    lower_bounds = np.sort(queries @ (2 * previous_items).T)[:, -5]
    unbounded, bounded = (
        no_random_access(queries, items, 5, bound) for bound in (-np.inf, lower_bounds)
    )
    assert (
        bounded.depths.max() < unbounded.depths.mean()
        and len(bounded.item) < len(unbounded.item) / 100
    )


def test_shards_with_low_norm_vectors_are_pruned(spark, as_if_large, monkeypatch):
    calls = []
    original_apply_in_tiles = tiles.apply_in_tiles
    monkeypatch.setattr(
        tiles,
        "apply_in_tiles",
        lambda *args: calls.append(args[:2]) or original_apply_in_tiles(*args),
    )
    rows = [(n, [n, n + 1]) for n in range(1, 600)]
    df = create_df_from_rows(spark, VECTORS_SCHEMA, rows)
    result_df = top_k_inner_products(df.filter("vec_id < 4"), df, 2, skip_self=True)
    assert tuples(result_df) == sorted(brute_force_top_k(rows[:3], rows, 2))
    assert (
        calls[1][1].join(calls[1][0].select("cell"), "cell", "left_semi").count() < 60
    )


def test_overflow_raises_only_for_returned_scores(spark):
    df = create_df_from_rows(
        spark, VECTORS_SCHEMA, [*enumerate([[256], [2**40 + 1], [2**40], [-(2**62)]])]
    )
    result_df = top_k_inner_products(df.filter("vec_id = 0"), df, 2, skip_self=True)
    assert tuples(result_df) == [(0, 1, 1, 2**48 + 256), (0, 2, 2, 2**48)]
    with pytest.raises(Exception, match="exceeds a long"):
        top_k_inner_products(df, df, 1, skip_self=True).collect()


def test_search_matches_brute_force_with_edge_case_rows(spark, any_size):
    random = Random(7)
    valid_rows = [(n, [random.randint(-4, 4) for _ in range(5)]) for n in range(150)]
    valid_rows += [(n, [4, 4, 4, 4, 4]) for n in range(150, 230)]
    valid_rows += [
        (-1, []),
        (-2, [9]),
        (-3, [0] * 9),
        (-4, [2**30 + 1, 1]),
        (-5, [2**30 + 1, 2]),
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[150],
        (1, [-99]),
        (302, [0, 0, 0, 0, 1, 2**40]),
    ]
    invalid_rows = [(None, [99] * 5), (300, None), (301, [99, None])]
    df = add_conflicting_columns(
        create_df_from_rows(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    result_df = top_k_inner_products(df, df, 3, skip_self=True)
    assert tuples(result_df) == sorted(brute_force_top_k(valid_rows, valid_rows, 3))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df, empty_df = (
        create_df_from_rows(spark, VECTORS_SCHEMA, rows)
        for rows in ([(1, [2]), (2, [3])], [])
    )
    result_df = top_k_inner_products(two_row_df.filter("vec_id = 1"), two_row_df, 5)
    assert tuples(result_df) == [(1, 1, 2, 6), (1, 2, 1, 4)]
    assert top_k_inner_products(two_row_df, empty_df, 5).isEmpty()
    assert top_k_inner_products(empty_df, empty_df, 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.999], [math.nan], [1.0, -math.inf], [None], None, []]
    )
    df = create_df_from_rows(spark, "id long, x array<float>", list(rows))
    expected = enumerate([[128, -1, 255], None, None, None, None, []])
    assert_same_rows(df.select("id", quantize("x")), expected)
