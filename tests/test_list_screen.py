"""Tests for sketch-based candidate screening of posting lists, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from quillwort.operators.neighbours import documents, list_screen, word_lists
from quillwort.operators.neighbours.sparse_kernel import DISTANCE_TOLERANCE
from tests.support import assert_same_rows, tuples
from tests.test_neighbours import (
    compute_pairwise_distances,
    brute_force_neighbours,
    make_sparse_matrix,
    make_sparse_df,
)


def block(matrix, radii, first_id=0):
    rows = []
    for doc_id, (row, radius) in enumerate(zip(matrix, radii), first_id):
        weights = np.append(row[row > 0], 0)
        vector_fields = {
            "words": np.append(np.flatnonzero(row), len(row)),
            "weights": weights,
        }
        metadata = {
            "id": doc_id,
            "name": f"d{doc_id:03d}",
            "is_document": True,
            "radius": radius,
        }
        rows.append(
            metadata | vector_fields | {"before": np.roll(weights**2, 1).cumsum()}
        )
    return pa.Table.from_pylist(rows)


@pytest.fixture
def always_screened(monkeypatch):
    limits = {"MAX_LISTED": np.inf, "MAX_PASSED": np.inf, "MAX_WAITING_PAIRS": 500}
    for name, value in (
        limits | {"GROUPS": 7, "STEP_READERS": 5, "STEP_WORDS": 300}
    ).items():
        monkeypatch.setattr(list_screen, name, value)
    monkeypatch.setattr(word_lists, "MIN_SCREENED_PAIRS", 0)
    monkeypatch.setattr(word_lists, "walk_tile", None)


@pytest.mark.parametrize("scale", [1e-4, 1, 1e3])
@pytest.mark.parametrize(
    ("burstiness", "has_copies"), [(1, False), (8, False), (3, True)]
)
def test_screening_keeps_pairs_on_radius_boundary(
    always_screened, burstiness, has_copies, scale
):
    corpus = make_sparse_matrix(2, 160, burstiness) * scale
    corpus = corpus[corpus.any(axis=1)]
    if has_copies:
        corpus[::7], corpus[5::20] = corpus[0], 0
    radii = (
        np.sort(compute_pairwise_distances(corpus, corpus))[:, 4] + DISTANCE_TOLERANCE
    )
    left_block = block(corpus[:70], radii[:70])
    right_block = block(corpus[70:], radii[70:], 70)
    tiles = (left_block, None), (left_block, right_block), (right_block, None)
    pairs = [row for tile in tiles for row in tuples(list_screen.screen_tile(*tile, 4))]
    assert len(set(pairs)) == len(pairs) and all(
        query_id != doc_id for query_id, doc_id, *_ in pairs
    )
    assert {row[:4] for row in brute_force_neighbours(corpus, corpus, 4, True)} <= set(
        pairs
    )


def test_blocks_outside_search_radius_return_no_pairs(always_screened):
    left_block = block(np.eye(2, 6), [0.1] * 2)
    right_block = block(np.eye(2, 6, 3), [0.1] * 2, 2)
    assert list_screen.screen_tile(left_block, right_block, 1).num_rows == 0


@pytest.mark.parametrize("radius", [100, np.inf])
def test_screening_returns_none_when_nothing_is_pruned(radius):
    assert (
        list_screen.screen_tile(
            block(make_sparse_matrix(1, 50, 1), [radius] * 50), None, 3
        )
        is None
    )


def test_large_tile_uses_screening_instead_of_list_scan(monkeypatch):
    monkeypatch.setattr(word_lists, "walk_tile", None)
    rng = np.random.default_rng(0)
    corpus = (rng.random((1100, 900)) < 0.03) * rng.random((1100, 900))
    tile = block(np.vstack([corpus, corpus * 1.1]), [2.0] * 2200)
    pairs = {row[:2] for row in tuples(word_lists._search_tile(1, 2200, tile, tile))}
    assert pairs == {(doc_id, (doc_id + 1100) % 2200) for doc_id in range(2200)}


@pytest.mark.parametrize("are_peers", [False, True])
def test_screened_search_matches_brute_force(
    spark, as_if_large, always_screened, are_peers
):
    corpus = make_sparse_matrix(2, 200, 2).round(2)
    corpus[::7], corpus[5::20] = corpus[0], 0
    queries = corpus if are_peers else corpus[:60] * 1.5
    corpus_df = make_sparse_df(spark, corpus)
    queries_df = corpus_df if are_peers else make_sparse_df(spark, queries)
    neighbours_df = documents.nearest_documents(
        queries_df, corpus_df, 3, skip_self=are_peers
    )
    assert_same_rows(
        neighbours_df, brute_force_neighbours(queries, corpus, 3, are_peers)
    )
