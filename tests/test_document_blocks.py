"""Tests for exact nearest-neighbour document search over blocks of synthetic vectors."""

import pytest

from quillwort.operators.neighbours import documents, list_walk
from tests.support import assert_same_rows, get_physical_plan
from tests.test_neighbours import (
    brute_force_neighbours,
    make_sparse_matrix,
    make_sparse_df,
)


def test_vectors_are_not_shuffled_to_posting_lists(spark, as_if_large):
    queries = make_sparse_matrix(5, 30, 3)
    corpus = make_sparse_matrix(6, 120, 3)
    input_dfs = make_sparse_df(spark, queries), make_sparse_df(spark, corpus)
    result_df = documents.nearest_documents(*input_dfs, 3)
    exchanges = [
        line for line in get_physical_plan(result_df).splitlines() if "Exchange" in line
    ]
    assert len(exchanges) == 1 and "hashpartitioning(query" in exchanges[0]
    assert_same_rows(result_df, brute_force_neighbours(queries, corpus, 3))


@pytest.mark.parametrize("walked_share", [0, 1])
@pytest.mark.parametrize("are_peers", [False, True])
def test_scan_fallback_for_long_posting_lists_matches_brute_force(
    spark, as_if_large, monkeypatch, walked_share, are_peers
):
    monkeypatch.setattr(list_walk, "MIN_SCANNED_DOCUMENTS", 1)
    monkeypatch.setattr(list_walk, "MAX_WALKED_SHARE", walked_share)
    corpus = make_sparse_matrix(2, 200, 2).round(2)
    corpus[::7], corpus[5::20] = corpus[0], 0
    queries = corpus if are_peers else corpus[:60] * 1.5
    corpus_df = make_sparse_df(spark, corpus)
    if are_peers:
        result_df = documents.all_nearest_neighbours(corpus_df, 2)
    else:
        result_df = documents.nearest_documents(
            make_sparse_df(spark, queries), corpus_df, 2
        )
    assert_same_rows(result_df, brute_force_neighbours(queries, corpus, 2, are_peers))
