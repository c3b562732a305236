"""Tests for exact nearest-neighbour search over many blocks of synthetic vectors."""

import numpy as np
import pytest

from quillwort.operators.neighbours import documents, first_radii, word_lists
from tests.support import assert_same_rows
from tests.test_neighbours import (
    brute_force_neighbours,
    make_sparse_matrix,
    make_sparse_df,
)


@pytest.mark.parametrize(("are_peers", "n_blocks"), [(False, 6), (True, 6), (True, 5)])
def test_later_rounds_prune_candidates_outside_top_k(
    spark, monkeypatch, are_peers, n_blocks
):
    round_dfs = []
    apply_to_pairs = word_lists.apply_to_pairs
    monkeypatch.setattr(
        word_lists,
        "apply_to_pairs",
        lambda *args: round_dfs.append(apply_to_pairs(*args)) or round_dfs[-1],
    )
    monkeypatch.setattr(first_radii, "kth_distances", lambda *_: np.inf)
    monkeypatch.setattr(
        word_lists, "count_blocks", lambda load, *_: n_blocks if load > 50 else 2
    )
    monkeypatch.setattr(word_lists, "ROUND_GROWTH", 3, raising=False)
    corpus = make_sparse_matrix(2, 150, 2).round(1)
    queries = corpus if are_peers else make_sparse_matrix(3, 40, 2)
    corpus_df = make_sparse_df(spark, corpus)
    queries_df = corpus_df if are_peers else make_sparse_df(spark, queries)
    result_df = documents.nearest_documents(
        queries_df, corpus_df, 3, skip_self=are_peers
    )
    assert_same_rows(result_df, brute_force_neighbours(queries, corpus, 3, are_peers))
    assert sum(df.count() for df in round_dfs) < 0.8 * 3 * len(queries) * n_blocks
