"""Tests for block sizing in the all-nearest-neighbours search, using synthetic vectors."""

from quillwort.operators.neighbours import documents, word_lists
from quillwort.plans import tiles
from tests.support import assert_same_rows
from tests.test_neighbours import (
    brute_force_neighbours,
    make_sparse_matrix,
    make_sparse_df,
)


def test_large_blocks_are_scanned_in_standard_size_chunks(spark, monkeypatch):
    block_counts = []
    original_into_blocks = word_lists.into_blocks
    original_walk_tile = word_lists.walk_tile

    def size_limited_walk_tile(tile, k):
        if tile.num_rows > 2 * 40:
            raise MemoryError(f"a walk of {tile.num_rows} rows")
        return original_walk_tile(tile, k)

    monkeypatch.setattr(tiles, "block_rows", lambda: 40)
    monkeypatch.setattr(word_lists, "walk_tile", size_limited_walk_tile)
    monkeypatch.setattr(
        word_lists,
        "into_blocks",
        lambda *args: block_counts.append(args[2]) or original_into_blocks(*args),
    )
    corpus = make_sparse_matrix(9, 230, 3)
    neighbours_df = documents.all_nearest_neighbours(make_sparse_df(spark, corpus), 4)
    assert_same_rows(
        neighbours_df, brute_force_neighbours(corpus, corpus, 4, are_peers=True)
    )
    assert block_counts == [3]
