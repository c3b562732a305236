"""Find the documents within each query's ``radius`` using posting lists sorted by prefix norm.

Let ``before`` be a vector's squared prefix norm before a word, and ``rest`` its suffix norm from
that word on. Two vectors have no overlapping weights before the first word they share, so

    before(a) + before(b) + (rest(a) - rest(b))^2 <= distance^2.

Vectors are partitioned into :mod:`quillwort.plans.blocks`, so each is shuffled once regardless of
its word count. Each pair of blocks to compare forms a tile. The tiles form a triangle for a
self-join, where the documents are also the queries, and a rectangle for external queries. Each tile
builds its own posting lists. A query reads only the lists whose minimum ``before`` and maximum
``rest`` keep the lower bound within its radius, and a document is indexed only in lists that some
query reads up to its position. Large tiles use :mod:`list_screen`, and the others :mod:`list_walk`.

When there are many blocks, they are processed in rounds, and after each round a query's radius
shrinks to its k-th smallest distance so far. Because blocks are random partitions, a query then
gets a small multiple of k results per round instead of k per tile.
"""

import math
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours.list_screen import screen_tile
from quillwort.operators.neighbours.list_walk import walk_tile
from quillwort.operators.neighbours.sparse_kernel import (
    NEAREST_SCHEMA,
    DISTANCE_TOLERANCE,
)
from quillwort.operators.ranking import top_k_per_group
from quillwort.plans import tiles
from quillwort.plans.batches import get_list_lengths, flatten_lists, to_list_array
from quillwort.plans.blocks import (
    apply_to_pairs,
    count_blocks,
    into_blocks,
    update_blocks,
)
from quillwort.plans.sizing import get_total_cores
from quillwort.plans.workspace import store

MIN_SCREENED_PAIRS = 1 << 22
# Much of the screening cost is per vector per tile, so blocks hold this multiple of the usual load.
BLOCK_SCALE = 2
# Each round grows the number of blocks a query has searched by at most this factor.
ROUND_GROWTH = 8

_WALKED = ("id", "name", "radius", "words", "weights")


def nearest_within_radii(
    vectors: DataFrame, k: int, load: int, query_load: int | None = None
) -> DataFrame:
    """Return candidate pairs that include each query's ``k`` nearest documents, without duplicates.

    ``vectors`` comes from :func:`with_initial_radii`, and ``load`` is the documents' total load. If
    ``query_load`` is omitted, the documents are also the queries (a self-join).
    """
    n_cores = get_total_cores(vectors.sparkSession)
    block_capacity = BLOCK_SCALE * tiles.block_rows()

    def partition_into_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
        return into_blocks(df.drop("load"), _block(n_blocks), n_blocks)

    if is_self_join := query_load is None:
        n_query_blocks = n_doc_blocks = count_blocks(
            load, block_capacity, math.isqrt(2 * n_cores)
        )
        query_blocks = doc_blocks = partition_into_blocks(vectors, n_doc_blocks)
        # Order block pairs by ring distance, so each block searches both adjacent blocks first.
        block_offset = F.expr("right_block - left_block")
        search_order = F.when(
            block_offset >= 0, 2 * F.least(block_offset, n_doc_blocks - block_offset)
        )
    else:
        n_doc_blocks = count_blocks(load, block_capacity, math.isqrt(n_cores))
        n_query_blocks = count_blocks(
            query_load, block_capacity, n_cores // n_doc_blocks
        )
        query_blocks = partition_into_blocks(
            vectors.filter("NOT is_document"), n_query_blocks
        )
        doc_blocks = partition_into_blocks(vectors.filter("is_document"), n_doc_blocks)
        search_order = F.col("right_block") + 1

    search_fn = partial(_search_tile, k, tiles.block_rows())
    top_k = None
    start = 0
    for stop in _cumulative_blocks_per_round(n_doc_blocks):
        candidates = apply_to_pairs(
            query_blocks,
            doc_blocks,
            search_fn,
            NEAREST_SCHEMA,
            search_order.between(start, stop),
        )
        candidates = (
            candidates.unionByName(top_k.drop("rank_no")) if top_k else candidates
        )
        if stop < n_doc_blocks:
            top_k = store(top_k_per_query(candidates, k))
            start = stop + 1
            radii = top_k.filter(top_k.rank_no == k).selectExpr(
                "query AS id", "distance"
            )
            radii = radii.withColumn("block", _block(n_query_blocks))
            query_blocks = update_blocks(
                query_blocks, radii, n_query_blocks, _tighten_radii
            )
            doc_blocks = query_blocks if is_self_join else doc_blocks
    return candidates


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest candidates, with their ``rank_no``."""
    return top_k_per_group(candidates, ["query"], ["distance", F.desc("name"), "id"], k)


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks).cast("int")


def _cumulative_blocks_per_round(n_blocks: int) -> list[int]:
    """Return the total number of blocks a query has searched after each round."""
    n_rounds = max(1, math.ceil(math.log(n_blocks, ROUND_GROWTH)))
    return [
        round(n_blocks ** (round_no / n_rounds)) for round_no in range(1, n_rounds + 1)
    ]


def _tighten_radii(queries: pa.Table, reached: pa.Table) -> pa.Table:
    """Lower the radius of each query in ``reached`` to its k-th smallest ``distance`` so far."""
    distance = reached["distance"].take(
        pc.index_in(queries["id"], reached["id"].combine_chunks())
    )
    radius = pc.min_element_wise(
        queries["radius"], pc.add(distance, DISTANCE_TOLERANCE)
    )
    return queries.drop_columns("radius").append_column("radius", radius)


class _Entries(NamedTuple):
    """One entry per (vector, word) in a block. ``spare`` is the squared radius minus ``before``."""

    row: np.ndarray
    at: np.ndarray
    word: np.ndarray
    before: np.ndarray
    rest: np.ndarray
    spare: np.ndarray
    of_document: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Entries":
        lengths = get_list_lengths(vectors["words"])
        prefix_sq_norm = flatten_lists(vectors["before"])
        ends = np.cumsum(lengths)
        radius = vectors["radius"].to_numpy()
        row = np.arange(len(lengths)).repeat(lengths)
        position = np.arange(len(row)) - (ends - lengths).repeat(lengths)
        suffix_norm = np.sqrt(prefix_sq_norm[ends - 1].repeat(lengths) - prefix_sq_norm)
        slack = (radius * np.abs(radius)).repeat(lengths) - prefix_sq_norm
        is_document = vectors["is_document"].to_numpy().repeat(lengths)
        return cls(
            row,
            position,
            flatten_lists(vectors["words"]),
            prefix_sq_norm,
            suffix_norm,
            slack,
            is_document,
        )


def _search_tile(k: int, walked_rows: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """Search each block against the other's posting lists, or its own if they are the same block."""
    # An external query may have the same id as a document.
    is_same_block = left["is_document"][0].as_py() and left["id"][0] == right["id"][0]
    is_large = left.num_rows * right.num_rows >= MIN_SCREENED_PAIRS
    if (
        is_large
        and (result := screen_tile(left, None if is_same_block else right, k))
        is not None
    ):
        return result
    # Scanning posting lists needs more memory per vector, so process each block in chunks.
    left_chunks, right_chunks = (
        [
            block.slice(start, walked_rows)
            for start in range(0, block.num_rows, walked_rows)
        ]
        for block in (left, right)
    )
    chunk_pairs = (
        combinations_with_replacement(left_chunks, 2)
        if is_same_block
        else product(left_chunks, right_chunks)
    )
    results = [
        result
        for pair in chunk_pairs
        if (result := _scan_posting_lists(k, *pair)).num_rows
    ]
    return pa.concat_tables(results) if results else pa.table({})


def _scan_posting_lists(k: int, left: pa.Table, right: pa.Table) -> pa.Table:
    left_entries = _Entries.of(left)
    if left is right:
        sides = [
            _select_tile_vectors(
                left, left_entries, *_match_posting_entries(left_entries, left_entries)
            )
        ]
    else:
        right_entries = _Entries.of(right)
        (left_reads, right_postings), (right_reads, left_postings) = (
            _match_posting_entries(left_entries, right_entries),
            _match_posting_entries(right_entries, left_entries),
        )
        sides = [
            _select_tile_vectors(left, left_entries, left_reads, left_postings),
            _select_tile_vectors(right, right_entries, right_reads, right_postings),
        ]
    tile = pa.concat_tables(
        side.append_column("is_high", pa.repeat(bool(side_idx), side.num_rows))
        for side_idx, side in enumerate(sides)
    )
    return walk_tile(tile, k) if tile.num_rows else pa.table({})


def _match_posting_entries(
    query_entries: _Entries, doc_entries: _Entries
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the query entries that read a posting list and the postings to index."""
    n_words = max(query_entries.word.max(), doc_entries.word.max()) + 1
    max_slack = np.full(n_words, -1.0)
    min_prefix = np.full(n_words, np.inf)
    max_suffix = np.zeros(n_words)
    reads = np.flatnonzero(query_entries.spare >= 0)
    word = query_entries.word[reads]
    np.maximum.at(max_slack, word, query_entries.spare[reads])
    postings = np.flatnonzero(
        doc_entries.of_document & (doc_entries.before <= max_slack[doc_entries.word])
    )
    np.minimum.at(min_prefix, doc_entries.word[postings], doc_entries.before[postings])
    np.maximum.at(max_suffix, doc_entries.word[postings], doc_entries.rest[postings])
    lower_bound = (
        min_prefix[word] + (query_entries.rest[reads] - max_suffix[word]).clip(0) ** 2
    )
    return (
        reads[
            (lower_bound <= query_entries.spare[reads] + DISTANCE_TOLERANCE)
            & np.isfinite(lower_bound)
        ],
        postings,
    )


def _select_tile_vectors(
    vectors: pa.Table, entries: _Entries, reads: np.ndarray, postings: np.ndarray
) -> pa.Table:
    """Return the vectors that have reads or postings in a tile, with those entries in ``listed``."""
    order = np.argsort(entry_idx := np.append(reads, postings), kind="stable")
    entry_idx = entry_idx[order]
    fields = [
        entries.at[entry_idx],
        entries.before[entry_idx],
        entries.rest[entry_idx],
        order < len(reads),
    ]
    fields = pa.StructArray.from_arrays(fields, ["at", "before", "rest", "reads"])
    sizes = np.bincount(entries.row[entry_idx], minlength=vectors.num_rows)
    with_entries = vectors.select(_WALKED).append_column(
        "listed", to_list_array(fields, sizes)
    )
    return with_entries.filter(sizes > 0)
