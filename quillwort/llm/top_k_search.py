"""Exact top-k inner-product search using No Random Access (NRA; Fagin, Lotem and Naor, 2001).

Each task scores a bounded block of queries against a bounded shard of candidates. A shard has one
list per dimension, sorted by descending magnitude so that it works for query components of either
sign. The lists are scanned sequentially and in lockstep. Each segment read adds to the partial
scores, and no unread component is larger in magnitude than the next entry of its list, which gives
lower and upper bounds. A candidate is pruned once k others are guaranteed to outscore it, and a
query stops when at most k remain. Exact scores are computed only for the remaining candidates, and
the per-shard results are merged.

The shard with the largest norms is searched first. A query's k-th score there becomes its score
threshold (the ``floor`` column) for the other shards, which are bucketed by norm. The query skips
any shard whose norms are too small to reach that threshold.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.operators.ranking import top_k_per_group
from quillwort.plans import tiles
from quillwort.plans.batches import (
    get_list_lengths,
    flatten_lists,
    rank_in_runs,
    find_nonzero_indices,
)
from quillwort.plans.workspace import materialize_and_measure, make_unique_path, store

# Scan depths, as fractions of each list, at which the score bounds are updated.
SCAN_DEPTHS = (1 / 8, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
BLOCK_PAIRS = 1 << 19
# Use a dense matrix product while more than this fraction of a block's pairs remains.
DENSE_FRACTION = 0.05
# Norms in a shard are within this factor. Norms of int64 vectors span fewer than 700 such bands.
BAND_RATIO = 1.09

_EXACT_IN_DOUBLES = 1 << 53
_MAX_LONG = (1 << 63) - 1
_RESULT_SCHEMA = "query long, query_id long, vec_id long, score long, overflows boolean, is_own boolean"


class TopKCandidates(NamedTuple):
    """The (query, item) index pairs that remain after pruning, and each query's scan depth."""

    query: np.ndarray
    item: np.ndarray
    depths: np.ndarray


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k_inner_products(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, skip_self: bool = False
) -> DataFrame:
    """Return each query row's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Ties go to the smaller id. Rows
    with a null id, vector or component are dropped. Duplicate rows are treated independently, and
    shorter vectors are zero-padded. ``skip_self`` excludes one candidate row equal to the query.
    Scores are exact at any magnitude, but returning one that overflows a long raises an error.
    """
    if k < 1:
        raise ValueError(f"cannot return the best {k} candidates")
    search_k = k + skip_self
    queries_df = store(_filter_valid_vectors(queries_df))
    band = F.ceil(F.log(BAND_RATIO, F.greatest("norm", F.lit(1))))
    candidates_df, metrics = materialize_and_measure(
        _filter_valid_vectors(candidates_df).withColumn("cell", band),
        make_unique_path(queries_df.sparkSession, "candidates"),
        bands=F.collect_set("cell"),
    )

    def search(probe_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
        return tiles.apply_in_tiles(
            probe_df, corpus_df, partial(_search_shard, search_k), _RESULT_SCHEMA
        )

    def keep_top_k(matches_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            matches_df, ["query"], [F.desc("score"), "vec_id"], search_k, "rank"
        )

    norm_key = F.struct("norm", "id")
    by_norm_df = candidates_df.select(norm_key.alias("length")).orderBy(
        F.desc("length")
    )
    (cutoff,) = by_norm_df.limit(tiles.TILE_ROWS).agg(F.min("length")).first()
    in_seed_shard = norm_key >= F.struct(*map(F.lit, cutoff or (0, 0))).cast(
        "struct<norm: double, id: long>"
    )
    seed_cols = {"cell": F.lit(0), "floor": F.lit(float("-inf"))}
    seed_shard_df = candidates_df.filter(in_seed_shard).withColumns(seed_cols)
    seed_matches_df = store(
        keep_top_k(search(queries_df.withColumns(seed_cols), seed_shard_df))
    )

    # Subtract a small tolerance, since casting a large score to double may round it up.
    threshold = F.expr(
        "if(overflows, double('-inf'), score - abs(double(score)) * 1e-12) AS floor"
    )
    thresholds_df = seed_matches_df.filter(F.col("rank") == search_k).select(
        F.col("query").alias("id"), threshold
    )
    bands = F.lit(sorted(metrics["bands"])).cast("array<long>")
    eligible_bands = F.filter(
        bands, lambda n: BAND_RATIO ** (n + 1e-6) * F.col("norm") >= F.col("floor")
    )
    query_bands_df = queries_df.join(thresholds_df, "id").withColumn(
        "cell", F.explode(eligible_bands)
    )
    ranked_df = keep_top_k(
        seed_matches_df.drop("rank").union(
            search(query_bands_df, candidates_df.filter(~in_seed_shard))
        )
    )

    self_rank = F.min(F.when(F.col("is_own") & skip_self, F.col("rank")))
    skipped_rank = F.coalesce(self_rank.over(Window.partitionBy("query")), F.lit(k + 1))
    return (
        ranked_df.withColumn("skipped", skipped_rank)
        .filter("rank != skipped")
        .selectExpr(
            "query_id",
            "rank - int(rank > skipped) AS rank",
            "vec_id",
            "if(overflows, raise_error('a score exceeds a long'), score) AS score",
        )
    )


def no_random_access(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    thresholds: np.ndarray | float = -np.inf,
) -> TopKCandidates:
    """Find the items that may reach each query's score threshold and rank in its top ``k``.

    More than ``k`` remain only when scores are tied, or too close to separate in double precision.
    """
    sorted_lists = _SortedLists(
        items, is_exact=_score_upper_bound(queries, items) < _EXACT_IN_DOUBLES
    )
    thresholds = np.zeros(len(queries)) + thresholds
    block_size = max(BLOCK_PAIRS // len(items), 1)
    results = []
    for block in (
        slice(start, start + block_size) for start in range(0, len(queries), block_size)
    ):
        result = _read_lists(
            queries[block].astype(float),
            sorted_lists,
            min(k, len(items)),
            thresholds[block],
        )
        results.append(result._replace(query=result.query + block.start))
    return TopKCandidates(*map(np.concatenate, zip(*results)))


class _SortedLists:
    """A shard's per-dimension sorted lists, split at ``depths`` into segments read in order."""

    def __init__(self, items: np.ndarray, is_exact: bool):
        self._items = items.astype(float)
        self._rounding = 0 if is_exact else (items.shape[1] + 8) * np.finfo(float).eps
        self.depths = np.unique(
            np.ceil(np.multiply(SCAN_DEPTHS, len(items))).astype(int)
        )
        order = np.argsort(-abs(self._items), axis=0, kind="stable")
        segments = np.searchsorted(self.depths, np.arange(len(items)), "right")
        self._stretch = np.empty(items.shape, np.int8)
        np.put_along_axis(self._stretch, order, segments[:, None], axis=0)
        self._next = abs(
            np.take_along_axis(self._items, order[self.depths % len(items)], axis=0)
        )

    def read(
        self, segment: int, item_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the items' components in ``segment`` and bounds on those in later segments."""
        values = self._items[item_idx]
        item_segments = self._stretch[item_idx]
        unread_bounds = (item_segments > segment) * self._next[segment]
        if self._rounding:
            unread_bounds += self._rounding * (abs(values) + unread_bounds)
        return values * (item_segments == segment), unread_bounds


def _read_lists(
    queries: np.ndarray, sorted_lists: _SortedLists, k: int, thresholds: np.ndarray
) -> TopKCandidates:
    scores = 0
    last_segment = len(sorted_lists.depths) - 1
    for segment in range(last_segment + 1):
        values, unread_bounds = sorted_lists.read(segment, slice(None))
        scores = scores + queries @ values.T
        slack = abs(queries) @ unread_bounds.T
        lower_bounds = scores - slack
        to_update = np.flatnonzero(lower_bounds.max(axis=1) > thresholds)
        thresholds[to_update] = np.maximum(
            thresholds[to_update],
            np.partition(lower_bounds[to_update], -k, axis=1)[:, -k],
        )
        if (
            is_candidate := scores + slack >= thresholds[:, None]
        ).mean() <= DENSE_FRACTION:
            break

    query_idx, item_idx = find_nonzero_indices(is_candidate)
    scores = scores[query_idx, item_idx]
    depths = np.full(len(queries), sorted_lists.depths[segment])
    finished = []
    for segment in range(segment + 1, last_segment + 1):
        is_active = np.bincount(query_idx)[query_idx] > k
        finished.append((query_idx[~is_active], item_idx[~is_active]))
        query_idx = query_idx[is_active]
        item_idx = item_idx[is_active]
        scores = scores[is_active]
        (values, unread_bounds), depths[query_idx] = (
            sorted_lists.read(segment, item_idx),
            sorted_lists.depths[segment],
        )
        scores = scores + np.vecdot(queries[query_idx], values)
        slack = np.vecdot(abs(queries[query_idx]), unread_bounds)
        kth = np.lexsort((slack - scores, query_idx))[rank_in_runs(query_idx) == k - 1]
        thresholds[query_idx[kth]] = np.maximum(
            thresholds[query_idx[kth]], (scores - slack)[kth]
        )
        is_candidate = scores + slack >= thresholds[query_idx]
        query_idx = query_idx[is_candidate]
        item_idx = item_idx[is_candidate]
        scores = scores[is_candidate]
    return TopKCandidates(*np.hstack([*finished, (query_idx, item_idx)]), depths)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), vector, F.sqrt(squared_norm).alias("norm")
    )
    return typed_df.dropna().withColumn("id", F.monotonically_increasing_id())


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    n_dims = max(get_list_lengths(table["vector"]).max() for table in (block, shard))
    queries, items = (
        _to_padded_matrix(table["vector"], n_dims) for table in (block, shard)
    )
    query_idx, item_idx, _ = no_random_access(
        queries, items, k, block["floor"].to_numpy()
    )

    exact_dtype = (
        np.int64 if _score_upper_bound(queries, items) < _MAX_LONG / 2 else object
    )
    chunks = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * n_dims // BLOCK_PAIRS + 1
    )
    scores = np.hstack(
        [
            (queries[query_idx[c]].astype(exact_dtype) * items[item_idx[c]]).sum(1)
            for c in chunks
        ]
    )
    order = np.argsort(-scores, kind="stable")
    order = order[np.argsort(query_idx[order], kind="stable")]
    query_idx, item_idx, scores = (
        a[order[rank_in_runs(query_idx[order]) < k]]
        for a in (query_idx, item_idx, scores)
    )
    query_ids = block["vec_id"].to_numpy()[query_idx]
    vec_ids = shard["vec_id"].to_numpy()[item_idx]
    clipped_scores = scores.clip(-_MAX_LONG - 1, _MAX_LONG)
    is_self_match = (query_ids == vec_ids) & (
        queries[query_idx] == items[item_idx]
    ).all(axis=1)
    id_cols = {
        "query": block["id"].take(query_idx),
        "query_id": query_ids,
        "vec_id": vec_ids,
    }
    flag_cols = {"overflows": clipped_scores != scores, "is_own": is_self_match}
    return pa.table(id_cols | {"score": clipped_scores.astype(np.int64)} | flag_cols)


def _score_upper_bound(queries: np.ndarray, items: np.ndarray) -> float:
    return abs(queries.astype(float)).sum(axis=1).max() * abs(items.astype(float)).max(
        initial=0
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < get_list_lengths(vectors)[:, None]] = flatten_lists(
        vectors
    )
    return matrix
