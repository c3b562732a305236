"""Distance-based outlier detection: a point's score is its k-th nearest neighbour distance.

The neighbours in a point's own cell give an upper bound on its score, at a cost linear in the table
size. An exact score then needs only the cells whose boundary is within that bound, and the top
scores need only the points whose bound is high enough (Bay and Schwabacher, KDD 2003). When there
are many such cells, a :mod:`projection` prunes most of them first.
"""

import logging
import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours.dense_kernel import nearest_distances
from quillwort.operators.neighbours.pivot_tree import PivotTree
from quillwort.operators.neighbours.projection import select_candidate_cells, fit_sketch
from quillwort.operators.ranking import top_k, top_k_per_group
from quillwort.plans.batches import get_list_lengths, flatten_lists, to_matrix
from quillwort.plans.tiles import apply_in_salted_groups, apply_in_tiles
from quillwort.plans.workspace import materialize

log = logging.getLogger(__name__)

DECIMALS = 6
SPARE_CANDIDATES = 64
AUDIT_POINTS = 256
# Number of cells to probe per point in each successive estimation round.
CELL_BUDGETS = (6, 36, 216)
# With fewer packs, a point has close neighbours in too many for sketches to reduce the shuffle.
MIN_SCREENED_PACKS = 32

# Distances this close to a threshold may still equal it after both are rounded.
_SLACK = 2 * 10.0**-DECIMALS
_DISTANCES = "id bigint, distance double"


class OutlierSearch:
    """Indexes and scores points ``(id, vec)`` with unique ids and finite, equal-length vectors.

    Results are ``(id, score)``, rounded to six decimals. They are empty for ``k`` or fewer points.
    """

    def __init__(self, points: DataFrame, k: int):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        # A point is its own nearest neighbour, so the k-th other point has rank k + 1.
        self._depth, self._size = k + 1, points.count()
        self._nothing = points.limit(0).select("id", F.lit(0.0).alias("score"))
        self._tree = (
            PivotTree(points, self._size, self._depth) if self._size > k else None
        )
        if self._tree:
            members = self._tree.members
            tighten = partial(_tighten_bounds, self._depth)
            bounded = apply_in_salted_groups(
                members, tighten, members.schema, self._size
            )
            self._points = materialize(bounded)

    def scores(self) -> DataFrame:
        """Return the exact score of every point."""
        return self._refine(self._points) if self._tree else self._nothing

    def top(self, m: int) -> DataFrame:
        """Return the exact top ``m`` scores with their ``rank_no``. Ties go to the higher id."""
        scores = self._settle_top(m) if self._tree else self._nothing
        return top_k(scores, [F.desc("score"), F.desc("id")], m)

    def estimates(
        self, exact_top: int, ratio: float = 1.1, target: float = 0.99
    ) -> DataFrame:
        """Return an upper bound on each score from a few cells. The top ``exact_top`` are exact.

        A validation sample is also scored exactly. While less than the ``target`` fraction of it is
        within ``ratio`` of the exact score, points that exhausted their cell budget are retried
        with a larger one; all other points are already within ``ratio``. If the last budget also
        falls short, the remaining points are scored exactly and a warning is issued.
        """
        if not self._tree:
            return self._nothing
        sample = self._points.orderBy(F.xxhash64("id")).limit(AUDIT_POINTS).toArrow()
        ground_truth = F.broadcast(self._scan(sample).toDF("id", "truth"))
        is_close = F.expr(f"int(score <= {ratio} * truth)")
        unresolved = self._points
        estimates = self._nothing
        for n_cells in CELL_BUDGETS:
            probes = self._tree.route(unresolved.filter("bound > 0"), ratio, n_cells)
            estimates = materialize(
                _merge_min_scores(estimates, self._score(unresolved, probes))
            )
            (accuracy,) = (
                estimates.join(ground_truth, "id").agg(F.avg(is_close)).first()
            )
            log.info(
                "share of audited estimates within %s of the true score: %s",
                ratio,
                accuracy,
            )
            if accuracy >= target:
                break
            cell_counts = probes.groupBy("id").agg(F.sum(F.size("homes")).alias("n"))
            budget_exhausted = cell_counts.filter(
                F.col("n") >= self._tree.branches(n_cells)
            )
            bound = F.least("bound", F.col("score") + _SLACK).alias("bound")
            unresolved = unresolved.join(budget_exhausted, "id").join(estimates, "id")
            unresolved = materialize(unresolved.select("id", "vec", bound))
        else:
            warnings.warn(
                f"only {accuracy:.1%} of audited estimates are close; scoring exactly"
            )
            estimates = _merge_min_scores(estimates, self._refine(unresolved))
        return _merge_min_scores(estimates, self._settle_top(exact_top))

    def _refine(self, queries: DataFrame) -> DataFrame:
        """Compute exact scores for ``queries`` by searching all cells within their bounds."""
        unresolved = queries.filter("bound > 0")
        if self._tree.n_packs < MIN_SCREENED_PACKS:
            return self._score(queries, self._tree.route(unresolved, 1, None))
        sketch = fit_sketch(self._points.select("id", "vec"))
        sides = self._tree.route(unresolved, 1, None, sketch), self._items().withColumn(
            "vec", sketch
        )
        candidate_cells = select_candidate_cells(*sides, self._depth)
        return self._score(
            queries, unresolved.select("id", "vec", "bound").join(candidate_cells, "id")
        )

    def _items(self) -> DataFrame:
        return self._points.selectExpr("id", "vec", "cell AS home", "pack AS cell")

    def _score(self, queries: DataFrame, probes: DataFrame) -> DataFrame:
        kernel = partial(_distances_in_tile, self._depth)
        distances = apply_in_tiles(
            probes, self._items(), kernel, _DISTANCES, self._size
        )
        return _merge_min_scores(
            self._deepest(distances), queries.select("id", F.round("bound", DECIMALS))
        )

    def _settle_top(self, m: int) -> DataFrame:
        """Compute exact scores for a superset of the ``m`` highest-scoring points."""
        candidates = (
            self._points.orderBy(F.desc("bound")).limit(m + SPARE_CANDIDATES).toArrow()
        )
        scores = self._scan(candidates).toArrow()
        cutoff = np.sort(scores["score"])[-m:][0] - _SLACK
        if (
            candidates.num_rows == self._size
            or candidates["bound"].to_numpy().min() < cutoff
        ):
            return self._points.sparkSession.createDataFrame(scores).coalesce(1)
        return self._refine(self._points.filter(F.col("bound") >= cutoff))

    def _scan(self, few: pa.Table) -> DataFrame:
        """Compute exact scores for a small set of points with one full scan of all points."""
        ids = few["id"].to_numpy()
        vectors = to_matrix(few["vec"])
        depth = self._depth

        def nearest_in_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nearest = np.empty((len(ids), 0))
            for batch in batches:
                distances = nearest_distances(vectors, to_matrix(batch["vec"]), depth)
                nearest = np.sort(np.hstack([nearest, distances]))[:, :depth]
            yield pa.record_batch(
                {"id": np.repeat(ids, nearest.shape[1]), "distance": nearest.ravel()}
            )

        all_vectors = self._points.select("vec")
        return self._deepest(all_vectors.mapInArrow(nearest_in_partition, _DISTANCES))

    def _deepest(self, distances: DataFrame) -> DataFrame:
        ranked = top_k_per_group(distances, ["id"], ["distance"], self._depth)
        kth_nearest = ranked.filter(F.col("rank_no") == self._depth)
        return kth_nearest.select("id", F.round("distance", DECIMALS).alias("score"))


def _merge_min_scores(scores: DataFrame, other_scores: DataFrame) -> DataFrame:
    return scores.union(other_scores).groupBy("id").agg(F.min("score").alias("score"))


def _tighten_bounds(depth: int, members: pa.Table) -> pa.Table:
    if members.num_rows < depth:
        return members
    vectors = to_matrix(members["vec"])
    bounds = np.fmin(
        members["bound"].to_numpy(), nearest_distances(vectors, vectors, depth)[:, -1]
    )
    return members.set_column(members.column_names.index("bound"), "bound", [bounds])


def _distances_in_tile(depth: int, probes: pa.Table, items: pa.Table) -> pa.Table:
    """Return each probe's smallest distances to items in the pack's cells that it was routed to."""
    probe_vectors = to_matrix(probes["vec"])
    item_vectors = to_matrix(items["vec"])
    item_cells = items["home"].to_numpy()
    probe_rows = np.repeat(
        np.arange(len(probe_vectors)), get_list_lengths(probes["homes"])
    )
    probe_cells = flatten_lists(probes["homes"])
    nearest = np.full((len(probe_vectors), depth), np.nan)
    for cell in np.intersect1d(item_cells, probe_cells):
        rows = probe_rows[probe_cells == cell]
        distances = nearest_distances(
            probe_vectors[rows], item_vectors[item_cells == cell], depth
        )
        nearest[rows] = np.sort(np.hstack([nearest[rows], distances]))[:, :depth]
    row, rank = np.nonzero(nearest <= probes["bound"].to_numpy()[:, None])
    return pa.table({"id": probes["id"].take(row), "distance": nearest[row, rank]})
