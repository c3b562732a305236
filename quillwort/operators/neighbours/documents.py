"""Nearest neighbours by Euclidean distance among sparse, non-negative vectors such as TF-IDF.

Queries are ``(id, indices, weights)`` and documents are ``(id, name, indices, weights)``, each
with a unique bigint ``id``. Results are ``(query, id, name, distance, rank_no)``. Distances are
compared at six decimal places, with ties broken by name descending.

A vector's *head* is its few highest-weighted words. Most neighbours either share a head word with
the query or are among the lowest-norm vectors, which can be nearest without sharing any word. The
exact search derives initial radii from these candidates (:mod:`first_radii`), then finds all
documents within them using an inverted index (:mod:`word_lists`). Query sets below a size
threshold are broadcast instead, which avoids shuffling the documents.
"""

import logging
import math
import warnings
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.operators.neighbours.first_radii import with_initial_radii
from quillwort.operators.neighbours.sparse_kernel import NEAREST_SCHEMA, nearest_in_tile
from quillwort.operators.neighbours.word_lists import (
    top_k_per_query,
    nearest_within_radii,
)
from quillwort.operators.ranking import top_k_per_group
from quillwort.plans.skew import lookup_join
from quillwort.plans.tiles import apply_in_tiles
from quillwort.plans.workspace import materialize, materialize_and_measure, store

log = logging.getLogger(__name__)

# A vector's load is its entry count divided by this, with a minimum of 1.
ENTRIES_PER_LOAD = 128
# Up to this total query load, comparing a document with every query is cheaper than routing it.
MAX_BROADCAST_LOAD = 4000
HEAD_WORDS = 2
DOCUMENTS_PER_CELL = 256
# Champion list length per requested neighbour, for each attempt of the approximate search.
CHAMPIONS_PER_NEIGHBOUR = (6, 48, 384)
AUDIT_QUERIES = 256

_VECTOR = ("id", "indices", "weights")


def nearest_documents(
    queries: DataFrame, documents: DataFrame, k: int, skip_self: bool = False
) -> DataFrame:
    """Return the exact ``k`` nearest documents for each query.

    ``skip_self`` excludes the document with the same id as the query.
    """
    _validate_k(k)
    if skip_self and queries is documents:
        return all_nearest_neighbours(documents, k)
    if skip_self:
        return top_k_per_query(
            nearest_documents(queries, documents, k + 1).filter("query != id"), k
        )
    queries, query_stats = _prepare_vectors(queries.select(*_VECTOR))
    if query_stats["load"] <= MAX_BROADCAST_LOAD:
        return _scan(queries, documents, k)

    documents, doc_stats = _prepare_vectors(_limit_duplicates(documents, k))
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        documents.withColumn("is_query", F.lit(False)), allowMissingColumns=True
    )
    n_words = max(query_stats["n_words"], doc_stats["n_words"])
    vectors = with_initial_radii(
        combined.withColumn("is_document", ~combined.is_query), k, n_words
    )
    candidates = nearest_within_radii(
        materialize(vectors), k, doc_stats["load"], query_stats["load"]
    )
    return top_k_per_query(candidates, k)


def all_nearest_neighbours(documents: DataFrame, k: int) -> DataFrame:
    """Return each document's exact ``k`` nearest other documents, using a symmetric self-join."""
    _validate_k(k)
    is_representative = F.col("copy_no") == k + 1
    retained, doc_stats = _prepare_vectors(
        _limit_duplicates(documents, k + 1), n_twins=F.count_if(is_representative)
    )
    role_flags = dict.fromkeys(["is_query", "is_document"], F.lit(True))
    vectors = with_initial_radii(
        retained.withColumns(role_flags), k + 1, doc_stats["n_words"]
    )
    neighbours = top_k_per_query(nearest_within_radii(vectors, k, doc_stats["load"]), k)
    if not doc_stats["n_twins"]:
        return neighbours

    # Dropped duplicates have the same neighbours as their representative, the last retained copy.
    neighbours = materialize(neighbours)
    vector = F.struct("indices", "weights").alias("vector")
    dropped = documents.join(retained.select("id"), "id", "left_anti").select(
        "id", vector
    )
    representatives = store(
        retained.filter(is_representative).select(F.col("id").alias("twin"), vector)
    )
    duplicate_map = store(
        lookup_join(dropped, representatives, "vector").selectExpr(
            "id AS query", "twin"
        )
    )
    duplicate_neighbours = lookup_join(
        duplicate_map, neighbours.withColumnRenamed("query", "twin"), "twin"
    )
    return neighbours.unionByName(duplicate_neighbours.drop("twin"))


def approximate_nearest_documents(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    ratio: float = 1.02,
    target: float = 0.95,
) -> DataFrame:
    """Return ``k`` approximate neighbours per query, using champion lists of bounded length.

    List length does not grow with the corpus. Accuracy is measured against an exact search of a
    query sample, as the fraction of results within ``ratio`` of the true distance at that rank.
    While it is below ``target``, queries that could still improve are retried with longer lists.
    If the longest lists also fail, those queries fall back to exact search, with a warning.
    """
    _validate_k(k)
    queries, query_stats = _prepare_vectors(queries.select(*_VECTOR))
    documents, doc_stats = _prepare_vectors(documents)
    sample = queries.orderBy(F.xxhash64("id")).limit(AUDIT_QUERIES)
    ground_truth = materialize(
        _scan(sample, documents, k).withColumnRenamed("distance", "least")
    )
    is_close = F.expr(f"int(distance <= {ratio} * least)")

    neighbours = None
    for per_neighbour in CHAMPIONS_PER_NEIGHBOUR:
        probes, items = _route_by_champion_lists(
            queries, documents, doc_stats["load"], per_neighbour * k
        )
        candidates = _meet(
            probes, items, k, max(query_stats["load"], doc_stats["load"])
        )
        neighbours = materialize(
            _ranked(
                (
                    candidates.unionByName(neighbours.drop("rank_no"))
                    if neighbours
                    else candidates
                ),
                k,
            )
        )
        (accuracy,) = (
            ground_truth.join(neighbours, ["query", "rank_no"])
            .agg(F.avg(is_close))
            .first()
        )
        log.info(
            "share of audited neighbours within %s of the true distance: %s",
            ratio,
            accuracy,
        )
        if accuracy is None or accuracy >= target:
            return neighbours
        retry_ids = neighbours.filter(f"distance > 0 AND rank_no = {k}").selectExpr(
            "query AS id"
        )
        queries = queries.join(retry_ids, "id", "left_semi")
    warnings.warn(
        f"only {accuracy:.1%} of audited neighbours are close enough; searching exactly"
    )
    resolved = neighbours.join(queries.selectExpr("id AS query"), "query", "left_anti")
    return resolved.unionByName(
        nearest_documents(queries, documents.select(*_VECTOR, "name"), k)
    )


def majority_vote(
    neighbours: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent ``label`` and its ``votes`` per ``query`` and ``group_by`` columns.

    Ties go to the label with the nearest neighbour.
    """
    winners = vote_tallies(neighbours, label, group_by).filter("chosen")
    return winners.select("query", *group_by, label, "votes")


def vote_tallies(
    neighbours: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``votes`` per ``label`` and flag the :func:`majority_vote` winner as ``chosen``.

    ``name`` and ``distance`` come from the nearest neighbour with that label.
    """
    keys = ["query", *group_by]
    tallies = neighbours.groupBy(*keys, label).agg(
        F.count("*").cast("int").alias("votes"),
        F.min_by("name", "rank_no").alias("name"),
        F.min("distance").alias("distance"),
        F.min("rank_no").alias("nearest"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("votes"), "nearest")
    )
    return tallies.withColumn("chosen", rank == 1).drop("nearest")


def _route_by_champion_lists(
    queries: DataFrame, documents: DataFrame, load: int, n_champions: int
) -> tuple[DataFrame, DataFrame]:
    """Assign cells that co-locate each query with the champion list of each subset of its head.

    Among documents with similar weight on the shared words, the nearest are those with the least
    residual weight on other words. Only these documents are kept in the champion list.
    """
    subsets = "array(slice(head, 1, 0), slice(head, 1, 1), slice(head, 2, 1), slice(head, 1, 2))"
    subsets = F.array_distinct(F.expr(subsets))
    n_cells = math.ceil((load + 1) * 3 / DOCUMENTS_PER_CELL)

    def hash_subset(subset: Column) -> Column:
        return F.xxhash64(F.sort_array(subset["word"]))

    postings = documents.withColumn("subset", F.explode(subsets)).withColumns(
        {"key": hash_subset(F.col("subset")), "shared": _l2_norm("subset.weight")}
    )
    residual_sq_norm = F.expr("norm * norm - shared * shared")
    champions = top_k_per_group(
        postings, ["key", _band("shared")], [residual_sq_norm, "id"], n_champions
    )
    doc_cells = champions.select("id", F.pmod("key", n_cells).alias("cell")).distinct()
    query_cells = F.array_distinct(
        F.transform(subsets, lambda subset: F.pmod(hash_subset(subset), n_cells))
    )
    return queries.withColumn("cell", F.explode(query_cells)), documents.join(
        materialize(doc_cells), "id"
    )


def _meet(probes: DataFrame, items: DataFrame, k: int, max_load: int) -> DataFrame:
    probes, items = (df.drop("head", "norm") for df in (probes, items))
    return apply_in_tiles(
        probes, items, partial(nearest_in_tile, k=k), NEAREST_SCHEMA, max_load
    )


def _scan(few: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """Broadcast the small query set ``few`` and scan the documents without shuffling them."""
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(
        few.select(*_VECTOR).toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from nearest_in_tile(
                broadcast_queries.value, pa.table(batch), k
            ).to_batches()

    candidates = documents.select("name", *_VECTOR).mapInArrow(
        search_batches, NEAREST_SCHEMA
    )
    return top_k_per_query(candidates, k)


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates found in multiple cells and return the top ``k`` per query."""
    grouped = candidates.repartition("query").groupBy("query", "id", "name")
    return top_k_per_query(grouped.agg(F.min("distance").alias("distance")), k)


def _limit_duplicates(documents: DataFrame, max_copies: int) -> DataFrame:
    """Keep each vector's first ``max_copies`` in tie-break order; the rest cannot be neighbours."""
    keys = [F.xxhash64("indices", "weights"), "indices", "weights"]
    order_by = [F.desc("name"), "id"]
    return top_k_per_group(
        documents.select("name", *_VECTOR), keys, order_by, max_copies, "copy_no"
    )


def _prepare_vectors(
    vectors: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add routing columns, checkpoint, and collect ``load``, ``n_words`` and any ``metrics``."""
    entries = F.arrays_zip(
        F.col("weights").alias("weight"), F.col("indices").alias("word")
    )
    enriched = vectors.select(
        "*",
        F.slice(F.sort_array(entries, asc=False), 1, HEAD_WORDS).alias("head"),
        _l2_norm("weights").alias("norm"),
        F.expr(f"greatest(size(indices) / {ENTRIES_PER_LOAD}, 1) AS load"),
    )
    metrics |= {
        "load": F.ceil(F.sum("load")),
        "n_words": F.max(F.array_max("indices")) + 1,
    }
    materialized, stats = materialize_and_measure(enriched, **metrics)
    return materialized, {name: value or 0 for name, value in stats.items()}


def _l2_norm(weights: str) -> Column:
    return F.expr(
        f"sqrt(aggregate({weights}, 0D, (total, weight) -> total + weight * weight))"
    )


def _band(norm_col: str) -> Column:
    """Bucket a norm, clamped to [1/16, 16], into one of 14 log-scale bands with base 1.5."""
    return F.expr(f"floor(log(1.5, 16 * least(greatest({norm_col}, 0.0625), 16)))")


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
