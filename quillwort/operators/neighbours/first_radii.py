"""Prepare vectors for the :mod:`word_lists` index: reorder words and estimate search radii.

Vectors are sorted by their highest-weighted words and then by norm. Each query is compared with
the surrounding block of documents and with the few lowest-norm documents. The number of comparisons
per query is therefore fixed, regardless of corpus size or word skew. The k-th distance among these
candidates is an upper bound on the true one, and is usually tight.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours.sparse_kernel import (
    DISTANCE_TOLERANCE,
    kth_distances,
)
from quillwort.plans.batches import SparseRows, to_list_array
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.sizing import get_shuffle_partitions

BLOCK_DOCUMENTS = 128
# Limits the size of the broadcast word rank array.
MAX_WORDS = 1 << 20
# A vector's second word is also a sort key if its weight exceeds this fraction of the norm.
SECOND_WORD_SHARE = 0.3

_CARRIED = ("id", "name", "is_document", "load")
_VECTORS = (
    "id bigint, name string, is_document boolean, load double, radius double, "
    "words array<int>, weights array<double>, before array<double>"
)


def with_initial_radii(vectors: DataFrame, k: int, n_words: int) -> DataFrame:
    """Add a ``radius`` containing at least ``k`` documents to each ``is_query`` vector.

    Other vectors get -1. A query that is also flagged ``is_document`` counts itself. ``indices`` is
    replaced by ``words``, renumbered with high-weight, rare words first, and ``before``, the
    exclusive prefix sum of squared weights. Every vector ends with a zero-weight sentinel word, so
    any two vectors share at least one posting list.
    """
    if n_words > MAX_WORDS:
        raise ValueError(f"vectors may have {MAX_WORDS} dimensions, not {n_words}")
    spark = vectors.sparkSession
    documents = vectors.filter("is_document")
    ranks = spark.sparkContext.broadcast(_word_ranks(documents, max(n_words, 1)))
    shortest = (
        documents.orderBy("norm", "id")
        .limit(k)
        .select("id", "indices", "weights")
        .toArrow()
    )
    second_word = (
        f"if(get(head, 1).weight > {SECOND_WORD_SHARE} * norm, get(head, 1).word, NULL)"
    )
    sort_keys = [F.expr("get(head, 0).word"), F.expr(second_word), "norm", "id"]
    partitioned = vectors.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    sorted_vectors = partitioned.sortWithinPartitions(*sort_keys).drop("head", "norm")
    prepare = partial(_prepare_batch, k, shortest, ranks)
    return sorted_vectors.mapInArrow(lambda batches: map(prepare, batches), _VECTORS)


def _word_ranks(documents: DataFrame, n_words: int) -> np.ndarray:
    """Rank words by mean fraction of the squared norm divided by document frequency, descending.

    The order affects only performance. This one makes a vector reach its radius bound on
    high-weight words with short posting lists, which minimises the entries it has to read.
    """

    def compute_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            rows = SparseRows.from_lists(batch["indices"], batch["weights"])
            fractions = rows.value**2 / rows.row_sums(rows.value**2)[rows.row].clip(
                DISTANCE_TOLERANCE
            )
            yield np.concatenate(
                [np.bincount(rows.column, w, n_words) for w in (fractions, None)]
            )

    sums = sum_vectors(
        documents.select("indices", "weights"), compute_word_stats, 2 * n_words
    )
    fraction_sums, doc_freqs = (
        np.zeros((2, n_words)) if sums is None else sums.reshape(2, -1)
    )
    return np.argsort(
        np.argsort(-fraction_sums / doc_freqs.clip(1) ** 2, kind="stable")
    ).astype(np.int32)


def _prepare_batch(
    k: int, shortest: pa.Table, ranks: Broadcast, batch: pa.RecordBatch
) -> pa.RecordBatch:
    rows = SparseRows.from_lists(batch["indices"], batch["weights"])
    rows = SparseRows(rows.n_rows, *(field[rows.value > 0] for field in rows[1:]))
    row_ids = np.append(rows.row, np.arange(rows.n_rows))
    words = np.append(
        ranks.value[rows.column], np.full(rows.n_rows, len(ranks.value), np.int32)
    )
    order = np.lexsort((words, row_ids))
    lengths = np.bincount(row_ids)
    weights = np.append(rows.value, np.zeros(rows.n_rows))[order]
    # Roll each vector's trailing zero to the start of the next, making the prefix sums exclusive.
    sq_weights = np.split(np.roll(weights**2, 1), np.cumsum(lengths)[:-1])
    list_values = (
        words[order],
        weights,
        np.concatenate([row.cumsum() for row in sq_weights]),
    )
    columns = [
        *batch.select(_CARRIED).columns,
        _compute_initial_radii(pa.table(batch), k, shortest),
    ]
    names = [*_CARRIED, "radius", "words", "weights", "before"]
    return pa.record_batch(
        [*columns, *(to_list_array(values, lengths) for values in list_values)], names
    )


def _compute_initial_radii(vectors: pa.Table, k: int, shortest: pa.Table) -> np.ndarray:
    is_query = vectors["is_query"].to_numpy()
    radii = np.full(vectors.num_rows, -1.0)
    is_block_doc = vectors["is_document"].to_numpy() & ~np.isin(
        vectors["id"], shortest["id"]
    )
    doc_rows = np.flatnonzero(is_block_doc)
    projected = vectors.select(shortest.column_names)
    n_blocks = len(doc_rows) // BLOCK_DOCUMENTS + 1
    split_points = doc_rows[np.arange(1, n_blocks) * len(doc_rows) // n_blocks]
    for block in np.split(np.arange(vectors.num_rows), split_points):
        if len(query_rows := block[is_query[block]]):
            candidates = [
                projected.take(block[is_block_doc[block]]),
                shortest.cast(projected.schema),
            ]
            radii[query_rows] = (
                kth_distances(
                    projected.take(query_rows), pa.concat_tables(candidates), k
                )
                + DISTANCE_TOLERANCE
            )
    return radii
