"""Group near-duplicate documents with b-bit MinHash, verifying every edge on the full shingle sets.

Identical sets are deduplicated first, and only sets that share an LSH bucket become candidates. The
result is connected components, so an edge matters only if its endpoints are not yet connected:

1. Each set is routed once to its ``home``, the smallest id it shares a bucket with, and compared
   with the other sets routed there. This connects a near-duplicate group of any size in linear time.
2. Only buckets that still contain several components are searched exhaustively, probing only with
   sets outside the largest one. Signatures filter the candidates before their texts are compared.

No candidate pair is missed, and the pairs within a group are never materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.llm.columns import document_key, packed, text_or_empty, unpack_columns
from quillwort.llm.minhash_sketches import MinHashScheme
from quillwort.llm.set_joins import (
    MEETINGS,
    Pairs,
    IntegerSets,
    columns_to_numpy,
    in_tiles,
    route_pairs_to_cells,
    pairs_in_ranges,
    set_digests,
    text_row_weight,
)
from quillwort.llm.text_batches import (
    SMALL_BATCH_CONF,
    split_bytes,
    concatenated_bytes,
    map_text_slices,
)
from quillwort.operators.components import (
    component_leaders,
    replace_with_leaders,
    union_roots,
)
from quillwort.plans.batches import rank_in_runs, to_list_array
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.semi_joins import anti_join_by_key, lookup_by_key
from quillwort.plans.skew import lookup_join

_SKETCHES = (
    "doc_id long, key struct<position: long, text_hash: long>, n_shingles long, "
    "digest struct<digest_a: long, digest_b: long>, bands array<long>, signature binary"
)


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the scheme's
    threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    if it equals the row's id. Texts that are null or have no words are never linked. Rows that share
    an id are each matched on their own text. A component with only null ids has a null id.
    """
    with ScratchSpace(docs.sparkSession, SMALL_BATCH_CONF) as scratch:
        rows = scratch.keep(
            _with_group_representative(docs, scheme or MinHashScheme(), scratch)
        )
    component_id = F.col("first.doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each near-duplicate group.

    Groups are defined by :func:`near_duplicate_groups`. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    with ScratchSpace(docs.sparkSession, SMALL_BATCH_CONF) as scratch:
        rows = _with_group_representative(docs, scheme or MinHashScheme(), scratch)
        key_counts = rows.groupBy("key", F.expr("key = first.key AS is_first")).count()
        duplicate_keys = scratch.keep(
            key_counts.filter("count > 1 OR NOT is_first").drop("count")
        )
    keyed = packed(docs, key=document_key())
    restore_keys = duplicate_keys.filter("is_first").select("key")
    deduplicated = anti_join_by_key(keyed, duplicate_keys, "key", by="key.position")
    if not restore_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_by_key(keyed, restore_keys, "key", by="key.position")
        )
    return unpack_columns(deduplicated)


def _with_group_representative(
    docs: DataFrame, scheme: MinHashScheme, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles`` and ``first``, the representative's key and id."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    sketches = scratch.store(
        map_text_slices(texts, partial(_compute_sketches, scheme), _SKETCHES)
    )
    first_sketch = F.min(
        F.struct("key", "doc_id", "n_shingles", "signature", "bands")
    ).alias("example")
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(first_sketch)
    )
    sets = scratch.store(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("id"), "digest", "example.*"
        )
    )

    labelled = sets.select("digest", "key", "doc_id", F.col("id").alias("label"))
    for leaders in _find_set_components(sets, texts, scheme, scratch):
        labelled = replace_with_leaders(labelled, "label", leaders)
    key_and_id = F.struct("key", "doc_id")
    representatives = scratch.store(
        labelled.groupBy("label").agg(F.min(key_and_id).alias("first"))
    )
    by_digest = scratch.store(
        lookup_join(labelled, representatives, "label").select("digest", "first")
    )
    rows = lookup_join(sketches.drop("bands", "signature"), by_digest, "digest", "left")
    return rows.select(
        "doc_id", "key", "n_shingles", F.coalesce("first", key_and_id).alias("first")
    )


def _find_set_components(
    sets: DataFrame, texts: DataFrame, scheme: MinHashScheme, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield leader tables that, applied in order, map each set id to its component label."""
    band_entries = sets.select("id", F.explode("bands").alias("cell"))
    buckets = band_entries.groupBy("cell").agg(
        F.min("id").alias("home"), F.max("id").alias("last")
    )
    shared_buckets = scratch.store(buckets.filter("home < last").drop("last"))
    members = scratch.store(lookup_join(band_entries, shared_buckets, "cell"))
    min_neighbors = members.groupBy("id").agg(F.min("home").alias("home"))
    candidates = scratch.store(
        min_neighbors.join(sets.select("id", "key", "n_shingles", "signature"), "id")
    )
    with_text = lookup_by_key(
        texts.drop("doc_id"), candidates, "key", by="key.position"
    )
    with_text = scratch.store(with_text.drop("key"))

    def find_leaders(assignments: DataFrame) -> DataFrame:
        cell_rows = lookup_join(with_text.drop("home"), assignments, "id")
        edges = in_tiles(
            cell_rows,
            partial(_verify_and_link, scheme),
            "src long, dst long",
            scratch,
            text_row_weight(),
        )
        return component_leaders(edges, scratch)

    probes = candidates.selectExpr("home AS cell", "id", "true AS is_probe")
    items = candidates.selectExpr(
        "home AS cell", "home AS id", "false AS is_probe"
    ).distinct()
    assignments = scratch.store(probes.filter("cell != id").union(items))
    leaders = find_leaders(assignments.withColumn("label", F.col("id")))
    yield leaders

    def add_labels(df: DataFrame) -> DataFrame:
        return replace_with_leaders(
            df.withColumn("label", F.col("id")), "label", leaders
        )

    unresolved = _select_multi_label_buckets(add_labels(members.drop("home")), scratch)
    with_signatures = lookup_join(unresolved, candidates.drop("key"), "id")
    routed = in_tiles(
        with_signatures, partial(_route_candidates, scheme), MEETINGS, scratch
    )
    assignments, n_assignments = scratch.store_and_count(add_labels(routed.distinct()))
    if n_assignments:
        yield find_leaders(assignments)


def _select_multi_label_buckets(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return members of multi-label buckets as items, and as probes too if outside the largest label."""
    label_counts = members.groupBy("cell", "label").count().groupBy("cell")
    bucket_stats = label_counts.agg(
        F.max_by("label", "count").alias("largest"), F.count("*").alias("n")
    )
    multi_label = lookup_join(
        members, scratch.store(bucket_stats.filter("n > 1").drop("n")), "cell"
    )
    is_probe_expr = (
        "explode(if(label = largest, array(false), array(false, true))) AS is_probe"
    )
    return multi_label.selectExpr("cell", "id", "label", is_probe_expr)


def _compute_sketches(scheme: MinHashScheme, batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, hashes = scheme.shingle_sets(batch["text"])
    nonzero_sizes = sizes[sizes > 0]
    bands, signatures = scheme.sketch(nonzero_sizes, hashes)
    sketches = {
        "digest": pa.record_batch(set_digests(hashes, nonzero_sizes)).to_struct_array(),
        "bands": to_list_array(
            bands.ravel(), np.full(len(nonzero_sizes), scheme.n_bands)
        ),
        "signature": split_bytes(
            signatures, np.full(len(nonzero_sizes), signatures.shape[1])
        ),
    }
    sketch_idx = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    columns = {"doc_id": batch["doc_id"], "key": batch["key"], "n_shingles": sizes}
    return pa.record_batch(
        columns | {name: values.take(sketch_idx) for name, values in sketches.items()}
    )


def _generate_candidate_pairs(
    scheme: MinHashScheme, tiles: pa.RecordBatch, group: np.ndarray
) -> Iterator[Pairs]:
    """Pair each probe with earlier rows of its tile that are in another group and may be similar.

    Each probe's candidates are sorted by descending estimated similarity. The caller may merge
    groups by updating ``group`` in place between chunks.
    """
    tile, is_probe, sizes = columns_to_numpy(tiles, "tile", "is_probe", "n_shingles")
    signatures = concatenated_bytes(tiles["signature"])
    probes = np.flatnonzero(is_probe)
    numerator, denominator = scheme.threshold.as_integer_ratio()
    for a, b in pairs_in_ranges(probes, np.searchsorted(tile, tile[probes]), probes):
        size_ok = (
            np.minimum(sizes[a], sizes[b]) * denominator
            >= np.maximum(sizes[a], sizes[b]) * numerator
        )
        is_candidate = size_ok & (group[a] != group[b])
        a, b = a[is_candidate], b[is_candidate]
        similarity = scheme.estimate(signatures, a, b)
        selected = np.flatnonzero(similarity >= scheme.least_estimate)
        selected = selected[np.lexsort((-similarity[selected], a[selected]))]
        yield a[selected], b[selected]


def _sort_items_before_probes(tiles: pa.RecordBatch) -> pa.RecordBatch:
    return tiles.sort_by([("tile", "ascending"), ("is_probe", "ascending")])


def _route_candidates(scheme: MinHashScheme, tiles: pa.RecordBatch) -> pa.RecordBatch:
    tiles = _sort_items_before_probes(tiles)
    return route_pairs_to_cells(
        tiles, _generate_candidate_pairs(scheme, tiles, tiles["label"].to_numpy())
    )


def _verify_and_link(scheme: MinHashScheme, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Union the labels of verified pairs and emit an edge from each to its group's smallest label."""
    tiles = _sort_items_before_probes(tiles)
    sizes, hashes = scheme.shingle_sets(tiles["text"])
    sets = IntegerSets(sizes, pa.array(hashes).dictionary_encode().indices.to_numpy())
    labels, label_idx = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    group = label_idx.copy()
    for a, b in _generate_candidate_pairs(scheme, tiles, group):
        top_k = 1
        while len(a):
            in_top_k = rank_in_runs(a) < top_k
            verified = np.flatnonzero(in_top_k)[
                sets.are_similar(a[in_top_k], b[in_top_k], scheme.threshold)
            ]
            root = union_roots(root, group[a[verified]], group[b[verified]])
            group[:] = root[label_idx]
            is_pending = ~in_top_k & (group[a] != group[b])
            a = a[is_pending]
            b = b[is_pending]
            top_k = top_k * 2
    non_roots = np.flatnonzero(root != np.arange(len(labels)))
    return pa.record_batch({"src": labels[non_roots], "dst": labels[root[non_roots]]})
