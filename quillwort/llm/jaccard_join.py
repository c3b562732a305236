"""Exact Jaccard self-join of documents on their word n-grams, using prefix tries.

Identical sets are deduplicated, and each set is sorted by the corpus-wide :mod:`gram_order`. Prefix
filtering generates the candidates: two similar sets must share one of their rarest n-grams.
Candidates are grouped into tiles of bounded size, where a :mod:`gram_trie` traversal finds the
similar pairs and their overlaps.

An n-gram's *cell* is the group of sets that have it in their prefix, and a set's *home* is its
largest cell. A set probes only the tries of its home cell, to which its candidates are routed.
Near-duplicates cluster in a few home cells, so each text is shuffled only a few times rather than
once per shared n-gram.

N-grams are compared by 58-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.llm.columns import document_key, text_or_empty
from quillwort.llm.gram_order import GramOrder
from quillwort.llm.gram_trie import NgramTries, Matches, meets_threshold
from quillwort.llm.set_joins import (
    MEETINGS,
    Pairs,
    columns_to_numpy,
    as_fraction,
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
    start_offsets,
)
from quillwort.operators.components import (
    component_leaders,
    replace_with_leaders,
    union_roots,
)
from quillwort.plans.batches import concat_ranges, to_list_array
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.semi_joins import lookup_by_key
from quillwort.plans.skew import lookup_join

HISTOGRAM_BINS = 64
DRAWN_HOSTS = 16

_OUTLINES = (
    "doc_id long, key struct<position: long, text_hash: long>, n_shingles long, "
    "digest struct<digest_a: long, digest_b: long>, rarest array<long>, histogram binary"
)
_LINKS = "src long, dst long"
_PAIRS = "doc_id long, other_id long, n_shared long, n_union long"


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per input row.

    Documents are linked if their Jaccard similarity is at least ``threshold``. A text that is null
    or has no words yields an empty set and no links, and a text shorter than one n-gram is treated
    as a single n-gram. Rows with duplicate ids are each evaluated on their own text, and a
    component whose ids are all null gets a null id. Other columns are ignored.

    Pairs that are already connected are skipped, so a group of near-duplicates takes linear time.
    Only sets that fall just below the threshold are compared pairwise, in tiles.
    """
    with ScratchSpace(docs.sparkSession, SMALL_BATCH_CONF) as scratch:
        join = _TrieJoin(docs, shingle_words, threshold, scratch)
        labelled = join.sets.selectExpr("digest", "doc_id", "id AS label")
        for leaders in join.leaders():
            labelled = replace_with_leaders(labelled, "label", leaders)
        min_ids = scratch.store(
            labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        )
        return join.per_document(
            lookup_join(labelled, min_ids, "label"), "component_id"
        )


def jaccard_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from documents to sets.

    Similarity is defined as in :func:`jaccard_components`. The first DataFrame has one row per
    pair, smaller id first, with ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``. Each set is
    identified by its ``representative``, the minimum id of the documents with that set. The second
    DataFrame has ``doc_id``, ``n_shingles`` and ``representative`` for every input row.
    """
    with ScratchSpace(docs.sparkSession, SMALL_BATCH_CONF) as scratch:
        join = _TrieJoin(docs, shingle_words, threshold, scratch)
        ids = F.array_sort(F.array("doc_id", "other_id"))
        pairs = scratch.keep(
            join.pairs().withColumns({"doc_id": ids[0], "other_id": ids[1]})
        )
        representatives = join.sets.withColumnRenamed("doc_id", "representative")
        return pairs, join.per_document(representatives, "representative")


class _TrieJoin:
    """Trie-based similarity self-join over the distinct n-gram ``sets`` of the documents."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        scratch: ScratchSpace,
    ):
        texts = docs.select(
            F.col("doc_id").cast("long"),
            document_key().alias("key"),
            text_or_empty().alias("text"),
        )
        self._scratch = scratch
        self._threshold = as_fraction(threshold)
        self._order = GramOrder.fit(texts, shingle_words)
        signature_fn = partial(_compute_prefix_signatures, self._order, self._threshold)
        self._outlines = scratch.store(map_text_slices(texts, signature_fn, _OUTLINES))
        first = F.min(
            F.struct("key", "doc_id", "n_shingles", "rarest", "histogram")
        ).alias("first")
        distinct_sets = (
            self._outlines.filter("n_shingles > 0").groupBy("digest").agg(first)
        )
        self.sets = scratch.store(
            distinct_sets.select(
                F.monotonically_increasing_id().alias("id"), "digest", "first.*"
            )
        )

        postings = self.sets.select("id", F.posexplode("rarest").alias("place", "cell"))
        cells = (
            postings.groupBy("cell")
            .agg(F.count("*").alias("n_sets"))
            .filter("n_sets > 1")
        )
        self._members = scratch.store(
            lookup_join(postings, scratch.store(cells), "cell")
        )
        homes = self._members.groupBy("id").agg(
            F.expr("max(struct(n_sets, cell)).cell AS home")
        )
        self._suspects = scratch.store(
            homes.join(self.sets.drop("digest", "rarest"), "id")
        )
        candidate_keys = self._suspects.select("key", "id")
        self._texts = scratch.store(
            lookup_by_key(texts, candidate_keys, "key", "key.position").drop("key")
        )

    def leaders(self) -> Iterator[DataFrame]:
        """Yield leader mappings that, applied in order, map each set id to its component label.

        The first pass joins the sets within each home cell. A large cell is split into tiles, and a
        few anchor sets sampled from the cell connect those tiles to each other and to other home
        cells. The second pass searches only cells that still span several components, and probes
        only with the sets outside each cell's largest component.
        """
        probes = self._suspects.selectExpr("home AS cell", "id", "true AS is_probe")
        # The set with the fewest rarer n-grams is the most likely original of the others.
        originals = self._members.groupBy("cell").agg(
            F.min_by("id", "place").alias("id")
        )
        is_sampled = f"pmod(xxhash64(id), n_sets) < least({DRAWN_HOSTS}, n_sets div {DRAWN_HOSTS})"
        anchors = originals.union(self._members.filter(is_sampled).select("cell", "id"))
        anchors = anchors.join(probes.select("cell").distinct(), "cell").selectExpr(
            "*", "false"
        )
        assignments = self._scratch.store(
            probes.union(anchors).withColumn("label", F.col("id"))
        )
        leaders = self._connect(assignments, among_probes=True)
        yield leaders

        def add_labels(df: DataFrame) -> DataFrame:
            return replace_with_leaders(
                df.withColumn("label", F.col("id")), "label", leaders
            )

        members = add_labels(self._members)
        label_counts = members.groupBy("cell", "label").count().groupBy("cell")
        cells = label_counts.agg(
            F.max_by("label", "count").alias("largest"), F.count("*").alias("n")
        )
        unmerged = lookup_join(
            members, self._scratch.store(cells.filter("n > 1").drop("n")), "cell"
        )
        candidates = self._invitations(
            unmerged.withColumn("searches", F.expr("label != largest"))
        )
        assignments, n_assignments = self._scratch.store_and_count(
            add_labels(candidates)
        )
        if n_assignments:
            yield self._connect(assignments, among_probes=False)

    def pairs(self) -> DataFrame:
        """Return each similar pair exactly once."""
        members = self._members.withColumns(
            {"label": F.col("id"), "searches": F.lit(True)}
        )
        assigned_texts = lookup_join(
            self._texts, self._scratch.store(self._invitations(members)), "id"
        )
        kernel = partial(_find_pairs_in_tiles, self._order, self._threshold)
        return in_tiles(
            assigned_texts, kernel, _PAIRS, self._scratch, text_row_weight()
        )

    def per_document(self, by_digest: DataFrame, name: str) -> DataFrame:
        """Join the set-level id column ``name`` to each input row; empty sets use ``doc_id``."""
        ids = self._scratch.store(by_digest.select("digest", name))
        joined = lookup_join(
            self._outlines.drop("key", "rarest", "histogram"), ids, "digest", "left"
        )
        resolved_id = F.coalesce(name, "doc_id").alias(name)
        return self._scratch.keep(joined.select("doc_id", "n_shingles", resolved_id))

    def _invitations(self, members: DataFrame) -> DataFrame:
        """Assign each member flagged ``searches``, and its candidate matches, to its home cell."""
        is_probe_expr = (
            "explode(if(searches, array(false, true), array(false))) AS is_probe"
        )
        signatures = self._suspects.select("id", "home", "n_shingles", "histogram")
        with_signatures = lookup_join(
            members.selectExpr("*", is_probe_expr), signatures, "id"
        )
        kernel = partial(_prune_tile_candidates, self._threshold)
        return in_tiles(with_signatures, kernel, MEETINGS, self._scratch).distinct()

    def _connect(self, assignments: DataFrame, among_probes: bool) -> DataFrame:
        kernel = partial(
            _find_links_in_tiles, self._order, self._threshold, among_probes
        )
        assigned_texts = lookup_join(self._texts.drop("doc_id"), assignments, "id")
        links = in_tiles(
            assigned_texts, kernel, _LINKS, self._scratch, text_row_weight()
        )
        return component_leaders(links, self._scratch)


def _compute_prefix_signatures(
    order: GramOrder, threshold: Fraction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each set's digest, histogram and prefix of rarest n-grams, used for routing.

    The prefix is long enough that any similar set must contain one of its n-grams.
    """
    sizes, keys = order.sets(batch["text"])
    nonzero_sizes = sizes[sizes > 0]
    prefix_lengths = (
        nonzero_sizes
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    bin_offsets = np.arange(len(nonzero_sizes)) * HISTOGRAM_BINS
    bins = np.repeat(bin_offsets, nonzero_sizes) + (keys % HISTOGRAM_BINS).view(
        np.int64
    )
    counts = np.bincount(bins, minlength=len(nonzero_sizes) * HISTOGRAM_BINS).astype(
        np.uint8
    )
    prefix_keys = keys[
        concat_ranges(start_offsets(nonzero_sizes), prefix_lengths)
    ].view(np.int64)
    signatures = {
        "digest": pa.record_batch(set_digests(keys, nonzero_sizes)).to_struct_array(),
        "rarest": to_list_array(prefix_keys, prefix_lengths),
        "histogram": split_bytes(counts, np.full(len(nonzero_sizes), HISTOGRAM_BINS)),
    }
    indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    columns = {"doc_id": batch["doc_id"], "key": batch["key"], "n_shingles": sizes}
    return pa.record_batch(
        columns | {name: values.take(indices) for name, values in signatures.items()}
    )


def _prune_tile_candidates(
    threshold: Fraction, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Prune candidate pairs to avoid shuffling texts to tries where they cannot match."""
    tiles = _sort_items_before_probes(tiles)
    tile, is_probe, searches, label = columns_to_numpy(
        tiles, "tile", "is_probe", "searches", "label"
    )
    sizes, position = columns_to_numpy(tiles, "n_shingles", "place")
    histograms = (
        concatenated_bytes(tiles["histogram"]).view(np.int8).reshape(-1, HISTOGRAM_BINS)
    )
    probes = np.flatnonzero(is_probe)
    first_item = np.searchsorted(tile, tile[probes])
    first_probe = probes[np.searchsorted(probes, first_item)]

    def filter_pairs(a: np.ndarray, b: np.ndarray) -> Pairs:
        # Positional filter: a pair need only pass at its first shared n-gram, with no prior overlap.
        max_overlap = np.minimum(sizes[a] - position[a], sizes[b] - position[b])
        needs_check = np.where(searches[b], label[a] > label[b], label[a] != label[b])
        passes = needs_check & meets_threshold(
            max_overlap, sizes[a] + sizes[b], threshold
        )
        a, b, size_sum = a[passes], b[passes], sizes[a[passes]] + sizes[b[passes]]
        # Overflow is safe: wrapped counts can only underestimate the number of differing n-grams.
        min_diff = (
            np.abs(histograms[a] - histograms[b])
            .view(np.uint8)
            .sum(axis=1, dtype=np.int64)
        )
        passes = meets_threshold((size_sum - min_diff) // 2, size_sum, threshold)
        return a[passes], b[passes]

    return route_pairs_to_cells(
        tiles,
        (filter_pairs(*p) for p in pairs_in_ranges(probes, first_item, first_probe)),
    )


def _find_links_in_tiles(
    order: GramOrder, threshold: Fraction, among_probes: bool, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Link each label to the smallest label connected to it through trie matches."""
    tiles = _sort_items_before_probes(tiles)
    labels, label_idx = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    for probe, item, _ in _traverse(
        tiles, *order.sets(tiles["text"]), threshold, among_probes
    ):
        root = union_roots(root, root[label_idx[probe]], root[label_idx[item]])
    non_roots = np.flatnonzero(root != np.arange(len(labels)))
    return pa.record_batch({"src": labels[non_roots], "dst": labels[root[non_roots]]})


def _find_pairs_in_tiles(
    order: GramOrder, threshold: Fraction, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    tiles = _sort_items_before_probes(tiles)
    (sizes, keys), ids = order.sets(tiles["text"]), tiles["id"].to_numpy()
    matches = np.hstack(
        [np.empty((3, 0), np.int64), *_traverse(tiles, sizes, keys, threshold)]
    )
    probe, item, overlap = np.ascontiguousarray(
        matches[:, ids[matches[0]] > ids[matches[1]]]
    )
    id_columns = {
        "doc_id": tiles["doc_id"].take(probe),
        "other_id": tiles["doc_id"].take(item),
    }
    n_union = sizes[probe] + sizes[item] - overlap
    return pa.record_batch(id_columns | {"n_shared": overlap, "n_union": n_union})


def _traverse(
    tiles: pa.RecordBatch,
    sizes: np.ndarray,
    keys: np.ndarray,
    threshold: Fraction,
    among_probes: bool = False,
) -> Iterator[Matches]:
    tile, ids, is_probe = columns_to_numpy(tiles, "tile", "id", "is_probe")
    tries = NgramTries(tile, ids, sizes, keys, np.flatnonzero(~is_probe | among_probes))
    return tries.matches(np.flatnonzero(is_probe), threshold)


def _sort_items_before_probes(tiles: pa.RecordBatch) -> pa.RecordBatch:
    return tiles.sort_by([("tile", "ascending"), ("is_probe", "ascending")])
