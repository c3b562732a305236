"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join using the filters in :mod:`line_filters`. Lines with identical
word sets are deduplicated first. One earlier match is enough to remove a line, which keeps the join
linear on large clusters of near duplicates:

1. Each line with earlier candidates is routed to the cell of the earliest one (``home``) and
   verified against the lines in that cell. Posting lists of frequent words are split, so this pass
   searches them only partially.
2. Each unmatched line that has or may have more candidates searches its full posting lists, which
   :mod:`line_lists` partitions by set size and, where they are skewed, by a second word.

Text is fetched for verification only for candidates, using a Bloom filter on their documents.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.functions.arrays import evaluate_once
from quillwort.llm.columns import (
    document_key,
    has_word,
    packed,
    text_or_empty,
    unpack_columns,
)
from quillwort.llm.line_filters import (
    LINE_SIGNATURE_SCHEMA,
    candidate_pairs,
    compute_line_signatures,
    reach,
    estimate_word_frequencies,
)
from quillwort.llm.line_lists import build_candidate_lists, build_prefix_index
from quillwort.llm.set_joins import (
    MEETINGS,
    IntegerSets,
    columns_to_numpy,
    as_fraction,
    in_tiles,
    route_pairs_to_cells,
    text_row_weight,
)
from quillwort.llm.text_batches import SMALL_BATCH_CONF, Words, map_text_slices
from quillwort.plans.batches import rank_in_runs
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.semi_joins import lookup_by_key
from quillwort.plans.skew import lookup_join

_NOMINATIONS = "id long, home_position long, home long, is_only boolean"


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 1 << 22
) -> DataFrame:
    """Remove duplicate lines from the documents and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n`` and numbered from 0. Each is compared as a set of distinct words,
    ignoring ASCII case. A line is removed if its Jaccard similarity with any earlier line, removed
    or not, is at least ``threshold``. Lines are ordered by document, then by line number.

    Lines without words are kept, null text stays null, and no rows are dropped. Rows with the same
    id and text count as one document and get the same result. Word frequencies are estimated with
    ``counters`` hash buckets, broadcast at one byte each; more buckets improve pruning without
    changing the result.
    """
    min_similarity = as_fraction(threshold)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with ScratchSpace(docs.sparkSession, SMALL_BATCH_CONF) as scratch:
        lines = scratch.store(_deduplicate_word_sets(texts, min_similarity, counters))
        first_occurrences = lines.select(
            "id", F.struct("position", "text_hash").alias("key"), "line_no"
        )
        duplicate_ids = _find_near_duplicate_ids(lines, texts, min_similarity, scratch)
        unique_lines = lookup_join(first_occurrences, duplicate_ids, "id", "left_anti")
        retained_lines = scratch.keep(
            unique_lines.groupBy("key").agg(F.collect_list("line_no").alias("kept"))
        )
    return _remove_duplicate_lines(docs, retained_lines)


def _deduplicate_word_sets(
    texts: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    frequencies = texts.sparkSession.sparkContext.broadcast(
        estimate_word_frequencies(texts, counters)
    )
    signatures = map_text_slices(
        texts.select("key.*", "text"),
        lambda batch: compute_line_signatures(batch, frequencies.value, threshold),
        LINE_SIGNATURE_SCHEMA,
    )
    line = F.struct(
        "position", "text_hash", "line_no", "size", "bitmap", "prefix", "next_word"
    )
    first_occurrences = signatures.groupBy("digest_a", "digest_b").agg(
        F.min(line).alias("line")
    )
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("id"), "line.*"
    )


def _find_near_duplicate_ids(
    lines: DataFrame, texts: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``id`` of every line that matches an earlier line."""

    def find_verified_matches(assignments: DataFrame) -> DataFrame:
        signatures = lines.drop("prefix", "next_word")
        candidate_lines = lookup_join(
            signatures, assignments.select("id"), "id", "left_semi"
        )
        cell_rows = lookup_join(
            _join_line_text(candidate_lines, texts, scratch), assignments, "id"
        )
        cell_rows = cell_rows.select("*", reach("0", threshold))
        kernel = partial(_verify_candidates, threshold)
        return scratch.store(
            in_tiles(cell_rows, kernel, "id long", scratch, text_row_weight())
        )

    prefix_index = build_prefix_index(lines, threshold, "true AS is_probe")
    tile_candidates = in_tiles(
        prefix_index,
        partial(_select_earliest_candidates, threshold),
        _NOMINATIONS,
        scratch,
    )
    earliest_candidates = scratch.store(
        tile_candidates.groupBy("id").agg(
            F.min(F.struct("home_position", "home"))["home"].alias("home"),
            (F.bool_and("is_only") & (F.min("home") == F.max("home"))).alias("is_only"),
        )
    )
    probes = earliest_candidates.filter("home != id")
    targets = probes.selectExpr(
        "home AS cell", "home AS id", "false AS is_probe"
    ).distinct()
    matched = find_verified_matches(
        scratch.store(targets.union(probes.selectExpr("home", "id", "true")))
    )

    unmatched = lookup_join(
        earliest_candidates.filter("NOT is_only"), matched, "id", "left_anti"
    )
    unresolved, n_unresolved = scratch.store_and_count(unmatched.select("id", "home"))
    if not n_unresolved:
        return matched
    postings = build_candidate_lists(
        lookup_join(lines, unresolved, "id"), lines, threshold, scratch
    )
    pruned_candidates = in_tiles(
        postings, partial(_prune_tile_candidates, threshold), MEETINGS, scratch
    )
    assignments, n_assignments = scratch.store_and_count(pruned_candidates.distinct())
    return (
        matched.union(find_verified_matches(assignments)) if n_assignments else matched
    )


def _join_line_text(
    lines: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``text`` of each line, splitting each referenced document only once."""
    by_document = lines.groupBy(F.struct("position", "text_hash").alias("key"))
    lines_per_doc = scratch.store(
        by_document.agg(F.collect_list(F.struct(*lines.columns)).alias("lines"))
    )
    lines_with_text = evaluate_once(
        F.split("text", "\n"),
        lambda parts: F.transform(
            "lines", lambda line: line.withField("text", parts[line.line_no])
        ),
    )
    joined = lookup_by_key(texts, lines_per_doc, "key", by="key.position")
    return scratch.store(joined.select(F.inline_outer(lines_with_text)))


def _select_earliest_candidates(
    threshold: Fraction, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each entry's earliest candidate and whether it is known to be the only one.

    An entry without candidates maps to itself if its posting list is split, and is otherwise dropped.
    """
    ids, position, is_whole = columns_to_numpy(tiles, "id", "position", "is_whole")
    earliest_idx = np.arange(len(ids))
    n_candidates = np.zeros(len(ids), np.int64)
    for a, b in candidate_pairs(tiles, position, threshold):
        probes, starts, counts = np.unique(a, return_index=True, return_counts=True)
        is_earliest = position[b] == np.repeat(
            np.minimum.reduceat(position[b], starts), counts
        )
        earliest_idx[a[is_earliest]], n_candidates[probes] = b[is_earliest], counts
    is_only = is_whole & (n_candidates == 1)
    columns = {
        "id": ids,
        "home_position": position[earliest_idx],
        "home": ids[earliest_idx],
        "is_only": is_only,
    }
    return pa.record_batch(columns).filter(~is_whole | (n_candidates > 0))


def _prune_tile_candidates(
    threshold: Fraction, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    return route_pairs_to_cells(
        tiles, candidate_pairs(tiles, tiles["position"].to_numpy(), threshold)
    )


def _verify_candidates(threshold: Fraction, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Return the probes that match an earlier line in their tile by exact word set comparison."""
    words = Words.split(pc.ascii_lower(tiles["text"]))
    sets = IntegerSets(words.counts, words.codes)
    order = np.argsort(
        np.lexsort(columns_to_numpy(tiles, "line_no", "text_hash", "position"))
    )
    is_matched = np.zeros(tiles.num_rows, bool)
    for a, b in candidate_pairs(tiles, order, threshold):
        pairs_per_probe = 1
        while len(a):
            in_round = rank_in_runs(a) < pairs_per_probe
            is_matched[
                a[in_round][sets.are_similar(a[in_round], b[in_round], threshold)]
            ] = True
            is_pending = ~in_round & ~is_matched[a]
            a = a[is_pending]
            b = b[is_pending]
            pairs_per_probe = pairs_per_probe * 2
    return tiles.select(["id"]).filter(is_matched)


def _remove_duplicate_lines(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Remove from each text the lines that contain a word and are not in ``retained_lines``."""
    text = F.col("row.text").cast("string")
    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    removal_candidates = F.array_except(line_numbers, F.coalesce("kept", F.array()))
    rows = (
        lookup_join(packed(docs, key=document_key()), retained_lines, "key", "left")
        .withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
        .withColumn(
            "removed", F.filter(removal_candidates, lambda i: has_word(lines[i]))
        )
    )
    deduped_text = F.array_join(
        F.transform(F.array_except(line_numbers, "removed"), lambda i: lines[i]), "\n"
    )
    return unpack_columns(
        rows,
        text=F.when(F.size("removed") > 0, deduped_text).otherwise(text),
        n_lines=F.when(text.isNull(), 0).otherwise(F.size(lines)),
        removed_lines=F.col("removed"),
    )
