"""Approximate nearest reference sequences by locality-sensitive hashing (Indyk and Motwani, 1998).

A hash key consists of a sequence's bases at a few random positions. Similar sequences are likely
to share at least one of many keys, and only sequences whose keys hash to the same cell are
compared. Key length grows logarithmically with the panel size, so the number of unrelated
sequences per cell stays roughly constant. The number of keys is then derived from the accepted
miss probability.

Distance and verdict are defined as in :mod:`quillwort.operators.neighbours.sequences`. Since the
distance only covers the sample's length, samples of similar length share key positions within a
common prefix length, the *span*.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.operators.neighbours.hamming_kernel import INFINITE, nearest_entries
from quillwort.operators.neighbours.sequences import (
    UNDECIDED,
    digest,
    assign_cells,
    is_valid,
    join_by_digest,
    valid_prefix,
)
from quillwort.plans.batches import concat_tables
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.tiles import apply_in_tiles
from quillwort.plans.workspace import materialize_and_measure

KEYS_PER_CELL = 512
# Key length is chosen so that, on average, at most this many unrelated sequences collide on a key.
STRANGERS_PER_KEY = 16
SPAN_GROWTH = 1.25

_HITS = "id binary, ref_class string, ref_id bigint, copies bigint, distance int"


def classify_by_hashing(
    samples: DataFrame, references: DataFrame, radius: float = 0.2, miss: float = 0.005
) -> DataFrame:
    """Add the ``ref_id`` and exact ``distance`` of the nearest sequence found, and the ``verdict``.

    Samples have a ``bases`` column, and references are ``(id, ref_class, bases)``. A reference that
    differs in at most the fraction ``radius`` of a sample's bases is missed with probability below
    ``miss``, wherever the mismatches are. If no match is found, the id and distance are null and
    the verdict is undecided, unless all references are at infinite distance, in which case the
    largest class is chosen.
    """
    if not (0 <= radius <= 0.5 and 0 < miss < 1):
        raise ValueError(
            "radius must lie between 0 and 0.5, and miss strictly between 0 and 1"
        )
    grouped_references = references.groupBy("ref_class", valid_prefix().alias("bases"))
    entries, panel_stats = materialize_and_measure(
        grouped_references.agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        size=F.count("*"),
        longest=F.coalesce(F.max(F.length("bases")), F.lit(0)),
    )
    is_comparable = is_valid() & (F.length("bases") <= panel_stats["longest"])
    distinct_samples = (
        samples.filter(is_comparable).select(digest().alias("id"), "bases").distinct()
    )
    hits = _hits(
        distinct_samples,
        entries,
        panel_stats["size"],
        panel_stats["longest"],
        radius,
        miss,
    )

    fallback_hits = entries.selectExpr(
        "0 id", "ref_class", "id ref_id", "copies", "0 distance"
    )
    fallback_row = _select_best_hits(fallback_hits).first()
    largest_class = fallback_row.verdict if fallback_row else UNDECIDED
    default_verdict = F.when(is_comparable, UNDECIDED).otherwise(largest_class)
    best_hits = _select_best_hits(hits.repartition("id").distinct()).withColumnRenamed(
        "id", "_digest"
    )
    return join_by_digest(samples, best_hits).select(
        *samples.columns,
        "ref_id",
        "distance",
        F.coalesce("verdict", default_verdict).alias("verdict"),
    )


def key_positions(
    span: int, n_entries: int, radius: float, miss: float
) -> list[list[int]]:
    """Return the 1-based positions of each hash key for the samples in the given span."""
    target_key_length = math.ceil(math.log(max(n_entries / STRANGERS_PER_KEY, 1), 4))
    key_length = max(1, min(target_key_length, span // 3))
    # In the worst case, all mismatches of the span's longest sample fall within the span.
    min_matching_bases = span - math.floor(radius * (_next_span(span) - 1) + 1e-9)
    key_miss_probability = 1 - math.comb(min_matching_bases, key_length) / math.comb(
        span, key_length
    )
    n_keys = (
        math.ceil(math.log(miss, key_miss_probability)) if key_miss_probability else 1
    )
    rng = np.random.default_rng(span)
    return [
        (rng.choice(span, key_length, replace=False) + 1).tolist()
        for _ in range(n_keys)
    ]


def _hits(
    samples: DataFrame,
    entries: DataFrame,
    n_entries: int,
    longest: int,
    radius: float,
    miss: float,
) -> DataFrame:
    """Return each sample's nearest entries in every cell that it hashes to."""
    samples_with_span = samples.withColumn(
        "span", F.array_max(_spans_within_length(list(_iter_spans(longest))))
    )
    samples_with_span, sample_stats = materialize_and_measure(
        samples_with_span, spans=F.collect_set("span")
    )
    keys = [
        (span, key_positions(span, n_entries, radius, miss))
        for span in sample_stats["spans"]
    ]
    n_cells = (
        math.ceil(
            n_entries * sum(len(span_keys) for _, span_keys in keys) / KEYS_PER_CELL
        )
        or 1
    )
    keys_by_span = create_df_from_rows(
        samples.sparkSession, "span int, keys array<array<int>>", keys
    )
    key_bases_sql = "transform(key, at -> substring(binary(bases), at, 1))"
    cells = F.expr(
        f"transform(keys, (key, no) -> pmod(xxhash64(span, no, {key_bases_sql}), {n_cells}))"
    )

    def hash_to_cells(sequences: DataFrame) -> DataFrame:
        # Safe to broadcast: spans grow geometrically, so there are at most a hundred of them.
        with_keys = sequences.join(F.broadcast(keys_by_span), "span")
        return assign_cells(with_keys, F.explode(F.array_distinct(cells))).drop(
            "span", "keys"
        )

    entries_with_span = entries.withColumn(
        "span", F.explode(_spans_within_length(sample_stats["spans"]))
    )
    return apply_in_tiles(
        hash_to_cells(samples_with_span),
        hash_to_cells(entries_with_span),
        _nearest_in_tile,
        _HITS,
    )


def _nearest_in_tile(samples: pa.Table, entries: pa.Table) -> pa.Table:
    entries, results = entries.rename_columns({"id": "ref_id"}), []
    bounds = np.full(samples.num_rows, INFINITE)
    for sample_idx, entry_idx, distance in nearest_entries(
        samples["bases"], entries["bases"], bounds
    ):
        hits = {
            name: entries[name].take(entry_idx)
            for name in ("ref_class", "ref_id", "copies")
        }
        results.append(
            {"id": samples["id"].take(sample_idx), **hits, "distance": distance}
        )
    return concat_tables(results)


def _select_best_hits(hits: DataFrame) -> DataFrame:
    """Reduce distinct hits to a verdict and the best class's first nearest reference per ``id``."""
    tallies = hits.groupBy("id", "distance", "ref_class").agg(
        F.sum("copies").alias("copies"), F.min("ref_id").alias("ref_id")
    )
    rank_window = Window.partitionBy("id").orderBy(
        "distance", F.desc("copies"), "ref_id"
    )
    score = F.struct("distance", "copies")
    verdict = F.when(F.lead(score).over(rank_window) == score, UNDECIDED).otherwise(
        F.col("ref_class")
    )
    ranked = tallies.withColumns(
        {"verdict": verdict, "place": F.row_number().over(rank_window)}
    )
    return ranked.filter("place = 1").select("id", "ref_id", "distance", "verdict")


def _spans_within_length(spans: Sequence[int]) -> Column:
    span_array = F.array(*map(F.lit, spans)).cast("array<int>")
    return F.filter(span_array, lambda span: span <= F.length("bases"))


def _iter_spans(longest: int) -> Iterator[int]:
    span = 1
    while span <= longest:
        yield span
        span = _next_span(span)


def _next_span(span: int) -> int:
    return max(span + 1, math.floor(span * SPAN_GROWTH))
