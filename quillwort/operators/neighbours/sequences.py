"""Match DNA samples to their nearest reference sequences by Hamming distance.

The distance is the number of mismatches over the sample's length. It is infinite if the reference
sequence is shorter, or if either contains anything other than A, C, G and T in those positions.

A panel measured to be small enough is broadcast, and samples are matched without a shuffle. A
larger panel stays distributed. Distinct samples are then looked up with :mod:`segment_probes`,
which finds every match within an increasing radius: for 100 bases, first 7 mismatches, then 15 and
then 31. The wider lookups are skipped when the panel is so large that their segments mostly match
by chance.

A block scan of the panel handles only what the lookups leave unresolved, such as a sample's more
distant class. The scan covers progressively larger parts of the panel in rounds. Each sample
carries a ``bound``, its minimum distance so far, from the lookups and between rounds. Comparisons
terminate early once they exceed the bound, and a tile only emits matches within it. Every pair
still needs a partial comparison, because unrelated sequences are all roughly equidistant;
:mod:`sequence_hashing` avoids this scan.

The panel's blocks are built lazily and cached, so later samples reuse them.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.functions.text import matches
from quillwort.operators.neighbours.hamming_kernel import INFINITE, nearest_entries
from quillwort.operators.neighbours.segment_probes import (
    SegmentLookup,
    should_scan_all_blocks,
    pack_bases,
    unpack_bases,
    with_unpacked_bases,
)
from quillwort.operators.ranking import top_k_per_group
from quillwort.plans.batches import concat_tables, to_list_array
from quillwort.plans.skew import lookup_join
from quillwort.plans.tiles import UNBOUNDED, BlockCache, apply_in_tiles
from quillwort.plans.workspace import materialize, materialize_and_measure, store

UNDECIDED = "Not Sure"

MAX_BROADCAST_BASES = 2_000_000
LOOKUPS = (
    SegmentLookup(12, mismatches=0),
    SegmentLookup(12, mismatches=1),
    SegmentLookup(6, mismatches=1),
)
# Sequences longer than this count as more than one row when sizing tiles.
BASES_PER_LOAD = 1024
# Lookup cost scales with bases rather than pairs, so lookup blocks hold more short reads.
READ_BASES = 128
READS_PER_LOAD = 4
FIRST_ROUND_ENTRIES = 8192
# Each round grows the scanned part by this factor and improves a bound about this many times.
ROUND_GROWTH = 8

_TALLY = "class_no int, distance int, n bigint"


class ReferencePanel:
    """Reference sequences ``(ref_class, bases)``, prepared once and reused for any samples.

    Samples must have a unique bigint ``id`` and ``bases``; their other columns are passed through.
    """

    def __init__(self, references: DataFrame, classes: Sequence[str]):
        self._classes = list(classes)
        class_no = (
            F.array_position(F.lit(self._classes), F.col("ref_class")).cast("int") - 1
        )
        # Deduplicate identical sequences within a class into one entry with a count.
        entries = references.filter(class_no >= 0).groupBy(
            class_no.alias("class_no"), valid_prefix().alias("bases")
        )
        size_exprs = [
            F.expr(f"sum(if(class_no = {i}, count, 0))") for i in range(len(classes))
        ]
        self._entries, totals = materialize_and_measure(
            entries.count().withColumn("id", F.monotonically_increasing_id()),
            bases=F.sum(F.length("bases")),
            entries=F.count("*"),
            reads=F.sum(_length_in_reads(F.length("bases"))),
            **{f"size_{i}": size_expr for i, size_expr in enumerate(size_exprs)},
        )
        self._n_entries = totals["entries"]
        self._n_reads = totals["reads"] or 0
        self._class_sizes = [totals[f"size_{i}"] or 0 for i in range(len(classes))]
        self._blocks: BlockCache = {}
        self._broadcast = None
        if (totals["bases"] or 0) <= MAX_BROADCAST_BASES:
            sc = references.sparkSession.sparkContext
            self._broadcast = sc.broadcast(self._entries.toArrow())

    @property
    def is_broadcast(self) -> bool:
        """Whether the panel is broadcast, so that samples are matched without a shuffle."""
        return self._broadcast is not None

    def nearest(self, samples: DataFrame) -> DataFrame:
        """Return ``min_distance`` and its match count, ``n_nearest``, per sample and ``ref_class``.

        An infinite distance is returned as null, with ``n_nearest`` equal to the class size.
        """
        matched = self._match(samples, settled_by=["id", "class_no"])
        return matched.select(*samples.columns, F.inline(self._standings()))

    def classify(self, samples: DataFrame) -> DataFrame:
        """Add the ``verdict``: the nearest class, with ties broken by the highest match count."""
        return self._verdicts(self._match(samples, settled_by=["id"]), samples.columns)

    def _verdicts(self, matched: DataFrame, columns: Sequence[str]) -> DataFrame:
        ranked = F.sort_array(F.transform(self._standings(), _class_rank_key))
        verdict = F.when(F.expr("_ranked[0].merit = get(_ranked, 1).merit"), UNDECIDED)
        return matched.withColumn("_ranked", ranked).select(
            *columns, verdict.otherwise(F.expr("_ranked[0].name")).alias("verdict")
        )

    def _match(self, samples: DataFrame, settled_by: list[str]) -> DataFrame:
        """Add ``_tallies``. A close match resolves a whole sample or one class, per ``settled_by``."""
        if self.is_broadcast:
            return self._match_in_place(samples)
        close_matches, unresolved = self._look_up(samples, settled_by)
        return _attach_tallies(
            samples, reduce(DataFrame.union, self._scan(unresolved), close_matches)
        )

    def _look_up(
        self, samples: DataFrame, settled_by: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the tallies of close matches and the distinct unresolved (sample, class) pairs."""
        valid_samples = samples.filter(is_valid()).select(
            digest().alias("id"), _packed_column()
        )
        pending, results, (first_lookup, *wider_lookups) = (
            materialize(valid_samples.distinct()),
            [],
            LOOKUPS,
        )
        lookups = [
            first_lookup,
            *(
                lookup
                for lookup in wider_lookups
                if lookup.is_selective(self._n_entries)
            ),
        ]
        # If every class needs a result, few samples resolve early, so run only the widest lookup.
        for lookup in lookups[-1:] if "class_no" in settled_by else lookups:
            if results:
                pending = materialize(
                    pending.join(results[-1].filter("is_sure"), "id", "left_anti")
                )
            results.append(self._close_matches(pending, lookup))
        unresolved = pending.selectExpr(
            "*",
            f"explode(sequence(0, {len(self._classes) - 1})) class_no",
            f"{INFINITE} bound",
        ).join(results[-1].filter("is_sure"), settled_by, "left_anti")
        close_matches = reduce(DataFrame.union, results)
        unresolved = materialize(
            _tighten_bounds(unresolved, close_matches.filter("NOT is_sure"))
        )
        return close_matches.filter("is_sure").drop("is_sure"), unresolved

    def _scan(self, unresolved: DataFrame) -> Iterator[DataFrame]:
        """Yield each round's tallies whose distance is no greater than the best found so far."""

        def tally_tile(samples: pa.Table, entries: pa.Table) -> pa.Table:
            return _tally(with_unpacked_bases(samples), with_unpacked_bases(entries))

        for entries in self._rounds:
            samples, schema = (
                assign_cells(unresolved, F.col("class_no")),
                f"id binary, {_TALLY}",
            )
            tallies = apply_in_tiles(
                samples, entries, tally_tile, schema, UNBOUNDED, self._blocks
            )
            yield tallies
            if entries is not self._rounds[-1]:
                unresolved = materialize(_tighten_bounds(unresolved, tallies))

    @cached_property
    def _rounds(self) -> list[DataFrame]:
        """The panel entries, split into one DataFrame per scan round."""
        bucket = F.pmod(F.xxhash64("bases"), max(self._n_entries, 1))
        boundaries = [0, FIRST_ROUND_ENTRIES]
        while boundaries[-1] < self._n_entries:
            boundaries.append(boundaries[-1] * ROUND_GROWTH)
        round_dfs = (
            self._entries.filter(bucket.between(start, stop - 1))
            for start, stop in pairwise(boundaries)
        )
        columns = "class_no", "count", _packed_column(), "id"
        return [
            assign_cells(df.select(*columns), F.col("class_no")) for df in round_dfs
        ]

    @cached_property
    def _whole(self) -> DataFrame:
        """All panel entries in a single cell, for block-based lookups."""
        return _assign_single_cell(
            self._entries.select("class_no", "count", _packed_column(), "id")
        )

    def _match_in_place(self, samples: DataFrame) -> DataFrame:
        broadcast_panel = self._broadcast

        @F.arrow_udf(f"array<struct<{_TALLY}>>")
        def compute_tallies(bases: pa.Array) -> pa.Array:
            row_ids = np.arange(len(bases))
            bounds = np.full(len(bases), INFINITE)
            result = _tally(
                pa.table({"id": row_ids, "bases": bases, "bound": bounds}),
                broadcast_panel.value,
            )
            if not result.num_rows:
                return pa.nulls(len(bases))
            tallies = (
                result.sort_by("id")
                .drop_columns("id")
                .to_struct_array()
                .combine_chunks()
            )
            return to_list_array(
                tallies, np.bincount(result["id"], minlength=len(bases))
            )

        return samples.withColumn(
            "_tallies", compute_tallies(F.when(is_valid(), F.col("bases")))
        )

    def _close_matches(self, samples: DataFrame, lookup: SegmentLookup) -> DataFrame:
        """Return tallies that include each class's nearest entries within the lookup's radius."""
        schema = f"id binary, {_TALLY}, is_sure boolean"
        if should_scan_all_blocks(self._n_reads):
            sides = _assign_single_cell(samples), self._whole
            return apply_in_tiles(
                *sides, lookup.close_tallies, schema, UNBOUNDED, self._blocks
            )
        inputs = samples.select("*", _unpacked_column()), self._entries.select(
            "*", _packed_column()
        )
        sides = lookup.sides(*inputs, self._n_entries)
        probes, items = (
            assign_cells(side, F.col("cell")).drop("bases") for side in sides
        )
        hits = apply_in_tiles(probes, items, lookup.close_hits, f"{schema}, entry long")
        grouped = hits.distinct().groupBy("id", "class_no", "distance", "is_sure")
        return materialize(grouped.agg(F.sum("n").alias("n")))

    def _standings(self) -> Column:
        """Build one struct per class from ``_tallies``, which omits classes at infinite distance."""
        class_results = []
        for class_no, (name, size) in enumerate(zip(self._classes, self._class_sizes)):
            tally = F.expr(
                f"get(filter(_tallies, tally -> tally.class_no = {class_no}), 0)"
            )
            class_results.append(
                F.struct(
                    F.lit(name).alias("ref_class"),
                    tally["distance"].alias("min_distance"),
                    F.coalesce(tally["n"], F.lit(size)).alias("n_nearest"),
                )
            )
        return F.array(*class_results)


def valid_prefix() -> Column:
    """Return the longest valid prefix of ``bases``, the only comparable part of a reference."""
    return F.regexp_extract("bases", "^[ACGT]*", 0)


def is_valid() -> Column:
    """Return whether ``bases`` is non-empty and all A, C, G or T, as a finite distance requires."""
    return matches("bases", "[ACGT]+")


def digest() -> Column:
    """Return the MD5 digest of ``bases``, used to deduplicate samples before matching."""
    return F.unhex(F.md5("bases"))


def join_by_digest(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``samples`` on ``_digest``."""
    return lookup_join(
        samples.withColumn("_digest", digest()), store(results), "_digest", "left"
    )


def assign_cells(sequences: DataFrame, cell: Column) -> DataFrame:
    """Add the ``cell`` and ``load`` columns used to partition sequences into tiles."""
    load = F.greatest(_n_bases(sequences) / BASES_PER_LOAD, F.lit(1))
    return sequences.withColumns({"load": load, "cell": cell})


def _assign_single_cell(sequences: DataFrame) -> DataFrame:
    """Like :func:`assign_cells`, for block lookups that pair every sample with the whole panel."""
    load = _length_in_reads(_n_bases(sequences)) / READS_PER_LOAD
    return sequences.withColumns({"load": load, "cell": F.lit(0)})


def _length_in_reads(n_bases: Column) -> Column:
    return F.greatest(n_bases / READ_BASES, F.lit(1))


def _n_bases(sequences: DataFrame) -> Column:
    return F.length("bases") if "bases" in sequences.columns else 4 * F.length("packed")


def _packed_column() -> Column:
    return F.arrow_udf(pack_bases, "binary")("bases").alias("packed")


def _unpacked_column() -> Column:
    @F.arrow_udf("string")
    def unpack(packed: pa.Array) -> pa.Array:
        return unpack_bases(pa.chunked_array([packed])).cast(pa.string())

    return unpack("packed").alias("bases")


def _class_rank_key(standing: Column) -> Column:
    score = F.struct(
        F.coalesce(standing["min_distance"], F.lit(INFINITE)), -standing["n_nearest"]
    )
    return F.struct(score.alias("merit"), standing["ref_class"].alias("name"))


def _tighten_bounds(unresolved: DataFrame, tallies: DataFrame) -> DataFrame:
    """Lower the ``bound`` of each (sample, class) pair to its minimum distance in ``tallies``."""
    min_distances = tallies.groupBy("id", "class_no").agg(
        F.min("distance").alias("distance")
    )
    joined = unresolved.join(min_distances, ["id", "class_no"], "left")
    return joined.withColumn("bound", F.least("bound", "distance")).drop("distance")


def _attach_tallies(samples: DataFrame, partial_tallies: DataFrame) -> DataFrame:
    """Merge the tallies of all tiles into ``_tallies``, at most one per sample and class."""
    grouped = partial_tallies.repartition("id").groupBy("id", "class_no", "distance")
    nearest = top_k_per_group(
        grouped.agg(F.sum("n").alias("n")), ["id", "class_no"], ["distance"], 1
    )
    tallies = F.collect_list(F.struct("class_no", "distance", "n")).alias("_tallies")
    tallies_by_digest = nearest.groupBy(F.col("id").alias("_digest")).agg(tallies)
    return join_by_digest(samples, tallies_by_digest)


def _tally(samples: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the minimum distance within the bound, and its match count, per sample and class."""
    results = []
    ids = samples["id"].to_numpy()
    bounds = samples["bound"].to_numpy()
    for class_no in np.unique(entries["class_no"]):
        class_entries = entries.filter(pc.field("class_no") == class_no)
        counts = class_entries["count"].to_numpy()
        for sample_idx, entry_idx, distance in nearest_entries(
            samples["bases"], class_entries["bases"], bounds
        ):
            sample_idx, group_starts = np.unique(sample_idx, return_index=True)
            tallies = {
                "distance": distance[group_starts],
                "n": np.add.reduceat(counts[entry_idx], group_starts),
            }
            results.append(
                {
                    "id": ids[sample_idx],
                    "class_no": np.full(len(sample_idx), class_no),
                    **tallies,
                }
            )
    return concat_tables(results)
