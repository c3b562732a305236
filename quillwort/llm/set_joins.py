"""Shared utilities for similarity joins: bounded candidate tiles and exact set overlap.

Candidate rows are grouped by a blocking key, the *cell*, such as an LSH band bucket or a rare word's
posting list. There are many millions of cells and nearly all are tiny, so each kernel call processes
many at once. Skewed cells are split into tiles. Pairs exist only as index arrays inside a kernel and
are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.llm.text_batches import (
    iter_and_release_memory,
    mix64,
    slices_by_size,
    start_offsets,
)
from quillwort.plans.batches import concat_ranges
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join

TILE_LOAD = 1024
TEXTS_PER_TILE = 256
BYTES_PER_LOAD = 4096
SAMPLES_PER_TILE = 32
KERNEL_BYTES = 4 << 20
CHUNK_PAIRS = 1 << 17
CHUNK_ELEMENTS = 1 << 20

MEETINGS = "cell long, id long, is_probe boolean"

Pairs = tuple[np.ndarray, np.ndarray]


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to the fraction its decimal denotes, so that ties are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must lie in (0, 1], not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def text_row_weight() -> Column:
    """Return the load that a row with a ``text`` column adds to a tile, in row equivalents."""
    load = max(TILE_LOAD // TEXTS_PER_TILE, 1) + F.floor(
        F.octet_length("text") / BYTES_PER_LOAD
    )
    return F.least(load, F.lit(TILE_LOAD // 2))


def in_tiles(
    members: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    scratch: ScratchSpace,
    load: Column | None = None,
) -> DataFrame:
    """Run ``kernel`` over tiles, such that every probe shares a tile with each item in its cell.

    ``members`` must have ``cell``, ``id`` and ``is_probe`` columns; non-probe rows are the items.
    The kernel receives complete tiles, sorted by a ``tile`` column. ``is_whole`` marks a tile that
    covers its entire cell. Skewed cells are detected from a sample, which affects load balancing
    but never which probes are compared with an item.
    """
    load = F.lit(1) if load is None else load
    sample_modulus = max(TILE_LOAD // SAMPLES_PER_TILE, 1)
    sample = members.filter(F.pmod(F.xxhash64("id"), sample_modulus) < load)
    is_probe = F.col("is_probe")
    weight = F.greatest(load, F.lit(sample_modulus))
    probe_load, item_load = (
        F.sum(F.when(side, weight).otherwise(0)) for side in (is_probe, ~is_probe)
    )

    def count_splits(side_load: Column, other_load: Column) -> Column:
        # A small other side is cheap to replicate, so this side can use smaller splits.
        return F.greatest(
            F.ceil(side_load / F.least(other_load + TILE_LOAD / 4, F.lit(TILE_LOAD))),
            F.lit(1),
        )

    grids = sample.groupBy("cell").agg(
        count_splits(probe_load, item_load).alias("high"),
        count_splits(item_load, probe_load).alias("wide"),
        (F.greatest(probe_load, item_load) > TILE_LOAD).alias("is_crowded"),
    )
    skewed_cells = scratch.store(grids.filter("is_crowded").drop("is_crowded"))

    # Salt each row into one split of its own side and replicate it to every split of the other.
    height, width = (F.coalesce(col_name, F.lit(1)) for col_name in ("high", "wide"))
    salt = F.pmod(F.xxhash64("id", "cell"), F.when(is_probe, height).otherwise(width))
    other_salts = F.sequence(F.lit(0), F.when(is_probe, width).otherwise(height) - 1)
    tile_index = F.when(is_probe, salt * width + F.col("other")).otherwise(
        F.col("other") * width + salt
    )
    salted = (
        lookup_join(members, skewed_cells, "cell", "left")
        .withColumn("other", F.explode(other_salts))
        .withColumns(
            {"tile": F.xxhash64("cell", tile_index), "is_whole": height * width == 1}
        )
        .drop("cell", "high", "wide", "other")
    )
    tiles = salted.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        lambda batches: iter_and_release_memory(map(kernel, _rebatch_by_tile(batches))),
        schema,
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into batches of about ``KERNEL_BYTES`` without splitting a tile."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * KERNEL_BYTES // max(4 * batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            part = batch[start : start + step]
            tiles = part["tile"].to_numpy()
            if (
                buffered_bytes >= KERNEL_BYTES
                and tiles[-1] != buffer[-1]["tile"][-1].as_py()
            ):
                split_index = int(np.searchsorted(tiles, tiles[-1]))
                yield pa.concat_batches([*buffer, part[:split_index]])
                buffer = []
                buffered_bytes = 0
                part = part[split_index:]
            buffer.append(part)
            buffered_bytes += part.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def pairs_in_ranges(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[Pairs]:
    """Pair each row with every index in its range, in bounded chunks that never split a row."""
    counts = np.maximum(stops - starts, 0)
    for part in slices_by_size(counts, CHUNK_PAIRS):
        yield np.repeat(rows[part], counts[part]), concat_ranges(
            starts[part], counts[part]
        )


def route_pairs_to_cells(
    tiles: pa.RecordBatch, candidates: Iterator[Pairs]
) -> pa.RecordBatch:
    """Assign both rows of each candidate pair to the probe's ``home`` cell, without duplicates.

    Probes in a near-duplicate cluster share few home cells, so the output stays linear in size even
    when the number of pairs is quadratic.
    """
    ids, home_cells = columns_to_numpy(tiles, "id", "home")
    cells, cell_indices = np.unique(home_cells, return_inverse=True)
    assignments = np.empty(0, np.int64)
    for probe, item in candidates:
        cell_prefix = cell_indices[probe] << 32
        assignments = np.union1d(
            assignments,
            np.append(cell_prefix | (probe * 2 + 1), cell_prefix | (item * 2)),
        )
    row, is_probe = np.divmod(assignments & 0xFFFFFFFF, 2)
    return pa.record_batch(
        {"cell": cells[assignments >> 32], "id": ids[row], "is_probe": is_probe > 0}
    )


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Fingerprint each consecutive, non-empty set of hashes with a pair of 64-bit sums."""
    digest_inputs = {"digest_a": hashes, "digest_b": mix64(hashes)}
    return {
        k: np.add.reduceat(v, start_offsets(sizes)).view(np.int64)
        for k, v in digest_inputs.items()
    }


class IntegerSets:
    """One set of small integers per row, built by deduplicating consecutive runs of ``codes``."""

    def __init__(self, counts: np.ndarray, codes: np.ndarray):
        keys = np.repeat(np.arange(len(counts)) << 32, counts) | codes
        keys.sort()
        self._keys = keys[np.diff(keys, prepend=-1) != 0]
        self.sizes = np.diff(
            np.searchsorted(self._keys, np.arange(len(counts) + 1) << 32)
        )
        self.starts = start_offsets(self.sizes)
        self.elements = self._keys & 0xFFFFFFFF

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair of non-empty sets has Jaccard similarity >= ``threshold``."""
        intersection = np.zeros(len(left), np.int64)
        for part in slices_by_size(self.sizes[left], CHUNK_ELEMENTS):
            sizes = self.sizes[left[part]]
            lookup_keys = self.elements[concat_ranges(self.starts[left[part]], sizes)]
            lookup_keys |= np.repeat(right[part] << 32, sizes)
            found = (
                self._keys.take(np.searchsorted(self._keys, lookup_keys), mode="clip")
                == lookup_keys
            )
            intersection[part] = np.add.reduceat(
                found, start_offsets(sizes), dtype=np.int64
            )
        union = self.sizes[left] + self.sizes[right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator
