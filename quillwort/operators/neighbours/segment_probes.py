"""Multi-probe lookup of DNA sequences by their segments (Norouzi, Punjani and Fleet, CVPR 2012).

Split a sample into m segments. A reference with fewer than m mismatches matches at least one
segment exactly, and one with fewer than 2m matches at least one with at most a single mismatch.
Also probing each segment's variants therefore doubles the radius within which recall is
guaranteed, for a fixed number of lookups.

When the panel fits in a few blocks, every sample block is paired with every panel block and looks
up all its segments there. Each sequence is then shuffled once, regardless of its segment count.

The number of block pairs grows with both tables, so a larger panel is partitioned into cells
instead. A cell holds the references whose segment at a given position has a given prefix (the
*stem*). The prefix length grows with the panel to keep the cell size stable. A single mismatch
leaves one half of a segment intact, so each half has its own prefix, and a sequence is replicated
to at most two cells per segment regardless of panel size. Within a cell, a sample's variants are
found by binary search over the sorted segments.

Both strategies shuffle sequences in ``packed`` form, at two bits per base.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.operators.neighbours import hamming_kernel
from quillwort.plans.batches import (
    concat_ranges,
    concat_tables,
    find_split_indices,
    find_nonzero_indices,
)

ENTRIES_PER_CELL = 4096
# This many cells fill 16 blocks, which equals the number of cells a 100-base sequence is copied to.
MAX_CELLS_IN_BLOCKS = 512
# Verifying one candidate costs as much as scanning dozens of entries.
MAX_CHANCE_CANDIDATES = 32

_DIGITS = str.maketrans("ACGT", "0123")
_BASES_OF_BYTE = np.array(["".join(bases) for bases in product("ACGT", repeat=4)], "S4")


def pack_bases(sequences: pa.Array) -> pa.Array:
    """Encode valid sequences as base-4 numbers with a leading sentinel 1. Nulls count as empty."""
    digit_strings = (
        "1" + bases.translate(_DIGITS) for bases in sequences.fill_null("").to_pylist()
    )
    return pa.array(
        [int(digits, 4).to_bytes((len(digits) + 3) // 4) for digits in digit_strings],
        pa.binary(),
    )


def unpack_bases(packed: pa.ChunkedArray) -> pa.Array:
    """Decode sequences encoded by :func:`pack_bases`."""
    letters = _BASES_OF_BYTE.take(np.frombuffer(b"".join(packed.to_numpy()), np.uint8))
    offsets = np.append(
        0, 4 * np.cumsum(hamming_kernel.count_bases(packed), dtype=np.int64)
    )
    padded = pa.LargeStringArray.from_buffers(
        len(packed), *map(pa.py_buffer, (offsets, letters))
    )
    return pc.binary_replace_slice(pc.ascii_ltrim(padded, "A"), 0, 1, "")


def with_unpacked_bases(sequences: pa.Table) -> pa.Table:
    """Add a ``bases`` column decoded from the ``packed`` column."""
    return sequences.append_column("bases", unpack_bases(sequences["packed"]))


def should_scan_all_blocks(n_entries: float) -> bool:
    """Return whether scanning every panel block is cheaper than replicating samples to cells."""
    return n_entries <= MAX_CELLS_IN_BLOCKS * ENTRIES_PER_CELL


class SegmentLookup(NamedTuple):
    """A lookup by segments of length ``bases``, allowing 0 or 1 ``mismatches`` per segment."""

    bases: int
    mismatches: int

    def is_selective(self, n_entries: int) -> bool:
        """Return whether few of ``n_entries`` entries match a segment's variants by chance."""
        return n_entries * len(self._changes()) / 4**self.bases <= MAX_CHANCE_CANDIDATES

    def sides(
        self, samples: DataFrame, entries: DataFrame, n_entries: int
    ) -> list[DataFrame]:
        """Explode both tables to one row per target ``cell``, with the corresponding ``segment``."""
        target_prefix_length = math.ceil(
            math.log(max(n_entries / ENTRIES_PER_CELL, 1), 4)
        )
        n_parts = self.mismatches + 1 if target_prefix_length else 1
        part_length = self.bases // n_parts
        prefix_length = min(target_prefix_length, part_length)
        segment_strings = F.regexp_extract_all("bases", F.lit(f".{{{self.bases}}}"), 0)
        segment = F.expr("bigint(conv(translate(col, 'ACGT', '0123'), 4, 10))")
        prefix_sql = f"shiftright(segment, 2 * ({self.bases - prefix_length} - part * {part_length})) % {4**prefix_length}"
        cell = F.expr(f"(pos * {n_parts} + part) * {4**prefix_length}L + {prefix_sql}")
        return [
            df.select("*", F.posexplode(segment_strings))
            .withColumns(
                {"segment": segment, "part": F.explode(F.lit(list(range(n_parts))))}
            )
            .withColumns({"cell": cell, "stem": F.lit(prefix_length)})
            .drop("pos", "col")
            for df in (samples, entries)
        ]

    def close_hits(self, samples: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each sample's nearest candidates per class in one tile, dropping unrelated ones.

        ``is_sure`` flags hits within the guaranteed-recall radius. The remaining hits match in more
        than half of their bases and only give an upper bound on the minimum distance.
        """
        samples = with_unpacked_bases(samples)
        entries = with_unpacked_bases(entries)
        return concat_tables(
            list(self._hits(samples, entries, self._candidates(samples, entries)))
        )

    def close_tallies(self, samples: pa.Table, entries: pa.Table) -> pa.Table:
        """Like :meth:`close_hits`, but over all segments of two blocks, summing counts of ties."""
        samples = with_unpacked_bases(samples)
        entries = with_unpacked_bases(entries)
        results = []
        for hits in self._hits(
            samples, entries, self._block_candidates(samples, entries)
        ):
            grouped = hits.group_by(
                ["id", "class_no", "distance", "is_sure"], use_threads=False
            )
            tallies = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            results.append(
                tallies.select(["id", "class_no", "distance", "n", "is_sure"])
            )
        return concat_tables(results)

    def _hits(
        self,
        samples: pa.Table,
        entries: pa.Table,
        candidates: Iterator[tuple[np.ndarray, ...]],
    ) -> Iterator[pa.Table]:
        lengths = hamming_kernel.count_bases(samples["bases"])
        recall_limit = lengths // self.bases * (self.mismatches + 1)
        class_no = entries["class_no"].to_numpy()
        for sample_idx, entry_idx in candidates:
            distance = hamming_kernel.hamming_distances(
                samples["bases"], sample_idx, entries["bases"], entry_idx
            )
            _, group_idx = np.unique(
                sample_idx << 32 | class_no[entry_idx], return_inverse=True
            )
            min_distance = np.full(len(sample_idx), hamming_kernel.INFINITE)
            np.minimum.at(min_distance, group_idx, distance)
            is_sure = distance < recall_limit[sample_idx]
            is_hit = (distance == min_distance[group_idx]) & (
                is_sure | (distance < lengths[sample_idx] / 2)
            )
            sample_idx = sample_idx[is_hit]
            entry_idx = entry_idx[is_hit]
            tally = {"class_no": class_no[entry_idx], "distance": distance[is_hit]}
            keys = {
                "id": samples["id"].take(sample_idx),
                "entry": entries["id"].take(entry_idx),
            }
            tally |= {"n": entries["count"].take(entry_idx), "is_sure": is_sure[is_hit]}
            yield pa.table(keys | tally)

    def _candidates(
        self, samples: pa.Table, entries: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (sample, entry) row indices where the entry matches a segment variant."""
        masks = self._changes()
        suffix_length = self.bases - samples["stem"][0].as_py()
        # The second half's cell only handles variants that change the first half's prefix.
        masks = masks[(masks >> 2 * suffix_length > 0) == samples["part"][0].as_py()]
        sample_idx = np.arange(samples.num_rows).repeat(len(masks))
        variants = (samples["segment"].to_numpy()[:, None] ^ masks).ravel()
        order = np.argsort(segments := entries["segment"].to_numpy())
        starts = np.searchsorted(segments[order], variants)
        sizes = np.searchsorted(segments[order], variants, "right") - starts
        split_indices = find_split_indices(sizes, hamming_kernel.BLOCK_PAIRS)
        for chunk in np.split(np.arange(len(sizes)), split_indices):
            yield sample_idx[chunk].repeat(sizes[chunk]), order[
                concat_ranges(starts[chunk], sizes[chunk])
            ]

    def _block_candidates(
        self, samples: pa.Table, entries: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like :meth:`_candidates` for all segments, deduplicated. No sample spans two chunks."""
        entry_idx, position, segment = self._segments(entries["bases"])
        order = np.argsort(keys := position * 4**self.bases + segment)
        entry_idx = entry_idx[order]
        keys = keys[order]
        masks = self._changes()
        # A bitmap (one byte per segment, one bit per position) prunes most variants without a search.
        position_bitmap = np.zeros(4**self.bases, np.uint8)
        np.bitwise_or.at(position_bitmap, segment, _position_bitmasks(position))
        n_variants = (
            hamming_kernel.count_bases(samples["bases"]) // self.bases * len(masks)
        )
        chunk_size = hamming_kernel.BLOCK_PAIRS
        for rows in np.split(
            np.arange(samples.num_rows), find_split_indices(n_variants, chunk_size)
        ):
            row, position, segment = self._segments(samples["bases"].take(rows))
            variants = segment[:, None] ^ masks
            segment_idx, mask_idx = find_nonzero_indices(
                position_bitmap[variants] & _position_bitmasks(position)[:, None] > 0
            )
            sample_idx = rows[row[segment_idx]]
            probe_keys = (
                position[segment_idx] * 4**self.bases + variants[segment_idx, mask_idx]
            )
            starts = np.searchsorted(keys, probe_keys)
            sizes = np.searchsorted(keys, probe_keys, "right") - starts
            split_indices = np.searchsorted(
                sample_idx, np.unique(sample_idx[find_split_indices(sizes, chunk_size)])
            )
            for chunk in np.split(np.arange(len(sizes)), split_indices):
                matched_idx = entry_idx[concat_ranges(starts[chunk], sizes[chunk])]
                yield np.divmod(
                    np.unique(
                        sample_idx[chunk].repeat(sizes[chunk]) << 32 | matched_idx
                    ),
                    1 << 32,
                )

    def _segments(
        self, bases: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, position and 2-bit encoded bases of every full-length segment."""
        lengths = hamming_kernel.count_bases(bases)
        row = np.arange(len(bases)).repeat(lengths // self.bases)
        position = concat_ranges(np.zeros_like(lengths), lengths // self.bases)
        starts = (np.cumsum(lengths) - lengths)[row] + position * self.bases
        digits = np.frombuffer("".join(bases.to_numpy()).encode(), np.uint8) >> 1 & 3
        segment = np.zeros(len(row), np.int64)
        for offset in range(self.bases):
            segment = segment << 2 | digits[starts + offset]
        return row, position, segment

    def _changes(self) -> np.ndarray:
        """Return the XOR masks that map a 2-bit encoded segment to itself and to its variants."""
        shifts = range(0, 2 * self.bases * self.mismatches, 2)
        return np.array([0, *(bits << shift for shift in shifts for bits in (1, 2, 3))])


def _position_bitmasks(place: np.ndarray) -> np.ndarray:
    return (1 << place % 8).astype(np.uint8)
