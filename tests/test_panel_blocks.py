"""Tests for block-partitioned lookups in a distributed DNA panel, using synthetic sequences."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillwort.jobs import sequences, sequences_sql
from quillwort.operators.neighbours import hamming_kernel, segment_probes
from quillwort.operators.neighbours import sequences as exact_search
from quillwort.plans import tiles
from quillwort.plans.sizing import create_df_from_rows
from quillwort.sources import tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    add_row_ids,
    tuples,
)
from tests.test_panel_scan import distance, make_random_bases, mutate_bases


@pytest.fixture
def routed(monkeypatch):
    """Force a distributed panel and capture (probes, items) for each lookup, then for the scan."""
    captured_inputs = []
    original_apply = exact_search.apply_in_tiles
    monkeypatch.setattr(exact_search, "MAX_BROADCAST_BASES", -1)
    monkeypatch.setattr(
        exact_search,
        "apply_in_tiles",
        lambda *args: captured_inputs.append(args[:2]) or original_apply(*args),
    )
    return captured_inputs


def assert_stream_verdicts(spark, data_dir, n_files):
    """Stream 20 increasingly mutated copies of 20 references and check verdicts against DuckDB."""
    rng, rows = Random(9), []
    for file_name in [*sequences.CLASS_BY_FILE] * 10:
        bases = make_random_bases(rng, 100)
        rows.append((file_name, f">lab|id<{bases}"))
        rows.append(
            ("samples.fa", f">lab|id<{mutate_bases(rng, bases, 2 * len(rows))}")
        )
    (table_dir := data_dir / "sequence_lines.parquet").mkdir(parents=True)
    for i in range(n_files):
        lines = make_arrow_table("sequence_lines", add_row_ids(rows)[i::n_files])
        pq.write_table(lines, table_dir / f"{i}.parquet")
    verdicts_df = sequences.sequence_stream_verdicts(spark, str(data_dir))
    assert_same_rows(
        verdicts_df, query_duckdb(data_dir, sequences_sql.SEQUENCE_STREAM_VERDICTS)
    )


def test_lookup_shuffles_one_row_per_sequence_not_per_segment(spark, tmp_path, routed):
    assert_stream_verdicts(spark, tmp_path, n_files=1)
    assert [df.count() for df in routed[0]] == [20, 20]
    assert not any("bases" in df.columns for inputs in routed for df in inputs)


def test_later_batches_do_not_reshuffle_panel(spark, tmp_path, routed, monkeypatch):
    partitioned_dfs = []
    original_into_blocks = tiles.into_blocks
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(
        tiles,
        "into_blocks",
        lambda *args: partitioned_dfs.append(args[0]) or original_into_blocks(*args),
    )
    assert_stream_verdicts(spark, tmp_path, n_files=3)
    assert len(routed) == 3 * (len(exact_search.LOOKUPS) + 1)
    # The panel is partitioned once for all lookups and once for all scans.
    assert [df.count() for df in partitioned_dfs if "count" in df.columns] == [20, 20]


@pytest.mark.parametrize("lookup", exact_search.LOOKUPS)
@pytest.mark.parametrize("block_pairs", [7, 700, 1 << 18])
def test_ties_are_deduplicated_across_matching_segments(
    monkeypatch, lookup, block_pairs
):
    monkeypatch.setattr(hamming_kernel, "BLOCK_PAIRS", block_pairs)
    rng = Random(10)
    lengths = [0, 5, 12, 40, 64, 100, 140, 300]
    ancestor = make_random_bases(rng, 300)
    entries, samples = (
        [
            mutate_bases(rng, ancestor, rng.choice([0, 2, 30, 70, 225]))[:n]
            for n in lengths * 12
        ]
        for _ in range(2)
    )
    expected = []
    for sample_id, sample in enumerate(samples):
        for class_no in range(3):
            min_distance, n_ties = min(
                Counter(
                    distance(sample, entry) for entry in entries[class_no::3]
                ).items()
            )
            if min_distance < len(sample) // lookup.bases * (lookup.mismatches + 1):
                expected.append((sample_id, class_no, min_distance, 2 * n_ties, True))

    def make_block(seqs):
        packed = segment_probes.pack_bases(pa.array(seqs))
        ids = range(len(seqs))
        return pa.table(
            {
                "id": ids,
                "packed": packed,
                "class_no": [n % 3 for n in ids],
                "count": [2] * len(seqs),
            }
        )

    tallies = lookup.close_tallies(make_block(samples), make_block(entries))
    assert tuples(tallies.filter(tallies["is_sure"])) == expected
    assert not lookup.close_tallies(
        make_block(samples), make_block(["", "ACG"])
    ).num_rows
    assert not lookup.close_tallies(make_block(["ACG"]), make_block(entries)).num_rows


@pytest.mark.parametrize("in_blocks", [True, False])
def test_block_and_cell_lookups_find_match_without_exact_segment(
    spark, routed, monkeypatch, in_blocks
):
    monkeypatch.setattr(segment_probes, "ENTRIES_PER_CELL", 4)
    monkeypatch.setattr(segment_probes, "MAX_CELLS_IN_BLOCKS", 12 if in_blocks else 11)
    rng, samples = Random(11), []
    rows = [("ab"[i % 2], make_random_bases(rng, 24)) for i in range(48)]
    for i, (_, bases) in enumerate(rows):
        # Each six-base segment gets two mismatches, except one segment that gets a single
        # mismatch. Across the samples, that mismatch covers every position.
        segments = [
            mutate_bases(rng, bases[start : start + 6], 2) for start in range(0, 24, 6)
        ]
        point_mutant = (
            bases[: i % 24] + mutate_bases(rng, bases[i % 24], 1) + bases[i % 24 + 1 :]
        )
        segments[i % 24 // 6] = point_mutant[i % 24 // 6 * 6 :][:6]
        samples.append((i, "".join(segments)))
    panel = exact_search.ReferencePanel(
        create_df_from_rows(spark, "ref_class string, bases string", rows), "ab"
    )
    verdicts_df = panel.classify(
        create_df_from_rows(spark, "id long, bases string", samples)
    )
    assert tuples(verdicts_df.drop("bases")) == [
        (i, ref_class) for i, (ref_class, _) in enumerate(rows)
    ]
    assert (
        routed[0][0].count() == (48 if in_blocks else 2 * 48)
        and routed[-1][0].isEmpty()
    )


@pytest.mark.parametrize(
    "name", ["sequence_stream_verdicts", "sequence_nearest_reference"]
)
def test_edge_case_sequences_across_multiple_blocks(
    spark, awkward, routed, monkeypatch, name
):
    monkeypatch.setattr(tiles, "count_blocks", lambda *_: 3)
    result_df = getattr(sequences, name)(spark, awkward)
    assert_same_rows(
        result_df, query_duckdb(awkward, getattr(sequences_sql, name.upper()))
    )
