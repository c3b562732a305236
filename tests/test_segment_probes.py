"""Tests for exact DNA search over a distributed panel. Generated sequences are synthetic."""

from random import Random

import pytest

from quillwort.jobs import sequences, sequences_sql
from quillwort.operators.neighbours import segment_probes
from quillwort.operators.neighbours import sequences as exact_search
from tests.support import (
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    make_source,
    tuples,
)

BASE_SUBSTITUTIONS = str.maketrans("ACGT", "CGTA")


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


def count_candidate_pairs(probes_df, items_df):
    return probes_df.select("cell").join(items_df.select("cell"), "cell").count()


def pairs_looked_up(lookup, sides):
    probes_df, items_df = (
        df.selectExpr("cell", f"segment {alias}") for df, alias in zip(sides, "ab")
    )
    mismatches_expr = (
        f"bit_count((a ^ b | shiftright(a ^ b, 1)) & {int('01' * lookup.bases, 2)})"
    )
    return (
        probes_df.join(items_df, "cell")
        .filter(f"{mismatches_expr} <= {lookup.mismatches}")
        .count()
    )


def files(spark, samples, panel):
    bases_by_file = {"samples": samples, "bacteria": panel[::2], "clean": panel[1::2]}
    rows = [
        (f"{name}.fa", f">lab|id<{bases}")
        for name, seqs in bases_by_file.items()
        for bases in seqs
    ]
    return make_source(spark, "sequence_lines", rows)


def test_only_distinct_unmatched_samples_fall_back_to_scan(spark, routed, monkeypatch):
    monkeypatch.setattr(segment_probes, "ENTRIES_PER_CELL", 1)
    rng = Random(6)
    unrelated, *panel = ["".join(rng.choices("ACGT", k=72)) for _ in range(1001)]
    samples = [bases[:9][::-1] + bases[9:] for bases in panel[::5]] + [unrelated] * 50
    counts = dict(
        tuples(sequences.sequence_verdict_counts(spark, files(spark, samples, panel)))
    )
    assert min(counts["Bacteria"], counts["Clean"]) >= 100
    assert count_candidate_pairs(*routed[-1]) == len(panel)
    n_comparisons = len(panel) + sum(map(pairs_looked_up, exact_search.LOOKUPS, routed))
    assert n_comparisons < 0.03 * len(samples) * len(panel)


def test_match_without_exact_segment_is_resolved_without_scan(
    spark, routed, monkeypatch
):
    monkeypatch.setattr(segment_probes, "ENTRIES_PER_CELL", 4)
    rng, samples = Random(7), []
    panel = ["".join(rng.choices("ACGT", k=24)) for _ in range(48)]
    for i, bases in enumerate(panel):
        # Each six-base segment gets two mismatches, except one segment that gets a single
        # mismatch. Across the samples, that mismatch covers every position.
        other_starts = (start for start in range(0, 24, 6) if start != i % 24 // 6 * 6)
        mutated_positions = {i % 24} | {
            start + offset
            for start in other_starts
            for offset in rng.sample(range(6), 2)
        }
        samples.append(
            "".join(
                b.translate(BASE_SUBSTITUTIONS) if n in mutated_positions else b
                for n, b in enumerate(bases)
            )
        )
    counts_df = sequences.sequence_verdict_counts(spark, files(spark, samples, panel))
    assert (
        tuples(counts_df) == [("Bacteria", 24), ("Clean", 24)]
        and routed[-1][0].isEmpty()
    )


def test_scan_compares_few_pairs_on_sample_dataset(spark, routed):
    source = get_data_dir("sf0.1")
    verdicts_df = sequences.sequence_classify(spark, source)
    assert_same_rows(verdicts_df, query_duckdb(source, sequences_sql.SEQUENCE_CLASSIFY))
    assert (
        count_candidate_pairs(*routed[-1])
        < 0.15 * verdicts_df.count() * routed[-1][1].count()
    )


@pytest.mark.parametrize("n_entries", [10**4, 10**6, 10**8])
def test_sample_emits_two_probes_per_segment_for_any_panel_size(spark, n_entries):
    sequence_df = spark.range(1).selectExpr("id", "repeat('ACGT', 25) AS bases")
    probes_df, _ = segment_probes.SegmentLookup(12, mismatches=1).sides(
        sequence_df, sequence_df, n_entries
    )
    assert probes_df.count() == 2 * 8
