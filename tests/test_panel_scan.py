"""Tests for the panel scan of a sample's more distant class, using synthetic sequences."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quillwort.operators.neighbours import hamming_kernel, sequences
from quillwort.operators.neighbours.hamming_kernel import INFINITE, nearest_entries
from quillwort.plans import tiles
from quillwort.plans.sizing import create_df_from_rows
from tests.support import assert_same_rows


def make_random_bases(rng, length):
    return "".join(rng.choices("ACGT", k=length))


def mutate_bases(rng, bases, n_mutations):
    mutated_positions = set(rng.sample(range(len(bases)), n_mutations))
    return "".join(
        rng.choice("ACGT".replace(base, "")) if i in mutated_positions else base
        for i, base in enumerate(bases)
    )


def distance(sample, entry):
    return (
        sum(map(str.__ne__, sample, entry)) if len(entry) >= len(sample) else INFINITE
    )


def assert_nearest_matches_brute_force(spark, samples, entries_by_class):
    rows = [
        (ref_class, bases)
        for ref_class, entries in entries_by_class.items()
        for bases in entries
    ]
    panel = sequences.ReferencePanel(
        create_df_from_rows(spark, "ref_class string, bases string", rows),
        entries_by_class,
    )
    nearest_df = panel.nearest(
        create_df_from_rows(spark, "id long, bases string", list(enumerate(samples)))
    )
    expected = []
    for sample_id, sample in enumerate(samples):
        for ref_class, entries in entries_by_class.items():
            distances = [distance(sample, entry) for entry in entries]
            expected.append(
                (sample_id, ref_class, min(distances), distances.count(min(distances)))
            )
    assert_same_rows(nearest_df.drop("bases"), expected)


@pytest.fixture
def scanned(spark, monkeypatch):
    """Force a three-round scan over small tiles and return accumulators for its metrics.

    The metrics are bases in candidate pairs ("met"), bases actually compared ("compared")
    and output rows ("tallies").
    """
    metrics = {
        name: spark.sparkContext.accumulator(0)
        for name in ("met", "compared", "tallies")
    }
    original_tally = sequences._tally

    def counting_tally(samples, entries):
        kernel_globals = original_tally.__globals__["nearest_entries"].__globals__
        original_mismatches = kernel_globals["_mismatches"]

        def counting_mismatches(left, right):
            result = original_mismatches(left, right)
            metrics["compared"] += int(
                np.broadcast_to(np.bitwise_count(left[2]), result.shape).sum()
            )
            return result

        with pytest.MonkeyPatch.context() as patch:
            patch.setitem(kernel_globals, "_mismatches", counting_mismatches)
            tallies = original_tally(samples, entries)
        metrics["met"] += (
            int(hamming_kernel.count_bases(samples["bases"]).sum()) * entries.num_rows
        )
        metrics["tallies"] += tallies.num_rows
        return tallies

    monkeypatch.setattr(sequences, "_tally", counting_tally)
    monkeypatch.setattr(sequences, "MAX_BROADCAST_BASES", -1)
    monkeypatch.setattr(sequences, "FIRST_ROUND_ENTRIES", 32)
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    return metrics


@pytest.mark.parametrize("sparse_share", [0, 1 / 8, 1])
def test_pruning_preserves_ties_at_distance_bound(monkeypatch, sparse_share):
    monkeypatch.setattr(hamming_kernel, "SPARSE_SHARE", sparse_share)
    monkeypatch.setattr(hamming_kernel, "BLOCK_PAIRS", 300)
    rng = Random(1)
    lengths = [1, 40, 64, 65, 128, 200, 400]
    ancestor = make_random_bases(rng, 500)
    entries, samples = (
        [
            mutate_bases(rng, ancestor, rng.choice([0, 9, 375]))[:n]
            for n in target_lengths
        ]
        for target_lengths in (lengths * 12, [*lengths, 500] * 9)
    )
    distances = np.array(
        [[distance(sample, entry) for entry in entries] for sample in samples]
    )
    min_distances = distances.min(axis=1)
    bounds = min_distances + rng.choices([-1, 0, 1, 1000], k=len(samples))

    blocks = nearest_entries(
        pa.chunked_array([samples]), pa.chunked_array([entries]), bounds
    )
    expected_mask = (
        (distances == min_distances[:, None])
        & (distances <= bounds[:, None])
        & (distances < INFINITE)
    )
    expected = [
        (row, column, min_distances[row]) for row, column in np.argwhere(expected_mask)
    ]
    assert sorted(pair for block in blocks for pair in zip(*block)) == expected


def test_distant_match_prunes_a_third_of_base_comparisons(spark, scanned):
    rng = Random(2)
    samples = [make_random_bases(rng, 100) for _ in range(30)]
    near_entries = [mutate_bases(rng, bases, 3) for bases in samples]
    # 35 mismatches exceed the search radius of every lookup.
    far_entries = [mutate_bases(rng, bases, 35) for bases in samples * 2]
    far_entries += [
        *far_entries[:5],
        *(make_random_bases(rng, 100) for _ in range(400)),
    ]
    assert_nearest_matches_brute_force(
        spark, samples, {"near": near_entries, "far": far_entries}
    )
    assert scanned["met"].value == 100 * len(samples) * len(set(far_entries))
    assert 0.64 <= scanned["compared"].value / scanned["met"].value < 0.68


def test_few_tiles_emit_rows_for_unrelated_samples(spark, scanned):
    rng = Random(3)
    samples, panel = (
        [make_random_bases(rng, 100) for _ in range(n)] for n in (16, 2000)
    )
    assert_nearest_matches_brute_force(spark, samples, {"unrelated": panel})
    assert scanned["tallies"].value < 0.25 * len(samples) * len(panel) / tiles.TILE_ROWS
