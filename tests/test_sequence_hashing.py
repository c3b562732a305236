"""Tests for hash-based DNA classification against brute force, using synthetic sequences."""

import json
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from quillwort.jobs import sequences
from quillwort.operators.neighbours import sequence_hashing
from tests.support import get_data_dir, make_source, tuples

INFINITY = float("inf")


def distance(sample, reference):
    if len(reference) < len(sample) or re.search(
        "[^ACGT]", sample + reference[: len(sample)]
    ):
        return INFINITY
    return sum(a != b for a, b in zip(sample, reference))


def check_sample_invariants(spark, source):
    """Assert the invariants that hold for every sample.

    Return one boolean per sample with a reference within 20% mismatches, indicating whether
    its approximate result equals the brute-force result.
    """
    references_df = sequences._read_references(spark, source).select(
        "line_id", "ref_class", "bases"
    )
    references = {line_id: fields for line_id, *fields in tuples(references_df)}
    results = tuples(sequences.sequence_classify_approx(spark, source))
    samples = tuples(sequences._read_all_samples(spark, source))
    exact_flags = []
    assert [row[:2] for row in results] == [row[:2] for row in samples]
    for (*_, bases), (*_, ref_id, reported_distance, verdict) in zip(samples, results):
        distances = {
            key: distance(bases, ref_bases)
            for key, (_, ref_bases) in references.items()
        }
        min_distance = min(distances.values(), default=INFINITY)
        votes = Counter(
            references[key][0] for key in references if distances[key] == min_distance
        )
        expected_verdict = (
            "Not Sure"
            if votes["Bacteria"] == votes["Clean"]
            else max(votes, key=votes.get)
        )
        if ref_id is None:
            assert (reported_distance, verdict) == (
                None,
                expected_verdict if min_distance == INFINITY else "Not Sure",
            )
        else:
            assert reported_distance == distances[ref_id] and verdict in (
                references[ref_id][0],
                "Not Sure",
            )
        if min_distance <= len(bases) / 5:
            exact_flags.append(
                (reported_distance, verdict) == (min_distance, expected_verdict)
            )
    return exact_flags


def files(spark, **bases_by_file):
    rows = [
        (f"{name}.fa", f">lab|id<{bases}")
        for name, seqs in bases_by_file.items()
        for bases in seqs
    ]
    return make_source(spark, "sequence_lines", rows)


def test_recall_on_sample_dataset(spark):
    exact_flags = check_sample_invariants(spark, get_data_dir("sf0.01"))
    assert len(exact_flags) > 100 and sum(exact_flags) >= 0.98 * len(exact_flags)


def test_edge_case_sequences(spark, awkward, as_if_large):
    assert all(check_sample_invariants(spark, awkward))


def test_matches_at_search_radius_are_found_with_few_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(5)
    captured_inputs = []
    original_apply = sequence_hashing.apply_in_tiles
    monkeypatch.setattr(sequence_hashing, "KEYS_PER_CELL", 1)
    monkeypatch.setattr(sequence_hashing, "STRANGERS_PER_KEY", 1)
    monkeypatch.setattr(
        sequence_hashing,
        "apply_in_tiles",
        lambda *args: captured_inputs.extend(args[:2]) or original_apply(*args),
    )
    panel = ["".join(rng.choices("ACGT", k=61)) for _ in range(1000)]
    substitutions = str.maketrans("ACGT", "CGTA")
    samples = [bases[:12].translate(substitutions) + bases[12:] for bases in panel[::5]]
    exact_flags = check_sample_invariants(
        spark, files(spark, samples=samples, bacteria=panel[::2], clean=panel[1::2])
    )
    assert len(exact_flags) == 200 and sum(exact_flags) >= 196
    assert captured_inputs[0].join(captured_inputs[1], "cell").count() < 0.1 * len(
        samples
    ) * len(panel)


@pytest.mark.parametrize("span", [1, 2, 3, 5, 10, 33, 97])
def test_key_positions_are_distinct_and_within_span(span):
    keys = sequence_hashing.key_positions(span, 10**6, 0.2, 0.005)
    assert keys and all(len(set(key)) == len(key) for key in keys)
    assert all(1 <= position <= span for key in keys for position in key)


def test_falls_back_to_majority_class_when_all_distances_are_infinite(spark, tmp_path):
    source = files(
        spark,
        samples=["ACGTA", "ACN", "ACG"],
        bacteria=["ACGT", "NNNNNN"],
        clean=["ACGANNN"],
    )
    result_df = sequences.sequence_classify_approx(spark, source, output=str(tmp_path))
    unmatched = None, None, "Bacteria"
    assert [row[2:] for row in tuples(result_df)] == [
        unmatched,
        unmatched,
        (3, 0, "Not Sure"),
    ]
    assert json.loads((tmp_path / "summary.json").read_text()) == {
        "n_samples": 3,
        "n_bacterial": 2,
    }


def test_handles_empty_references_or_samples(spark, empty):
    assert check_sample_invariants(spark, files(spark, samples=["ACGT", "N"])) == []
    assert sequences.sequence_classify_approx(spark, empty).isEmpty()


def test_tile_returns_nearest_reference_regardless_of_distance():
    samples = pa.table({"id": [b"near", b"far"], "bases": ["ACGA", "TGCA"]})
    entries = pa.table(
        {"id": [7], "ref_class": ["Clean"], "copies": [2], "bases": ["ACGT"]}
    )
    hits = sequence_hashing._nearest_in_tile(samples, entries).select(
        ["id", "ref_id", "distance"]
    )
    assert hits.to_pydict() == {
        "id": [b"near", b"far"],
        "ref_id": [7, 7],
        "distance": [1, 4],
    }


def test_exact_match_is_assigned_reference_class(spark):
    bacteria_bases = "ACGTTGCA" * 5
    clean_bases = "GGATCCTA" * 5
    source = files(
        spark,
        samples=[bacteria_bases, clean_bases],
        bacteria=[bacteria_bases],
        clean=[clean_bases],
    )
    results = tuples(sequences.sequence_classify_approx(spark, source))
    assert [row[3:] for row in results] == [(0, "Bacteria"), (0, "Clean")]
