"""Tests for the read and shuffle volume of a distributed DNA search, using synthetic sequences."""

from random import Random

import pyarrow as pa
import pytest

from quillwort.jobs import sequences
from quillwort.operators.neighbours import segment_probes
from quillwort.operators.neighbours import sequences as exact_search
from tests.support import add_row_ids, tuples, write_tables
from tests.test_panel_scan import make_random_bases, mutate_bases


@pytest.fixture
def source(tmp_path, monkeypatch):
    """Write ten references per class, each with a mutated sample named after that class."""
    monkeypatch.setattr(exact_search, "MAX_BROADCAST_BASES", -1)
    rng, rows = Random(4), []
    for file_name, ref_class in [*sequences.CLASS_BY_FILE.items()] * 10:
        bases = make_random_bases(rng, 100)
        rows.append((file_name, f">lab|id<{bases}"))
        rows.append(
            ("samples.fa", f">lab|{ref_class}<{mutate_bases(rng, bases, len(rows))}")
        )
    return write_tables(tmp_path, {"sequence_lines": add_row_ids(rows)})


@pytest.fixture
def parsed(spark, monkeypatch):
    """Return an accumulator that is incremented each time a sample is parsed."""
    counter = spark.sparkContext.accumulator(0)
    parse_samples = sequences._samples

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        sequences,
        "_samples",
        lambda df: parse_samples(df).mapInArrow(count_rows, parse_samples(df).schema),
    )
    return counter


def test_samples_are_parsed_once_for_search_and_once_for_output(spark, source, parsed):
    verdicts = tuples(sequences.sequence_classify(spark, source))
    assert verdicts == [("Bacteria", "Bacteria")] * 10 + [("Clean", "Clean")] * 10
    assert parsed.value == 2 * 20


def test_shuffled_sequences_are_packed_at_two_bits_per_base(spark, source, monkeypatch):
    captured_inputs = []
    original_apply = exact_search.apply_in_tiles
    monkeypatch.setattr(
        exact_search,
        "apply_in_tiles",
        lambda *args: captured_inputs.extend(args[:2]) or original_apply(*args),
    )
    counts_df = sequences.sequence_verdict_counts(spark, source)
    assert tuples(counts_df) == [("Bacteria", 10), ("Clean", 10)]
    for df in captured_inputs[:2]:
        assert "bases" not in df.columns
        assert {len(row.packed) for row in df.collect()} == {26}


def test_packing_round_trip_preserves_bases_and_lengths():
    rng = Random(5)
    seqs = [
        *(make_random_bases(rng, n) for n in (*range(10), 20_001)),
        "AAAAA",
        "CAC",
        "ACA",
    ]
    packed = segment_probes.pack_bases(pa.array([*seqs, None]))
    chunks = pa.chunked_array([packed[:3], packed[3:]])
    assert segment_probes.unpack_bases(chunks).to_pylist() == [*seqs, ""]


def test_micro_batch_is_parsed_once_for_search_and_once_for_output(
    spark, source, parsed
):
    verdicts = tuples(sequences.sequence_stream_verdicts(spark, source))
    assert len(verdicts) == 20 and all(name == verdict for _, name, verdict in verdicts)
    assert parsed.value == 2 * 20
