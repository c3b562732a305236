"""Tests for lookup selection on a large DNA panel, using synthetic sequences."""

from random import Random

import pytest

from quillwort.operators.neighbours import sequences
from quillwort.plans.sizing import create_df_from_rows
from tests.support import tuples
from tests.test_panel_scan import make_random_bases, mutate_bases


@pytest.fixture
def lookups(monkeypatch):
    used_lookups = []
    original_close_matches = sequences.ReferencePanel._close_matches
    monkeypatch.setattr(sequences, "MAX_BROADCAST_BASES", -1)
    monkeypatch.setattr(
        sequences.ReferencePanel,
        "_close_matches",
        lambda *args: used_lookups.append(args[2]) or original_close_matches(*args),
    )
    return used_lookups


def test_large_panel_skips_low_selectivity_lookups(spark, lookups):
    rng = Random(8)
    rows = [("ab"[i % 2], make_random_bases(rng, 100)) for i in range(7500)]
    panel = sequences.ReferencePanel(
        create_df_from_rows(spark, "ref_class string, bases string", rows), "ab"
    )
    sample_rows = [(i, mutate_bases(rng, rows[i][1], i)) for i in range(32)]
    samples_df = create_df_from_rows(spark, "id long, bases string", sample_rows)
    assert tuples(panel.classify(samples_df).drop("bases")) == [
        (i, rows[i][0]) for i in range(32)
    ]
    assert lookups == [(12, 0), (12, 1)]

    nearest_df = panel.nearest(samples_df).filter("min_distance < 32").drop("bases")
    assert tuples(nearest_df) == [(i, rows[i][0], i, 1) for i in range(32)]
    assert lookups[2:] == [(12, 1)]
