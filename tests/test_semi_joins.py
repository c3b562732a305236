"""Tests that Bloom filter joins are exact at any saturation and shuffle few false positives."""

import pytest

from quillwort.plans import semi_joins
from quillwort.plans.semi_joins import anti_join_by_key, lookup_by_key
from quillwort.plans.sizing import create_df_from_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize("keys", [[], [None, *range(0, 400, 3)]])
def test_joins_handle_null_and_hot_keys(spark, any_size, keys):
    rows = [
        *((n, f"row {n}") for n in range(300)),
        *[(3, "row 3"), (4, "row 4")] * 99,
        (None, ""),
    ]
    df = create_df_from_rows(spark, "id long, text string", rows)
    keys_df = create_df_from_rows(spark, "id long", [(key,) for key in keys])
    matched_rows = {row for row in rows if row[0] is not None and row[0] in keys}
    assert_same_rows(lookup_by_key(df, keys_df, "id"), matched_rows)
    assert_same_rows(
        anti_join_by_key(df, keys_df, "id"),
        [row for row in rows if row not in matched_rows],
    )


def test_joins_match_full_key_when_bloom_filter_uses_partial_key(spark):
    df = spark.range(6).selectExpr(
        "struct(id div 2 AS major, id % 2 AS minor) AS key", "id"
    )
    keys_df = df.filter("id IN (1, 2)").select("key")
    assert_same_rows(
        lookup_by_key(df, keys_df, "key", by="key.major").select("id"), [(1,), (2,)]
    )
    unmatched_df = anti_join_by_key(df, keys_df, "key", by="key.major")
    assert_same_rows(unmatched_df.select("id"), [(0,), (3,), (4,), (5,)])


def test_false_positive_rate_is_low_at_eight_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(semi_joins, "FILTER_WORDS", 1000)
    unmatched_df = spark.range(8000, 108_000)
    keys_df = spark.range(8000)
    assert (
        semi_joins._bloom_filter_join(unmatched_df, keys_df, "id", "left_semi").count()
        < 5000
    )
