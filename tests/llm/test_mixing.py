import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from quillwort.llm.mixing import cyclic_weights, mix_sources, explode_copies
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    add_conflicting_columns,
)
from tests.support import tuples

DOCS = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def compute_capped_allocations(sizes, weights, total, cap):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        scale = (total - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: cap * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > cap * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_sources_meet_capped_targets_with_exponential_tilting(spark, tiny_limits):
    random = Random(8)
    counts = {"B": 900, "a": 150, "b": 3, "e": 0, "é": 160, "😀": 40, None: 500}
    source_size_pairs = [
        (s, int(random.lognormvariate(4, 1.2)))
        for s, n in counts.items()
        for _ in range(n)
    ]
    rows = [
        (i, *row)
        for i, row in enumerate([*source_size_pairs, ("e", None), ("e", 0), ("a", -5)])
    ]
    rows += [rows[0], (None, "a", 30), (None, "a", 31)]
    docs = add_conflicting_columns(create_df_from_rows(spark, DOCS, rows))
    mixed_df = mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), total_share=1.5)
    assert mixed_df.columns == [
        *docs.columns,
        "source_size",
        "target",
        "rate",
        "copies",
    ]
    assert_native_plan(mixed_df)

    by_source = defaultdict(list)
    for row in mixed_df.collect():
        assert list(row[3:-4]) == CONFLICTING_COLUMNS
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        by_source[row.source].append((max(row.size or 0, 0), row))
    assert sum(map(len, by_source.values())) == len(rows)
    sizes = {
        source: sum(size for size, _ in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = compute_capped_allocations(
        sizes, dict(zip(counts, cycle([3, 1, 2]))), 1.5 * sum(sizes.values()), 2
    )
    for source, source_rows in by_source.items():
        target, max_size = targets[source], max(size for size, _ in source_rows)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for _, row in source_rows
        )
        assert sum(size * row.rate for size, row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(size * row.copies for size, row in source_rows) - target)
            <= max_size / 2
        )
        multipliers = [
            math.log(row.rate) / size
            for size, row in source_rows
            if size and row.rate < 2
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))


def test_mixing_is_deterministic_and_copies_match_rates(spark, as_if_large):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "string(id % 4) AS source", "id % 7 + 1 AS size"
    )
    weights = create_df_from_rows(
        spark, WEIGHTS, [("0", 1.0), ("1", 5.0), ("1", 4.0), ("2", None), ("9", 9.0)]
    )
    mixed_df, rerun_df = (
        mix_sources(df, weights, total_share=0.625, max_copies=3, length_tilt=0)
        for df in (docs, docs.repartition(3))
    )
    assert tuples(mixed_df.select("doc_id", "copies")) == tuples(
        rerun_df.select("doc_id", "copies")
    )
    rates = dict(tuples(mixed_df.select("source", "rate").distinct()))
    assert rates == pytest.approx({"0": 0.25, "1": 2.25, "2": 0, "3": 0}, rel=2e-3)
    copy_counts = Counter(
        source for (source,) in tuples(explode_copies(mixed_df).select("source"))
    )
    assert dict(copy_counts) == pytest.approx({"0": 250, "1": 2250}, abs=25)


def test_source_with_identical_rows_meets_target(spark):
    docs = create_df_from_rows(spark, DOCS, [(7, "a", 4)] * 100)
    mixed_df = mix_sources(docs, cyclic_weights(docs, [1]), total_share=1.25)
    assert Counter(tuples(mixed_df.select("target", "copies"))) == {
        (500, 1): 75,
        (500, 2): 25,
    }
    assert_native_plan(mixed_df)


def test_newton_solver_converges_for_extreme_sizes_and_targets(spark):
    sizes = [1] * 50 + [1000] * 5 + [10**8]
    docs = create_df_from_rows(
        spark, DOCS, [(i, s, size) for s in "ab" for i, size in enumerate(sizes)]
    )
    mixed_df = mix_sources(
        docs,
        create_df_from_rows(spark, WEIGHTS, [("a", 1e-7), ("b", 1.0)]),
        total_share=0.9999,
    )
    for target, expected_size in tuples(
        mixed_df.selectExpr("target", "rate * size AS x").groupBy("target").sum("x")
    ):
        assert expected_size == pytest.approx(target, rel=1e-4)


def test_empty_input_returns_no_rows(spark):
    docs = create_df_from_rows(spark, DOCS, [])
    assert explode_copies(mix_sources(docs, cyclic_weights(docs, [1]))).isEmpty()
