from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillwort.jobs.club_summaries import location_observer_counts_approx
from quillwort.jobs.corpora import query_word_positions
from quillwort.jobs.prescriptions import prescription_user_check_counts
from quillwort.jobs.topics import doc_topic_vectors
from quillwort.operators.count_arrays import slice_totals
from quillwort.operators.mutation import delete_where, update_from, update_where
from quillwort.operators.ranges import max_weight_ranges, interval_totals
from quillwort.operators.relational import relational_divide, flag_not_in
from quillwort.operators.user_rules import rule_from_predicate
from quillwort.plans.sizing import create_df_from_rows
from tests.support import assert_same_rows, query_duckdb, tuples


@pytest.mark.parametrize(
    ("required", "expected"),
    [([], ["a", "a", "b", "idle", None]), ([1, 1, 2], ["a", "a"]), ([1, None], [])],
)
def test_relational_division(spark, required, expected):
    people_df = create_df_from_rows(
        spark, "who string", list(zip(["a", "a", "b", "idle", None]))
    )
    visits = [("a", 1), ("a", 2), ("a", None), ("b", 1), ("b", 1), (None, 1), (None, 2)]
    facts_df = create_df_from_rows(spark, "who string, place int", visits)
    divisor_df = create_df_from_rows(spark, "place int", list(zip(required)))
    assert_same_rows(
        relational_divide(people_df, facts_df, divisor_df, "who"), zip(expected)
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [True, True, True]),
        ([1, 1], [False, True, None]),
        ([1, None], [False, None, None]),
    ],
)
def test_not_in_uses_three_valued_logic(spark, values, expected):
    keys = [1, 2, None]
    df, values = (
        create_df_from_rows(spark, "key int", list(zip(side)))
        for side in (keys, values)
    )
    assert_same_rows(flag_not_in(df, "key", values, "absent"), zip(keys, expected))


def test_updates_read_old_values_and_null_conditions_leave_rows_unchanged(spark):
    df = create_df_from_rows(spark, "a int, b int", [(1, 2), (5, 3), (None, 4)])
    swapped_df = update_where(df, F.expr("a < b"), {"a": F.col("b"), "b": F.col("a")})
    assert_same_rows(swapped_df, [(2, 1), (5, 3), (None, 4)])
    assert_same_rows(delete_where(df, F.expr("a < b")), [(5, 3), (None, 4)])


def test_update_from_can_set_null(spark):
    target_df = create_df_from_rows(
        spark, "key int, value int", [(1, 10), (2, 20), (None, 30)]
    )
    updates_df = create_df_from_rows(
        spark, "key int, value int", [(1, None), (9, 90), (None, 0)]
    )
    assert_same_rows(
        update_from(target_df, updates_df, "key"), [(1, None), (2, 20), (None, 30)]
    )


@pytest.mark.parametrize("limit", [0, 1, 4, 9])
def test_max_weight_ranges_match_brute_force(spark, limit, as_if_large):
    rng = Random(limit)
    points = [
        (rng.randrange(-30, 30), rng.choice([0, 0, 1, 2, None])) for _ in range(70)
    ]
    keys, totals = {key for key, _ in points}, {}
    for low in keys:
        for high in keys:
            weights = [weight or 0 for key, weight in points if low <= key <= high]
            if 0 < len(weights) <= limit:
                totals[low, high] = sum(weights)
    expected = [
        (*bounds, total)
        for bounds, total in totals.items()
        if total == max(totals.values())
    ]
    df = create_df_from_rows(spark, "at int, n int", [*points, (None, 99)])
    assert_same_rows(max_weight_ranges(df, "at", "n", limit), expected)


def test_interval_bounds_need_not_match_existing_points(spark, any_size):
    points_df = create_df_from_rows(
        spark, "at int, n int", [(1, 1), (3, 10), (3, 100), (8, None), (None, 5)]
    )
    expected = [
        (0, 9, 111),
        (2, 3, 110),
        (3, 3, 110),
        (4, 7, 0),
        (9, 0, 0),
        (None, 3, 0),
    ]
    intervals_df = create_df_from_rows(
        spark, "low int, high int", [row[:2] for row in expected]
    )
    assert_same_rows(
        interval_totals(intervals_df, "low", "high", points_df, "at", ["n"]), expected
    )


def test_slices_follow_python_range_semantics(spark):
    cells_df = spark.range(-5, 12).selectExpr("id AS axis", "id + 100 AS n")
    selectors = [range(0), range(9, -4, -3), range(-3, 20, 4), [], [2, 2, 7]]
    totals_df = slice_totals(cells_df, {str(s): {"axis": s} for s in selectors})
    expected = [
        (str(s), sum(i + 100 for i in range(-5, 12) if i in s)) for s in selectors
    ]
    assert_same_rows(totals_df, expected)


def test_approx_observer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    exact_counts = {"none": 0, "few": 30, "many": 12_000, "crowd": 200_000}
    visits_df = create_df_from_rows(
        spark, "loc_name string, n int", list(exact_counts.items())
    ).selectExpr("loc_name", "explode(sequence(0, n)) AS at")
    person_expr = "CASE WHEN at > 1 THEN hex(at) WHEN at = 1 THEN '' END AS person"
    sightings_df = visits_df.selectExpr("loc_name", person_expr)

    def estimate_counts(df):
        counts_df = location_observer_counts_approx(spark, {"sightings": df})
        return dict(tuples(counts_df.drop("n_sightings")))

    estimates = estimate_counts(sightings_df)
    assert estimates == pytest.approx(exact_counts, rel=0.04)
    assert estimates["few"] == exact_counts["few"]
    assert estimate_counts(sightings_df.union(sightings_df).repartition(7)) == estimates


def test_user_defined_python_row_predicate(spark, awkward):
    is_gel = rule_from_predicate(lambda line: "Gel" in line)
    counts_df = prescription_user_check_counts(spark, awkward, check=is_gel)
    expected_sql = """
        SELECT file_name, count(*) AS n_lines, count(*) FILTER (line LIKE '%Gel%') AS n_passed
        FROM prescription_lines GROUP BY file_name"""
    assert_same_rows(counts_df, query_duckdb(awkward, expected_sql))


def test_user_defined_pandas_aggregate(spark, awkward):
    @F.pandas_udf("array<bigint>")
    def to_dense_vector(topic: pd.Series, n: pd.Series) -> list:
        return n.set_axis(topic).reindex(range(100), fill_value=0).tolist()

    result_df = doc_topic_vectors(spark, awkward, fold=to_dense_vector)
    assert_same_rows(result_df, doc_topic_vectors(spark, awkward).toArrow())


def test_python_udtf_is_registered_by_name(spark):
    class WhitespaceTokenizer:
        def eval(self, text: str):
            yield from enumerate(text.split())

    lines = [(1, "queries", "a B2"), (2, "queries", ""), (3, "news", "x")]
    source = {
        "corpus_lines": create_df_from_rows(
            spark, "line_id long, corpus string, line string", lines
        )
    }
    tokens_df = query_word_positions(
        spark, source, rule=WhitespaceTokenizer, rule_name="pieces"
    )
    assert_same_rows(tokens_df, [(1, 0, "a"), (1, 1, "B2")])
    assert_same_rows(spark.sql("SELECT * FROM pieces('p q')"), [(0, "p"), (1, "q")])
