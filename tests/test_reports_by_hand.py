"""Tests for audit and summary jobs on small inputs with hand-computed expected results."""

import math

from quillwort.jobs import genes, points, prescriptions
from tests.support import assert_same_rows, make_source


def test_every_prescription_line_has_an_outcome(spark):
    # The lines are synthetic, and most are deliberately invalid.
    valid_line = "Q1,5A,P1,0101,Drug,2,10.50,9.80,28,202301"
    header = "SHA,PCT,PRACTICE,BNF_CODE,BNF_NAME,ITEMS,NIC,ACT_COST,QUANTITY,PERIOD"
    lines = [
        header,
        valid_line,
        valid_line,
        " ",
        valid_line + ",more",
        valid_line.replace("10.50", "ten"),
    ]
    rows = [*(("a.csv", line) for line in lines), ("b.csv", header)]
    source = make_source(spark, "prescription_lines", rows)
    counts = {
        "header": 1,
        "loaded": 2,
        "blank": 1,
        "wrong_field_count": 1,
        "bad_number": 1,
    }
    expected = [
        *(("a.csv", *count) for count in counts.items()),
        ("b.csv", "header", 1),
    ]
    assert_same_rows(prescriptions.prescription_line_outcomes(spark, source), expected)


def test_point_summaries_skip_invalid_vectors(spark):
    vectors = [[0.0] * 100, [0.0] * 100, [3.0] * 100, None, [1.0], [math.nan] * 100]
    source = make_source(spark, "points", zip(vectors))
    expected_stats = [(dim, 3.0, 1.0, math.sqrt(3)) for dim in range(100)]
    assert_same_rows(points.point_coordinate_stats(spark, source), expected_stats)
    assert_same_rows(
        points.point_centre_distances(spark, source), enumerate([10.0, 10.0, 20.0])
    )


def test_small_components_ignore_edge_direction_and_unknown_genes(spark):
    symbols = {1: "'b'", 2: "NULL", 3: "'a'", 4: "'d'", 5: "'e'"}
    edges = [(1, 2), (3, 2), (3, 2), (3, 9), (9, 4), (4, 5), (5, 5)]
    rows = [
        (
            "genes-0",
            "nodes.sql",
            f"INSERT INTO nodes(id, symbol) VALUES ({gene_id},{symbol});",
        )
        for gene_id, symbol in symbols.items()
    ] + [
        ("genes-1", "edges.sql", f"INSERT INTO edges(id, refId) VALUES ({src},{dst});")
        for src, dst in edges
    ]
    components_df = genes.gene_small_components(
        spark, make_source(spark, "dump_lines", rows), min_members=3
    )
    assert_same_rows(
        components_df, [(1, 1, 3, "a", 3), (1, 2, 1, "b", 3), (1, 3, 2, None, 3)]
    )
