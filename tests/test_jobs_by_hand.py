"""Check jobs against hand-computed results on small tables with nulls, ties and duplicates.

All rows are synthetic, and some input lines are deliberately malformed.
"""

import math
from datetime import date

import pytest

from quillwort.cli import discover_jobs
from tests.support import make_arrow_table, assert_same_rows, add_row_ids

LN2, ROOT2 = math.log(2), math.sqrt(2)
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 12, 31)

CORPUS = [
    ("abstracts", "<doc id=a/1> Fern fern moss"),
    ("abstracts", "<doc id=a/2> fern, ivy"),
    ("abstracts", "<doc id=b/1> 42"),
    ("abstracts", "<doc id=b/2> oak"),
    ("abstracts", "<doc id=cut off"),
    ("queries", "ivy IVY elm fern"),
    ("queries", ""),
    ("train", '<doc id="1a">\t......and car</doc>'),
    ("train", '<doc id="2b">\t......And</doc>'),
    ("test", '<doc id="1c">\t......car car and elm</doc> rest'),
    ("news", '<doc id="n" url="u">Hi there</doc>'),
]
NODES = ["1,'b'", "2,NULL", "3,'c'", "4,'e'", "4,'d'", "4,NULL"]
EDGES = ["1,2", "1,2", "2,1", "3,9", "9,4", "9,NULL"]
TABLES = {
    "corpus_lines": add_row_ids(CORPUS),
    "dump_lines": add_row_ids(
        [
            ("genes-0", "nodes.sql", f"INSERT INTO nodes(id, symbol) VALUES ({v});")
            for v in NODES
        ]
        + [
            ("genes-1", "edges.sql", f"INSERT INTO edges(id, refId) VALUES ({v});")
            for v in EDGES
        ]
    ),
    "topic_counts": [
        *((18, 17, 0, 2), (18, 45, 0, 3), (18, 46, 1, 5)),
        *((19, 17, 0, 1), (19, 15, 1, 5), (19, 23, 2, 7)),
        *((20, 17, 2, 3), (20, 15, 3, 0)),
    ],
    "journal_lines": [
        (0, "train", "journal_0.txt", "b a"),
        (1, "test", "journal_4.txt", "中A"),
        (2, "train", "journal_1.txt", " \t  "),
        (3, "train", "notes.txt", "no label"),
    ],
    "points": [
        *((x, [float(x)] + [0.0] * 99) for x in range(11)),
        (11, [99.0]),
        (12, None),
    ],
    "sequence_lines": add_row_ids(
        [("x.fa", ">lab|s1 soil<ACgN")] * 2 + [("x.fa", ">lab|<ACGT")]
    ),
    "people": [(1, "Ann"), (2, "Ann"), (3, None)],
    "features": [
        ("A", 1, None, 10, 0, "M", 0),
        ("B", 2, None, 30, 0, "M", 0),
        ("C", 3, None, 30, 0, None, 0),
        ("D", 4, None, None, 0, "X", 0),
        ("E", 5, None, 20, 0, "N", 0),
    ],
    "sightings": [
        (1, "rose", "Ann", "A", FIRST_DAY),
        (1, "rose", "Ann", "A", FIRST_DAY),
        (2, "rose", "Ann", "C", LAST_DAY),
        (3, "Tulip", "Ann", "D", None),
        (None, None, "Ann", None, FIRST_DAY),
        (5, "rose", None, "a", LAST_DAY),
    ],
}

# Genes 3 and 4 each receive a third of the other's score. The delta is below 0.01 at iteration 5.
ISOLATED_NODE_SCORE_LIMIT = 0.0375 / (1 - 0.85 / 3)
ISOLATED_NODE_SCORE = (
    ISOLATED_NODE_SCORE_LIMIT + (0.25 - ISOLATED_NODE_SCORE_LIMIT) * (0.85 / 3) ** 5
)

EXPECTED_ROWS = {
    "corpus_parse_documents": [
        (0, "abstracts", "a/1", "Fern fern moss", 3),
        (1, "abstracts", "a/2", "fern, ivy", 2),
        (2, "abstracts", "b/1", "42", 0),
        (3, "abstracts", "b/2", "oak", 1),
        (7, "train", "1a", "and car", 2),
        (8, "train", "2b", "And", 1),
        (9, "test", "1c", "car car and elm", 4),
        (10, "news", "n", "Hi there</doc>", 3),
    ],
    "abstract_term_frequencies": [
        (0, "a/1", 0, "fern", 2, 2 / 3),
        (0, "a/1", 2, "moss", 1, 1 / 3),
        (1, "a/2", 0, "fern", 1, 0.5),
        (1, "a/2", 1, "ivy", 1, 0.5),
        (3, "b/2", 3, "oak", 1, 1.0),
    ],
    "query_tfidf": [(5, 0, "fern", LN2 / 3), (5, 1, "ivy", 4 * LN2 / 3)],
    "abstract_word_frequency_maps": [
        (0, ["fern", "moss"], [("fern", 2 / 3), ("moss", 1 / 3)]),
        (1, ["fern", "ivy"], [("fern", 0.5), ("ivy", 0.5)]),
        (2, [], []),
        (3, ["oak"], [("oak", 1.0)]),
    ],
    "abstract_word_partners": [
        ("fern", 1, "ivy", 1),
        ("fern", 2, "moss", 1),
        ("ivy", 1, "fern", 1),
        ("moss", 1, "fern", 1),
    ],
    "abstract_knn_accuracy_by_k": [(k, 0.25 if k <= 2 else 0.0) for k in range(1, 21)],
    "study_dictionary_lookup": [
        ("applicant", -1),
        ("and", 0),
        ("attack", -1),
        ("protein", -1),
        ("car", 1),
    ],
    "study_feature_stats": [
        ("and", 0, 0.0, 0.0, 1.0),
        ("car", 1, LN2 / 2, LN2 / 4, ROOT2 * LN2 / 4),
    ],
    "study_standardized_features": [
        (9, "and", 0.0, 0.0),
        (9, "car", 5 / 3 / ROOT2, -1 / ROOT2),
    ],
    "gene_out_degree": [(1, 2), (2, 1), (3, 1), (9, 2)],
    "gene_sinks": [(4, "d")],
    "gene_absent_from_edges": [
        (1, False, False),
        (2, False, False),
        (3, False, None),
        (4, True, False),
    ],
    "gene_components": [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
    "gene_component_leaders": [
        (1, 2, 1 - 2 * ISOLATED_NODE_SCORE, 1),
        (3, 1, ISOLATED_NODE_SCORE, 3),
        (4, 1, ISOLATED_NODE_SCORE, 4),
    ],
    "topic_slice_totals": [
        *(("doc_topic", 2), ("doc_topic_range", 5), ("all", 26)),
        *(("topic", 6), ("topic_list", 13), ("even_topics", 5)),
    ],
    "topic_word_counts": [(1, 5)],
    "word_dominant_topic": [(0, 17, 3), (1, 15, 5), (2, 23, 7), (3, 15, 0)],
    "topic_peak_word": [(15, 1, 5), (17, 0, 3), (23, 2, 7), (45, 0, 3), (46, 1, 5)],
    "word_cooccurrence": [
        (0, 0, 2),
        (0, 1, 2),
        (0, 2, 1),
        (1, 1, 2),
        (1, 2, 1),
        (2, 2, 2),
    ],
    "journal_char_codes_padded": [(0, 0, [98, 32, 97]), (1, 4, [-1, 65, -1])],
    "journal_one_hot_features": [(0, 0, 768, [97, 293, 294]), (1, 4, 768, [196])],
    "point_outliers_top": [
        (1, 10, 10.0),
        (2, 0, 10.0),
        (3, 9, 9.0),
        (4, 1, 9.0),
        (5, 8, 8.0),
    ],
    "sequence_load": [("x.fa", "lab", "s1", "s1 soil", "ACgN")] * 2,
    "person_life_lists": [
        *(
            (person_id, 5, 2, ["Tulip", "rose"], FIRST_DAY, LAST_DAY)
            for person_id in (1, 2)
        ),
        (3, 0, 0, [], None, None),
    ],
    "observer_flowers_year_compare": [
        ("Ann", "rose", "both", 3),
        ("Ann", None, "only_2023", 1),
        (None, "rose", "only_2024", 1),
    ],
    "map_latitude_span_totals": [("M", 10, 30, 4, 3), ("N", 20, 20, 1, 0)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in TABLES.items()
    }


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_matches_hand_computed_rows(spark, tables, name):
    assert_same_rows(discover_jobs()[name](spark, tables), EXPECTED_ROWS[name])
