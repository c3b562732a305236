"""Tests of each club job on a small dataset with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from quillwort.cli import discover_jobs
from tests.support import make_arrow_table, assert_same_rows

JAN = date(2020, 1, 5)
AUG = date(2020, 8, 1)
LATER_AUG = date(2021, 8, 31)

FLOWERS = [
    ("rose", 1, "Rosa", "alba"),
    ("briar", 2, "Rosa", "alba"),
    ("weed", None, None, "vaga"),
]
FEATURES = [
    ("Peak", 1, "Summit", 10, 0, "North", 9000),
    ("Knoll", 2, "Summit", 10, 0, "North", 4999),
    ("Mast", 3, "Tower", 20, 0, None, 5000),
    ("Bog", 4, None, 30, 0, "North", None),
    ("Pit", 5, "Mine", 40, 0, "South", 1),
]
PEOPLE = [(1, "Ann"), (2, "Ann"), (3, "Bo"), (4, "Cy"), (5, None)]
SIGHTINGS = [
    (1, "rose", "Ann", "Peak", AUG),
    (1, "rose", "Ann", "Peak", AUG),
    (2, "rose", "Ann", "Knoll", JAN),
    (3, "briar", "Ann", "Peak", JAN),
    (4, "weed", "Ann", "Peak", LATER_AUG),
    (5, "weed", "Ann", None, None),
    (6, "rose", "Bo", "Mast", LATER_AUG),
    (7, None, "Bo", "Peak", JAN),
    (8, None, "Bo", "Knoll", JAN),
    (9, "weed", None, "Mast", JAN),
    (10, "weed", "Guest", "peak", JAN),
    (None, "Rose", "Guest", "Bog", date(2020, 3, 1)),
    (None, "weed", None, "Peak", None),
]

CASES = [
    ("observers_at_location", {"location": "Peak"}, [("Ann",), ("Bo",)]),
    ("observers_at_location", {"location": "peak"}, [("Guest",)]),
    ("same_flower_at_two_locations", {"first": "Peak", "second": "Knoll"}, [("Ann",)]),
    (
        "species_seen_above_elevation",
        {"people": ["Ann"], "elevation": 5000},
        [("Rosa", "alba"), (None, "vaga")],
    ),
    (
        "species_seen_above_elevation",
        {"people": ["Bo", "Guest"], "elevation": 5000},
        [],
    ),
    (
        "maps_with_august_sighting",
        {"flower": "rose"},
        [("North",), ("North",), (None,)],
    ),
    ("genera_with_several_species", {}, [("Rosa", 2)]),
    ("most_sighted_flower", {}, [("rose", 4)]),
    ("people_never_at_tower", {}, [(1, "Ann"), (2, "Ann"), (4, "Cy"), (5, None)]),
    ("sightings_per_location_class", {}, [("Summit", 7), ("Tower", 2), (None, 0)]),
    (
        "monthly_flower_coverage",
        {},
        [(1, "January", Decimal("1.5")), (8, "August", Decimal(1))],
    ),
    ("people_on_every_summit", {"map_name": "North", "excused": "Bog"}, PEOPLE[:3]),
    ("people_on_every_summit", {"map_name": "South"}, PEOPLE),
    ("collection_completion_dates", {}, [("Ann", LATER_AUG)]),
    ("best_latitude_range", {"max_locations": 1}, [(20, 20, 2)]),
    ("best_latitude_range", {"max_locations": 4}, [(10, 20, 9), (10, 30, 9)]),
    ("flowers_at_location", {"location": "Knoll"}, [("rose",)]),
    ("flowers_at_location", {"location": "Bog"}, [("Rose",)]),
    ("genera_at_location", {"location": "Peak"}, [("Rosa",)]),
    ("genera_at_location", {"location": "Bog"}, []),
    ("visitors_of_flower_sites", {"flower": "briar"}, [("Ann",), ("Bo",)]),
    ("visitors_of_all_flower_sites", {"flower": "weed"}, [("Bo",)]),
    (
        "visitors_of_all_flower_sites",
        {"flower": "none"},
        [("Ann",), ("Bo",), ("Guest",)],
    ),
    ("observers_avoiding_genus_sites", {"genus": "Rosa"}, [("Guest",)]),
    (
        "features_update_where",
        {},
        [FEATURES[0], ("Knoll", 2, "Hill", *FEATURES[1][3:]), *FEATURES[2:]],
    ),
    ("features_update_where", {"min_summit_elevation": 4999}, FEATURES),
    (
        "location_status_insert_and_update",
        {},
        [
            ("Peak", True, 6, LATER_AUG),
            ("Knoll", True, 2, JAN),
            ("Mast", True, 2, LATER_AUG),
            ("Bog", True, 1, date(2020, 3, 1)),
            ("Pit", False, -1, None),
        ],
    ),
    (
        "sightings_delete_where",
        {"loc_class": "Tower"},
        [s for s in SIGHTINGS if s[0] not in (6, 9)],
    ),
    (
        "sightings_unknown_names",
        {},
        [("flowers", "Rose", 1), ("features", "peak", 1), ("people", "Guest", 2)],
    ),
    (
        "sightings_delete_where",
        {"condition": "sight_id > 1"},
        SIGHTINGS[:2] + SIGHTINGS[-2:],
    ),
    (
        "sightings_purge_by_condition",
        {"condition": "sight_id > 1"},
        SIGHTINGS[:2] + SIGHTINGS[-2:],
    ),
    ("sightings_purge_by_condition", {"condition": "sight_id > NULL"}, SIGHTINGS),
    ("sightings_purge_by_condition", {"condition": None}, []),
]


@pytest.fixture(scope="module")
def club(spark):
    tables = {
        "flowers": FLOWERS,
        "features": FEATURES,
        "people": PEOPLE,
        "sightings": SIGHTINGS,
    }
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }


@pytest.mark.parametrize(
    ("name", "settings", "expected"), CASES, ids=[case[0] for case in CASES]
)
def test_job_returns_expected_rows(spark, club, name, settings, expected):
    assert_same_rows(discover_jobs()[name](spark, club, **settings), expected)
