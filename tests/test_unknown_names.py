"""Test unknown name detection on synthetic sightings heavily skewed towards one location."""

import pytest

from quillwort.jobs import club_corrections
from quillwort.jobs.club_summaries import sightings_unknown_names
from quillwort.plans.workspace import store
from tests.support import make_arrow_table, measure_shuffle_records, tuples


@pytest.fixture
def crowded(spark):
    locations = ["Pond"] * 5000 + ["Lake", "Lake", None]
    tables = {
        "sightings": [
            (n, "Iris", "Ann", location, None) for n, location in enumerate(locations)
        ],
        "flowers": [("Iris", 1, None, None)],
        "features": [("Pond", 1, *[None] * 5)],
        "people": [(1, "Ann"), (2, "Ann"), (3, None)],
    }
    return {
        name: store(spark.createDataFrame(make_arrow_table(name, rows)))
        for name, rows in tables.items()
    }


def has_join(df):
    return "Join" in df._jdf.queryExecution().optimizedPlan().toString()


def test_unknown_names_are_counted_without_join_or_full_shuffle(spark, crowded):
    unknown_df = sightings_unknown_names(spark, crowded)
    assert not has_join(unknown_df) and max(measure_shuffle_records(unknown_df)) < 20
    assert tuples(unknown_df) == [("features", "Lake", 2)]


def test_corrections_find_unknown_names_without_full_shuffle(crowded, as_if_large):
    known_names_df = crowded["features"].select("loc_name")
    unknown_df = club_corrections._unknown(
        crowded["sightings"], known_names_df, "loc_name"
    )
    assert max(measure_shuffle_records(unknown_df)) < 20 and tuples(unknown_df) == [
        ("Lake",)
    ]
