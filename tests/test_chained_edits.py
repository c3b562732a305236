"""Tests for chained edits to a persisted table, within a call and across calls."""

import pytest

from quillwort.jobs.club_corrections import sightings_chained_corrections
from tests.support import make_arrow_table, tuples

PEOPLE = ["Ann", "Ann", "Bo", "BO", "Cy ", "Émile"]
NAME_MATCH_CASES = [
    ("Ann", "Ann"),
    ("aNN  ", "Ann"),
    ("Bo ", "Bo"),
    ("Cy ", "Cy "),
    ("ÉMILE", "Émile"),
    *((name, None) for name in ("bo", "cy ", "Cy", "émile", " Ann", "Ann\t", None)),
]


@pytest.fixture
def club(spark):
    sightings = [
        (n, "iris ", raw_name, "POND", None)
        for n, (raw_name, _) in enumerate(NAME_MATCH_CASES)
    ]
    tables = {
        "sightings": [*sightings, sightings[0], (None, "Iris", "Ann", "Lake", None)],
        "flowers": [("Iris", 1, None, None)],
        "features": [("Pond", 1, *[None] * 5)],
        "people": list(enumerate(PEOPLE)),
    }
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }


def test_corrections_chain_and_are_idempotent_after_catalog_entry_is_dropped(
    spark, club, tmp_path
):
    def run_corrections(**options):
        destination = {"database": "chained", "output": str(tmp_path)}
        return tuples(
            sightings_chained_corrections(spark, club, **destination | options)
        )

    corrected = [
        (n, "Iris", name, "Pond", None)
        for n, (_, name) in enumerate(NAME_MATCH_CASES)
        if name
    ]
    assert run_corrections() == corrected[:1] + corrected
    spark.sql("SELECT 2 sight_id, 'ann ' person").createOrReplaceTempView("reassigned")
    edits = [
        {"set": {"sight_id": "sight_id + 1"}, "where": "person = 'Ann'"},
        {"set_from": "reassigned", "key": "sight_id"},
        {"delete": "sight_id != 2"},
    ]
    edited = run_corrections(table="corrected_sightings", edits=edits, output=None)
    assert edited == [(2, "Iris", "ann ", "Pond", None)] * 2
    spark.sql("DROP TABLE chained.corrected_sightings")
    for _ in range(2):
        assert (
            run_corrections(table="corrected_sightings")
            == [(2, "Iris", "Ann", "Pond", None)] * 2
        )


def test_user_table_can_be_edited_and_emptied(spark, club, tmp_path):
    def apply_edits(table, *edits):
        destination = {"database": "own", "output": f"{tmp_path}/versions"}
        return sightings_chained_corrections(
            spark, club, table=table, edits=edits, **destination
        )

    with pytest.raises(LookupError):
        apply_edits("seen")
    for name, partition_col in (("seen", None), ("parts", "comname")):
        club["sightings"].write.saveAsTable(
            f"own.{name}", partitionBy=partition_col, path=tmp_path / name
        )
    for invalid_args in (["parts"], ["seen", {"set": {"person": "'Ann'"}}]):
        with pytest.raises(ValueError):
            apply_edits(*invalid_args)
    assert apply_edits("seen", {"delete": "true"}).dtypes == club["sightings"].dtypes
    assert spark.table("own.seen").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/seen").count() == len(NAME_MATCH_CASES) + 2
