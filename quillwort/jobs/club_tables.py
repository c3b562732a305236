"""The club's stored tables: loading them under their keys, changing them, reporting from them."""

import logging
from functools import reduce
from itertools import chain, count, filterfalse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quillwort.jobs.club_questions import QUESTIONS
from quillwort.operators.constraints import LOADED, check_constraints
from quillwort.operators.mutation import (
    delete_matching,
    delete_where,
    update_from,
    update_where,
)
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import resolve_output_dir, make_unique_name
from quillwort.sources.catalog import Database
from quillwort.sources.filesystem import HadoopDirectory
from quillwort.sources.reports import write_text
from quillwort.sources.tables import SCHEMAS, TableSource, read_table

log = logging.getLogger(__name__)

MAX_TEXT_LENGTH = 30
PRIMARY_KEYS = {
    "sightings": ("comname", "person", "loc_name", "sighted"),
    "flowers": ("comname",),
    "features": ("loc_name",),
    "people": ("person_id",),
}
STATUS_COLUMNS = (
    "loc_name string, visited boolean DEFAULT false, n_sightings bigint DEFAULT -1, "
    "last_sighted date DEFAULT NULL"
)


def club_tables_load(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club",
) -> DataFrame:
    """Load the four keyed tables afresh and count the rows of each outcome.

    Rows with a null key, overlong text or a key that is already taken are quarantined, each under
    its outcome, next to the loaded rows in ``<output>/<table>``.
    """
    checked = _load_club_tables(
        Database(spark, database, resolve_output_dir(spark, output, database)), source
    )
    outcomes = [rows.select(F.lit(name), "outcome") for name, rows in checked.items()]
    all_rows = reduce(DataFrame.union, outcomes).toDF("table_name", "outcome")
    return all_rows.groupBy("table_name", "outcome").agg(F.count("*").alias("n_rows"))


def club_questions_report(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club",
) -> DataFrame:
    """Load the club's tables, answer the twelve questions, and count each answer's rows.

    Each answer is written sorted under ``<output>/answers``, or in later runs ``answers-2`` and so
    on. It stays available to SQL as a view named after its question, as does each of its inputs as
    ``loaded_<table>``.
    """
    club = Database(spark, database, resolve_output_dir(spark, output, database))
    versions = chain(["answers"], (f"answers-{run}" for run in count(2)))
    version = next(filterfalse(HadoopDirectory(spark, club.folder).has, versions))
    for name in _load_club_tables(club, source):
        spark.table(f"{database}.{name}").createOrReplaceTempView(f"loaded_{name}")
    tables = {name: spark.table(f"loaded_{name}") for name in PRIMARY_KEYS}

    def write_answer(number: int) -> tuple[int, str, int]:
        question = QUESTIONS[number - 1]
        name = question.__name__
        answer = question(spark, tables)
        written = Observation()
        answer.createOrReplaceTempView(name)
        ordered = spark.table(name).orderBy(*map(F.asc_nulls_last, answer.columns))
        counted = ordered.observe(written, F.count("*").alias("n_rows"))
        write_text(counted, f"{club.folder}/{version}/{number:02d}_{name}")
        return number, name, written.get["n_rows"]

    answers = map_concurrently(spark, write_answer, range(len(QUESTIONS), 0, -1))
    return create_df_from_rows(
        spark, "question int, query_name string, n_rows bigint", sorted(answers)
    )


def features_update_where(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club_edits",
    min_summit_elevation: int = 5000,
) -> DataFrame:
    """Reclassify low summits as hills in a stored copy of the locations."""
    edits = Database(spark, database, resolve_output_dir(spark, output, database))
    table = edits.load_table("features", read_table(spark, source, "features"))
    low_summit = (F.col("loc_class") == "Summit") & (
        F.col("elev") < min_summit_elevation
    )
    table.replace(update_where(table.read(), low_summit, {"loc_class": F.lit("Hill")}))
    return table.read()


def location_status_insert_and_update(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club_edits",
) -> DataFrame:
    """Start every location as unvisited in a status table, then update it from the sightings."""
    edits = Database(spark, database, resolve_output_dir(spark, output, database))
    table = edits.create_table("location_status", STATUS_COLUMNS)
    table.insert(read_table(spark, source, "features").select("loc_name"))
    by_location = read_table(spark, source, "sightings").groupBy("loc_name")
    visits = by_location.agg(
        F.lit(True).alias("visited"),
        F.count("*").alias("n_sightings"),
        F.max("sighted").alias("last_sighted"),
    )
    table.replace(update_from(table.read(), visits, "loc_name"))
    return table.read()


def sightings_delete_where(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club_edits",
    loc_class: str = "Mine",
    condition: str | None = None,
) -> DataFrame:
    """Delete the sightings at one class of location from a stored copy of the sightings.

    With ``condition``, a SQL predicate, the sightings for which it is true are deleted instead.
    """
    edits = Database(spark, database, resolve_output_dir(spark, output, database))
    table = edits.load_table("sightings", read_table(spark, source, "sightings"))
    if condition:
        table.replace(delete_where(table.read(), F.expr(condition)))
    else:
        locations = read_table(spark, source, "features").filter(
            F.col("loc_class") == loc_class
        )
        table.replace(delete_matching(table.read(), locations, "loc_name"))
    return table.read()


def sightings_purge_by_condition(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club_edits",
    condition: str | None = "sighted < DATE '2018-01-01'",
) -> DataFrame:
    """Delete the sightings that meet a SQL ``condition``, by default old ones, from a stored copy.

    Rows for which it is false or unknown stay. With None all rows go, and the empty table stays.
    """
    edits = Database(spark, database, resolve_output_dir(spark, output, database))
    table = edits.load_table("purged_sightings", read_table(spark, source, "sightings"))
    table.replace(
        delete_where(table.read(), F.expr("true" if condition is None else condition))
    )
    return table.read()


def _load_club_tables(club: Database, source: TableSource) -> dict[str, DataFrame]:
    """Fill the tables; returns the stored rows of each, loaded or not, with their ``outcome``."""

    def load(name: str) -> DataFrame:
        columns = SCHEMAS[name].replace(" string", f" varchar({MAX_TEXT_LENGTH})")
        table = club.create_table(name, columns)
        rows = check_constraints(
            read_table(club.spark, source, name), PRIMARY_KEYS[name], MAX_TEXT_LENGTH
        )
        path = f"{table.folder}/{make_unique_name('load')}"
        # One write serves the table and its quarantine, a folder for each outcome.
        rows.write.parquet(path, partitionBy="outcome")
        table.publish(f"{path}/outcome={LOADED}")
        return club.spark.read.schema(f"{SCHEMAS[name]}, outcome string").parquet(path)

    checked = dict(zip(PRIMARY_KEYS, map_concurrently(club.spark, load, PRIMARY_KEYS)))
    log.info("tables in %s: %s", club.name, ", ".join(club.table_names()))
    return checked
