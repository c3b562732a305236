"""Summary and export jobs for the club's sightings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.operators.ranges import interval_totals
from quillwort.operators.relational import compare_bags, count_unknown_values
from quillwort.plans.numbering import add_row_numbers
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import resolve_output_dir
from quillwort.sources.reports import write_text
from quillwort.sources.tables import TableSource, read_table, read_table_stream
from quillwort.streaming.deduplication import deduplicate_stream
from quillwort.streaming.sinks import upsert_stream

NAME_COLUMN_BY_TABLE = {
    "flowers": "comname",
    "features": "loc_name",
    "people": "person",
}
# The theta sketch is exact up to 2^13 distinct people, with about 1.1% relative error above that.
SKETCH_LOG_SIZE = 13


def person_life_lists(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each member's sighting count, distinct flowers, and first and last sighting dates."""
    person_stats = (
        read_table(spark, source, "sightings")
        .groupBy("person", "comname")
        .agg(
            F.count("*").alias("n"),
            F.min("sighted").alias("first"),
            F.max("sighted").alias("last"),
        )
        .groupBy("person")
        .agg(
            F.sum("n").alias("n_sightings"),
            F.sort_array(F.collect_list("comname")).alias("flower_names"),
            F.min("first").alias("first_sighted"),
            F.max("last").alias("last_sighted"),
        )
    )
    return lookup_join(
        read_table(spark, source, "people"), person_stats, "person", "left"
    ).selectExpr(
        "person_id",
        "coalesce(n_sightings, 0) AS n_sightings",
        "coalesce(array_size(flower_names), 0) AS n_flowers",
        "coalesce(flower_names, array()) AS flower_names",
        "first_sighted",
        "last_sighted",
    )


def sightings_stream_life_lists(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Upsert the sighting count and first and last dates per observer and flower from a stream.

    Deduplication uses no watermark, so each sighting counts exactly once however late it arrives.
    Rerunning with the same ``output`` processes only new files.
    """
    raw_stream = read_table_stream(spark, source, "sightings")
    sightings = deduplicate_stream(
        raw_stream.select("person", "comname", "loc_name", "sighted").dropna()
    )
    life_lists = sightings.groupBy("person", "comname").agg(
        F.min("sighted").alias("first_sighted"),
        F.max("sighted").alias("last_sighted"),
        F.count("*").alias("n_sightings"),
    )
    output = resolve_output_dir(spark, output, "life-lists")
    return upsert_stream(life_lists, ["person", "comname"], output)


def observer_flowers_year_compare(
    spark: SparkSession,
    source: TableSource,
    *,
    first_year: int = 2023,
    second_year: int = 2024,
) -> DataFrame:
    """Label each (person, flower) pair by whether it occurs in both years or only one."""
    sightings = read_table(spark, source, "sightings")
    first_df, second_df = (
        sightings.filter(F.col("sighted").between(f"{year}-01-01", f"{year}-12-31"))
        for year in (first_year, second_year)
    )
    pair_counts = compare_bags(
        first_df.select("person", "comname"), second_df.select("person", "comname")
    )
    seen_in = (
        F.when(F.col("n_right") == 0, f"only_{first_year}")
        .when(F.col("n_left") == 0, f"only_{second_year}")
        .otherwise("both")
    )
    n_rows = F.col("n_left") + F.col("n_right")
    return pair_counts.select(
        "person", "comname", seen_in.alias("seen_in"), n_rows.alias("n_rows")
    )


def location_observer_counts_approx(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Return the sighting count and approximate distinct observer count for each location.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the
    estimate. Names are hashed first because the sketch ignores empty strings.
    """
    person_hash = F.when(F.col("person").isNotNull(), F.xxhash64("person"))
    n_observers = F.theta_sketch_estimate(
        F.theta_sketch_agg(person_hash, SKETCH_LOG_SIZE)
    )
    return (
        read_table(spark, source, "sightings")
        .filter("loc_name IS NOT NULL")
        .groupBy("loc_name")
        .agg(F.count("*").alias("n_sightings"), n_observers.alias("n_observers"))
    )


def sightings_unknown_names(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count sightings per name missing from its lookup table; inner joins silently drop these."""
    sightings = read_table(spark, source, "sightings")
    unmatched_dfs = [
        count_unknown_values(
            sightings, read_table(spark, source, table), column
        ).selectExpr(
            f"'{table}' AS missing_from", f"{column} AS name", "count AS n_sightings"
        )
        for table, column in NAME_COLUMN_BY_TABLE.items()
    ]
    return reduce(DataFrame.union, unmatched_dfs)


def map_latitude_span_totals(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the locations (from any map) and sightings within each map's latitude range."""
    features = read_table(spark, source, "features").filter("latitude IS NOT NULL")
    latitude_ranges = (
        features.filter("map_name IS NOT NULL")
        .groupBy("map_name")
        .agg(F.min("latitude").alias("lat_low"), F.max("latitude").alias("lat_high"))
    )
    sighting_counts = read_table(spark, source, "sightings").groupBy("loc_name").count()
    locations = features.join(sighting_counts, "loc_name", "left").selectExpr(
        "latitude", "1 AS n_locations", "count AS n_sightings"
    )
    sum_columns = ["n_locations", "n_sightings"]
    return interval_totals(
        latitude_ranges, "lat_low", "lat_high", locations, "latitude", sum_columns
    )


def sightings_sorted_export(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Sort sightings by location and descending date, add row numbers, and export them as text."""
    sightings = read_table(spark, source, "sightings")
    sort_order = [
        F.asc_nulls_last("loc_name"),
        F.desc_nulls_first("sighted"),
        *(F.asc_nulls_last(column) for column in ("person", "comname", "sight_id")),
    ]
    numbered_df = add_row_numbers(sightings, sort_order).select(
        "pos", *sightings.columns
    )
    write_text(numbered_df, resolve_output_dir(spark, output, "sightings"))
    return numbered_df
