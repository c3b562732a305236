"""Twelve standard analytical queries over a wildflower club's sightings.

Tables are joined on exact name matches, and null names never match. Sightings are either
pre-aggregated before a join or salted in it, so a popular location does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.numeric import rounded_ratio
from quillwort.operators.ranges import max_weight_ranges
from quillwort.operators.relational import distinct_values, relational_divide, semi_join
from quillwort.plans.skew import lookup_join
from quillwort.sources.tables import TableSource, read_table


def observers_at_location(
    spark: SparkSession, source: TableSource, *, location: str = "Ombrel Flat"
) -> DataFrame:
    """Return the observers with a sighting at ``location``, including non-members."""
    sightings_df = read_table(spark, source, "sightings")
    return distinct_values(sightings_df.filter(F.col("loc_name") == location), "person")


def same_flower_at_two_locations(
    spark: SparkSession,
    source: TableSource,
    *,
    first: str = "Tessvin Mill",
    second: str = "Yarlith Spring",
) -> DataFrame:
    """Return the observers who have seen the same flower at both locations."""
    location = F.col("loc_name")
    person_flowers_df = (
        read_table(spark, source, "sightings")
        .filter(location.isin(first, second) & F.col("comname").isNotNull())
        .groupBy("person", "comname")
        .agg(
            (F.bool_or(location == first) & F.bool_or(location == second)).alias(
                "at_both"
            )
        )
    )
    return distinct_values(person_flowers_df.filter("at_both"), "person")


def species_seen_above_elevation(
    spark: SparkSession,
    source: TableSource,
    *,
    people: Sequence[str] = ("Ilvane Torreth", "Brenko Ulmavy"),
    elevation: int = 8250,
) -> DataFrame:
    """Return the scientific names of flowers seen above ``elevation`` by any of ``people``."""
    sightings_df = read_table(spark, source, "sightings").filter(
        F.col("person").isin(*people)
    )
    high_locations_df = read_table(spark, source, "features").filter(
        F.col("elev") > elevation
    )
    high_sightings_df = (
        sightings_df.select("comname", "loc_name")
        .distinct()
        .join(high_locations_df, "loc_name", "left_semi")
    )
    flowers_df = read_table(spark, source, "flowers")
    matched_df = flowers_df.join(
        distinct_values(high_sightings_df, "comname"), "comname", "left_semi"
    )
    return matched_df.select("genus", "species").distinct()


def maps_with_august_sighting(
    spark: SparkSession,
    source: TableSource,
    *,
    flower: str = "Ashen bellwisp",
    month: int = 8,
) -> DataFrame:
    """Return the map name for each sighting of ``flower`` in ``month`` of any year.

    Map names are not deduplicated.
    """
    sightings_df = read_table(spark, source, "sightings")
    month_sightings_df = sightings_df.filter(
        (F.col("comname") == flower) & (F.month("sighted") == month)
    )
    maps_df = read_table(spark, source, "features").select("loc_name", "map_name")
    return lookup_join(
        month_sightings_df.select("loc_name"), maps_df, "loc_name"
    ).select("map_name")


def genera_with_several_species(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the genera that have more than one catalogue entry with a non-null species."""
    flowers_by_genus = read_table(spark, source, "flowers").groupBy("genus")
    return flowers_by_genus.agg(F.count("species").alias("n_species")).filter(
        "n_species > 1"
    )


def most_sighted_flower(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the flower with the most non-null sighting ids, breaking ties by ascending name."""
    counts_df = _count_sightings_by(spark, source, "comname")
    return counts_df.orderBy(F.desc("n_sightings"), "comname").limit(1)


def people_never_at_tower(
    spark: SparkSession, source: TableSource, *, loc_class: str = "Tower"
) -> DataFrame:
    """Return the members with no sighting at any location of class ``loc_class``."""
    towers_df = read_table(spark, source, "features").filter(
        F.col("loc_class") == loc_class
    )
    tower_sightings_df = semi_join(
        read_table(spark, source, "sightings"), towers_df, "loc_name"
    )
    people_df = read_table(spark, source, "people")
    non_visitors_df = lookup_join(
        people_df, distinct_values(tower_sightings_df, "person"), "person", "left_anti"
    )
    return non_visitors_df.select("person_id", "person")


def sightings_per_location_class(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count non-null sighting ids for each location class that has at least one sighting."""
    features_df = read_table(spark, source, "features")
    location_counts_df = _count_sightings_by(spark, source, "loc_name").join(
        features_df, "loc_name"
    )
    return location_counts_df.groupBy("loc_class").agg(
        F.sum("n_sightings").alias("n_sightings")
    )


def monthly_flower_coverage(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the fraction of the catalogue seen in each calendar month, across all years."""
    flowers_df = read_table(spark, source, "flowers")
    monthly_counts_df = (
        read_table(spark, source, "sightings")
        .filter("sighted IS NOT NULL")
        .select(F.month("sighted").alias("month_no"), "comname")
        .distinct()
        .join(flowers_df, "comname", "left_semi")
        .groupBy("month_no")
        .count()
    )
    catalogue_size = flowers_df.select(F.count("flow_id")).scalar()
    return monthly_counts_df.select(
        "month_no",
        F.expr("date_format(make_date(2000, month_no, 1), 'MMMM')").alias("month_name"),
        rounded_ratio(F.col("count"), catalogue_size).alias("fraction"),
    )


def people_on_every_summit(
    spark: SparkSession,
    source: TableSource,
    *,
    map_name: str = "Quarnet Ridge",
    excused: str = "Iskarn Crown",
) -> DataFrame:
    """Return the members with a sighting on every summit of ``map_name`` except ``excused``."""
    summits_df = read_table(spark, source, "features").filter(
        (F.col("map_name") == map_name)
        & (F.col("loc_class") == "Summit")
        & (F.col("loc_name") != excused)
    )
    people_df = read_table(spark, source, "people")
    sightings_df = read_table(spark, source, "sightings")
    return relational_divide(
        people_df, sightings_df, summits_df.select("loc_name"), "person"
    )


def collection_completion_dates(spark: SparkSession, source: TableSource) -> DataFrame:
    """For each member who has seen every catalogue flower, return the date they completed it."""
    catalogue_df = read_table(spark, source, "flowers").select("comname")
    dated_sightings_df = read_table(spark, source, "sightings").filter(
        "sighted IS NOT NULL"
    )
    return (
        lookup_join(dated_sightings_df, catalogue_df, "comname", "left_semi")
        .groupBy("person", "comname")
        .agg(F.min("sighted").alias("first_seen"))
        .groupBy("person")
        .agg(F.count("*").alias("n_flowers"), F.max("first_seen").alias("completed"))
        .filter(F.col("n_flowers") == catalogue_df.select(F.count("*")).scalar())
        .join(distinct_values(read_table(spark, source, "people"), "person"), "person")
        .select("person", "completed")
    )


def best_latitude_range(
    spark: SparkSession, source: TableSource, *, max_locations: int = 20
) -> DataFrame:
    """Find the latitude ranges with the most sightings across up to ``max_locations`` locations."""
    counts_df = _count_sightings_by(spark, source, "loc_name")
    locations_df = read_table(spark, source, "features").join(
        counts_df, "loc_name", "left"
    )
    best_ranges_df = max_weight_ranges(
        locations_df, "latitude", "n_sightings", max_locations
    )
    return best_ranges_df.withColumnsRenamed({"low": "lat_low", "high": "lat_high"})


def _count_sightings_by(
    spark: SparkSession, source: TableSource, key_col: str
) -> DataFrame:
    """Count the sightings with a non-null ``sight_id`` for each non-null value of ``key_col``."""
    non_null_df = read_table(spark, source, "sightings").filter(
        F.col(key_col).isNotNull()
    )
    return non_null_df.groupBy(key_col).agg(F.count("sight_id").alias("n_sightings"))


QUESTIONS = (
    observers_at_location,
    same_flower_at_two_locations,
    species_seen_above_elevation,
    maps_with_august_sighting,
    genera_with_several_species,
    most_sighted_flower,
    people_never_at_tower,
    sightings_per_location_class,
    monthly_flower_coverage,
    people_on_every_summit,
    collection_completion_dates,
    best_latitude_range,
)
