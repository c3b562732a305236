"""Queries about flower locations and the observers who have visited them.

A flower's *sites* are the locations where anyone has sighted it. Any sighting at a location
counts as a visit, regardless of the flower.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.operators.relational import distinct_values, relational_divide, semi_join
from quillwort.plans.skew import lookup_join, materialize_lookup
from quillwort.sources.tables import TableSource, read_table


def flowers_at_location(
    spark: SparkSession, source: TableSource, *, location: str = "Drevmoor Knob"
) -> DataFrame:
    """Return the flowers sighted at ``location``, including those not in the catalogue."""
    sightings_df = read_table(spark, source, "sightings")
    return distinct_values(
        sightings_df.filter(F.col("loc_name") == location), "comname"
    )


def genera_at_location(
    spark: SparkSession, source: TableSource, *, location: str = "Ulmeth Dome"
) -> DataFrame:
    """Return the distinct genera of the flowers sighted at ``location``."""
    sighted_flowers_df = flowers_at_location(spark, source, location=location)
    return distinct_values(
        read_table(spark, source, "flowers").join(sighted_flowers_df, "comname"),
        "genus",
    )


def visitors_of_flower_sites(
    spark: SparkSession, source: TableSource, *, flower: str = "Veiled duskplume"
) -> DataFrame:
    """Return the observers who have visited any site of ``flower``."""
    sightings_df = read_table(spark, source, "sightings")
    visits_df = semi_join(
        sightings_df, sightings_df.filter(F.col("comname") == flower), "loc_name"
    )
    return distinct_values(visits_df, "person")


def visitors_of_all_flower_sites(
    spark: SparkSession, source: TableSource, *, flower: str = "Veiled duskplume"
) -> DataFrame:
    """Return the observers who have visited every site of ``flower`` listed in ``features``."""
    sightings_df = read_table(spark, source, "sightings")
    locations_df = read_table(spark, source, "features").select("loc_name")
    known_sites_df = semi_join(
        locations_df, sightings_df.filter(F.col("comname") == flower), "loc_name"
    )
    return relational_divide(
        distinct_values(sightings_df, "person"), sightings_df, known_sites_df, "person"
    )


def observers_avoiding_genus_sites(
    spark: SparkSession, source: TableSource, *, genus: str = "Orvanthea"
) -> DataFrame:
    """Return the observers who have never visited a site of any flower in ``genus``."""
    sightings_df = read_table(spark, source, "sightings")
    flowers_df = read_table(spark, source, "flowers").filter(F.col("genus") == genus)
    genus_sightings_df = lookup_join(
        sightings_df, flowers_df.select("comname"), "comname", "left_semi"
    )
    sites_df = materialize_lookup(
        distinct_values(genus_sightings_df, "loc_name")
    ).withColumn("is_site", F.lit(True))
    return (
        lookup_join(
            sightings_df.filter("person IS NOT NULL"), sites_df, "loc_name", "left"
        )
        .groupBy("person")
        .agg(F.count("is_site").alias("n_visits"))
        .filter("n_visits = 0")
        .select("person")
    )
