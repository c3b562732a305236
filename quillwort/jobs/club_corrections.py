"""Clean the names in a persisted sightings table by applying a sequence of edits.

A name is *known* if it has an exact match in its reference table (flowers, people or features);
null is never known. Each edit first computes the small set of distinct names it needs, and joins
only those to the sightings.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.operators.mutation import (
    Edit,
    delete_matching,
    delete_where,
    parse_edit,
    update_from,
    update_where,
)
from quillwort.operators.relational import distinct_values, count_unknown_values
from quillwort.plans.skew import lookup_join, materialize_lookup
from quillwort.plans.workspace import resolve_output_dir
from quillwort.sources.catalog import Database
from quillwort.sources.tables import TableSource, read_table

TABLE_BY_NAME_COLUMN = {
    "comname": "flowers",
    "person": "people",
    "loc_name": "features",
}

NameLookups = Mapping[str, DataFrame]


def sightings_chained_corrections(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "club_edits",
    table: str | None = None,
    edits: Sequence[Edit | Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Apply edits sequentially to a persisted sightings table and return the result.

    ``table`` names a table in ``database``, or one that an earlier session wrote to ``output``.
    If omitted, the sightings are first saved as ``corrected_sightings``. ``edits`` are DataFrame
    transforms or specs for :func:`parse_edit`, and default to :func:`build_name_corrections`.
    """
    db = Database(spark, database, resolve_output_dir(spark, output, database))
    if table:
        target_table = db.open_table(table)
    else:
        target_table = db.load_table(
            "corrected_sightings", read_table(spark, source, "sightings")
        )
    for edit in build_name_corrections(spark, source) if edits is None else edits:
        target_table.replace(
            (edit if callable(edit) else parse_edit(edit))(target_table.read())
        )
    return target_table.read()


def build_name_corrections(
    spark: SparkSession, reference_source: TableSource
) -> list[Edit]:
    """Build three idempotent edits that clean the name columns.

    The first trims trailing spaces from unknown names. The second replaces each remaining unknown
    name with the known name that differs only in ASCII case, if there is exactly one. The third
    deletes rows that still have an unknown name.
    """
    known = {
        column: distinct_values(read_table(spark, reference_source, table), column)
        for column, table in TABLE_BY_NAME_COLUMN.items()
    }
    return [
        partial(edit, known)
        for edit in (_trim_unknown_names, _fix_name_case, _delete_unknown_names)
    ]


def _trim_unknown_names(known: NameLookups, rows: DataFrame) -> DataFrame:
    for column, names_df in known.items():
        padded_names_df = names_df.filter(F.col(column).endswith(" ")).withColumn(
            "_is_known", F.lit(True)
        )
        flagged_df = lookup_join(
            rows, materialize_lookup(padded_names_df), column, "left"
        )
        trimmed_df = update_where(
            flagged_df, F.isnull("_is_known"), {column: F.rtrim(column)}
        )
        rows = trimmed_df.select(*rows.columns)
    return rows


def _fix_name_case(known: NameLookups, stored: DataFrame) -> DataFrame:
    df = stored
    for column, names_df in known.items():
        lowercase_name = F.translate(column, ascii_uppercase, ascii_lowercase).alias(
            "folded"
        )
        candidates_df = names_df.groupBy(lowercase_name).agg(
            F.min(column).alias(column), F.count("*").alias("n")
        )
        unknown_df = _unknown(stored, names_df, column).select(
            lowercase_name, F.col(column).alias("_given")
        )
        corrections_df = materialize_lookup(
            unknown_df.join(candidates_df.filter("n = 1"), "folded").drop("folded", "n")
        )
        df = update_from(
            df.withColumn("_given", F.col(column)), corrections_df, "_given"
        ).drop("_given")
    return df


def _delete_unknown_names(known: NameLookups, stored: DataFrame) -> DataFrame:
    df = stored
    for column, names_df in known.items():
        non_null_df = delete_where(df, F.isnull(column))
        df = delete_matching(non_null_df, _unknown(stored, names_df, column), column)
    return df


def _unknown(rows: DataFrame, names_df: DataFrame, column: str) -> DataFrame:
    return count_unknown_values(rows, names_df, column).select(column)
