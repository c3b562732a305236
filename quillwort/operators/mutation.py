"""SQL-style UPDATE and DELETE as DataFrame transformations."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import lookup_join, materialize_lookup

Edit = Callable[[DataFrame], DataFrame]


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(df: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates``, which has one row per key."""
    update_cols = [name for name in updates.columns if name != key]
    joined = lookup_join(
        df, updates.select(key, F.struct(*update_cols).alias("_new")), key, "left"
    )
    new_values = F.col("_new")
    updated = update_where(
        joined, new_values.isNotNull(), {name: new_values[name] for name in update_cols}
    )
    return updated.select(*df.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def delete_matching(df: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """Delete all rows whose key is in ``deletes``, preserving duplicates among the rest."""
    keys = materialize_lookup(deletes.select(key).distinct())
    return lookup_join(df, keys, key, "left_anti").select(*df.columns)


def parse_edit(spec: Mapping[str, Any]) -> Edit:
    """Build an edit from a JSON-like spec whose values and conditions are SQL expressions.

    ``{"set": {column: value}, "where": condition}``, ``{"set_from": table name, "key": column}``
    and ``{"delete": condition}`` map to :func:`update_where`, :func:`update_from` and
    :func:`delete_where` respectively.
    """
    match spec:
        case {"set": values, "where": condition}:
            assignments = {name: F.expr(value) for name, value in values.items()}
            return lambda df: update_where(df, F.expr(condition), assignments)
        case {"set_from": table, "key": key}:
            return lambda df: update_from(df, df.sparkSession.table(table), key)
        case {"delete": condition}:
            return lambda df: delete_where(df, F.expr(condition))
    raise ValueError(f"{spec} describes no edit")
