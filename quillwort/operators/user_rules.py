"""Apply user-defined rules as scalar, aggregate or table functions.

A row or group rule is any function from Columns to a Column: either an expression over built-in
functions, or a scalar or grouped-aggregate ``pandas_udf``.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RowRule = Callable[[Column], Column]
GroupRule = Callable[[Column, Column], Column]
TableRule = str | type


def rule_from_predicate(predicate: Callable[[str], bool]) -> RowRule:
    """Wrap a Python predicate in a pandas UDF, giving a row rule that runs on Arrow batches."""

    @F.pandas_udf("boolean")
    def check(values: pd.Series) -> pd.Series:
        return values.map(lambda value: bool(predicate(value)), na_action="ignore")

    return check


def count_passing(df: DataFrame, key: str, value_col: str, rule: RowRule) -> DataFrame:
    """Count all rows (``n_rows``) and those whose value passes the rule (``n_passed``) per key."""
    checked = df.select(key, rule(F.col(value_col)).alias("passed"))
    return checked.groupBy(key).agg(
        F.count("*").alias("n_rows"), F.count_if("passed").alias("n_passed")
    )


def aggregate_position_totals(
    df: DataFrame,
    key: str,
    position_col: str,
    amount_col: str,
    rule: GroupRule,
    output_col: str,
) -> DataFrame:
    """Aggregate each key's ``(position, total amount)`` rows into ``output_col`` using the rule.

    Amounts are pre-aggregated by position, so the rule receives one row per position regardless of
    how many input rows the key has.
    """
    totals = df.groupBy(key, position_col).agg(F.sum(amount_col).alias(amount_col))
    return totals.groupBy(key).agg(
        rule(F.col(position_col), F.col(amount_col)).alias(output_col)
    )


def register_table_function(
    spark: SparkSession, name: str, rule: TableRule, schema: str
) -> None:
    """Register a rule as a session-scoped table function, callable as ``LATERAL name(text)``.

    The rule is either a SQL query over its argument ``text``, which Spark inlines, or a Python
    UDTF class whose ``eval(self, text)`` yields rows.
    """
    if isinstance(rule, str):
        signature = f"{name}(text string) RETURNS TABLE ({schema})"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {rule}")
    else:
        spark.udtf.register(name, F.udtf(rule, returnType=schema, useArrow=True))


def explode_with_table_function(
    df: DataFrame, text_col: str, rule_name: str
) -> DataFrame:
    """Replace ``text_col`` with the rows that a registered table function generates from it."""
    query = f"SELECT * EXCEPT (r.`{text_col}`) FROM {{rows}} r, LATERAL {rule_name}(r.`{text_col}`)"
    return df.sparkSession.sql(query, rows=df)
