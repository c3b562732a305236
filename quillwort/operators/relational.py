"""Relational operators that Spark SQL lacks, or plans poorly when they are written as SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import lookup_join, materialize_lookup


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct()


def count_unknown_values(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value missing from ``reference``, with its ``count``.

    Both tables go through a single aggregation. Spark would push an anti join below the count,
    which would shuffle every row of a hot key to one task.
    """
    tagged = df.select(column, F.lit(False).alias("_is_known"))
    combined = tagged.union(reference.select(column, F.lit(True))).filter(
        F.col(column).isNotNull()
    )
    counts = combined.groupBy(column).agg(
        F.count("*").alias("count"), F.bool_or("_is_known").alias("_is_known")
    )
    return counts.filter("NOT _is_known").drop("_is_known")


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, handling skew on both sides."""
    return lookup_join(
        left, materialize_lookup(distinct_values(right, key)), key, "left_semi"
    )


def relational_divide(
    candidates: DataFrame, facts: DataFrame, divisor: DataFrame, key: str
) -> DataFrame:
    """Return the candidates whose ``key`` has a fact for every divisor value (relational division).

    ``divisor`` must have a single column that also exists in ``facts``. An empty divisor matches
    every candidate. Counting matches avoids the doubly nested NOT EXISTS and its cross join of
    candidates and divisor.
    """
    (divisor_col,) = divisor.columns
    required = materialize_lookup(divisor.distinct())
    n_required = required.select(F.count("*")).scalar()
    matched_keys = (
        lookup_join(facts.select(key, divisor_col), required, divisor_col, "left_semi")
        .groupBy(key)
        .agg(F.count_distinct(divisor_col).alias("_n_met"))
        .filter(F.col("_n_met") == n_required)
    )
    joined = lookup_join(candidates, matched_keys, key, "left")
    return joined.filter(F.col("_n_met").isNotNull() | (n_required == 0)).select(
        *candidates.columns
    )


def flag_not_in(df: DataFrame, key: str, values: DataFrame, flag_col: str) -> DataFrame:
    """Add ``key NOT IN (values)`` as column ``flag_col``, using SQL's three-valued logic.

    Spark's null-aware anti join must broadcast all the values. This joins them by key instead, and
    sends every task only a scalar indicating whether ``values`` is empty or contains a null.
    """
    lookup = materialize_lookup(values.toDF(key).distinct())
    any_null = lookup.select(F.bool_or(F.col(key).isNull())).scalar()
    flag = (
        F.when(F.col("_found"), False)
        .when(any_null.isNull(), True)
        .when(F.col(key).isNotNull() & ~any_null, True)
    )
    joined = lookup_join(df, lookup.withColumn("_found", F.lit(True)), key, "left")
    return joined.select(*df.columns, flag.alias(flag_col))


def compare_bags(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either side with its counts ``n_left`` and ``n_right``.

    Union, intersection and both differences can be derived by filtering this one aggregation.
    Nulls compare equal, as in SQL set operations.
    """
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if("_left").alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    )
