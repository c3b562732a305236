"""Means and standard deviations for standardizing dense and sparse features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coordinate_stats(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute ``total``, ``mean`` and sample ``deviation`` per ``dim`` of a dense vector column."""
    by_dim = df.select(F.posexplode(vector_col).alias("dim", "x")).groupBy("dim")
    return by_dim.agg(
        F.sum("x").alias("total"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("deviation"),
    )


def feature_stats(dictionary_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add ``total``, ``mean`` and ``scale`` to a dictionary, from the entries it was fitted on.

    ``scale`` is the sample standard deviation, or 1 where that is 0 or undefined. Explicit entries
    and implicit zeros are pooled as two groups, which avoids subtracting large sums of squares.
    """
    entry_stats_df = entries_df.groupBy("idx").agg(
        F.sum("tfidf").alias("total"), F.var_pop("tfidf").alias("variance")
    )
    sum_squares_expr = (
        "variance * df + total * total / df * (n_documents - df) / n_documents"
    )
    return dictionary_df.join(entry_stats_df, "idx").selectExpr(
        *dictionary_df.columns,
        "total",
        "total / n_documents AS mean",
        f"coalesce(nullif(sqrt(try_divide({sum_squares_expr}, n_documents - 1)), 0), 1) AS scale",
    )


def standardize(entries_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add each entry's z-score ``z``, and ``z_absent``, that of a document without the word."""
    joined_df = entries_df.join(
        F.broadcast(stats_df.select("idx", "mean", "scale")), "idx"
    )
    return joined_df.selectExpr(
        *entries_df.columns,
        "(tfidf - mean) / scale AS z",
        "(0 - mean) / scale AS z_absent",
    )
