"""Global and per-group top-k operators, all of which reduce the data before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based rank as the first column."""
    # The window is unpartitioned, but only processes the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank.

    For ``k`` up to 1000, Spark also applies the limit on the map side, so a skewed group shuffles
    only ``k`` rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def argmax_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, value_col: str
) -> DataFrame:
    """Return the item with the maximum value in each group, breaking ties by the smallest item."""
    top_rows = top_k_per_group(df, keys, [F.desc(value_col), item_col], 1)
    return top_rows.select(*keys, item_col, value_col)


def max_with_ties(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows where ``value_col`` equals its global maximum."""
    return df.filter(F.col(value_col) == df.select(F.max(value_col)).scalar())
