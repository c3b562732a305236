"""Range queries over closed intervals of an ordered key, without nested-loop joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillwort.operators.ranking import max_with_ties
from quillwort.plans.numbering import add_running_totals
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import materialize

KEYS_PER_BLOCK = 4096


def max_weight_ranges(
    df: DataFrame, key: str, weight_col: str, max_rows: int
) -> DataFrame:
    """Return all maximum-weight ranges ``(low, high, <weight_col>)`` of at most ``max_rows`` rows.

    Both endpoints are keys in ``df``. A range spans at most ``max_rows`` distinct keys, so each
    block of keys only needs to overlap the next by that many, and the work is linear.
    """
    by_key = (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(
            F.count("*").alias("size"),
            F.coalesce(F.sum(weight_col), F.lit(0)).alias("weight"),
        )
    )
    amounts = {"at": F.lit(1), "size_to": F.col("size"), "weight_to": F.col("weight")}
    block_size = max(KEYS_PER_BLOCK, max_rows)
    # Replicate the first max_rows keys of each block into the previous block.
    block_ids = F.array_distinct(
        F.expr(f"array(at div {block_size}, (at - {max_rows}) div {block_size})")
    )
    blocks = add_running_totals(by_key, ["key"], amounts).withColumn(
        "block", F.explode(block_ids)
    )
    lookahead = (
        Window.partitionBy("block").orderBy("at").rowsBetween(0, max(max_rows - 1, 0))
    )
    candidate_ends = F.collect_list(F.struct("key", "size_to", "weight_to")).over(
        lookahead
    )
    ranges = (
        blocks.withColumn("ends", candidate_ends)
        .filter(f"block = at div {block_size}")
        .withColumn("last", F.explode("ends"))
        .filter(f"last.size_to - size_to + size <= {max_rows}")
        .withColumn("total", F.expr("last.weight_to - weight_to + weight"))
        .selectExpr("key AS low", "last.key AS high", "total")
    )
    return max_with_ties(ranges, "total").withColumnRenamed("total", weight_col)


def interval_totals(
    intervals: DataFrame,
    low: str,
    high: str,
    points: DataFrame,
    key: str,
    amounts: Sequence[str],
) -> DataFrame:
    """Add to each closed interval the sums of ``amounts`` over the points whose key lies in it.

    Each sum is the difference of two prefix sums, so points are never joined to intervals and
    overlapping intervals cost no more than disjoint ones. An interval that is reversed or has a
    null endpoint is treated as empty.
    """
    endpoints = intervals.select(F.explode(F.array(low, high)).alias(key))
    by_key = (
        points.select(key, *amounts)
        .unionByName(endpoints, allowMissingColumns=True)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amounts))
    )
    totals = materialize(
        add_running_totals(by_key, [key], {f"_to_{a}": F.col(a) for a in amounts})
    )
    exclusive = F.struct(
        *((F.col(f"_to_{name}") - F.col(name)).alias(name) for name in amounts)
    )
    inclusive = F.struct(*(F.col(f"_to_{name}").alias(name) for name in amounts))
    joined = intervals
    for bound, total in (
        (low, exclusive.alias("_below")),
        (high, inclusive.alias("_through")),
    ):
        joined = lookup_join(
            joined, totals.select(F.col(key).alias(bound), total), bound, "left"
        )
    sums = [
        F.when(
            F.col(low) <= F.col(high), F.col("_through")[name] - F.col("_below")[name]
        )
        .otherwise(0)
        .alias(name)
        for name in amounts
    ]
    return joined.select(*intervals.columns, *sums)
