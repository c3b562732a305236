"""Word statistics for documents with a ``words`` array column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m counters has a count error of at most this factor * total / m.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_FAN_IN = 64


def word_counts(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Return each ``word`` with its occurrence count ``n`` and document frequency ``df``.

    A single aggregation computes both without shuffling document ids, so this also works on a
    streaming DataFrame. If ``group_cols`` are given, words are counted separately for each group.
    """
    exploded = documents.selectExpr(
        *group_cols,
        "size(words) AS size",
        "posexplode(concat(words, array_distinct(words))) AS (at, word)",
    )
    return exploded.groupBy(*group_cols, "word").agg(
        F.expr("count_if(at < size) AS n"), F.expr("count_if(at >= size) AS df")
    )


def estimate_frequent_words(documents: DataFrame, min_support: float) -> DataFrame:
    """Return ``word`` and ``n_estimate`` for frequent words, using a bounded-memory sketch.

    Every word with a relative frequency of at least ``min_support`` is reported, and none below
    half of that. Each estimate is off by at most ``min_support / 4`` times the total word count.
    """
    n_counters = math.ceil(4 * SKETCH_ERROR_FACTOR / min_support)
    merge_group = F.spark_partition_id() % SKETCH_MERGE_FAN_IN
    return (
        documents.select(
            merge_group.alias("branch"), F.explode_outer("words").alias("word")
        )
        .filter("word IS NOT NULL")
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters}) sketch"),
            F.count("*").alias("n"),
        )
        # Without a grouping key, approx_top_k_combine fails on a partition that has no sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))"
        )
        .filter(F.col("count") >= F.col("n") * (0.75 * min_support))
        .selectExpr("item AS word", "count AS n_estimate")
    )
