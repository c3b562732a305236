"""Jobs that aggregate topic model counts by document, topic and word."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.arrays import binarize, nonzero_indices, shares
from quillwort.operators.cooccurrence import pair_counts
from quillwort.operators.count_arrays import (
    Slice,
    dense_vector,
    in_slice,
    marginal,
    slice_totals,
)
from quillwort.operators.ranking import argmax_per_group
from quillwort.operators.user_rules import GroupRule, aggregate_position_totals
from quillwort.sources.tables import TableSource, read_table

N_TOPICS = 100
SLICES = {
    "doc_topic": {"doc_id": 18, "topic": 17},
    "doc_topic_range": {"doc_id": 18, "topic": range(17, 46)},
    "all": {},
    "topic": {"topic": 17},
    "topic_list": {"topic": [17, 23]},
    "even_topics": {"topic": range(0, N_TOPICS, 2)},
}


def topic_slice_totals(
    spark: SparkSession, source: TableSource, *, slices: Mapping[str, Slice] = SLICES
) -> DataFrame:
    """Sum the counts in each slice: a single index, range, index list, stride or the full table."""
    return slice_totals(read_table(spark, source, "topic_counts"), slices)


def topic_word_counts(
    spark: SparkSession, source: TableSource, *, topic: int = 15
) -> DataFrame:
    """Return the non-zero word counts for one topic, summed over all documents."""
    counts_df = read_table(spark, source, "topic_counts")
    return marginal(counts_df, ["word"], topic=topic).filter("total != 0")


def word_dominant_topic(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the topic with the highest total count for each word."""
    totals = marginal(read_table(spark, source, "topic_counts"), ["topic", "word"])
    return argmax_per_group(totals, ["word"], "topic", "total")


def topic_peak_word(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each topic's most frequent word across all documents."""
    totals = marginal(read_table(spark, source, "topic_counts"), ["topic", "word"])
    return argmax_per_group(totals, ["topic"], "word", "total")


def doc_topic_vectors(
    spark: SparkSession, source: TableSource, *, fold: GroupRule | None = None
) -> DataFrame:
    """Aggregate each document into a topic vector, with its proportions and non-zero indices.

    ``fold(topic, n)`` is the aggregate function that builds the vector. The default builds a dense
    vector of counts.
    """
    counts_df = read_table(spark, source, "topic_counts").filter(
        in_slice({"topic": range(N_TOPICS)})
    )
    fold = fold or partial(dense_vector, size=N_TOPICS)
    return aggregate_position_totals(
        counts_df, "doc_id", "topic", "n", fold, "counts"
    ).select(
        "*",
        shares("counts").alias("shares"),
        binarize("counts").alias("present"),
        nonzero_indices("counts").alias("nonzero_topics"),
    )


def word_cooccurrence(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the documents that contain each pair of words, regardless of topic."""
    counts_df = read_table(spark, source, "topic_counts").filter("n > 0")
    documents = counts_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("word")).alias("words")
    )
    return pair_counts(documents, "words")
