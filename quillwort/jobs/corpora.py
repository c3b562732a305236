"""Parsing jobs for the text corpora in ``corpus_lines``, which holds one document per line."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.text import words
from quillwort.operators.user_rules import (
    TableRule,
    explode_with_table_function,
    register_table_function,
)
from quillwort.plans.sizing import spread
from quillwort.sources.formats import parse_documents
from quillwort.sources.tables import TableSource, read_table

DIALECT_BY_CORPUS = {
    "abstracts": "bare",
    "train": "tabbed",
    "test": "tabbed",
    "news": "linked",
}

WORD_POSITIONS_SQL = (
    "SELECT pos, lower(col) FROM posexplode(regexp_extract_all(text, '[A-Za-z]+', 0))"
)


def corpus_parse_documents(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the ID, text and word count of each tagged document, skipping all other lines."""
    corpus_dfs = (
        read_table(spark, source, "corpus_lines", corpus=name)
        for name in DIALECT_BY_CORPUS
    )
    parsed_df = reduce(DataFrame.union, map(documents, corpus_dfs, DIALECT_BY_CORPUS))
    return parsed_df.select(
        "line_id", "corpus", "doc_id", "text", F.size("words").alias("n_words")
    )


def query_word_positions(
    spark: SparkSession,
    source: TableSource,
    *,
    rule: TableRule = WORD_POSITIONS_SQL,
    rule_name: str = "words_in_order",
    rule_columns: str = "pos int, word string",
) -> DataFrame:
    """Explode each query with a named table function, by default into (position, word) rows."""
    register_table_function(spark, rule_name, rule, rule_columns)
    queries = corpus_lines(
        read_table(spark, source, "corpus_lines", corpus="queries"), "queries"
    )
    return explode_with_table_function(
        queries.selectExpr("line_id AS query_id", "line"), "line", rule_name
    )


def corpus_lines(lines: DataFrame, corpus: str) -> DataFrame:
    """Filter a batch or streaming DataFrame to the lines of one corpus."""
    filtered_df = lines.filter(F.col("corpus") == corpus)
    return filtered_df if filtered_df.isStreaming else spread(filtered_df, "line_id")


def documents(lines: DataFrame, corpus: str) -> DataFrame:
    """Parse one tagged corpus into documents with ``doc_id``, ``text`` and ``words`` columns."""
    parsed_df = parse_documents(corpus_lines(lines, corpus), DIALECT_BY_CORPUS[corpus])
    return parsed_df.withColumn("words", words("text"))
