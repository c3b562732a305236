"""Word counts and the frequency dictionary of the news corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.text import split_on_spaces
from quillwort.jobs.corpora import corpus_lines, documents
from quillwort.models.tfidf import DICTIONARY_SIZE, TfidfModel
from quillwort.operators.ranking import top_k
from quillwort.operators.word_counts import estimate_frequent_words, word_counts
from quillwort.plans.workspace import resolve_output_dir
from quillwort.sources.reports import write_report
from quillwort.sources.tables import TableSource, read_table, read_table_stream
from quillwort.streaming.sinks import upsert_stream


def news_word_count_top(
    spark: SparkSession, source: TableSource, *, k: int = 200
) -> DataFrame:
    """Return the ``k`` most frequent space-separated raw tokens, including tags and punctuation."""
    lines = corpus_lines(_read_news_lines(spark, source), "news")
    tokens = lines.select(F.explode(split_on_spaces("line")).alias("token"))
    return top_k(
        tokens.groupBy("token").agg(F.count("*").alias("n")), [F.desc("n"), "token"], k
    )


def news_dictionary(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Index the most frequent words and write the (word, index) pairs as text."""
    news_docs = documents(_read_news_lines(spark, source), "news")
    dictionary = TfidfModel.fit(news_docs, size).dictionary
    write_report(
        dictionary.select("word", "idx"),
        resolve_output_dir(spark, output, "words"),
        ["idx"],
    )
    return dictionary.select("word", "idx", "n")


def news_frequent_words_approx(
    spark: SparkSession, source: TableSource, *, share: float = 0.001
) -> DataFrame:
    """Find words whose relative frequency reaches ``share``, counted with a fixed-size sketch."""
    return estimate_frequent_words(
        documents(_read_news_lines(spark, source), "news"), share
    )


def news_stream_word_counts(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Upsert each word's total count and document frequency as documents arrive.

    Rerunning with the same ``output`` processes only new files.
    """
    counts = word_counts(
        documents(read_table_stream(spark, source, "corpus_lines"), "news")
    )
    return upsert_stream(
        counts, ["word"], resolve_output_dir(spark, output, "word-counts")
    )


def _read_news_lines(spark: SparkSession, source: TableSource) -> DataFrame:
    return read_table(spark, source, "corpus_lines", corpus="news")
