"""TF-IDF vectorization over a dictionary of the most frequent words.

Term frequency is a word's count divided by the document's total count of dictionary words. Inverse
document frequency is ``ln(N / df)`` without smoothing, which is why MLlib's ``IDF`` is not used.
Vectors are sparse and not length-normalized. Documents are DataFrames with a ``words`` array
column, which each transform replaces with its output while preserving the other columns.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.functions.arrays import array_sum
from quillwort.operators.ranking import top_k
from quillwort.operators.word_counts import word_counts
from quillwort.plans.batches import (
    SparseRows,
    get_list_lengths,
    flatten_lists,
    to_list_array,
)
from quillwort.plans.sizing import create_df_from_columns
from quillwort.plans.workspace import materialize_and_measure

DICTIONARY_SIZE = 20_000
MAX_DICTIONARY_SIZE = 1_000_000


class TfidfModel:
    """A TF-IDF model backed by a ``dictionary (word, idx, n, df, n_documents, idf)``.

    The dictionary's size is bounded, so it is safe to broadcast.
    """

    def __init__(self, dictionary: DataFrame):
        self.dictionary = dictionary

    @classmethod
    def fit(cls, documents_df: DataFrame, size: int = DICTIONARY_SIZE) -> "TfidfModel":
        """Index the ``size`` most frequent words from 0 in one pass, breaking ties alphabetically."""
        return cls.from_counts(corpus_counts(documents_df), size)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, size: int = DICTIONARY_SIZE
    ) -> "TfidfModel":
        """Build the same model as :meth:`fit` from precomputed :func:`corpus_counts`."""
        if not 0 <= size <= MAX_DICTIONARY_SIZE:
            raise ValueError(
                f"a dictionary holds 0 to {MAX_DICTIONARY_SIZE} words, not {size}"
            )
        ranked_df = top_k(
            counts_df, [F.col("word") != "", F.desc("n"), "word"], size + 1
        )
        ranked_df, metrics = materialize_and_measure(ranked_df, documents=F.max("df"))
        dictionary = ranked_df.filter("word != ''").selectExpr(
            "word",
            "rank_no - 2 AS idx",
            "n",
            "df",
            f"{metrics['documents'] or 0}L AS n_documents",
        )
        return cls(dictionary.withColumn("idf", F.expr("ln(n_documents / df)")))

    def column(self, name: str) -> np.ndarray:
        """Return a dictionary column as a NumPy array, ordered by ``idx``."""
        return self._fetched[name].to_numpy()

    def lookup(self, words: Sequence[str]) -> DataFrame:
        """Return the ``idx`` of each given ``word``, or -1 if it is not in the dictionary."""
        words_df = create_df_from_columns(
            self.dictionary.sparkSession, "word string", words
        )
        joined_df = words_df.join(F.broadcast(self.dictionary), "word", "left")
        return joined_df.selectExpr("word", "coalesce(idx, -1) AS idx")

    def counts(self, documents_df: DataFrame) -> DataFrame:
        """Return each document's dictionary words as ascending ``indices`` and their ``counts``."""
        vector = F.unwrap_udt("_vector")
        return self._vectorizer.transform(documents_df).select(
            *documents_df.drop("words").columns,
            vector["indices"].alias("indices"),
            vector["values"].alias("counts"),
        )

    def entries(self, documents_df: DataFrame) -> DataFrame:
        """Return one row ``(idx, word, n, tf, tfidf)`` per document and dictionary word in it."""
        return self.explode(self.counts(documents_df))

    def explode(self, counts_df: DataFrame) -> DataFrame:
        """Explode the output of :meth:`counts` into the rows returned by :meth:`entries`."""
        other_cols = counts_df.drop("indices", "counts").columns
        return (
            counts_df.withColumn("_total", array_sum("counts"))
            .select(
                *other_cols,
                "_total",
                F.expr("inline(arrays_zip(indices, counts)) AS (idx, n)"),
            )
            .join(F.broadcast(self.dictionary.select("idx", "word", "idf")), "idx")
            .withColumn("tf", F.expr("n / _total"))
            .select(
                *other_cols,
                "idx",
                "word",
                F.expr("bigint(n) n"),
                "tf",
                F.expr("tf * idf tfidf"),
            )
        )

    def vectors(self, documents_df: DataFrame) -> DataFrame:
        """Return each document's TF-IDF vector as ascending ``indices`` and their ``weights``."""
        return self._weighed(documents_df).drop("counts")

    def spelled_out(self, documents_df: DataFrame) -> DataFrame:
        """Return :meth:`vectors` along with the ``counts`` and ``words`` of their entries."""
        vocabulary_bc = documents_df.sparkSession.sparkContext.broadcast(
            self._fetched["word"]
        )

        @F.arrow_udf("array<string>")
        def lookup_words(indices: pa.Array) -> pa.Array:
            words = vocabulary_bc.value.take(flatten_lists(indices)).combine_chunks()
            return to_list_array(words, get_list_lengths(indices))

        return self._weighed(documents_df).withColumn("words", lookup_words("indices"))

    def _weighed(self, documents_df: DataFrame) -> DataFrame:
        idf = self.column("idf")

        @F.arrow_udf("array<double>")
        def compute_tfidf(indices: pa.Array, counts: pa.Array) -> pa.Array:
            return to_list_array(
                tfidf_rows(indices, counts, idf).value, get_list_lengths(indices)
            )

        return self.counts(documents_df).withColumn(
            "weights", compute_tfidf("indices", "counts")
        )

    @cached_property
    def _fetched(self) -> pa.Table:
        return self.dictionary.toArrow().sort_by("idx")

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        # Avoid from_vocabulary(), which makes one JVM call per word and takes seconds.
        jvm = self.dictionary.sparkSession._jvm
        vocabulary = jvm.java.util.regex.Pattern.compile("\n").split(
            "\n".join(self.column("word"))
        )
        java_model = getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(
            vocabulary
        )
        vectorizer = CountVectorizerModel(java_model)
        return vectorizer.setInputCol("words").setOutputCol("_vector")


def corpus_counts(documents_df: DataFrame) -> DataFrame:
    """Return the total count ``n`` and document frequency ``df`` of each ``word``.

    An empty string is appended to every document as a sentinel, so its ``df`` is the document count.
    """
    return word_counts(documents_df.select(F.array_append("words", "").alias("words")))


def tfidf_rows(indices: pa.Array, counts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute the sparse TF-IDF matrix for a batch of :meth:`TfidfModel.counts` output."""
    rows = SparseRows.from_lists(indices, counts)
    return rows._replace(
        value=rows.value / rows.row_sums(rows.value)[rows.row] * idf[rows.column]
    )
