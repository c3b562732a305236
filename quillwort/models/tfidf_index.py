"""A persistent TF-IDF index that matches a full refit as documents are inserted and deleted.

Any update can change which words are in the dictionary, and changes every weight. The index
therefore stores each document's bag of words, which is independent of the dictionary, and computes
weights on read. An update writes only its own inserts or tombstones, plus the vocabulary totals.
"""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.models.tfidf import DICTIONARY_SIZE, TfidfModel, corpus_counts
from quillwort.operators.relational import semi_join
from quillwort.plans.semi_joins import anti_join_by_key
from quillwort.plans.workspace import materialize_and_count, store, make_unique_name
from quillwort.sources.filesystem import CommitLog

# The ``entry`` key includes the version that inserted a line, so a deleted line can be reinserted.
_BAG_SCHEMA = (
    "entry struct<change: int, line_id: bigint>, doc_id string, words array<string>"
)
_TOTALS_SCHEMA = "word string, n bigint, df bigint"


class TfidfIndex:
    """A snapshot of the documents ``(line_id, doc_id, words)`` at a path, as of the latest commit.

    Each update commits atomically and returns the new snapshot; this object keeps reading the
    version it opened. Concurrent writers are not supported. ``size`` sets the dictionary size and
    applies only to a new index.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = DICTIONARY_SIZE):
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path)
        initial_version = {
            "change": 0,
            "size": size,
            "added": [],
            "withdrawn": [],
            "totals": [],
        }
        self._version = self._log.latest() or initial_version

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._version["change"] > 0

    @cached_property
    def model(self) -> TfidfModel:
        """The TF-IDF model, equivalent to one fitted on the currently indexed documents."""
        if not self.exists:
            raise FileNotFoundError(f"there is no index at {self._path}")
        return TfidfModel(
            self._spark.read.parquet(f"{self._path}/{self._version['dictionary']}")
        )

    def documents(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return the indexed documents with sorted words, optionally filtered by ``doc_id``."""
        return self._held(ids_df).select("entry.line_id", "doc_id", "words")

    def add(self, documents_df: DataFrame) -> "TfidfIndex":
        """Insert the lines that are not indexed yet, reading only the ids of existing documents."""
        existing_ids_df = self._held(columns=("entry",)).select("entry.line_id")
        bags_df = documents_df.select(
            "line_id", "doc_id", F.sort_array("words").alias("words")
        )
        new_df = bags_df.groupBy("line_id").agg(
            F.min(F.struct("doc_id", "words")).alias("bag")
        )
        entry_expr = f"struct({self._version['change'] + 1} AS change, bigint(line_id) AS line_id) entry"
        new_df = new_df.join(existing_ids_df, "line_id", "left_anti").selectExpr(
            entry_expr, "bag.*"
        )
        return self._change("added", new_df.sortWithinPartitions("doc_id"), sign=1)

    def withdraw(self, ids_df: DataFrame) -> "TfidfIndex":
        """Delete every document whose ``doc_id`` is in ``ids_df``. Unknown ids are ignored."""
        return self._change("withdrawn", self._held(ids_df), sign=-1)

    def compact(self) -> "TfidfIndex":
        """Rewrite the indexed documents as one table sorted by id, to speed up later lookups."""
        sorted_df = self._held().orderBy("doc_id", "entry")
        return self._commit(added=[self._write("added", sorted_df)], withdrawn=[])

    def _held(
        self, ids_df: DataFrame | None = None, columns: tuple[str, ...] = ("*",)
    ) -> DataFrame:
        bags_df = self._read(self._version["added"], _BAG_SCHEMA).select(*columns)
        bags_df = bags_df if ids_df is None else semi_join(bags_df, ids_df, "doc_id")
        tombstones = self._version["withdrawn"]
        return (
            anti_join_by_key(
                bags_df, self._read(tombstones, _BAG_SCHEMA).select("entry"), "entry"
            )
            if tombstones
            else bags_df
        )

    def _change(self, change_type: str, bags_df: DataFrame, sign: int) -> "TfidfIndex":
        table_name = make_unique_name(change_type)
        bags_df, n_bags = materialize_and_count(bags_df, f"{self._path}/{table_name}")
        if self.exists and not n_bags:
            return self
        deltas_df = corpus_counts(bags_df).selectExpr(
            "word", f"{sign} * n", f"{sign} * df"
        )
        by_word = (
            self._read(self._version["totals"], _TOTALS_SCHEMA)
            .union(deltas_df)
            .groupBy("word")
        )
        totals_df = by_word.agg(F.sum("n").alias("n"), F.sum("df").alias("df"))
        totals_tables = [self._write("totals", totals_df.filter("df > 0"))]
        model = TfidfModel.from_counts(
            self._read(totals_tables, _TOTALS_SCHEMA), self._version["size"]
        )
        tables = {
            change_type: [*self._version[change_type], table_name],
            "totals": totals_tables,
        }
        return self._commit(
            dictionary=self._write("dictionary", model.dictionary), **tables
        )

    def _commit(self, **tables: Any) -> "TfidfIndex":
        next_version = self._version["change"] + 1
        self._log.commit(
            next_version, self._version | tables | {"change": next_version}
        )
        return TfidfIndex(self._spark, self._path)

    def _write(self, prefix: str, df: DataFrame) -> str:
        store(df, f"{self._path}/{(table_name := make_unique_name(prefix))}")
        return table_name

    def _read(self, table_names: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{name}" for name in table_names)
        )
