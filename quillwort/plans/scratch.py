"""Temporary tables whose storage can be freed as soon as they are no longer needed."""

from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.plans.workspace import (
    default_settings,
    materialize_and_measure,
    make_unique_path,
    store,
)

# Delete a write's shuffle files when it finishes, rather than at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Context manager that writes each temporary table to a new directory and deletes it on exit.

    It only deletes directories that it created. Use :meth:`keep` for results that must outlive the
    ``with`` block. All writes use ``settings`` as defaults, which the session's config overrides.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, str] | None = None):
        self._spark = spark
        self._settings = {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the shared directory and read them back, truncating their lineage."""
        return self.store_and_measure(rows)[0]

    def store_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """:meth:`store` the rows and count them in the same pass."""
        stored_df, metrics = self.store_and_measure(rows, n=F.count("*"))
        return stored_df, metrics["n"]

    def store_and_measure(
        self, rows: DataFrame, /, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """:meth:`store` the rows and compute aggregate metrics in the same pass."""
        path = make_unique_path(self._spark, "scratch")
        with default_settings(self._spark, self._settings):
            if metric_exprs:
                stored_df, metrics = materialize_and_measure(rows, path, **metric_exprs)
            else:
                stored_df, metrics = store(rows, path), {}
        self._folders[stored_df] = path
        return stored_df, metrics

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store a result that is not deleted when the context exits."""
        with default_settings(self._spark, self._settings):
            return store(rows)

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of stored DataFrames, which must not be read again."""
        hadoop_path_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        for df in dfs:
            path = hadoop_path_cls(self._folders.pop(df))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
