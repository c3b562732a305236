"""Typed Parquet tables in the session catalog that support loads, updates and deletes."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quillwort.plans.workspace import make_unique_name
from quillwort.sources.filesystem import CommitLog


@dataclass(frozen=True)
class VersionedTable:
    """An external copy-on-write table whose versions are subdirectories of ``folder``.

    Parquet files are immutable, so a change writes a new version and then updates the table's
    location in the catalog. Failed writes and in-flight readers both keep the old version. A commit
    log in ``folder`` also tracks the current version, for sessions without a persistent catalog.
    """

    spark: SparkSession
    name: str
    folder: str
    columns: str

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.table(self.name)

    def insert(self, rows: DataFrame) -> None:
        """Append ``rows`` by column name, using default values for missing columns."""
        self.spark.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=rows
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        location = f"{self.folder}/{make_unique_name('version')}"
        rows.to(self.read().schema).write.parquet(location)
        self.publish(location)

    def publish(self, location: str) -> None:
        """Make the Parquet files already written to ``location`` the current version."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(location)}"
        )
        self.spark.catalog.refreshTable(self.name)
        self.record(location)

    def record(self, location: str) -> None:
        """Record ``location`` as the current version in the table's commit log."""
        commit_log = CommitLog(self.spark, self.folder)
        number = (commit_log.latest() or {"number": 0})["number"] + 1
        commit_log.commit(
            number, {"number": number, "location": location, "columns": self.columns}
        )


class Database:
    """A catalog namespace whose tables are stored under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = folder
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(folder)}"
        )

    def create_table(self, name: str, schema: str) -> VersionedTable:
        """Create an empty table, dropping any external table of that name but keeping its files."""
        table = self._table(name, schema)
        if self.spark.catalog.tableExists(table.name):
            if self.spark.catalog.getTable(table.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table.name} is not external: dropping it would delete its data"
                )
            self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
        location = f"{table.folder}/{make_unique_name('version')}"
        self._register(table, location)
        table.record(location)
        return table

    def open_table(self, name: str) -> VersionedTable:
        """Open an existing Parquet table, which must not be partitioned or bucketed.

        If it is missing from the catalog, it is registered from its commit log under ``folder``.
        Tables created by this class keep their directory; others write new versions under
        ``folder``.
        """
        if not self.spark.catalog.tableExists(
            f"{self.name}.{_validate_identifier(name)}"
        ):
            commit = CommitLog(self.spark, f"{self.folder}/{name}").latest()
            if not commit:
                raise LookupError(
                    f"neither {self.name} nor {self.folder} has a table {name}"
                )
            self._register(self._table(name, commit["columns"]), commit["location"])
        table = self._table(
            name, self.spark.table(f"{self.name}.{name}").schema.toDDL()
        )
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table.name} AS JSON").first()[0]
        )
        is_partitioned_or_bucketed = (
            "partition_columns" in metadata or "num_buckets" in metadata
        )
        if (
            metadata.get("provider", "").lower() != "parquet"
            or is_partitioned_or_bucketed
        ):
            raise ValueError(f"{table.name} is not a plain Parquet table")
        parent_dir, _, basename = metadata["location"].rpartition("/")
        return (
            replace(table, folder=parent_dir)
            if basename.startswith("version-")
            else table
        )

    def load_table(self, name: str, rows: DataFrame) -> VersionedTable:
        """Create a table with the schema of ``rows`` and insert them."""
        table = self.create_table(
            name, ", ".join(f"`{c}` {dtype}" for c, dtype in rows.dtypes)
        )
        table.insert(rows)
        return table

    def table_names(self) -> list[str]:
        """Return the names of the non-temporary tables in alphabetical order."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def _table(self, name: str, schema: str) -> VersionedTable:
        qualified_name = f"{self.name}.{_validate_identifier(name)}"
        return VersionedTable(
            self.spark, qualified_name, f"{self.folder}/{name}", schema
        )

    def _register(self, table: VersionedTable, location: str) -> None:
        storage_clause = f"USING parquet LOCATION {_quote_sql_string(location)}"
        self.spark.sql(f"CREATE TABLE {table.name} ({table.columns}) {storage_clause}")


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
