"""Read and write small files on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quillwort.plans.workspace import make_unique_name


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._files.exists(self._to_path(self._root, name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        statuses = self._files.globStatus(self._to_path(self._root, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a new JSON file."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._to_path(self._root, make_unique_name("_draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self._publish(temp_path, name)

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write a new Parquet table to a temporary path and rename it once complete."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = f"{self.path}/{make_unique_name('draft')}"
        df.write.parquet(temp_path)
        self._publish(self._to_path(temp_path), name)

    def read_json(self, name: str) -> Any:
        """Read a file written by :meth:`write_json`."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, temp_path: Any, name: str) -> None:
        if not self._files.rename(temp_path, self._to_path(self._root, name)):
            raise OSError(f"could not publish {self.path}/{name}")


class CommitLog:
    """A numbered log of completed steps, used to resume an interrupted job.

    Data is first written under a unique name and becomes visible only once a commit references it.
    Output from a failed attempt therefore needs no cleanup and is never mistaken for complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._records = HadoopDirectory(spark, f"{path}/commits")

    def commit(self, step: int, record: dict[str, Any]) -> None:
        """Write the commit record that marks ``step`` as complete."""
        self._records.write_json(f"{step:012d}.json", record)

    def read(self, step: int) -> dict[str, Any]:
        """Read the commit record for ``step``."""
        return self._records.read_json(f"{step:012d}.json")

    def latest(
        self, expected_run: dict[str, Any] | None = None
    ) -> dict[str, Any] | None:
        """Return the latest commit record, if any. Its ``run`` must equal ``expected_run``."""
        name = self._records.last_match("*.json")
        record = self._records.read_json(name) if name else None
        if record and record.get("run") != expected_run:
            raise ValueError(
                f"{self._records.path} was written for {record.get('run')}, not for {expected_run}"
            )
        return record

    def commit_table(self, step: int, df: DataFrame) -> None:
        """Write and commit ``df`` for ``step``, unless that step is already the latest commit."""
        if (self.latest() or {}).get("number") != step:
            name = make_unique_name("table")
            df.write.parquet(f"{self._path}/{name}")
            self.commit(step, {"number": step, "table": name})

    def latest_table(self) -> DataFrame | None:
        """Read the latest table written by :meth:`commit_table`, if any."""
        record = self.latest()
        return (
            self._spark.read.parquet(f"{self._path}/{record['table']}")
            if record
            else None
        )
