"""Exactly-once table sinks for streaming queries that process all available input and stop.

Each query stores its checkpoint and output table in one directory. Rerunning with that directory
resumes from the checkpoint, whether the previous run succeeded or failed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from quillwort.plans.sizing import get_total_cores
from quillwort.plans.workspace import default_settings, is_local, make_unique_name
from quillwort.sources.filesystem import CommitLog

MAX_UNMERGED_PARTS = 16

# State never expires, so it must stay off the JVM heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamTable:
    """A Parquet sink that upserts micro-batches if it has a key and appends them otherwise.

    The table is merge-on-read: each batch writes only its own rows, and readers take the latest
    record per key. When a tier exceeds ``MAX_UNMERGED_PARTS`` parts, they are compacted into one
    part in the next tier. Parts per commit and write amplification therefore grow logarithmically
    with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._log = CommitLog(spark, path)
        self._done = self._log.latest() or {"batch": -1, "parts": []}

    @property
    def last_batch(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self._done["batch"]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merge(self._done["parts"]).drop("_batch")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping the write if it is already committed."""
        if batch_id <= self._done["batch"]:
            # A replayed batch must still be computed, or the state store would miss its updates.
            rows.write.format("noop").mode("append").save()
            return
        batch_df = rows.withColumn("_batch", F.expr(f"{batch_id}L"))
        parts = [*self._done["parts"], self._write(batch_df)]
        tiers = [*self._done.get("tiers", [0] * (len(parts) - 1)), 0]
        while (n_tier_parts := tiers.count(tiers[-1])) > MAX_UNMERGED_PARTS:
            parts[-n_tier_parts:] = [self._write(self._merge(parts[-n_tier_parts:]))]
            tiers[-n_tier_parts:] = [tiers[-1] + 1]
        record = {"batch": batch_id, "parts": parts, "tiers": tiers}
        self._log.commit(batch_id, record)
        self._done = record

    def _write(self, rows: DataFrame) -> str:
        part = make_unique_name("rows")
        rows.write.parquet(f"{self._path}/{part}")
        return part

    def _merge(self, parts: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, StructField("_batch", LongType())])
        rows = self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{p}" for p in parts)
        )
        if not self._key or len(parts) <= 1:
            return rows
        latest_record = F.max_by(F.struct(*rows.columns), "_batch").alias("_latest")
        return rows.groupBy(*self._key).agg(latest_record).select("_latest.*")


def upsert_stream(aggregates: DataFrame, key: Sequence[str], folder: str) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into a table, and return the table."""
    spark = aggregates.sparkSession
    table = StreamTable(spark, f"{folder}/table", aggregates.schema, key)
    _run(
        spark,
        aggregates.writeStream.outputMode("update").foreachBatch(table.write_batch),
        folder,
    )
    return table.read()


def append_stream(rows: DataFrame, folder: str) -> DataFrame:
    """Append the rows of a stateless stream to a table, and return the table."""
    spark, path = rows.sparkSession, f"{folder}/table"
    _run(spark, rows.writeStream.format("parquet").option("path", path), folder)
    return spark.read.schema(rows.schema).parquet(path)


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    folder: str,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table, and return it."""
    table = StreamTable(
        stream.sparkSession, f"{folder}/table", StructType.fromDDL(schema)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write_batch(transform(batch_df), batch_id)

    _run(stream.sparkSession, stream.writeStream.foreachBatch(write_batch), folder)
    return table.read()


def _run(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    writer = writer.option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True
    )
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(get_total_cores(spark))
    with default_settings(spark, defaults):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
