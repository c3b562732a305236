"""Incrementally ingest raw text files exactly once, with globally unique line ids.

A persisted *manifest* assigns each file a micro-batch and an id range before any of its lines are
processed. Each batch is then a regular splittable file scan, so no task holds a whole file, and a
batch retried after a failure produces the same lines with the same ids.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillwort.plans.workspace import store
from quillwort.sources import tables
from quillwort.sources.lines import count_lines, read_lines, assign_id_ranges
from quillwort.streaming.sinks import StreamTable

_MANIFEST_SCHEMA = "file_path string, n_lines bigint, first_id bigint, batch bigint"


def append_text_files(
    spark: SparkSession,
    source: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output_dir: str,
) -> DataFrame:
    """Apply ``transform`` to the lines of new files, append the result to a table, and return it.

    The manifest and the table are stored in ``output_dir``. Files must not change after arrival.
    """
    manifest = StreamTable(
        spark, f"{output_dir}/manifest", StructType.fromDDL(_MANIFEST_SCHEMA)
    )
    table = StreamTable(spark, f"{output_dir}/table", StructType.fromDDL(schema))
    listing = spark.read.load(
        f"{source}/{name}", "binaryFile", recursiveFileLookup=True
    )
    source_files = store(listing.select("_metadata.file_path"))
    while manifest.last_batch > table.last_batch or _register_next_batch(
        source_files, manifest
    ):
        batch_id = table.last_batch + 1
        files = manifest.read().filter(F.col("batch") == batch_id)
        lines = tables.to_line_table(
            read_lines(spark, _get_escaped_paths(files), ranges=files), name
        )
        table.write_batch(transform(lines), batch_id)
    return table.read()


def _register_next_batch(source_files: DataFrame, manifest: StreamTable) -> bool:
    """Add the next batch of new files to the manifest. Return False if there are none."""
    registered_files = manifest.read()
    batch_id = manifest.last_batch + 1
    pending_files = source_files.join(registered_files, "file_path", "left_anti")
    batch_files = store(
        pending_files.orderBy("file_path").limit(tables.FILES_PER_BATCH)
    )
    if paths := _get_escaped_paths(batch_files):
        line_counts = batch_files.join(
            count_lines(source_files.sparkSession, paths), "file_path", "left"
        ).fillna(0)
        entries = registered_files.union(
            line_counts.selectExpr("*", "NULL", f"{batch_id}L")
        )
        manifest.write_batch(
            assign_id_ranges(entries).filter(F.col("batch") == batch_id), batch_id
        )
    return bool(paths)


def _get_escaped_paths(files: DataFrame) -> list[str]:
    """Collect a batch's file paths, URL-decoded and with glob metacharacters escaped."""
    paths = (unquote(row.file_path) for row in files.select("file_path").collect())
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
