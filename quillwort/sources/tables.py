"""Batch and streaming readers for job input tables, with explicit schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillwort.sources.filesystem import HadoopDirectory
from quillwort.sources.lines import get_line_columns, read_lines

TableSource = str | Mapping[str, DataFrame]

SCHEMAS = {
    "sightings": "sight_id bigint, comname string, person string, loc_name string, sighted date",
    "flowers": "comname string, flow_id bigint, genus string, species string",
    "features": (
        "loc_name string, loc_id bigint, loc_class string, latitude int, longitude int, "
        "map_name string, elev int"
    ),
    "people": "person_id bigint, person string",
    "dump_lines": "line_id bigint, folder string, file_name string, line string",
    "prescription_lines": "line_id bigint, file_name string, line string",
    "sequence_lines": "line_id bigint, file_name string, line string",
    "corpus_lines": "line_id bigint, corpus string, line string",
    "journal_lines": "line_id bigint, folder string, file_name string, line string",
    "topic_counts": "doc_id bigint, topic int, word int, n bigint",
    "points": "point_id bigint, vec array<double>",
    "coin_trials": "draw_id bigint, bag string, flips int, heads int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

FILES_PER_BATCH = 1000


def read_table(
    spark: SparkSession, source: TableSource, name: str, **only: str | Sequence[str]
) -> DataFrame:
    """Read ``<source>/<name>.parquet``, or look up the table in a mapping of DataFrames.

    A ``*_lines`` table may instead be stored as raw text files under ``<source>/<name>/``. A line's
    ``folder`` or ``corpus`` is then the name of its file's parent directory. ``only`` filters on
    the values of those columns or of ``file_name``, and non-matching files are not read.
    """
    if isinstance(source, Mapping):
        return source[name].filter(_build_isin_filter(only))
    if is_raw_text(spark, source, name):
        file_filter = _build_isin_filter(
            {column.replace("corpus", "folder"): only[column] for column in only}
        )
        return to_line_table(read_lines(spark, f"{source}/{name}", file_filter), name)
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{source}/{name}.parquet")
        .filter(_build_isin_filter(only))
    )


def read_table_stream(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Read a table as a file stream; the streaming counterpart of :func:`read_table`.

    Raw text has no ``line_id``; use :mod:`quillwort.streaming.text_files` to assign one.
    """
    if isinstance(source, Mapping):
        return source[name]
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    # By default, the file source ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if is_raw_text(spark, source, name):
        text_stream = reader.text(f"{source}/{name}", recursiveFileLookup=True)
        return to_line_table(text_stream.select(*get_line_columns()), name)
    # The file source rejects a plain path to a single file; a glob works for a file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{source}/{{{name}.parquet}}")


def is_raw_text(spark: SparkSession, source: TableSource, name: str) -> bool:
    """Return whether the table is stored as text files rather than as Parquet or a DataFrame."""
    if isinstance(source, Mapping) or not name.endswith("_lines"):
        return False
    source_dir = HadoopDirectory(spark, str(source))
    return not source_dir.has(f"{name}.parquet") and source_dir.has(name)


def to_line_table(lines: DataFrame, name: str) -> DataFrame:
    """Project text lines onto the named table's schema, skipping columns that are absent."""
    lines = lines.withColumn("corpus", F.col("folder"))
    return lines.select(
        *(c for c in StructType.fromDDL(SCHEMAS[name]).names if c in lines.columns)
    )


def _build_isin_filter(filters: Mapping[str, str | Sequence[str]]) -> Column:
    allowed = {
        name: [v] if isinstance(v, str) else list(v) for name, v in filters.items()
    }
    return reduce(
        and_,
        (F.col(name).isin(values) for name, values in allowed.items()),
        F.lit(True),
    )
