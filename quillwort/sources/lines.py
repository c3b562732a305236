"""Read text files as DataFrames of lines and parse the lines into typed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillwort.functions.text import remove_non_ascii, matches, anchor_pattern

# Validation regex for each field type in a dirty CSV file.
FIELD_PATTERNS = {
    "string": "[^,]*",
    "int": r" *-?\d{1,9} *",
    "bigint": r" *-?\d{1,18} *",
    "decimal(18,2)": r" *-?\d{1,12}(?:[.]\d{1,2})? *",
}
# Bit width of the path hash that starts a file's id range. Fallback ranges lie above hashed ones.
HASHED_ID_BITS = 62
FIRST_FALLBACK_ID = 3 << 61

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_filter: Column | None = None,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Read text files or directories into one ``(line_id, folder, file_name, line)`` row per line.

    ``file_filter`` is a predicate on ``folder`` and ``file_name``; excluded files are never opened.
    ``line_id`` is unique and increases within a file, regardless of how the file is split. It
    starts at the file's ``first_id`` in ``ranges``, which defaults to :func:`assign_id_ranges`.
    Computing it takes an extra pass to count lines per split, which Spark skips if it is unused.
    """
    lines = _scan(spark, paths).filter(
        F.lit(True) if file_filter is None else file_filter
    )
    lines = lines.withColumn("row", F.monotonically_increasing_id())

    # One row per split, so the windows and the broadcast are no larger than the scan's split list.
    splits = lines.groupBy(_FILE_SPLIT_COLUMNS).agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    file_stats = splits.groupBy("file_path").agg(
        F.sum("n").alias("n_lines"),
        F.collect_list(F.struct("file_block_start", "first", "n")).alias("splits"),
    )
    if ranges is None:
        file_stats = assign_id_ranges(
            file_stats.withColumn("first_id", F.lit(None).cast("long"))
        )
    else:
        file_stats = file_stats.join(
            ranges.select("file_path", "first_id"), "file_path"
        )
    running_total = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = file_stats.select("file_path", "first_id", F.inline("splits"))
    offsets = offsets.withColumn(
        "offset", running_total + F.expr("first_id - n - first")
    )
    # Grouping again tells the optimizer that the join keys are unique, so it can drop the join.
    offsets = offsets.groupBy(_FILE_SPLIT_COLUMNS).agg(F.min("offset").alias("offset"))
    joined_df = lines.join(F.broadcast(offsets), _FILE_SPLIT_COLUMNS, "left")
    return joined_df.selectExpr(
        "row + offset AS line_id", "folder", "file_name", "line"
    )


def count_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return ``file_path`` and ``n_lines`` for each non-empty file."""
    return _scan(spark, paths).groupBy("file_path").agg(F.count("*").alias("n_lines"))


def assign_id_ranges(files: DataFrame) -> DataFrame:
    """Assign non-overlapping id ranges to files ``(file_path, n_lines)`` with a null ``first_id``.

    A range starts at the hash of the file's path, so ids are stable regardless of which other files
    are read. A file gets the next fallback range only if its hashed range would overlap another.
    """
    path_hash = F.shiftrightunsigned(F.xxhash64("file_path"), 64 - HASHED_ID_BITS)
    start = F.coalesce("first_id", path_hash)
    size = F.col("n_lines")
    end = start + size
    window = Window.orderBy(start, "file_path")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overlaps = (F.max(end).over(preceding_rows) > start) | (
        F.lead(start).over(window) < end
    )
    flagged_df = files.withColumn(
        "_moved", F.when(F.isnull("first_id") & overlaps, size)
    )
    fallback_base = F.greatest(F.max(end).over(all_rows), F.lit(FIRST_FALLBACK_ID))
    fallback_start = fallback_base + F.sum("_moved").over(window) - F.col("_moved")
    return flagged_df.withColumn("first_id", F.coalesce(fallback_start, start)).drop(
        "_moved"
    )


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    lines = spark.read.text(paths, recursiveFileLookup=True)
    return lines.select(
        *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS), *get_line_columns()
    )


def get_line_columns() -> list[Column]:
    """Return ``folder``, ``file_name`` and ``line`` columns for a batch or streaming text scan."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return [
        F.substring_index(F.substring_index(path, "/", -2), "/", 1).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("value").alias("line"),
    ]


def parse_lines_by_regex(lines: DataFrame, pattern: str, schema: str) -> DataFrame:
    """Replace ``line`` with the capture groups of ``pattern``, cast according to ``schema``.

    Lines that do not fully match are dropped. Values that fail to cast become null.
    """
    fields = [
        F.regexp_extract("line", anchor_pattern(pattern), group)
        .try_cast(f.dataType)
        .alias(f.name)
        for group, f in enumerate(StructType.fromDDL(schema), start=1)
    ]
    return lines.filter(matches("line", pattern)).select("*", *fields).drop("line")


def parse_dirty_csv(lines: DataFrame, schema: str) -> DataFrame:
    """Strip non-ASCII characters and parse the lines that match ``schema`` into typed columns.

    Every comma is a delimiter, quoting is not supported and strings are not trimmed. Header rows,
    including repeated ones, fail numeric validation like any other malformed line. Spark's
    ``DROPMALFORMED`` mode is no substitute, since it validates only the columns a query reads.
    """
    struct = StructType.fromDDL(schema)
    fields = [
        f"try_cast(get(fields, {i}) AS {f.dataType.simpleString()}) AS `{f.name}`"
        for i, f in enumerate(struct)
    ]
    valid_df = lines.filter(matches_csv_schema(schema))
    return valid_df.select(
        F.split(remove_non_ascii("line"), ",").alias("fields")
    ).selectExpr(*fields)


def matches_csv_schema(schema: str) -> Column:
    """Return a predicate that is true if :func:`parse_dirty_csv` would keep the ``line``."""
    patterns = (
        FIELD_PATTERNS[f.dataType.simpleString()] for f in StructType.fromDDL(schema)
    )
    return matches(remove_non_ascii("line"), ",".join(patterns))


def label_by_file(
    lines: DataFrame, labels: Mapping[str, int | str], label_col: str
) -> DataFrame:
    """Keep lines from the files in ``labels`` and add each file's label as ``label_col``."""
    label_map = F.create_map(
        *(F.lit(part) for entry in labels.items() for part in entry)
    )
    filtered_df = lines.filter(F.col("file_name").isin(list(labels)))
    return filtered_df.withColumn(label_col, F.try_element_at(label_map, "file_name"))
