"""Screen DNA samples for bacterial contamination using their nearest reference sequences."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.operators.neighbours.sequence_hashing import classify_by_hashing
from quillwort.operators.neighbours.sequences import ReferencePanel
from quillwort.plans.sizing import spread
from quillwort.plans.workspace import materialize_and_measure, resolve_output_dir
from quillwort.sources.filesystem import HadoopDirectory
from quillwort.sources.formats import parse_sequences
from quillwort.sources.lines import label_by_file
from quillwort.sources.tables import (
    TableSource,
    is_raw_text,
    read_table,
    read_table_stream,
)
from quillwort.streaming.sinks import append_batches
from quillwort.streaming.text_files import append_text_files

log = logging.getLogger(__name__)

SAMPLE_FILE = "samples.fa"
CONTAMINANT = "Bacteria"
CLASS_BY_FILE = {"bacteria.fa": CONTAMINANT, "clean.fa": "Clean"}


def sequence_load(spark: SparkSession, source: TableSource) -> DataFrame:
    """Parse the records of all sequence files into a typed table."""
    records = parse_sequences(read_table(spark, source, "sequence_lines"))
    return records.select("file_name", "source", "seq_id", "description", "bases")


def sequence_nearest_reference(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the minimum distance per sample and class, and the number of references tied at it."""
    nearest = _load_panel(spark, source).nearest(_read_all_samples(spark, source))
    return nearest.drop("bases").withColumnRenamed("id", "line_id")


def sequence_classify(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Give every sample its verdict, and report the bacterial ones in ``<output>/summary.json``."""
    return _write_verdict_report(
        _verdicts(spark, source).select("seq_id", "verdict"), output
    )


def sequence_classify_approx(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    radius: float = 0.2,
    miss: float = 0.005,
) -> DataFrame:
    """Classify samples by locality-sensitive hashing, for reference panels too large to scan.

    Each sample takes the class of its approximate nearest reference. A reference that differs in
    at most a fraction ``radius`` of the sample's bases is missed with probability below ``miss``.
    The bacterial count is written to ``<output>/summary.json``.
    """
    references = _read_references(spark, source).withColumnRenamed("line_id", "id")
    verdicts = classify_by_hashing(
        _read_all_samples(spark, source), references, radius, miss
    )
    columns = (
        "id AS line_id",
        "seq_id",
        "ref_id AS ref_line_id",
        "distance",
        "verdict",
    )
    return _write_verdict_report(verdicts.selectExpr(*columns), output)


def sequence_verdict_counts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the samples per verdict."""
    return (
        _verdicts(spark, source).groupBy("verdict").agg(F.count("*").alias("n_samples"))
    )


def sequence_stream_verdicts(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Classify samples as they arrive, against the reference sequences loaded at startup.

    Rerunning with the same ``output`` processes only new files.
    """
    panel = _load_panel(spark, source)
    output = resolve_output_dir(spark, output, "verdicts")

    def classify_batch(lines: DataFrame) -> DataFrame:
        samples = _samples(lines)
        verdicts = panel.classify(
            spread(samples, "id") if panel.is_broadcast else samples
        )
        return verdicts.selectExpr("id AS line_id", "seq_id", "verdict")

    table = "sequence_lines"
    schema = "line_id bigint, seq_id string, verdict string"
    if is_raw_text(spark, source, table):
        return append_text_files(spark, source, table, classify_batch, schema, output)
    return append_batches(
        read_table_stream(spark, source, table), classify_batch, schema, output
    )


def _verdicts(spark: SparkSession, source: TableSource) -> DataFrame:
    return _load_panel(spark, source).classify(_read_all_samples(spark, source))


def _write_verdict_report(verdicts: DataFrame, output: str | None) -> DataFrame:
    """Write the verdicts, along with a JSON summary of the total and bacterial sample counts."""
    spark = verdicts.sparkSession
    output_dir = HadoopDirectory(spark, resolve_output_dir(spark, output, "screening"))
    materialized_df, summary = materialize_and_measure(
        verdicts,
        f"{output_dir.path}/verdicts",
        n_samples=F.count("*"),
        n_bacterial=F.count_if(F.col("verdict") == CONTAMINANT),
    )
    output_dir.write_json("summary.json", summary)
    log.info("%(n_bacterial)d of %(n_samples)d samples are bacterial", summary)
    return materialized_df


def _load_panel(spark: SparkSession, source: TableSource) -> ReferencePanel:
    return ReferencePanel(_read_references(spark, source), list(CLASS_BY_FILE.values()))


def _read_references(spark: SparkSession, source: TableSource) -> DataFrame:
    lines = read_table(spark, source, "sequence_lines", file_name=list(CLASS_BY_FILE))
    return parse_sequences(label_by_file(lines, CLASS_BY_FILE, "ref_class"))


def _read_all_samples(spark: SparkSession, source: TableSource) -> DataFrame:
    lines = read_table(spark, source, "sequence_lines", file_name=SAMPLE_FILE)
    return _samples(spread(lines, "line_id"))


def _samples(lines: DataFrame) -> DataFrame:
    records = parse_sequences(lines.filter(F.col("file_name") == SAMPLE_FILE))
    return records.selectExpr("line_id AS id", "seq_id", "bases")
