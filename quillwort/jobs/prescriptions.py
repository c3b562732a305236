"""Costs of dispensed drugs, from monthly CSV files with repeated headers and malformed lines.

Costs are exact decimals. ``nic`` is the net ingredient cost, which is negative for refunds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.text import extract_field, is_blank, is_number
from quillwort.operators.ranking import top_k
from quillwort.operators.user_rules import RowRule, count_passing
from quillwort.plans.numbering import add_row_numbers
from quillwort.plans.workspace import materialize, resolve_output_dir, store
from quillwort.sources.lines import matches_csv_schema, parse_dirty_csv
from quillwort.sources.reports import write_report
from quillwort.sources.tables import TableSource, read_table, read_table_stream
from quillwort.streaming.sinks import upsert_stream

PRESCRIPTION = (
    "sha string, pct string, practice string, bnf_code string, bnf_name string, items int, "
    "nic decimal(18,2), act_cost decimal(18,2), quantity int, period string"
)
N_FIELDS, NIC_FIELD = 10, 6


def prescription_load_clean(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Write the valid lines as a typed table, dropping headers and malformed lines."""
    return store(
        _read_prescriptions(spark, source),
        resolve_output_dir(spark, output, "prescriptions"),
    )


def prescription_line_outcomes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count each file's lines by parse outcome: loaded, or the reason for rejection."""
    outcome = (
        F.when(matches_csv_schema(PRESCRIPTION), "loaded")
        .when(is_blank("line"), "blank")
        .when(F.regexp_count("line", F.lit(",")) != N_FIELDS - 1, "wrong_field_count")
        .when(F.trim(extract_field("line", ",", NIC_FIELD)) == "NIC", "header")
        .otherwise("bad_number")
    )
    lines = read_table(spark, source, "prescription_lines")
    return lines.groupBy("file_name", outcome.alias("outcome")).agg(
        F.count("*").alias("n_lines")
    )


def prescription_cost_by_period(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Sum the cost per period and write the totals to a single text file, ordered by period."""
    totals = _read_prescriptions(spark, source).groupBy("period").agg(_total_nic())
    report = add_row_numbers(totals, ["period"]).selectExpr(
        "int(pos) AS pos", "period", "total_nic"
    )
    write_report(report, resolve_output_dir(spark, output, "cost-by-period"), ["pos"])
    return report


def prescription_top_practices(
    spark: SparkSession, source: TableSource, *, output: str | None = None, k: int = 5
) -> DataFrame:
    """Find the top ``k`` practices by total cost and write them to a single text file."""
    totals = _read_prescriptions(spark, source).groupBy("practice").agg(_total_nic())
    report = materialize(top_k(totals, [F.desc("total_nic"), "practice"], k))
    write_report(
        report, resolve_output_dir(spark, output, "top-practices"), ["rank_no"]
    )
    return report


def prescription_stream_totals(
    spark: SparkSession, source: TableSource, *, output: str | None = None
) -> DataFrame:
    """Upsert the total cost per period and practice as files arrive.

    There is no watermark, because late data for old periods must always be counted. Rerunning
    with the same ``output`` processes only new files.
    """
    stream_df = parse_dirty_csv(
        read_table_stream(spark, source, "prescription_lines"), PRESCRIPTION
    )
    key_cols = ["period", "practice"]
    totals = stream_df.groupBy(*key_cols).agg(
        F.count("*").alias("n_lines"), _total_nic()
    )
    return upsert_stream(
        totals, key_cols, resolve_output_dir(spark, output, "cost-totals")
    )


def prescription_user_check_counts(
    spark: SparkSession, source: TableSource, *, check: RowRule | None = None
) -> DataFrame:
    """Count each file's raw lines that pass ``check``, which by default requires a numeric cost."""
    lines = read_table(spark, source, "prescription_lines")
    counts = count_passing(lines, "file_name", "line", check or _cost_is_number)
    return counts.withColumnRenamed("n_rows", "n_lines")


def _read_prescriptions(spark: SparkSession, source: TableSource) -> DataFrame:
    return parse_dirty_csv(
        read_table(spark, source, "prescription_lines"), PRESCRIPTION
    )


def _total_nic() -> Column:
    return F.sum("nic").alias("total_nic")


def _cost_is_number(line: Column) -> Column:
    return is_number(extract_field(line, ",", NIC_FIELD))
