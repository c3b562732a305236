"""Label, encode and sample lines from several journals as training data.

Each line is labelled by its source file. A line is *valid* unless it is empty or whitespace-only.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.characters import ALPHABET, one_hot_features, padded_codes
from quillwort.functions.text import is_blank
from quillwort.operators.sampling import Sampler
from quillwort.plans.sizing import spread
from quillwort.sources.lines import label_by_file
from quillwort.sources.tables import TableSource, read_table

LABEL_BY_FILE = {f"journal_{label}.txt": label for label in range(5)}


def journal_lines_load(
    spark: SparkSession,
    source: TableSource,
    *,
    labels: Mapping[str, int] = LABEL_BY_FILE,
) -> DataFrame:
    """Load the valid lines of the given files into one table, labelled by source file."""
    return read_valid_lines(spark, source, labels).drop("line_id")


def journal_char_codes_padded(spark: SparkSession, source: TableSource) -> DataFrame:
    """Encode each valid line as character codes, left-padded to the maximum line length."""
    lines = read_valid_lines(spark, source)
    codes = padded_codes("text", max_line_length(lines))
    return spread(lines, "line_id").select("line_id", "label", codes.alias("codes"))


def journal_one_hot_features(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the active indices of each padded line's flattened one-hot encoding."""
    lines = read_valid_lines(spark, source)
    max_length = max_line_length(lines)
    return spread(lines, "line_id").select(
        "line_id",
        "label",
        F.lit(ALPHABET * max_length).cast("bigint").alias("n_features"),
        one_hot_features("text", max_length).alias("active"),
    )


def journal_sample_per_class(
    spark: SparkSession, source: TableSource, *, draws: int = 10_000, seed: int = 0
) -> DataFrame:
    """Sample an equal number of training lines per label. Blank ones are flagged, not resampled."""
    lines = _read_labelled_lines(spark, source, LABEL_BY_FILE).filter(
        "folder = 'train'"
    )
    candidates = lines.select("line_id", "label", (~is_blank("text")).alias("kept"))
    sampled = Sampler(candidates, "line_id", "label").draw_per_class(draws, seed)
    return sampled.selectExpr("label", "int(draw_no) AS draw_no", "line_id", "kept")


def journal_minibatches(
    spark: SparkSession,
    source: TableSource,
    *,
    steps: int = 10_000,
    batch_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample one minibatch of valid training lines per step, uniformly with replacement."""
    candidates = (
        read_valid_lines(spark, source)
        .filter("folder = 'train'")
        .select("line_id", "label")
    )
    sampled = Sampler(candidates, "line_id", "label").draw(steps * batch_size, seed)
    return (
        sampled.groupBy(F.expr(f"int(draw_no div {batch_size}) AS step"))
        .agg(
            F.sort_array(F.collect_list(F.struct("draw_no", "line_id", "label"))).alias(
                "batch"
            )
        )
        .selectExpr("step", "batch.line_id AS line_ids", "batch.label AS labels")
    )


def read_valid_lines(
    spark: SparkSession, source: TableSource, labels: Mapping[str, int] = LABEL_BY_FILE
) -> DataFrame:
    """Read the non-blank lines, with columns ``line_id``, ``folder``, ``label`` and ``text``."""
    return _read_labelled_lines(spark, source, labels).filter(~is_blank("text"))


def max_line_length(lines: DataFrame) -> int:
    """Return the maximum length of the ``text`` column, in code points."""
    return lines.agg(F.max(F.length("text"))).first()[0] or 0


def _read_labelled_lines(
    spark: SparkSession, source: TableSource, labels: Mapping[str, int]
) -> DataFrame:
    lines = read_table(spark, source, "journal_lines", file_name=list(labels))
    lines = label_by_file(lines, labels, "label")
    return lines.selectExpr("line_id", "folder", "label", "line AS text")
