"""Primary key and string length constraints, checked at load time since Parquet enforces neither."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import flag_first_per_key

LOADED = "loaded"


def check_constraints(
    df: DataFrame, key_cols: Sequence[str], max_length: int
) -> DataFrame:
    """Add an ``outcome`` column: ``null_key``, ``too_long``, ``duplicate_key`` or ``loaded``.

    Among valid rows with the same key, the first is marked ``loaded``, ordering by the non-key
    columns ascending with nulls last.
    """
    null_key_expr = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    too_long_expr = " OR ".join(
        f"length(`{name}`) > {max_length}"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    violation = F.when(F.expr(null_key_expr), "null_key").when(
        F.expr(too_long_expr or "false"), "too_long"
    )
    tiebreakers = [
        F.asc_nulls_last(name) for name in df.columns if name not in key_cols
    ]
    flagged_df = flag_first_per_key(
        df.withColumn("_fault", violation),
        key_cols,
        [F.asc_nulls_first("_fault"), *tiebreakers],
        "_first",
    )
    outcome = F.coalesce(
        "_fault", F.when(F.col("_first"), LOADED).otherwise("duplicate_key")
    )
    return flagged_df.select(*df.columns, outcome.alias("outcome"))
