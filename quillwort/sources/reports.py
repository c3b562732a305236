"""Write results as delimited text."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quillwort.plans.workspace import materialize_and_count

REPORT_FILE_ROWS = 1_000_000


def write_text(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write one part file per partition to a new directory, preserving row order.

    Whitespace is preserved and values are quoted where needed. Nulls are written as empty fields,
    and empty strings as a pair of quotes.
    """
    rows.write.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report(rows: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write a human-readable report as a single sorted text file.

    Reports over ``REPORT_FILE_ROWS`` rows are range-partitioned into several files, in sort order.
    """
    rows, n_rows = materialize_and_count(rows)
    n_files = max(math.ceil(n_rows / REPORT_FILE_ROWS), 1)
    write_text(
        rows.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by),
        path,
    )
