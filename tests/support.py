"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillwort.sources.tables import SCHEMAS


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_source(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> dict[str, DataFrame]:
    """Build a single-table source, prepending a sequential ID to each row."""
    return {name: spark.createDataFrame(make_arrow_table(name, add_row_ids(rows)))}


def add_row_ids(rows: Iterable[Sequence]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, so that results can be compared as lists."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to about nine digits."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        expected = tuples(expected)
    actual = tuples(actual)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} instead of {wanted}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_records(rows: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""

    def iter_record_counts(node: object) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_record_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_record_counts(node.children().apply(index))

    rows.collect()
    return list(
        iter_record_counts(rows._jdf.queryExecution().executedPlan().executedPlan())
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [(v is None, v) for v in row if not isinstance(v, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
