"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.schemas import TABLE_SCHEMAS


def get_sample_tables_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, records: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Missing columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or a table name from TABLE_SCHEMAS."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(output_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, file_contents: Mapping[str, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def read_records(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets. Floats use a tolerance; other values must be equal and of the same type."""
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        expected = connection.sql(sql)
        assert actual.columns == expected.columns, (actual.columns, expected.columns)
        assert_same_rows(actual, expected.fetchall())
