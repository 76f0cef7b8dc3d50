"""Test helpers for overriding Spark configuration, running reference SQL and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOLERANCE = 1e-9


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet and CSV files recursively. Spark gives a rewritten file a new name."""
    return {
        path for path in directory.rglob("*") if path.suffix in (".parquet", ".csv")
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return 0, 0
    return 1, round(value, 7) if isinstance(value, float) else value


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=tolerance)
    return a == b


def table_to_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a table to a list of tuples, with timestamps as naive UTC."""
    if isinstance(table, list):
        return [tuple(row) for row in table]
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two tables or row lists match, ignoring row order, with a tolerance for floats."""
    actual = table_to_rows(actual)
    expected = table_to_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(zip(*actual, *expected))
    sort_indices = sorted(
        range(len(columns)),
        key=lambda i: any(isinstance(v, (float, list)) for v in columns[i]),
    )

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL query's result."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)
