"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str, where: str = "true") -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with one view per table. ``where`` filters tables that have ``delivered_at``."""
    db = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        table = db.read_parquet(str(path / "*.parquet" if path.is_dir() else path))
        (table.filter(where) if "delivered_at" in table.columns else table).create_view(
            path.stem
        )
    return db


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def lines_of(output_dir: Path) -> list[str]:
    """Read the lines of an output directory's part files, in order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def count_table_scans(plan: str) -> Counter:
    """Count the scans of each table in a query plan."""
    return Counter(re.findall(r"Location: [^\]]*/(\w+)\.parquet\]", plan))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_rows, expected_rows = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else _sort_rows(data)
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, db: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = db.sql(sql)
    assert df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype in zip(result.columns, result.types)
    ]
    assert_rows_equal(df, result.fetchall())


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (0,)
                if cell is None
                else (1, round(cell, 7) if isinstance(cell, float) else cell)
            )
            for cell in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
