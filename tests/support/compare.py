"""Helpers for querying a folder of Parquet tables with DuckDB and comparing results."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    columns, rows = run_sql(folder, query)
    assert df.columns == columns, f"columns {df.columns} instead of {columns}"
    assert_same_rows(df.collect(), rows)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of the single part file in a Spark output folder."""
    (file,) = folder.glob("part-*")
    return file.read_text(encoding="utf-8").removesuffix("\n").split("\n")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _contains_float(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if _contains_float(value) else value
    )


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not _contains_float(value)])
