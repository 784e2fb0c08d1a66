"""Helpers for comparing Spark results with reference SQL queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from delaylens.definitions import load_query
from delaylens.sources.schemas import ARCHIVE_TABLES, EXPORTED_COLUMNS
from tests.marketplace import write_marketplace


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in EXPORTED_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def sql_records(query: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(query, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def write_expected_cleaned_tables(data_dir: str, output_dir: Path) -> str:
    """Clean the archive tables with the reference SQL and write them using the export schema."""
    tables = {table: [] for table in ARCHIVE_TABLES}
    parsers = {"string": str, "bigint": int, "double": float}
    for table, record in run_sql(load_query("cleaned_rows"), data_dir)[1]:
        column_types = EXPORTED_COLUMNS[table]
        tables[table].append(
            {
                name: parsers[column_types[name]](text)
                for name, text in record.items()
                if text is not None
            }
        )
    return write_marketplace(output_dir, **tables)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]
