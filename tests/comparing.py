"""Helpers for computing expected results with DuckDB or Python's CSV reader and comparing Spark output to them."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.cross_check import build_cross_check_sql
from ledgerloom.sources.exports import ARCHIVE
from ledgerloom.sources.sheets import REGISTERS, SHEETS, Sheet

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def run_sql(
    query_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a cross-check query in DuckDB and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as conn:
        for sheet in (*SHEETS, *REGISTERS):
            path = Path(sheet.path_in(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {sheet.table} AS FROM read_parquet('{files}')"
                )
        result = conn.sql(build_cross_check_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def parse_csv_records(text: str) -> list[tuple[int, list[str]]]:
    """Parse CSV text into (record number, fields) pairs, skipping the header and blank lines."""
    records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return list(enumerate(fields for fields in records if fields))[1:]


def expected_bronze_rows(
    files: Iterable[tuple[int, str, str]], sheet: Sheet
) -> list[tuple]:
    """Build the expected rows of a sheet's bronze table from (file ID, sheet name, CSV text) tuples."""
    return [
        (file_id, record_number, *(field or None for field in fields))
        for file_id, sheet_name, text in files
        if sheet_name == sheet.name
        for record_number, fields in parse_csv_records(text)
        if len(fields) == len(sheet.fields)
    ]


def read_archived_files(data_dir: str) -> list[tuple[int, str, str]]:
    """Return the ID, sheet name and CSV text of each file in the export archive under ``data_dir``."""
    return duckdb.sql(
        f"SELECT file_id, sheet, csv_text FROM '{data_dir}/{ARCHIVE}' ORDER BY file_id"
    ).fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _cells_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_cells_equal, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the named cross-check query."""
    expected_dtypes, expected_rows = run_sql(query_name, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)
