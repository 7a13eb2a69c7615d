"""Comparing a query with its statement in DuckDB SQL."""

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.cross_check import build_cross_check_sql
from tests.comparing import assert_same_rows


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    """The result has the statement's rows, in those of its columns that the statement names."""
    with duckdb.connect() as database:
        database.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = database.sql(build_cross_check_sql(name))
        assert_same_rows(result.select(expected.columns).collect(), expected.fetchall())
