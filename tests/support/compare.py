"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.sources.schemas import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_duckdb(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                f"{value:.10g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    columns, expected = run_duckdb(folder, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(cast_amounts_to_string(df).collect(), expected)
