"""Helpers for comparing query results with expected rows, ignoring row order and with a floating-point tolerance."""

import math

import duckdb
from pyspark.sql import DataFrame

from placeloom.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a data directory and return its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in sql:
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=10 * tolerance)
    return a == b


def _sort_rows(
    rows: list[dict], columns: list[str], inexact_cols: set[str]
) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [repr(row[name]) for name in columns if name not in inexact_cols]
        return exact_values, [
            (row[name] is None, row[name] or 0)
            for name in columns
            if name in inexact_cols
        ]

    return sorted(({name: row[name] for name in columns} for row in rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. Extra columns in the expected rows are ignored."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    columns = list(actual[0]) if actual else []
    inexact_cols = {
        name
        for row in actual
        for name in columns
        if isinstance(row[name], float) or hasattr(row[name], "tzinfo")
    }
    for row, expected_row in zip(
        _sort_rows(actual, columns, inexact_cols),
        _sort_rows(expected, columns, inexact_cols),
    ):
        assert all(
            _values_match(row[name], expected_row[name], tolerance) for name in columns
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)
