"""Tests that each query matches the reference SQL file in its package."""

from importlib import import_module
from pathlib import Path

import pytest

import placeloom
from tests.compare import assert_same_rows, run_sql

SQL_FILES = sorted(Path(placeloom.__file__).parent.glob("plans/*/sql/*.sql"))


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, path):
    query = getattr(
        import_module(f"placeloom.plans.{path.parent.parent.name}.queries"), path.stem
    )
    expected = run_sql(path.read_text(encoding="utf-8"), data_dir)
    result_df = query(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
