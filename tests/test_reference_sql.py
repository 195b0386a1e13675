"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from support import assert_same_rows, duckdb_result, tables_dir

from tidewater.plans import raw, stages
from tidewater.plans.reference_sql import ORACLE_SQL


def job(name):
    return getattr(raw, name) if hasattr(raw, name) else getattr(stages, name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, table_set):
    folder = tables_dir(table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    expected = duckdb_result(ORACLE_SQL[name], folder)
    actual = job(name)(spark, folder).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
