"""Helpers shared by the tests: table locations and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

LINE_TABLES = ("sensor_lines", "monthly_lines", "series_lines", "report_lines", "regression_rows")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_result(sql: str, tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LINE_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_float(series: pd.Series) -> bool:
    if pd.api.types.is_bool_dtype(series):
        return False
    return pd.api.types.is_numeric_dtype(series) or (
        series.dtype == object and series.map(lambda v: isinstance(v, float) or v is None).all()
        and series.map(lambda v: isinstance(v, float)).any())


def _text(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "<NULL>"
    if isinstance(v, (pd.Timestamp,)):
        text = v.isoformat(sep=" ")
        return text[:-9] if text.endswith(" 00:00:00") else text
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.integer, int, bool, np.bool_)):
        return str(int(v))
    return str(v)


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Rows sorted by their exact columns, then by their rounded float columns."""
    out = pd.DataFrame(index=range(len(df)))
    floats = []
    for c in columns:
        s = df[c].reset_index(drop=True)
        if _is_float(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
            floats.append(c)
        else:
            out[c] = s.map(_text)
    keys = [c for c in columns if c not in floats]
    rounded = {f"_r_{c}": out[c].round(6).fillna(-1e308) for c in floats}
    out = out.assign(**rounded).sort_values(keys + list(rounded), kind="mergesort").reset_index(drop=True)
    return out[columns]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Same multiset of rows; floats compared with a tolerance, NULL equals NULL."""
    cols = columns or list(expected.columns)
    assert list(actual.columns)[: len(cols)] == cols or set(cols) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {cols}")
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = normalise(actual, cols), normalise(expected, cols)
    for c in cols:
        if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(a[c]):
            assert pd.api.types.is_float_dtype(e[c]) and pd.api.types.is_float_dtype(a[c]), f"column {c}: types differ"
            ok = np.isclose(a[c].to_numpy(), e[c].to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
        else:
            diff = a[c].astype(str) != e[c].astype(str)
            assert not diff.any(), (f"column {c}: {int(diff.sum())} rows differ, first "
                                    f"{a[diff].iloc[0].to_dict()} vs {e[diff].iloc[0].to_dict()}")
