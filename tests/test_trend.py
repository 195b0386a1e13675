"""Seasonal Mann-Kendall and Sen's slope on small hand-made series."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators import trend

# Series of the air column; values are Januaries from 2001 unless given with months.
SERIES = {
    "up": [(2001, 1, 1.0), (2002, 1, 2.0), (2003, 1, 3.0), (2004, 1, 4.0)],
    "down": [(2001, 1, 4.0), (2002, 1, 3.0), (2003, 1, 2.0), (2004, 1, 1.0)],
    "ties": [(2001, 1, 1.0), (2002, 1, 2.0), (2003, 1, 2.0), (2004, 1, 3.0)],
    "uneven": [(2001, 1, 1.0), (2002, 1, 2.0), (2003, 1, 3.0), (2001, 2, 2.0), (2002, 2, 1.0)],
    "gap": [(2001, 1, 1.0), (2005, 1, 9.0)],
}
# station: (S, V compat, Z compat, Z standard, tau compat, tau standard, Sen)
EXPECTED = {
    "up": (6, 8.67, 2.377325, 1.698416, 1.0, 1.0, 1.000685),
    "down": (-6, 8.67, -1.698089, -1.698416, -1.0, -1.0, -1.000685),
    "ties": (5, 7.67, 2.166474, 1.444630, 0.833333, 0.833333, 0.583733),
    "uneven": (2, 4.67, 1.388234, 0.462910, 0.0, 0.5, 1.000685),
    "gap": (1, 1.0, 2.0, 0.0, 1.0, 1.0, 2.0),
}


def adjusted(spark, series):
    rows = [(name, dt.date(y, m, 1), v, None, None) for name, pts in series.items() for y, m, v in pts]
    return spark.createDataFrame(rows, "station string, period date, air_temp double, water_temp double, "
                                       "residual double")


@pytest.fixture(scope="module")
def results(spark):
    df = adjusted(spark, SERIES)
    out = {}
    for mode in ("compat", "standard"):
        rows = trend.seasonal_mann_kendall(df, mode).filter("variable = 'air_temp'").collect()
        out[mode] = {r["station"]: r for r in rows}
    return out


@pytest.mark.parametrize("station", sorted(SERIES))
def test_series_statistics(results, station):
    s, v_c, z_c, z_s, tau_c, tau_s, sen = EXPECTED[station]
    c, d = results["compat"][station], results["standard"][station]
    assert c["status"] == d["status"] == "ok"
    assert c["s"] == d["s"] == s
    assert c["var_s"] == pytest.approx(v_c, abs=1e-9)
    assert c["z"] == pytest.approx(z_c, abs=1e-6)
    assert d["z"] == pytest.approx(z_s, abs=1e-6)
    assert c["tau"] == pytest.approx(tau_c, abs=1e-6)
    assert d["tau"] == pytest.approx(tau_s, abs=1e-6)
    assert c["sen_slope"] == pytest.approx(sen, abs=1e-6)


def test_labels(results):
    assert results["compat"]["gap"]["significance"] == "p value below .05"  # Z = 2 from one pair
    assert results["standard"]["gap"]["significance"] == "p value above .05"
    assert results["compat"]["down"]["significance"] == "p value above .05"


def test_statuses(spark):
    series = {
        "oneyear": [(2001, 1, 1.0), (2001, 2, 2.0)],
        "constant": [(2001, 1, 5.0), (2002, 1, 5.0), (2003, 1, 5.0)],
        "nocommon": [(2001, 1, 1.0), (2002, 2, 2.0)],
    }
    rows = trend.seasonal_mann_kendall(adjusted(spark, series), "compat").collect()
    status = {(r["station"], r["variable"]): r for r in rows}
    assert status[("oneyear", "air_temp")]["status"] == "insufficient"
    assert status[("constant", "air_temp")]["status"] == "degenerate"
    assert status[("nocommon", "air_temp")]["status"] == "degenerate"
    assert status[("constant", "residual")]["status"] == "degenerate"  # all NULL
    assert status[("oneyear", "residual")]["status"] == "insufficient"  # eligibility is per station
    assert all(status[k]["s"] is None and status[k]["z"] is None for k in status)
    assert len(rows) == 9


def test_duplicate_months_are_averaged(spark):
    rows = [("dup", dt.date(2001, 1, 1), 1.0, None, None), ("dup", dt.date(2001, 1, 1), 3.0, None, None),
            ("dup", dt.date(2002, 1, 1), 2.5, None, None)]
    df = spark.createDataFrame(rows, "station string, period date, air_temp double, water_temp double, "
                                     "residual double")
    r = trend.seasonal_mann_kendall(df, "compat").filter("variable = 'air_temp'").collect()[0]
    assert r["s"] == 1  # mean 2.0 then 2.5


def test_season_views_agree_with_whole_test(spark):
    df = adjusted(spark, SERIES)
    series = trend.seasonal_series(df)
    scores = {(r["station"], r["season"]): (r["n"], r["s"]) for r in trend.kendall_score(series).collect()
              if r["variable"] == "air_temp"}
    assert scores[("uneven", 1)] == (3, 3) and scores[("uneven", 2)] == (2, -1)
    variance = {(r["station"], r["season"]): r["var_s"] for r in trend.kendall_variance(series).collect()}
    assert variance[("ties", 1)] == pytest.approx(138 / 18)
    no_ties = {(r["station"], r["season"]): r["var_s"]
               for r in trend.kendall_variance(series, ties=False).collect()}
    assert no_ties[("ties", 1)] == pytest.approx(156 / 18)
    slopes = {r["station"]: (r["n_pairs"], r["sen_slope"]) for r in trend.sen_slope(series).collect()}
    assert slopes["uneven"][0] == 4


values = st.lists(st.integers(-20, 20), min_size=2, max_size=7)


@settings(max_examples=15, deadline=None)
@given(jan=values, feb=values)
def test_negating_values_negates_statistics(spark, jan, feb):
    pts = [(2001 + i, 1, float(v)) for i, v in enumerate(jan)] + [(2001 + i, 2, float(v)) for i, v in enumerate(feb)]
    neg = [(y, m, -v) for y, m, v in pts]
    df = adjusted(spark, {"a": pts, "b": neg})
    rows = {r["station"]: r for r in trend.seasonal_mann_kendall(df, "standard").filter(
        "variable = 'air_temp'").collect()}
    a, b = rows["a"], rows["b"]
    assert a["status"] == b["status"]
    if a["status"] == "ok":
        assert a["s"] == -b["s"]
        assert a["tau"] == pytest.approx(-b["tau"])
        assert a["z"] == pytest.approx(-b["z"])
        assert a["sen_slope"] == pytest.approx(-b["sen_slope"])


@settings(max_examples=10, deadline=None)
@given(jan=values, shift=st.integers(-5, 5))
def test_season_constant_changes_nothing(spark, jan, shift):
    pts = [(2001 + i, 1, float(v)) for i, v in enumerate(jan)]
    moved = [(y, m, v + shift) for y, m, v in pts]
    df = adjusted(spark, {"a": pts, "b": moved})
    rows = {r["station"]: r for r in trend.seasonal_mann_kendall(df, "compat").filter(
        "variable = 'air_temp'").collect()}
    assert (rows["a"]["s"], rows["a"]["var_s"], rows["a"]["status"]) == (rows["b"]["s"], rows["b"]["var_s"],
                                                                         rows["b"]["status"])


def series_of(spark, values, per_year=12):
    """A seasonal series with a point every month from January 1900 on."""
    rows = [("long1", "air_temp", i % per_year + 1, dt.date(1900 + i // per_year, i % per_year + 1, 1), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, variable string, season int, period date, value double")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=2, max_size=70))
def test_score_and_slope_equal_the_pairs_one_by_one(spark, values):
    series = series_of(spark, values, per_year=1)
    score = trend.kendall_score(series).collect()[0]
    pairs = [(i, j) for j in range(len(values)) for i in range(j)]
    assert (score["n"], score["s"]) == (len(values), sum(
        (values[j] > values[i]) - (values[j] < values[i]) for i, j in pairs))
    slopes = [(values[j] - values[i]) / (dt.date(1900 + j, 1, 1) - dt.date(1900 + i, 1, 1)).days * 365.25 for i, j in pairs]
    found = trend.sen_slope(series).collect()[0]
    assert (found["n_pairs"], found["sen_slope"]) == (len(pairs), pytest.approx(median(slopes), abs=1e-12))


def test_score_of_a_long_series_is_counted_in_few_steps(spark):
    # A hundred thousand points have five billion pairs.
    n = 100_000
    points = spark.range(1).selectExpr(
        "'a' AS station", "'air_temp' AS variable", "1 AS season", f"{n} AS n",
        f"transform(sequence(1, {n}), i -> named_struct('day', i, 'value', CAST(i DIV 2 AS DOUBLE))) AS pts")
    # Every second point equals the one before it; all others rise.
    assert points.selectExpr(f"{trend._S_M} AS s").first()["s"] == n * (n - 1) // 2 - (n // 2 - 1)


def test_approximate_slope_keeps_its_rank_error(spark):
    from tidewater.operators.approx import approx_sen_slope
    values = [(i * 7919) % 1009 for i in range(1200)]
    found = approx_sen_slope(series_of(spark, values)).collect()[0]
    slopes = sorted((values[j] - values[i]) / (dt.date(1900 + j // 12, j % 12 + 1, 1) - dt.date(1900 + i // 12, i % 12 + 1, 1)).days * 365.25
                    for j in range(len(values)) for i in range(j % 12, j, 12))
    m, middle = len(slopes), -(-len(slopes) // 2)
    assert found["n_pairs"] == m
    assert slopes[middle - 1 - m // 100] <= found["approx_sen_slope"] <= slopes[middle - 1 + m // 100]
