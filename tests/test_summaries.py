"""Trend summaries and the jobs that write them, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import median

import pandas as pd
import pytest
from brute_force import COLUMNS, residuals, seasonal_test
from support import assert_same_rows, tables_dir

from tidewater.plans import raw, stages

VARIABLES = ("air_temp", "water_temp", "residual")
CLASSES = ["Significant Positive Trend", "Significant Negative Trend", "No Significant Trend"]


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Station-month rows as (station, month, air, water, residual)."""
    return [tuple(r) for r in stages.series_rows(spark, folder).select("station", "period", *VARIABLES).collect()]


def results_of(rows):
    """The compat test of every station and variable: ``{(station, variable): (points, result)}``."""
    stations, found = defaultdict(list), {}
    for row in rows:
        stations[row[0]].append(row)
    for station, own in stations.items():
        eligible = len({r[1].year for r in own}) >= 2
        for at, variable in enumerate(VARIABLES, 2):
            values = defaultdict(list)
            for r in own:
                if r[at] is not None:
                    values[r[1]].append(Fraction(str(r[at])))
            points = [(m.month, m, float(sum(v) / len(v))) for m, v in values.items()]
            found[station, variable] = points, dict(zip(COLUMNS, seasonal_test(points, eligible)))
    return found


@pytest.fixture(scope="module")
def results(rows):
    return results_of(rows)


def printed(value):
    """A number rounded to two decimals as a report prints it."""
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def summaries(results):
    """Class counts, top ten by tau and median slopes of ``{(station, variable): result}``, on printed values."""
    ok = {k: r | {c: printed(r[c]) for c in ("tau", "z", "sen_slope")} for k, r in results.items() if r["status"] == "ok"}
    counts = dict.fromkeys(CLASSES, 0)
    for r in ok.values():
        sign = r["tau"] or r["z"]
        counts[CLASSES[2 if "above" in r["significance"] or not sign else 0 if sign > 0 else 1]] += 1
    top = sorted(ok, key=lambda k: (-abs(ok[k]["tau"]), k))[:10]
    slopes = {v: median(r["sen_slope"] for (_, name), r in ok.items() if name == v)
              for v in VARIABLES if any(name == v for _, name in ok)}
    return [(c, n, 100 * n / len(ok)) for c, n in counts.items()], top, slopes


def test_trend_period_span(spark, folder, results):
    expected = pd.DataFrame([
        (s, v, *[r[c] for c in COLUMNS if c != "var_s"], min((p[1] for p in points), default=None),
         max((p[1] for p in points), default=None)) for (s, v), (points, r) in results.items()],
        columns=["station", "variable", *[c for c in COLUMNS if c != "var_s"], "first_period", "last_period"])
    assert_same_rows(stages.trend_period_span(spark, folder).toPandas(), expected)


def test_trends_wide_by_station(spark, folder, results):
    rows = stages.trends_wide_by_station(spark, folder).collect()
    assert sorted(r["station"] for r in rows) == sorted({s for s, _ in results})
    for r in rows:
        for variable, name in zip(VARIABLES, ("air", "water", "residual")):
            result = results[r["station"], variable][1]
            assert r[f"{name}_status"] == result["status"]
            assert r[f"{name}_z"] == pytest.approx(result["z"])
            assert r[f"{name}_sen_slope"] == pytest.approx(result["sen_slope"])


def test_disagreements_of_the_two_forms(spark, folder, results):
    expected = set()
    for key, (points, result) in results.items():
        if result["status"] != "ok":
            continue
        seasons = defaultdict(list)
        for season, _, value in points:
            seasons[season].append(value)
        variance = sum((len(v) * (len(v) - 1) * (2 * len(v) + 5) - sum(
            t * (t - 1) * (2 * t + 5) for t in map(v.count, set(v)))) / 18 for v in seasons.values())
        z = (result["s"] - (result["s"] > 0) + (result["s"] < 0)) / math.sqrt(variance)
        if (abs(z) > 1.96) != (abs(result["z"]) > 1.96):
            expected.add(key)
    found = stages.compat_standard_disagreements(spark, folder).collect()
    assert {(r["station"], r["variable"]) for r in found} == expected
    assert all(("below" in r["significance_compat"]) != ("below" in r["significance_standard"]) for r in found)


def test_trends_on_contiguous_years(spark, folder, rows):
    kept, spans = [], {}
    for station in {r[0] for r in rows}:
        runs = []
        for year in sorted({r[1].year for r in rows if r[0] == station}):
            if runs and runs[-1][-1] == year - 1:
                runs[-1].append(year)
            else:
                runs.append([year])
        best = max(runs, key=lambda run: (len(run), -run[0]))
        spans[station] = best[0], best[-1]
        kept += [r for r in rows if r[0] == station and r[1].year in best]
    expected = pd.DataFrame([(s, v, *spans[s], *r.values()) for (s, v), (_, r) in results_of(kept).items()],
                            columns=["station", "variable", "first_year", "last_year", *COLUMNS])
    assert_same_rows(stages.trends_on_contiguous_years(spark, folder).toPandas(), expected)


def test_approx_median_slope(spark, folder, results):
    for r in stages.approx_median_slope(spark, folder).collect():
        slopes = sorted(t["sen_slope"] for (_, v), (_, t) in results.items() if v == r["variable"] and t["status"] == "ok")
        assert r["n"] == len(slopes)
        assert r["approx_median_sen_slope"] == pytest.approx(slopes[-(-len(slopes) // 2) - 1])


def written(spark, out):
    """What a trend stage wrote: class counts, top ten and median slopes."""
    counts = {r["trend_class"]: r["n"] for r in spark.read.parquet(f"{out}/class_counts").collect()}
    top = [(r["station"], r["variable"]) for r in spark.read.parquet(f"{out}/top10").orderBy("rank").collect()]
    slopes = {r["variable"]: r["median_sen_slope"] for r in spark.read.parquet(f"{out}/median_slopes").collect()}
    return counts, top, slopes


def test_trend_stage_writes_report_and_summaries(spark, folder, results, scratch):
    result = stages.seasonal_trend_stage(spark, folder, scratch).toPandas()
    expected = pd.DataFrame([(*key, *r.values()) for key, (_, r) in results.items()], columns=["station", "variable", *COLUMNS])
    assert_same_rows(result, expected)
    counts, top, slopes = summaries({k: r for k, (_, r) in results.items()})
    got = written(spark, scratch)
    assert got[0] == {c: n for c, n, _ in counts} and got[1] == top and got[2] == pytest.approx(slopes)
    assert spark.read.text(f"{scratch}/report").count() == len(results)


def test_raw_files_to_residuals_and_summaries(spark, folder, scratch):
    means = defaultdict(list)
    for r in raw.compat_readings(spark, folder).collect():
        means[r["station"], dt.date(r["ts"].year, r["ts"].month, 1), r["kind"]].append(Fraction(str(r["temp_c"])))
    pairs = {(s, m): tuple(float(sum(v) / len(v)) for v in (means[s, m, "met"], means[s, m, "wq"]))
             for s, m, kind in list(means) if kind == "wq" and (s, m, "met") in means}
    rows = [(s, m, air, water, left) for ((s, m), (air, water)), left in zip(pairs.items(), residuals(list(pairs.values())))]
    adjusted = raw.adjusted_from_raw(spark, folder, f"{scratch}/adjusted").toPandas()
    assert_same_rows(adjusted, pd.DataFrame(rows, columns=["station", "period", *VARIABLES]), rtol=1e-6, atol=1e-6)

    enough = {r["station"]: (r["n_months"], r["n_years"]) for r in raw.stations_with_sufficient_data(spark, folder).collect()}
    months = defaultdict(list)
    for s, m in pairs:
        months[s].append(m)
    assert enough == {s: (len(m), len({d.year for d in m})) for s, m in months.items() if len({d.year for d in m}) > 1}

    found = [tuple(r) for r in raw.raw_trend_class_counts(spark, folder, f"{scratch}/trends").collect()]
    counts, top, slopes = summaries({k: r for k, (_, r) in results_of(rows).items()})
    assert found == [(c, n, pytest.approx(pct)) for c, n, pct in counts]
    got = written(spark, f"{scratch}/trends")
    assert got[1] == top and got[2] == pytest.approx(slopes, abs=1e-9)

    stations = {kind: len({s for s, _, k in means if k == kind}) for kind in ("wq", "met")}
    assert {r["kind"]: r["approx_stations"] for r in raw.approx_station_counts(spark, folder).collect()} == pytest.approx(
        stations, rel=0.05)
