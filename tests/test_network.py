"""Jobs across stations and measures, against plain Python over the same readings."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from brute_force import COLUMNS, residuals, seasonal_test
from conftest import lines_df
from support import assert_same_rows, tables_dir

from tidewater.operators import audit, cleaning, heatwaves, measures, regions
from tidewater.plans import network, raw


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def readings(spark, folder):
    """Compat readings as (station, kind, time, temperature)."""
    rows = raw.compat_readings(spark, folder).select("station", "kind", "ts", "temp_c").collect()
    return [tuple(r) for r in rows]


def monthly(readings, key):
    """Exact means by ``key(station, kind)`` and month."""
    groups = defaultdict(list)
    for station, kind, ts, value in readings:
        groups[key(station, kind), dt.date(ts.year, ts.month, 1)].append(Fraction(str(value)))
    return {k: float(sum(v) / len(v)) for k, v in groups.items()}


def trends_of(pairs):
    """Expected rows of a trend job from ``{(station, month): (air, water)}``."""
    left = dict(zip(pairs, residuals(list(pairs.values()))))
    rows = []
    for station in sorted({s for s, _ in pairs}):
        months = [m for s, m in pairs if s == station]
        for name, value in (("air_temp", lambda m: pairs[station, m][0]), ("water_temp", lambda m: pairs[station, m][1]),
                            ("residual", lambda m: left[station, m])):
            rows.append((station, name, *seasonal_test([(m.month, m, value(m)) for m in months])))
    return pd.DataFrame(rows, columns=["station", "variable", *COLUMNS])


def test_water_trends_use_air_of_the_region(spark, folder, readings, scratch):
    result = network.water_trends_with_regional_air(spark, folder, scratch).toPandas()
    air = monthly([r for r in readings if r[1] == "met"], lambda s, k: s[:3])
    water = monthly([r for r in readings if r[1] == "wq"], lambda s, k: s)
    pairs = {(s, m): (air[s[:3], m], value) for (s, m), value in water.items() if (s[:3], m) in air}
    assert_same_rows(result.drop(columns="region"), trends_of(pairs), rtol=1e-6, atol=1e-6)
    assert (result["region"] == result["station"].str[:3]).all()
    assert os.listdir(f"{scratch}/report") and os.listdir(f"{scratch}/paired_tsv")


def test_regional_air_reaches_stations_without_a_sensor(spark):
    # Two air sensors of one region with unequal numbers of readings; codes differ in case.
    at = dt.datetime(2020, 5, 1)
    rows = [("abc01", "wq", at, 10.0), ("abc02", "met", at, 1.0), ("abc02", "met", at, 1.0), ("abc03", "met", at, 4.0),
            ("ABC09", "wq", at, 9.0), ("abc04", "wq", dt.datetime(2020, 6, 1), 9.0)]
    found = regions.pair_regional_air(spark.createDataFrame(rows, "station string, kind string, ts timestamp_ntz, temp_c double"))
    assert [tuple(r) for r in found.collect()] == [("abc01", "abc", dt.date(2020, 5, 1), 2.0, 10.0, 3, 1)]


def test_network_trends_compare_within_stations_only(spark, folder, readings, scratch):
    result = network.network_trends(spark, folder, scratch).toPandas()
    means = monthly(readings, lambda s, k: (s, k))
    pairs = {(s, m): (means[(s, "met"), m], value) for ((s, k), m), value in means.items()
             if k == "wq" and ((s, "met"), m) in means}
    left = dict(zip(pairs, residuals(list(pairs.values()))))
    rows = []
    for level, region in [("network", ""), *[("region", r) for r in {s[:3] for s, _ in pairs}]]:
        inside = [(s, m) for s, m in pairs if s.startswith(region)]
        years = defaultdict(set)
        for s, m in inside:
            years[s].add(m.year)
        eligible = max(map(len, years.values())) >= 2
        for name, value in (("air_temp", lambda k: pairs[k][0]), ("water_temp", lambda k: pairs[k][1]), ("residual", left.get)):
            rows.append((level, region, name, len(years),
                         *seasonal_test([((s, m.month), m, value((s, m))) for s, m in inside], eligible)))
    assert_same_rows(result, pd.DataFrame(rows, columns=["level", "region", "variable", "n_stations", *COLUMNS]),
                     rtol=1e-6, atol=1e-6)


def raw_files(spark, folder):
    """Header names and data cells of every water and air file, read with Python's CSV reader."""
    files = defaultdict(dict)
    for r in raw.csv_lines(spark, folder).collect():
        files[r.file_path, r.file_name][r.line_no] = r.line
    for (_, name), lines in sorted(files.items()):
        station, kind = re.fullmatch(r"(.*?)(wq|met|nut|)[0-9]*\.csv", name).groups()
        names = [c.strip().strip("﻿").strip().lower() for c in next(csv.reader([lines.pop(1).strip("﻿ \t")]))]
        if kind in ("wq", "met") and "datetimestamp" in names:
            yield station, kind, names, [next(csv.reader([line])) for line in lines.values() if line.strip()]


def time_of(text):
    """The time a cell states, else None."""
    found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d\d)(?::(\d\d))?", text.strip())
    try:
        month, day, year, hour, minute, second = (int(x or 0) for x in found.groups())
        return dt.datetime(year, month, day, hour, minute, second)
    except (AttributeError, ValueError):
        return None


def number_of(text):
    """The number a cell states once flags and letters are gone, else None."""
    digits = re.sub(r"[^0-9.\-]", "", re.sub(r"<[^>]*>", "", text))
    return float(digits) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", digits) else None


def test_refused_readings_are_left_out(spark, folder, scratch):
    accepted, refused = [], 0
    for station, kind, names, rows in raw_files(spark, folder):
        column = {"wq": "temp", "met": "atemp"}[kind]

        def cell(row, name):
            at = names.index(name) if name in names else len(row)
            return row[at] if at < len(row) else ""

        for row in rows:
            ts, value = time_of(cell(row, "datetimestamp")), number_of(cell(row, column))
            if "<-" in cell(row, f"f_{column}") or "<-" in cell(row, column):
                refused += 1
            elif ts and value is not None:
                accepted.append((station, kind, ts, value))
    assert refused
    means = monthly(accepted, lambda s, k: (s, k))
    pairs = {(s, m): (means[(s, "met"), m], value) for ((s, k), m), value in means.items()
             if k == "wq" and ((s, "met"), m) in means}
    result = network.trends_on_accepted_readings(spark, folder, scratch).toPandas()
    assert_same_rows(result, trends_of(pairs), rtol=1e-6, atol=1e-6)


def test_flag_column_is_found_by_name(spark):
    # Made-up file whose columns stand in an unusual order.
    lines = lines_df(spark, [(1, "F_Temp,DateTimeStamp,Temp"), (2, "<-3> [SDG],1/1/2020 00:00,5"),
                             (3, "<0>,1/1/2020 00:15,6"), (4, ",1/1/2020 00:30,7")])
    from tidewater.operators.header_scan import scan_by_header
    rows = scan_by_header(lines, flags=True).orderBy("line_no").collect()
    assert [(r.temp_text, r.flag_text) for r in rows] == [("5", "<-3> [SDG]"), ("6", "<0>"), ("7", None)]


def test_only_complete_stations_enter_the_fit(spark, folder, readings, scratch):
    missing = audit.missing_data_audit(raw.csv_lines(spark, folder)).toPandas().set_index("station")
    worst = missing[["pct_missing_water", "pct_missing_air"]].max(axis=1, skipna=False).dropna().sort_values()
    limit = float(worst.iloc[len(worst) // 2])
    complete = set(worst[worst < limit].index)
    means = monthly([r for r in readings if r[0] in complete], lambda s, k: (s, k))
    pairs = {(s, m): (means[(s, "met"), m], value) for ((s, k), m), value in means.items()
             if k == "wq" and ((s, "met"), m) in means}
    assert 0 < len(complete) < len(worst)  # equal to the limit is not below it
    result = network.trends_on_complete_stations(spark, folder, scratch, max_missing=limit).toPandas()
    assert_same_rows(result, trends_of(pairs), rtol=1e-6, atol=1e-6)


def test_every_measure_gets_its_own_trend(spark, folder, scratch):
    groups = defaultdict(list)
    for station, kind, names, rows in raw_files(spark, folder):
        for measure in {x for x in names if f"f_{x}" in names}:
            at, time_at = names.index(measure), names.index("datetimestamp")
            for row in rows:
                ts = time_of(row[time_at]) if time_at < len(row) else None
                value = number_of(row[at]) if at < len(row) else None
                if ts and value is not None:
                    groups[station, kind, measure, dt.date(ts.year, ts.month, 1)].append(Fraction(str(value)))
    series = defaultdict(list)
    for (*key, month), values in groups.items():
        series[tuple(key)].append((month.month, month, float(sum(values) / len(values))))
    assert len({measure for _, _, measure in series}) > 2
    expected = pd.DataFrame([(*key, len(points), *seasonal_test(points)) for key, points in series.items()],
                            columns=["station", "kind", "measure", "n_months", *COLUMNS])
    assert_same_rows(network.trends_of_every_measure(spark, folder, scratch).toPandas(), expected)


def test_of_equal_names_the_first_is_the_measure(spark):
    lines = lines_df(spark, [(1, "DateTimeStamp,Sal,F_Sal,Sal,Note"), (2, "1/1/2020 00:00,30 <1>,<1>,99,5")])
    rows = measures.measure_readings(lines).collect()
    assert [(r.kind, r.measure, r.value) for r in rows] == [("wq", "sal", 30.0)]


def heatwaves_of(days):
    """Expected yearly counts from ``{date: temperature}`` of one station."""
    def anniversary(day, year):
        try:
            return day.replace(year=year)
        except ValueError:
            return dt.date(year, 2, 28)

    hot = set()
    for day, temp in days.items():
        pool = sorted(t for d, t in days.items() if any(
            abs((d - anniversary(day, year)).days) <= 5 for year in (d.year - 1, d.year, d.year + 1)))
        limit = next(t for i, t in enumerate(pool, 1) if 10 * sum(x <= t for x in pool) >= 9 * len(pool))
        if temp > limit:
            hot.add(day)
    waves = []
    for day in sorted(hot):
        if waves and (day - waves[-1][-1]).days == 1:
            waves[-1].append(day)
        else:
            waves.append([day])
    waves = [w for w in waves if len(w) >= 5]
    return [(year, sum(d.year == year for d in days), sum(d.year == year for d in hot),
             sum(w[0].year == year for w in waves), sum(d.year == year for w in waves for d in w))
            for year in sorted({d.year for d in days})]


def test_heatwaves_across_new_year_and_leap_days(spark):
    # Made-up winters with a few gaps: warm spells over New Year and at the end of February.
    every = (dt.date(2008, 1, 1) + dt.timedelta(d) for d in range(4700))
    days = {d: round(10 + (d.toordinal() * 7919 % 101) / 50, 2) for d in every
            if d.month in (12, 1, 2, 3) and d.toordinal() % 97}
    for first, length in ((dt.date(2016, 12, 28), 9), (dt.date(2012, 2, 25), 6), (dt.date(2017, 2, 24), 5), (dt.date(2019, 1, 20), 4)):
        for i in range(length):
            days[first + dt.timedelta(i)] = 20.0 + i
    rows = [("abc01", dt.datetime(d.year, d.month, d.day, hour), t + shift)
            for d, t in days.items() for hour, shift in ((3, -0.5), (15, 0.5))]
    daily = heatwaves.daily_means(spark.createDataFrame(rows, "station string, ts timestamp_ntz, temp_c double"))
    rated = heatwaves.hot_days(daily).cache()
    waves = heatwaves.heatwaves(rated)
    found = sorted(tuple(r)[1:] for r in heatwaves.heatwaves_by_year(rated, waves).collect())
    assert found == heatwaves_of(days)
    assert {dt.date(2016, 12, 28), dt.date(2012, 2, 25)} <= {r.first_day for r in waves.collect()}


def test_heatwave_job_on_the_tables(spark, folder, scratch):
    result = network.water_heatwaves_by_year(spark, folder, scratch).toPandas()
    days = defaultdict(lambda: defaultdict(list))
    for r in cleaning.clean_readings(raw.csv_lines(spark, folder), "standard").filter("kind = 'wq'").collect():
        days[r.station][r.ts.date()].append(Fraction(str(r.temp_c)))
    smallest = sorted(days, key=lambda s: len(days[s]))[:4]
    for station in smallest:
        expected = heatwaves_of({d: float(sum(v) / len(v)) for d, v in days[station].items()})
        got = result[result["station"] == station].drop(columns="station").sort_values("year")
        assert [tuple(r) for r in got.itertuples(index=False)] == expected
    assert set(result["station"]) == set(days)


def test_folder_audit_names_undecodable_files(spark, scratch):
    # Made-up deliveries; one file holds a byte that is no UTF-8.
    head, row = "StationCode,isSWMP,DateTimeStamp,H,P,F,Temp", "abc01wq,P,1/2/2020 00:00,,,,{}"
    files = {"a/abc01wq2020.csv": [head, row.format(5), row.format("")], "a/b/abc02wq2020.csv": [head, row.format(7)],
             "b/abc01wq2021.csv": [head, row.format("")], "b/notes.txt": ["x"]}
    for path, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "wb") as f:
            f.write("\n".join(lines).encode() + b"\n" + (b"\xff" if path.endswith("2021.csv") else b""))
    result = network.audit_station_folder(spark, f"{scratch}/in", f"{scratch}/out").orderBy("station").collect()
    assert [(r.station, r.pct_missing_water, r.pct_missing_air) for r in result] == [("abc01", 50.0, None), ("abc02", 0.0, None)]
    skipped = spark.read.parquet(f"{scratch}/out/skipped_files").collect()
    assert [r.file_name for r in skipped] == ["abc01wq2021.csv"]
    text = spark.read.option("header", True).csv(f"{scratch}/out/audit_csv").orderBy("station").collect()
    assert [r.pct_missing_air for r in text] == [None, None]


def test_downsampling_scans_the_raw_lines_once(spark, folder, scratch):
    from tidewater.operators import resample
    plan = resample.months_and_rejections(raw.csv_lines(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    got = raw.downsample_monthly_means(spark, folder, scratch).toPandas()
    assert_same_rows(got, resample.monthly_mean(raw.compat_readings(spark, folder)).toPandas())
    rejected = spark.read.parquet(f"{scratch}/rejected").toPandas()
    assert_same_rows(rejected, cleaning.rejected_rows(raw.csv_lines(spark, folder)).toPandas())
