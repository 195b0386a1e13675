"""Header-based reading and the completeness audit (made-up station files)."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.operators import audit, header_scan

WQ_HEADER = "StationCode,isCore,DateTimeStamp,Historical,Provisional,Frequency,Temp,F_Temp"
MET_HEADER = "﻿StationCode, isCore ,DATETIMESTAMP,Historical,Provisional,Frequency,F_Record,F_ATemp,x,ATemp"


def files(spark, spec):
    rows = []
    for path, lines in spec.items():
        name = path.rsplit("/", 1)[-1]
        rows += [(path, name, i, text) for i, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_path string, file_name string, line_no int, line string")


@pytest.fixture(scope="module")
def raw(spark):
    return files(spark, {
        "d1/aaawq2014.csv": [WQ_HEADER, "aaawq,1,1/2/2014 7:00,0,1,15,,<0>", "aaawq,1,1/3/2014 7:00,0,1,15,8.5,<0>"],
        "d2/aaawq2015.csv": [WQ_HEADER] + [f"aaawq,1,1/{d}/2015 7:00,0,1,15,9,<0>" for d in range(1, 6)]
        + ["aaawq,1,not a time,0,1,15,9,<0>", "   "],
        "d1/aaamet2014.csv": [MET_HEADER, 'aaamet,1,2/2/2014 7:00,0,1,15,,"<0>",x,NA',
                              'aaamet,1,12/31/1899 23:00,0,1,15,,<0>,x,"1,5"'],
        "d1/bbbnut2014.csv": [WQ_HEADER, "bbbnut,1,1/2/2014 7:00,0,1,15,1,<0>"],
        "d1/cccwq2014.csv": ["StationCode,DateTime,Temp", "cccwq,1/2/2014 7:00,1"],
        "d1/dddmet2014.csv": [MET_HEADER],
    })


def test_positions_come_from_each_header(spark, raw):
    layout = {r["file_path"]: r for r in header_scan.header_layout_check(raw).collect()}
    assert set(layout) == {"d1/aaawq2014.csv", "d2/aaawq2015.csv", "d1/aaamet2014.csv", "d1/dddmet2014.csv"}
    assert (layout["d1/aaawq2014.csv"]["ts_pos"], layout["d1/aaawq2014.csv"]["temp_pos"]) == (2, 6)
    assert layout["d1/aaawq2014.csv"]["positional_ok"] is True
    assert (layout["d1/aaamet2014.csv"]["ts_pos"], layout["d1/aaamet2014.csv"]["temp_pos"]) == (2, 9)
    assert layout["d1/aaamet2014.csv"]["positional_ok"] is False


def test_cells_are_read_by_name(spark, raw):
    rows = {(r["file_path"], r["line_no"]): r for r in header_scan.scan_by_header(raw).collect()}
    assert rows[("d1/aaamet2014.csv", 3)]["temp_text"] == "1,5"
    assert rows[("d1/aaamet2014.csv", 3)]["ts"] == dt.datetime(1899, 12, 31, 23, 0)
    assert rows[("d1/aaamet2014.csv", 2)]["temp_text"] == "NA"
    assert rows[("d1/aaawq2014.csv", 2)]["temp_text"] is None
    assert rows[("d2/aaawq2015.csv", 7)]["ts"] is None  # bad time: row kept
    assert ("d2/aaawq2015.csv", 8) not in rows  # blank line is not a row


def test_audit_pools_files(spark, raw):
    out = {r["station"]: r for r in audit.missing_data_audit(raw).collect()}
    assert set(out) == {"aaa", "ddd"}
    a = out["aaa"]
    assert a["pct_missing_water"] == pytest.approx(100 * 1 / 8)
    assert a["pct_missing_air"] == pytest.approx(50.0)
    assert a["earliest_ts"] == dt.datetime(1899, 12, 31, 23, 0)
    assert a["latest_ts"] == dt.datetime(2015, 1, 5, 7, 0)
    d = out["ddd"]  # a readable file with no data rows still gives a row
    assert d["pct_missing_water"] is None and d["pct_missing_air"] is None and d["earliest_ts"] is None


def test_coverage_ignores_missing_temperatures(spark, raw):
    out = {r["station"]: r for r in audit.station_coverage(header_scan.scan_by_header(raw)).collect()}
    assert set(out) == {"aaa"}
    assert out["aaa"]["latest_ts"] == dt.datetime(2015, 1, 5, 7, 0)


def test_year_gaps_and_runs(spark):
    names = ["s1wq1990.csv", "s1wq1991.csv", "s1wq1994.csv", "s1met2000.csv", "s1nut1995.csv"]
    df = spark.createDataFrame([(f"d/{n}", n, 1, "x") for n in names],
                               "file_path string, file_name string, line_no int, line string")
    gaps = sorted((r["kind"], r["missing_year"]) for r in audit.station_year_gaps(df).collect())
    assert gaps == [("wq", 1992), ("wq", 1993)]
    years = spark.createDataFrame([("s", y) for y in (1990, 1991, 1995, 1996, 2001)], "station string, year int")
    run = audit.longest_year_run(years, ["station"]).collect()[0]
    assert (run["first_year"], run["last_year"], run["n_years"]) == (1990, 1991, 2)


def test_late_rows_across_chunks(spark):
    times = [dt.datetime(2014, 1, d) for d in (1, 5, 3, 6, 2, 7, 7)]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(times)],
                               "file_path string, line_no int, ts timestamp_ntz")
    for chunk in (1, 2, 3, 100):
        late = sorted((r["line_no"], r["prior_max_ts"].day) for r in audit.late_rows(df, chunk).collect())
        assert late == [(3, 5), (5, 6)]
