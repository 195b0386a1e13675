"""Positional reading and cleaning of raw lines (made-up sensor lines)."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from tidewater.functions import exact_mean
from tidewater.operators import cleaning, resample


def padded(code, ts, temp, kind="wq", tail="x"):
    """A ten-field line with the temperature where the positional reader looks."""
    cells = [code, "1", ts, "0", "1", "15", "", "", "", tail]
    cells[6 if kind == "wq" else 7] = temp
    return ",".join(cells)


def classify(spark, rows, mode="compat", file_name="north1wq2014.csv"):
    df = lines_df(spark, list(enumerate(rows, start=1)), file_name)
    return {r["line_no"]: r for r in cleaning.classify_lines(df, mode).collect()}


def test_quoted_padded_code_is_read(spark):
    out = classify(spark, [padded('"north1wq  "', "1/2/2014 7:00", "8.5")])
    r = out[1]
    assert (r["station"], r["kind"], r["temp_c"], r["reason"]) == ("north1", "wq", 8.5, None)
    assert r["ts"] == dt.datetime(2014, 1, 2, 7, 0)


def test_air_rows_read_field_seven(spark):
    out = classify(spark, [padded("south2met", "12/31/2014 23:45:10", "-3.5", kind="met")],
                   file_name="south2met2014.csv")
    r = out[1]
    assert (r["station"], r["kind"], r["temp_c"]) == ("south2", "met", -3.5)
    assert r["ts"] == dt.datetime(2014, 12, 31, 23, 45, 10)


def test_rejection_reasons_in_order(spark):
    rows = [
        "StationCode,isCore,DateTimeStamp,a,b,c,Temp,d,e,f",         # header: invalid code
        padded("north1nut", "1/2/2014 7:00", "1"),                  # nutrient code
        "a,b,c,d,e,f,g,h,i",                                        # nine fields
        padded("north1wq", "1/2/2014 7:00", "8.5", tail=""),        # ten, last empty
        "",                                                         # empty line
        padded("north1wq", "1/2/2014 7:00", ""),                    # empty temperature
        padded("north1wq", "1/2/2014 7:00", "-"),
        padded("north1wq", "1/2/2014 7:00", "1.2.3"),
        padded("north1wq", "2/30/2014 07:00", "8.5"),               # impossible date
        padded("north1wq", "1/2/2014 24:00", "8.5"),                # hour out of range
        padded("NORTH1WQ", "1/2/2014 7:00", "8.5"),                 # upper-case code
    ]
    out = classify(spark, rows)
    reasons = [out[i]["reason"] for i in range(1, len(rows) + 1)]
    assert reasons == ["invalid station code", "invalid station code", "too few columns", "too few columns",
                       "too few columns", "unparseable record", "unparseable record", "unparseable record",
                       "unparseable record", "unparseable record", "invalid station code"]


def test_flags_fuse_in_compat_but_not_in_standard(spark):
    rows = [padded("n1wq", "1/2/2014 7:00", "12 <4>"), padded("n1wq", "1/2/2014 7:00", "<-3>"),
            padded("n1wq", "1/2/2014 7:00", "12.5 <-3>")]
    compat = classify(spark, rows, "compat")
    standard = classify(spark, rows, "standard")
    assert [compat[i]["temp_c"] for i in (1, 2, 3)] == [124.0, -3.0, None]
    assert [standard[i]["temp_c"] for i in (1, 2, 3)] == [12.0, None, 12.5]


def test_old_dates_and_seconds_are_kept(spark):
    out = classify(spark, [padded("n1wq", "12/31/1899 23:59", "1"), padded("n1wq", "1/2/2014 7:00:30", "1")])
    assert out[1]["ts"] == dt.datetime(1899, 12, 31, 23, 59)
    assert out[2]["ts"] == dt.datetime(2014, 1, 2, 7, 0, 30)


def test_every_line_is_read_or_rejected_once(spark):
    rows = [padded("n1wq", "1/2/2014 7:00", "8.5"), "junk", padded("n1wq", "1/2/2014 7:00", "x")]
    df = lines_df(spark, list(enumerate(rows, start=1)))
    kept = {r["line_no"] for r in cleaning.clean_readings(df).collect()}
    lost = {r["line_no"] for r in cleaning.rejected_rows(df).collect()}
    assert kept | lost == {1, 2, 3} and not kept & lost


def test_monthly_mean_counts_repeats(spark):
    rows = [padded("north1wq", "1/2/2014 7:00", "8.5"), padded("north1wq", "1/20/2014 7:00", "9.5"),
            padded("north1wq", "1/20/2014 7:00", "9.5"), padded("north1wq", "2/1/2014 0:00", "1")]
    df = lines_df(spark, list(enumerate(rows, start=1)))
    monthly = {(r["period"].month): (r["mean_temp"], r["n"])
               for r in resample.monthly_mean(cleaning.clean_readings(df)).collect()}
    assert monthly[1][1] == 3 and abs(monthly[1][0] - 27.5 / 3) < 1e-12
    assert monthly[2] == (1.0, 1)


def test_exact_mean_is_order_free(spark):
    values = [0.1] * 7 + [0.2] * 3
    rows = [padded("n1wq", f"1/{i + 1}/2014 7:00", str(v)) for i, v in enumerate(values)]
    df = lines_df(spark, list(enumerate(rows, start=1))).repartition(5)
    mean = resample.monthly_mean(cleaning.clean_readings(df)).collect()[0]["mean_temp"]
    assert mean == 0.13


def test_csv_name_filter(spark):
    df = spark.createDataFrame([
        ("f/a.csv", "a.csv", 1, "x"), ("f/a.CSV", "a.CSV", 1, "x"),
        ("f/a.csv.bak", "a.csv.bak", 1, "x"), ("f/readme.txt", "readme.txt", 1, "x")],
        "file_path string, file_name string, line_no int, line string")
    assert [r["file_name"] for r in cleaning.scan_station_files(df).collect()] == ["a.csv"]


@pytest.mark.parametrize("rows", [1_000, 60_000, 500_000])
def test_exact_mean_does_not_change_with_group_size(spark, rows):
    for parts in (1, 7):
        values = spark.range(rows, numPartitions=parts).select(
            F.when(F.col("id") % 2 == 0, 20.1).otherwise(20.3).alias("v"))
        assert values.agg(exact_mean(F.col("v")).alias("a"), exact_mean(F.col("v"), 6, 20).alias("b")).first() == (20.2, 20.2)
