"""Trend reports: formatting, reading back and the summaries over them."""

from __future__ import annotations

import pytest

from tidewater.operators import summary
from tidewater.sources.stage_text import read_trend_report

TRENDS = "station string, variable string, status string, s bigint, tau double, z double, sen_slope double, " \
         "significance string"


def trends(spark, rows):
    return spark.createDataFrame(rows, TRENDS)


def test_format_rounds_half_up_and_keeps_negative_zero(spark):
    df = trends(spark, [
        ("st1", "air_temp", "ok", 124, 0.125, 3.855, -0.004, "p value below .05"),
        ("st1", "residual", "insufficient", None, None, None, None, None),
        ("st1", "water_temp", "degenerate", None, None, None, None, None),
    ])
    lines = {r["variable"]: r["line"] for r in summary.format_trend_report(df).collect()}
    assert lines["air_temp"] == "airTempC, Total S=124.00, T=0.13, Z=3.86, Sen=-0.00, p value below .05"
    assert lines["residual"] == "waterTempCwAirRemoved, Insufficient data"
    assert lines["water_temp"] == "waterTempC, Insufficient data"


def test_report_round_trip(spark):
    df = trends(spark, [("st1", "air_temp", "ok", -7, -0.2349, -1.2351, 0.0312, "p value above .05"),
                        ("st2", "water_temp", "insufficient", None, None, None, None, None)])
    text = summary.report_text(summary.format_trend_report(df)).withColumn("file_path", summary.F.lit("r")) \
        .withColumn("line_no", summary.F.monotonically_increasing_id())
    back = {r["station"]: r for r in read_trend_report(text).collect()}
    assert (back["st1"]["s"], back["st1"]["tau"], back["st1"]["z"], back["st1"]["sen_slope"]) == (-7, -0.23, -1.24, 0.03)
    assert back["st2"]["status"] == "insufficient" and back["st2"]["s"] is None


def test_reader_statuses_and_latest_line_wins(spark):
    # Made-up report lines: a space-separated line, a non-finite one, junk, and a later copy.
    lines = [("a", 1, "st1   airTempC, Total S=0.00, T=NaN, Z=Infinity, Sen=0.00, p value below .05"),
             ("a", 2, "st1\twaterTempC, Total S=3.00, T=0.10, Z=1.00, Sen=0.50, p value above .05"),
             ("b", 1, "st1\twaterTempC, Total S=4.00, T=0.20, Z=2.00, Sen=0.60, p value below .05"),
             ("a", 3, "st1\tunknownVar, Insufficient data"),
             ("a", 4, "st1\t waterTempC, Insufficient data")]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    out = {r["variable"]: r for r in read_trend_report(df).collect()}
    assert set(out) == {"air_temp", "water_temp"}
    assert out["air_temp"]["status"] == "degenerate" and out["air_temp"]["tau"] is None
    assert out["water_temp"]["s"] == 4


def test_class_counts_always_three_rows(spark):
    df = trends(spark, [("a", "air_temp", "ok", 5, 0.5, 2.5, 1.0, "p value below .05"),
                        ("b", "air_temp", "ok", -1, 0.0, -2.1, 1.0, "p value below .05"),
                        ("c", "air_temp", "ok", 1, 0.1, 0.5, 1.0, "p value above .05"),
                        ("d", "air_temp", "insufficient", None, None, None, None, None)])
    rows = [(r["trend_class"], r["n"], r["pct"]) for r in summary.trend_class_counts(df, "tau").collect()]
    assert [r[0] for r in rows] == list(summary.TREND_CLASSES)
    assert [r[1] for r in rows] == [1, 1, 1]
    assert rows[0][2] == pytest.approx(100 / 3)
    empty = summary.trend_class_counts(df.filter("status = 'none'"), "z").collect()
    assert [(r["n"], r["pct"]) for r in empty] == [(0, None)] * 3


def test_top_and_median(spark):
    rows = [(f"s{i}", "air_temp", "ok", i, (-1) ** i * i / 20, float(i), i / 100, "p value above .05")
            for i in range(1, 14)]
    df = trends(spark, rows)
    top = summary.top_trends(df, "tau").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["station"] for r in top][:2] == ["s13", "s12"]
    assert len(summary.top_trends(df.limit(3), "z").collect()) == 3
    med = summary.median_slope(df.filter("s <= 4")).collect()[0]["median_sen_slope"]
    assert med == pytest.approx(0.025)
