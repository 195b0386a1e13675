"""Physical plans: no Python UDFs, no cartesian products, filters in the scan."""

from __future__ import annotations

import pytest
from support import tables_dir

from tidewater.plans import raw, stages

JOBS = ["station_trends_from_raw", "missing_data_audit", "paired_months_from_raw", "seasonal_mann_kendall_compat",
        "late_rows", "join_air_water", "read_trend_report", "regress_out_air_effect", "header_monthly_means"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_filter_and_columns_reach_the_scan(spark):
    df = raw.select_sensor_rows(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(file_name,.csv)" in text
    assert "ReadSchema: struct<file_path:string,file_name:string,line_no:int,line:string>" in text


def test_trend_test_shuffles_the_series_once(spark):
    from tidewater.operators import trend
    df = trend.seasonal_mann_kendall(stages.series_rows(spark, tables_dir("sf0.001")), "compat")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_measures_are_parsed_once_per_line(spark):
    from tidewater.operators import measures
    text = plan_text(measures.measure_readings(raw.csv_lines(spark, tables_dir("sf0.001"))))
    parsing = [node for node in text.splitlines() if "from_csv" in node]
    assert len(parsing) == 1 and "Project" in parsing[0]


def test_repeated_readings_are_found_by_sorting(spark):
    # A hash table would hold nearly every reading, as few station times repeat.
    text = plan_text(raw.duplicate_readings(spark, tables_dir("sf0.001")))
    assert "Window" in text and "Aggregate" not in text


def test_text_of_station_files_is_not_shuffled(spark, scratch):
    from tidewater.sources.tables import read_text_files
    with open(f"{scratch}/abcwq2020.csv", "w") as f:
        f.write("StationCode,DateTimeStamp,Temp\nabcwq,1/1/2020 00:00,3.5\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(read_text_files(spark, scratch))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
