"""Streaming jobs: any batches, any order, restarts; equal to the batch jobs."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from support import assert_same_rows, tables_dir

from tidewater.operators import audit, cleaning, resample
from tidewater.streaming import jobs
from tidewater.sources.tables import read_table


def split_source(spark, scratch, parts=4):
    """The raw lines shuffled into several Parquet files, headers last, so
    batches arrive in any order."""
    lines = read_table(spark, tables_dir("sf0.001"), "sensor_lines")
    order = F.when(F.col("line_no") == 1, F.lit(parts - 1)).otherwise(F.abs(F.hash("file_path", "line_no")) % (parts - 1))
    src = os.path.join(scratch, "source")
    for i in range(parts):
        lines.filter(order == i).coalesce(1).write.mode("overwrite").parquet(f"{src}/part{i}")
    return src, lines


def stream_folder(spark, src, name, parts=None):
    """Link the split parts into one folder as separate files (one per trigger)."""
    folder = os.path.join(os.path.dirname(src), name)
    os.makedirs(folder, exist_ok=True)
    for part in sorted(os.listdir(src)):
        if parts is not None and part not in parts:
            continue
        for f in os.listdir(os.path.join(src, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, part, f), os.path.join(folder, f"{part}-{f}"))
    return folder


def test_monthly_and_quarantine_survive_restart(spark, scratch):
    src, lines = split_source(spark, scratch)
    home = os.path.join(scratch, "home")
    # The job stops after the first two files, then resumes when the rest arrive,
    # and a third run with nothing new changes nothing.
    folder = stream_folder(spark, src, "sensor_lines.parquet", parts={"part0", "part1"})
    tables = os.path.dirname(folder)
    jobs.stream_monthly_means(spark, tables, home, max_files_per_trigger=1).count()
    stream_folder(spark, src, "sensor_lines.parquet", parts={"part2", "part3"})
    second = jobs.stream_monthly_means(spark, tables, home, max_files_per_trigger=1).toPandas()
    third = jobs.stream_monthly_means(spark, tables, home, max_files_per_trigger=1).toPandas()
    csv = cleaning.scan_station_files(lines)
    expected = resample.monthly_mean(cleaning.clean_readings(csv)).toPandas()
    assert_same_rows(second, expected)
    assert_same_rows(third, expected)
    quarantine = spark.read.parquet(f"{home}/quarantine").toPandas()
    assert_same_rows(quarantine, cleaning.rejected_rows(csv).toPandas())


def test_audit_with_headers_arriving_last(spark, scratch):
    src, lines = split_source(spark, scratch)
    folder = stream_folder(spark, src, "sensor_lines.parquet")
    out = jobs.stream_station_audit(spark, os.path.dirname(folder), os.path.join(scratch, "h"),
                                    max_files_per_trigger=1).toPandas()
    expected = audit.missing_data_audit(cleaning.scan_station_files(lines)).toPandas()
    assert_same_rows(out, expected)


def sensor_table(spark, folder, name, files):
    """Write made-up ``sensor_lines`` rows of whole files, a Parquet file for each call."""
    rows = [(f"{delivery}/{file}", file, n, line) for delivery, file, readings in files
            for n, line in enumerate(["StationCode,isSWMP,DateTimeStamp,H,P,F,Temp,F_Temp,X,Y", *[
                f"{file[:-8]},P,{at} 00:00,,,,{value},<0>,1,1" for at, value in readings]], 1)]
    target = os.path.join(folder, "sensor_lines.parquet")
    spark.createDataFrame(rows, "file_path string, file_name string, line_no int, line string").coalesce(1).write.mode(
        "append").parquet(target)
    return folder


def test_each_station_closes_its_own_months(spark, scratch):
    home = os.path.join(scratch, "home")

    def run():
        rows = jobs.stream_monthly_means_watermarked(spark, scratch, home).collect()
        return {(r["station"], r["period"].isoformat()): (r["mean_temp"], r["n"]) for r in rows}

    # One station's new year comes first, and closes its own January only.
    sensor_table(spark, scratch, "a", [("d1", "abc01wq2020.csv", [("1/5/2020", 4), ("1/6/2020", 5), ("6/1/2020", 9)])])
    assert run() == {("abc01", "2020-01-01"): (4.5, 2)}
    # Another station's old year is kept; a reading for the closed January is not.
    sensor_table(spark, scratch, "b", [("d2", "abc02wq2015.csv", [("1/5/2015", 1), ("3/5/2015", 2)]),
                                       ("d2", "abc01wq2020.csv", [("1/7/2020", 99), ("6/2/2020", 11)])])
    closed = {("abc01", "2020-01-01"): (4.5, 2), ("abc02", "2015-01-01"): (1.0, 1)}
    assert run() == closed
    # June stayed open over two runs and has the readings of both.
    sensor_table(spark, scratch, "c", [("d3", "abc01wq2020.csv", [("9/1/2020", 3)])])
    assert run() == run() == closed | {("abc01", "2020-06-01"): (10.0, 2)}
    late = spark.read.parquet(f"{home}/states/batch_id=1").filter("state = 'late'").collect()
    assert [(r["station"], r["n"]) for r in late] == [("abc01", 1)]


def test_an_unfinished_snapshot_is_written_anew(spark, scratch):
    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(number, n):
        spark.createDataFrame([("a", n)], "k string, n long").write.parquet(f"{scratch}/t/batches/batch_id={number}")

    def total():
        return [r["n"] for r in jobs.merge_batches(spark, f"{scratch}/t", add).collect()]

    assert jobs.merge_batches(spark, f"{scratch}/t", add) is None
    batch(0, 1)
    assert total() == [1]
    batch(1, 10)
    # What a run leaves that was stopped while it wrote the next snapshot.
    os.makedirs(f"{scratch}/t/snapshots/batch_id=1")
    assert total() == total() == [11]
    assert jobs.finished_batches(spark, f"{scratch}/t/snapshots") == [0, 1]


def test_only_new_or_changed_folders_are_merged(spark, scratch):
    store = f"{scratch}/home/contributions"
    sensor_table(spark, scratch, "a", [("d1", "abc01wq2020.csv", [("1/5/2020", 4)]), ("d2", "abc01wq2020.csv", [("1/6/2020", 6)])])

    def merged():
        lines = spark.read.parquet(f"{scratch}/sensor_lines.parquet")
        rows = jobs.monthly_means_incremental_merge(spark, scratch, f"{scratch}/home").collect()
        assert jobs.merge_deliveries(spark, lines, store) == 0
        return [(r["mean_temp"], r["n"]) for r in rows]

    assert merged() == merged() == [(5.0, 2)]
    sensor_table(spark, scratch, "b", [("d2", "abc01wq2021.csv", [("1/7/2020", 8)]), ("d3", "abc01wq2020.csv", [("1/8/2020", 2)])])
    lines = spark.read.parquet(f"{scratch}/sensor_lines.parquet")
    changed = jobs.unmerged_folders(spark, lines, store).collect()
    assert {r["folder"] for r in changed} == {"d2", "d3"}
    assert merged() == [(5.0, 4)]


def test_quarantine_stream_equals_the_batch_job(spark, scratch):
    src, lines = split_source(spark, scratch)
    folder = stream_folder(spark, src, "sensor_lines.parquet")
    got = jobs.stream_rejected_quarantine(spark, os.path.dirname(folder), f"{scratch}/q", max_files_per_trigger=2).toPandas()
    assert_same_rows(got, cleaning.rejected_rows(cleaning.scan_station_files(lines)).toPandas())
