"""Reading raw station files from a folder and writing stage text."""

from __future__ import annotations

import os

from conftest import lines_df

from tidewater.operators import audit, cleaning
from tidewater.operators.header_scan import csv_cells
from tidewater.sources.sinks import write_delimited_text
from tidewater.sources.tables import read_text_files


def test_folder_of_raw_files_reads_only_csv(spark, scratch):
    folder = os.path.join(scratch, "incoming", "b001")
    os.makedirs(folder)
    # Made-up raw files: one water file, plus names the reader must skip.
    files = {"abcwq2014.csv": "StationCode,a,DateTimeStamp,b,c,d,Temp,e,f,g\nabcwq,1,1/2/2014 7:00,0,1,15,8.5,<0>,x,y\n",
             "abcwq2014.CSV": "abcwq,1,1/2/2014 7:00,0,1,15,99,<0>,x,y\n",
             "abcwq2014.csv.bak": "abcwq,1,1/2/2014 7:00,0,1,15,99,<0>,x,y\n",
             "readme.txt": "notes\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    lines = read_text_files(spark, os.path.join(scratch, "incoming"))
    assert sorted({r["file_name"] for r in lines.collect()}) == ["abcwq2014.csv"]
    readings = cleaning.clean_readings(lines).collect()
    assert [(r["station"], r["temp_c"]) for r in readings] == [("abc", 8.5)]


def test_delimited_text_round_trip(spark, scratch):
    df = spark.createDataFrame([("s1", 1.5, None), ("s2", -0.25, 3.0)], "station string, a double, b double")
    path = os.path.join(scratch, "out")
    write_delimited_text(df, path, [df.station, df.a, df.b])
    back = sorted(r["value"] for r in spark.read.text(path).collect())
    assert back == ["s1\t1.5\t", "s2\t-0.25\t3.0"]


def test_folder_gives_the_same_audit_as_a_table(spark, scratch):
    # Made-up files, large enough for several scan blocks; one cannot be decoded.
    rows = "".join(f"abcwq,1,1/{1 + i % 28}/2014 7:00,probe 5\" off,{i % 9 or ''}\n" for i in range(3000))
    text = "StationCode,a,DateTimeStamp,Remark,Temp\n" + rows
    with open(os.path.join(scratch, "abcwq2014.csv"), "w") as fh:
        fh.write(text)
    with open(os.path.join(scratch, "xyzwq2014.csv"), "wb") as fh:
        fh.write(b"StationCode,a,DateTimeStamp,Remark,Temp\nxyzwq,1,1/2/2014 7:00,\xff,5\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_text_files(spark, scratch)
        numbers = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
        audited = audit.missing_data_audit(lines).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbers == list(enumerate(text.splitlines(), 1))
    table = lines_df(spark, numbers, "abcwq2014.csv")
    assert audited == audit.missing_data_audit(table).collect() and len(audited) == 1


def test_a_quote_inside_a_cell_is_an_ordinary_character(spark):
    lines = ['a,probe 5" off,7', '"x, ""y""",,2', ',', '"open,1']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in rows.select(csv_cells(rows.line)).collect()] == [
        ["a", 'probe 5" off', "7"], ['x, "y"', None, "2"], [None, None], ['"open', "1"]]
