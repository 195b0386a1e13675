"""Writers for job outputs.

Parquet is the default for typed tables. Stage text (headerless, tab
separated) and the audit CSV keep the layouts that downstream readers expect.
Every writer overwrites its target, so a retried job leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def as_text(col: Column) -> Column:
    """Cell text of a value; empty for NULL."""
    return F.coalesce(col.cast("string"), F.lit(""))


def write_delimited_text(df: DataFrame, path: str, columns: list[Column], sep: str = "\t",
                         partition_by: list[str] | None = None) -> None:
    """Headerless delimited text, one line per row, NULLs as empty cells."""
    line = F.concat_ws(sep, *[as_text(c) for c in columns]).alias("value")
    keep = [F.col(c) for c in (partition_by or [])]
    writer = df.select(line, *keep).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row."""
    df.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def in_file_order(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows to the files of an output so that the files, by name, and their rows are sorted.

    The rows are range-partitioned, so a long report is written by many tasks; Spark
    merges small ranges, so a short one stays in one file.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """CSV with a header row in every file and empty cells for NULL values."""
    (df.write.mode("overwrite").option("header", "true").option("nullValue", "")
     .option("emptyValue", "").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))
