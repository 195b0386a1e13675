"""Loading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# Declared schemas of the input tables. Reading with a schema skips inference
# and lets the Parquet scan prune to the columns each job uses.
SCHEMAS = {
    "sensor_lines": "file_path string, file_name string, line_no int, line string",
    "monthly_lines": "file_path string, line_no int, line string",
    "series_lines": "file_path string, line_no int, line string",
    "report_lines": "file_path string, line_no int, line string",
    "regression_rows": "station string, date string, air_temp double, water_temp double",
}

# Tables with a row per file are broadcast to the lines up to this size, which is about a
# million files; larger ones are joined with a shuffle.
MAX_BROADCAST_BYTES = 256 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from ``<tables_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def scan_text_files(spark: SparkSession, path: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Lines of plain text files under ``path`` in the ``sensor_lines`` layout, and the files left out.

    For deliveries kept as files rather than as a table: each line becomes a row
    with its file path, name and line number. Only names matching ``glob``
    (case-sensitive) are read. Files that are not valid UTF-8 are skipped whole; the
    second table names them (``file_path``, ``file_name``, ``n_lines``).

    A large file is scanned in several blocks. A first scan counts the lines of each
    block and checks them; a line's number is what the blocks before hold plus its place
    in its own. The counts are stored, a row for each block, and broadcast to the lines, so
    the text itself is not shuffled.
    """
    ensure_checkpoint_dir(spark)
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .text(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"),
                     F.col("value").alias("line")))
    blocks = lines.groupBy("file_path", "file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_lines"),
        F.bool_and(F.is_valid_utf8("line")).alias("_valid")).checkpoint()
    in_file = Window.partitionBy("file_path")
    before = in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
        F.min("_valid").over(in_file).alias("_valid")).filter("_valid")
    size = blocks.agg(F.coalesce(F.sum(F.octet_length("file_path") + 64), F.lit(0))).first()[0]
    side = F.broadcast(starts) if size <= MAX_BROADCAST_BYTES else starts
    numbered = lines.join(side, ["file_path", "_block"]).select(
        "file_path", "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"), "line")
    skipped = blocks.groupBy("file_path", "file_name").agg(
        F.sum("_lines").alias("n_lines"), F.bool_and("_valid").alias("_valid")).filter(~F.col("_valid")).drop("_valid")
    return numbered, skipped


def read_text_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """The readable lines of :func:`scan_text_files`."""
    return scan_text_files(spark, path, glob)[0]


def spread_partitions(df: DataFrame, max_partitions: int = 8) -> DataFrame:
    """Deal the rows of a scan of few partitions over all cores.

    A table stored as a few row groups scans as a few tasks, which leaves most
    cores idle while lines are parsed. Only scans of up to ``max_partitions``
    partitions are dealt out, about 1 GB at Spark's default split size; anything
    larger stays where it is. The rows do not change.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, max_partitions + 1):
        return df.repartition(target)
    return df
