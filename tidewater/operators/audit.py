"""Completeness audit and data-quality checks over raw station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.cleaning import classify_lines
from tidewater.operators.header_scan import is_missing, scan_by_header, stored_headers
from tidewater.sources.file_names import with_name_parts

# Readings from this date on mark a station as starting late (trend work skips them).
LATE_START = "2022-01-01 00:00:00"
# Lines per chunk when a file's running maximum is computed in pieces.
LINES_PER_CHUNK = 1 << 18


def station_coverage(header_rows: DataFrame) -> DataFrame:
    """First and last parsed timestamp per station over its header-read rows,
    whatever their temperature."""
    return header_rows.groupBy("station").agg(F.min("ts").alias("earliest_ts"), F.max("ts").alias("latest_ts"))


def missing_data_audit(csv_lines: DataFrame) -> DataFrame:
    """Per station: time range and percent of missing water and air temperatures.

    Rows of all a station's readable files are pooled; the base is rows
    present, so gaps in time are not counted. A percentage is NULL when the
    station has no rows of that kind; a station whose readable files have no
    data rows still gets a row. File markers and data rows go through one
    aggregation, so no join is needed to keep such stations.
    """
    heads = stored_headers(csv_lines)
    rows = scan_by_header(csv_lines, heads=heads).select(
        "station", "kind", "ts", is_missing(F.col("temp_text")).alias("missing"), F.lit(1).alias("is_row"))
    markers = heads.select(
        "station", "kind", F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("boolean").alias("missing"), F.lit(0).alias("is_row"))
    pooled = rows.unionByName(markers)
    is_row = F.col("is_row") == 1
    wq, met = F.col("kind") == "wq", F.col("kind") == "met"
    agg = pooled.groupBy("station").agg(
        F.min("ts").alias("earliest_ts"), F.max("ts").alias("latest_ts"),
        F.count_if(is_row & wq).alias("wq_rows"), F.count_if(is_row & wq & F.col("missing")).alias("wq_missing"),
        F.count_if(is_row & met).alias("met_rows"), F.count_if(is_row & met & F.col("missing")).alias("met_missing"),
    )

    def pct(missing: str, total: str):
        return F.when(F.col(total) > 0, F.lit(100.0) * F.col(missing) / F.col(total))

    return agg.select("station", "earliest_ts", "latest_ts",
                      pct("wq_missing", "wq_rows").alias("pct_missing_water"),
                      pct("met_missing", "met_rows").alias("pct_missing_air"))


def station_file_inventory(csv_lines: DataFrame) -> DataFrame:
    """Per csv file: station, kind and year from its name, and how many of its
    lines became readings or were rejected."""
    c = classify_lines(csv_lines, "compat", ["file_path", "file_name", "reason"])
    per_file = (c.groupBy("file_path", "file_name")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(F.col("reason").isNull()).alias("n_readings"),
                     F.count_if(F.col("reason").isNotNull()).alias("n_rejected")))
    return with_name_parts(per_file).select("file_path", "station", "kind", "file_year",
                                            "n_lines", "n_readings", "n_rejected")


def station_year_gaps(csv_lines: DataFrame) -> DataFrame:
    """Years with no file between a station's first and last yearly file, per kind."""
    files = with_name_parts(csv_lines.select("file_name").distinct())
    years = (files.filter(F.col("kind").isin("wq", "met") & F.col("file_year").isNotNull())
             .select("station", "kind", "file_year").distinct())
    w = Window.partitionBy("station", "kind").orderBy("file_year")
    gaps = (years.withColumn("prev", F.lag("file_year").over(w))
            .filter(F.col("file_year") - F.col("prev") > 1))
    return gaps.select("station", "kind",
                       F.explode(F.sequence(F.col("prev") + 1, F.col("file_year") - 1)).alias("missing_year"))


def late_starting_stations(readings: DataFrame, since: str = LATE_START) -> DataFrame:
    """Stations whose earliest reading over both kinds is on or after ``since``."""
    first = readings.groupBy("station").agg(F.min("ts").alias("first_ts"))
    return first.filter(F.col("first_ts") >= F.lit(since).cast("timestamp_ntz"))


def longest_year_run(years: DataFrame, keys: list[str], year: str = "year") -> DataFrame:
    """Per key, the longest run of consecutive years (the earliest on a tie).

    ``years`` holds distinct key-year rows. Consecutive years share
    ``year - row_number()``, so each run is one group. Returns the keys with
    ``first_year, last_year, n_years``.
    """
    w = Window.partitionBy(*keys).orderBy(year)
    runs = (years.withColumn("_run", F.col(year) - F.row_number().over(w))
            .groupBy(*keys, "_run")
            .agg(F.min(year).alias("first_year"), F.max(year).alias("last_year")))
    runs = runs.withColumn("n_years", F.col("last_year") - F.col("first_year") + 1)
    best = runs.groupBy(*keys).agg(
        F.max_by(F.struct("first_year", "last_year", "n_years"),
                 F.struct(F.col("n_years"), -F.col("first_year"))).alias("b"))
    return best.select(*keys, F.col("b.first_year").cast("int").alias("first_year"),
                       F.col("b.last_year").cast("int").alias("last_year"),
                       F.col("b.n_years").cast("int").alias("n_years"))


def contiguous_year_span(readings: DataFrame) -> DataFrame:
    """Per station and kind, the longest run of consecutive years with readings."""
    years = readings.select("station", "kind", F.year("ts").alias("year")).distinct()
    return longest_year_run(years, ["station", "kind"])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Station times with more than one reading, and whether the readings agree.

    Nearly every station time is a group of its own, so the readings are sorted, which
    can spill, and counted in passing; the last reading of a group knows its totals.
    """
    group = Window.partitionBy("station", "kind", "ts").orderBy("temp_c")
    counted = readings.select(
        "station", "kind", "ts", F.row_number().over(group).cast("bigint").alias("n"),
        F.dense_rank().over(group).cast("bigint").alias("n_values"),
        F.min("temp_c").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("min_temp"),
        F.col("temp_c").alias("max_temp"), F.lead(F.lit(True)).over(group).alias("_more"))
    return counted.filter((F.col("n") > 1) & F.col("_more").isNull()).drop("_more")


def out_of_year_rows(csv_lines: DataFrame) -> DataFrame:
    """Readings whose calendar year differs from the year in their file name."""
    c = classify_lines(csv_lines, "compat", ["file_path", "file_name", "line_no", "ts", "station", "kind",
                                             "reason"]).filter(F.col("reason").isNull())
    named = with_name_parts(c.select("file_path", "file_name", "line_no", "ts", "station", "kind")
                            .withColumnRenamed("station", "_station").withColumnRenamed("kind", "_kind"))
    return (named.filter(F.col("file_year").isNotNull() & (F.year("ts") != F.col("file_year")))
            .select("file_path", "line_no", F.col("_station").alias("station"), F.col("_kind").alias("kind"),
                    "file_year", "ts"))


def late_rows(readings: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Readings with an earlier time than some reading on a lower line of the
    same file; ``prior_max_ts`` is the latest time on those lower lines.

    A file's running maximum is computed in chunks of ``lines_per_chunk``
    lines: the maximum of each earlier chunk comes from a small per-chunk
    aggregate, and the window inside a chunk covers at most that many rows, so
    no single file, however large, lands in one task.
    """
    r = readings.select("file_path", "line_no", "ts").withColumn(
        "chunk", F.floor((F.col("line_no") - 1) / lines_per_chunk))
    chunk_max = r.groupBy("file_path", "chunk").agg(F.max("ts").alias("chunk_max"))
    before = (chunk_max.withColumn(
        "before_chunk",
        F.max("chunk_max").over(Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)))
        .select("file_path", "chunk", "before_chunk"))
    within = Window.partitionBy("file_path", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    joined = r.join(before, ["file_path", "chunk"], "inner")
    prior = F.greatest(F.col("before_chunk"), F.max("ts").over(within))
    return (joined.withColumn("prior_max_ts", prior)
            .filter(F.col("ts") < F.col("prior_max_ts"))
            .select("file_path", "line_no", "ts", "prior_max_ts"))
