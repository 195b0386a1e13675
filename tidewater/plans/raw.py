"""Jobs over the raw station lines (the ``sensor_lines`` table).

Each job is a function of ``(spark, tables_dir[, out_dir])`` returning a
DataFrame. Jobs whose purpose includes writing (quarantine, monthly tables,
paired and adjusted text, the audit CSV, reports) write below ``out_dir``, or
below a fresh run folder under ``spark.checkpoint.dir`` when it is not given,
and return the written table read back, so the caller's plan starts from the
stored result instead of recomputing the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import month_text
from tidewater.operators import audit, cleaning, header_scan, pairing, regression, resample, summary, trend
from tidewater.operators.approx import approx_station_counts as _approx_station_counts
from tidewater.session import job_output_dir, path_exists
from tidewater.sources.file_names import with_name_parts
from tidewater.sources.sinks import (
    in_file_order,
    write_csv_with_header,
    write_delimited_text,
    write_lines,
    write_parquet,
)
from tidewater.sources.tables import read_table, read_text_files, spread_partitions, table_path


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of raw files named ``*.csv``, spread over the cores for parsing.

    ``tables_dir`` holds the ``sensor_lines`` table or, without one, the files themselves.
    """
    if path_exists(spark, table_path(tables_dir, "sensor_lines")):
        lines = read_table(spark, tables_dir, "sensor_lines")
    else:
        lines = read_text_files(spark, tables_dir)
    return spread_partitions(cleaning.scan_station_files(lines))


def compat_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_readings(csv_lines(spark, tables_dir), "compat")


# --- scanning, selection, cleaning -------------------------------------------

def scan_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of raw files named ``*.csv``, unchanged."""
    return csv_lines(spark, tables_dir).select("file_path", "file_name", "line_no", "line")


def select_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water and air rows split by position: station, kind, time and temperature text."""
    return cleaning.select_sensor_rows(csv_lines(spark, tables_dir))


def clean_readings_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; non-numeric characters stripped from temperatures."""
    return cleaning.clean_readings(csv_lines(spark, tables_dir), "compat")


def clean_readings_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with ``<...>`` quality flags removed before parsing."""
    return cleaning.clean_readings(csv_lines(spark, tables_dir), "standard")


def rejected_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw csv line lost in selection or cleaning, with the reason;
    written as a quarantine table."""
    out = job_output_dir(spark, "rejected_rows", out_dir)
    write_parquet(cleaning.rejected_rows(csv_lines(spark, tables_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines counted by file kind and reason."""
    rejected = with_name_parts(cleaning.rejected_rows(csv_lines(spark, tables_dir)).drop("station", "kind"))
    return rejected.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("n"))


def fused_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose temperature differs between the compat and standard cleaners."""
    return cleaning.fused_flag_values(csv_lines(spark, tables_dir))


# --- header-based reading and the audit --------------------------------------

def scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of water and air files read by their own header names."""
    return header_scan.scan_by_header(csv_lines(spark, tables_dir))


def header_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file: header positions and whether the positional reader fits."""
    return header_scan.header_layout_check(csv_lines(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last timestamp per station over its water and air files."""
    return audit.station_coverage(header_scan.scan_by_header(csv_lines(spark, tables_dir)))


def missing_data_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The completeness audit per station, also written as CSV with a header."""
    out = job_output_dir(spark, "missing_data_audit", out_dir)
    result = audit.missing_data_audit(csv_lines(spark, tables_dir))
    write_parquet(result, f"{out}/audit")
    stored = spark.read.parquet(f"{out}/audit")
    write_csv_with_header(in_file_order(stored, "station"), f"{out}/audit_csv")
    return stored


def header_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means from files read by their headers.

    Rows without a time or a readable temperature get a NULL temperature
    instead of being filtered: a filter on the parsed cells would be pushed
    below the projection into the header join. Months with no reading are
    dropped after the aggregation.
    """
    rows = header_scan.scan_by_header(csv_lines(spark, tables_dir))
    readings = rows.withColumn(
        "temp_c", F.when(F.col("ts").isNotNull(), cleaning.strip_to_number(F.col("temp_text"), "compat")))
    return resample.monthly_mean(readings).filter(F.col("n") > 0)


# --- per-file and per-station quality checks ---------------------------------

def station_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per csv file: name parts and counts of lines, readings and rejections."""
    return audit.station_file_inventory(csv_lines(spark, tables_dir))


def station_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years missing between a station's first and last yearly file, per kind."""
    return audit.station_year_gaps(csv_lines(spark, tables_dir))


def late_starting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose record starts in 2022 or later."""
    return audit.late_starting_stations(compat_readings(spark, tables_dir))


def contiguous_year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive years with readings, per station and kind."""
    return audit.contiguous_year_span(compat_readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station times with several readings and whether they agree."""
    return audit.duplicate_readings(compat_readings(spark, tables_dir))


def out_of_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the year named in their file."""
    return audit.out_of_year_rows(csv_lines(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings out of time order within their file."""
    return audit.late_rows(compat_readings(spark, tables_dir))


def approx_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations with readings, per kind."""
    return _approx_station_counts(compat_readings(spark, tables_dir))


# --- downsampling and pairing -------------------------------------------------

MONTHLY_COLUMNS = ["station", "kind", "period", "mean_temp", "n"]


def downsample_monthly_means(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The downsampling job: csv files to monthly means per station, kind and month.

    Writes the monthly table (Parquet, partitioned by kind) and the rejected
    lines with their reason. Both come from one pass over the raw lines.
    """
    out = job_output_dir(spark, "downsample_monthly_means", out_dir)
    write_parquet(resample.months_and_rejections(csv_lines(spark, tables_dir)), f"{out}/outcome", ["rejected"])
    outcome = spark.read.parquet(f"{out}/outcome")
    write_parquet(resample.rejected_lines(outcome), f"{out}/rejected")
    monthly = outcome.filter(~F.col("rejected").cast("boolean")).withColumnRenamed("n_lines", "n")
    write_parquet(monthly.select(*MONTHLY_COLUMNS), f"{out}/monthly", partition_by=["kind"])
    return spark.read.parquet(f"{out}/monthly").select(*MONTHLY_COLUMNS)


def downsample_monthly_means_standard(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Monthly means from readings cleaned in standard mode; writes the table."""
    out = job_output_dir(spark, "downsample_monthly_means_standard", out_dir)
    monthly = resample.monthly_mean(cleaning.clean_readings(csv_lines(spark, tables_dir), "standard"))
    write_parquet(monthly, f"{out}/monthly", partition_by=["kind"])
    return spark.read.parquet(f"{out}/monthly").select(*MONTHLY_COLUMNS)


def weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station, kind and week starting Monday."""
    return resample.weekly_mean(compat_readings(spark, tables_dir))


PAIRED_COLUMNS = ["station", "period", "air_temp", "water_temp", "n_air", "n_water"]


def _write_paired(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Compute paired months once, store them, and return the stored table.

    The stored copy feeds both the line fit and the residuals, so the raw scan
    runs once and later stages survive the loss of executors that held it.
    """
    paired = pairing.paired_from_readings(compat_readings(spark, tables_dir))
    write_parquet(paired.select(*PAIRED_COLUMNS), f"{out}/paired")
    return spark.read.parquet(f"{out}/paired")


def paired_months_from_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw files to paired monthly air and water means; writes the paired
    table and headerless TSV with the month as ``M-yyyy``."""
    out = job_output_dir(spark, "paired_months_from_raw", out_dir)
    paired = _write_paired(spark, tables_dir, out)
    write_delimited_text(paired, f"{out}/paired_tsv",
                         [F.col("station"), month_text(F.col("period")), F.col("air_temp"), F.col("water_temp")])
    return paired


def adjusted_months(paired: DataFrame) -> DataFrame:
    """Paired months with the residual of water on air, from one line fitted to all of them."""
    slope, intercept = regression.line_coefficients(regression.fit_linear(paired))
    return regression.regress_out(paired, slope, intercept).select(
        "station", "period", "air_temp", "water_temp", "residual")


def adjusted_from_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paired months with air-removed water residuals from one pooled line;
    writes five-column TSV with the month as ``M-yyyy``."""
    out = job_output_dir(spark, "adjusted_from_raw", out_dir)
    adjusted = adjusted_months(_write_paired(spark, tables_dir, out))
    write_parquet(adjusted, f"{out}/adjusted")
    stored = spark.read.parquet(f"{out}/adjusted")
    write_delimited_text(stored, f"{out}/adjusted_tsv",
                         [F.col("station"), month_text(F.col("period")), F.col("air_temp"),
                          F.col("water_temp"), F.col("residual")])
    return stored


def stations_with_sufficient_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose paired months span at least two years, with their coverage."""
    paired = pairing.paired_from_readings(compat_readings(spark, tables_dir))
    per_station = paired.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_distinct(F.year("period")).alias("n_years"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    return per_station.filter(F.col("n_years") >= 2)


# --- raw files to trends --------------------------------------------------------

def write_trend_report(trends: DataFrame, path: str) -> None:
    """The report sentences of all trends as text, by station and variable."""
    rows = in_file_order(summary.format_trend_report(trends), "station", "variable")
    write_lines(summary.report_text(rows), path)


def store_trends(paired: DataFrame, out: str) -> DataFrame:
    """Fit the pooled line to stored paired months, test all trends (compat), and write them and their report."""
    write_parquet(trend.seasonal_mann_kendall(adjusted_months(paired), "compat"), f"{out}/trends")
    stored = paired.sparkSession.read.parquet(f"{out}/trends")
    write_trend_report(stored, f"{out}/report")
    return stored


def _trends_from_raw(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return store_trends(_write_paired(spark, tables_dir, out), out)


def trends_without_late_starters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal trends from raw files over stations whose record starts before 2022.

    The project's notes say to leave late-starting stations out of trend work:
    their few years cannot show a trend and their months would still pull the
    pooled air-water line. They are removed from the paired months before the
    fit, so the fit, the residuals and the trends all ignore them; the first
    reading of each station comes from the same monthly aggregation, so the
    raw lines are scanned once. Writes the paired table, the trends and the
    report.
    """
    out = job_output_dir(spark, "trends_without_late_starters", out_dir)
    months = pairing.kind_month_means(compat_readings(spark, tables_dir))
    # A station's first reading is the least first time of its months; the
    # window runs over station-months, at most 12 per year of record.
    first = F.min("first_ts").over(Window.partitionBy("station"))
    kept = (months.withColumn("station_first_ts", first)
            .filter((F.col("station_first_ts") < F.lit(audit.LATE_START).cast("timestamp_ntz"))
                    & (F.col("n_air") > 0) & (F.col("n_water") > 0)))
    write_parquet(kept.select(*PAIRED_COLUMNS), f"{out}/paired")
    return store_trends(spark.read.parquet(f"{out}/paired"), out)


def station_trends_from_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which stations are warming and how fast: raw files through monthly
    means, pairing and air removal to seasonal trends (compat); writes the
    trend report."""
    out = job_output_dir(spark, "station_trends_from_raw", out_dir)
    return _trends_from_raw(spark, tables_dir, out)


def raw_trend_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw files to the three trend summaries in one run.

    Writes the trends and their report, the top ten by absolute tau and the
    median Sen slope per variable (both on values rounded as printed), and
    returns the class counts.
    """
    out = job_output_dir(spark, "raw_trend_class_counts", out_dir)
    printed = summary.rounded_as_printed(_trends_from_raw(spark, tables_dir, out))
    write_parquet(summary.top_trends(printed, "tau"), f"{out}/top10")
    write_parquet(summary.median_slope(printed), f"{out}/median_slopes")
    counts = summary.trend_class_counts(printed, "tau")
    write_parquet(counts.coalesce(1), f"{out}/class_counts")
    return spark.read.parquet(f"{out}/class_counts").orderBy(
        F.when(F.col("trend_class") == summary.CLASS_POSITIVE, 1)
        .when(F.col("trend_class") == summary.CLASS_NEGATIVE, 2).otherwise(3))

