"""Jobs over the stage text tables: monthly lines, station-month series,
saved trend reports and the regression input.

Functions of ``(spark, tables_dir[, out_dir])``; writing jobs store their
outputs below ``out_dir`` or a fresh run folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import month_text
from tidewater.operators import approx, pairing, regression, summary, trend
from tidewater.operators.audit import longest_year_run
from tidewater.session import job_output_dir
from tidewater.sources.sinks import in_file_order, write_delimited_text, write_lines, write_parquet
from tidewater.sources.stage_text import (
    normalize_delimiters,
    read_monthly_lines,
    read_series_text as _read_series_text,
    read_trend_report as _read_trend_report,
)
from tidewater.sources.tables import read_table

# --- monthly lines: split and pair ----------------------------------------------


def monthly_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_monthly_lines(read_table(spark, tables_dir, "monthly_lines"))


def split_monthly_by_kind(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly text lines to air and water rows; each side written to its own folder."""
    out = job_output_dir(spark, "split_monthly_by_kind", out_dir)
    write_parquet(monthly_sides(spark, tables_dir), f"{out}/sides", partition_by=["side"])
    return spark.read.parquet(f"{out}/sides").select("station", "side", "period", "mean_temp")


def join_air_water(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The composite join: air and water means of the same station and month;
    written as headerless text with the month as ``M-yyyy``."""
    out = job_output_dir(spark, "join_air_water", out_dir)
    paired = pairing.pair_sides(monthly_sides(spark, tables_dir), "inner")
    write_parquet(paired, f"{out}/paired")
    stored = spark.read.parquet(f"{out}/paired")
    write_delimited_text(stored, f"{out}/paired_text",
                         [F.col("station"), month_text(F.col("period")), F.col("air_temp"), F.col("water_temp")])
    return stored


def join_air_water_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer pairing: station-months of either side, NULL for the absent one."""
    return pairing.pair_sides(monthly_sides(spark, tables_dir), "full_outer")


def air_water_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: months with both sides, air only and water only."""
    return pairing.air_water_overlap(monthly_sides(spark, tables_dir))


# --- station-month series text --------------------------------------------------

def normalize_series_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace-separated stage text rewritten as strict TSV, written as text."""
    out = job_output_dir(spark, "normalize_series_text", out_dir)
    normalized = normalize_delimiters(read_table(spark, tables_dir, "series_lines"))
    write_parquet(normalized.select("file_path", "line_no", "line"), f"{out}/normalized")
    stored = spark.read.parquet(f"{out}/normalized")
    write_lines(stored.orderBy("file_path", "line_no"), f"{out}/normalized_text")
    return stored


def read_series_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station-months from the paired and adjusted text."""
    return _read_series_text(read_table(spark, tables_dir, "series_lines"))


def series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_series_text(spark, tables_dir).select("station", "period", "air_temp", "water_temp", "residual")


def seasonal_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One series per station and variable, tagged with its calendar-month season."""
    return trend.seasonal_series(series_rows(spark, tables_dir))


def trend_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: distinct years and whether the trend test can run."""
    return trend.trend_eligibility(series_rows(spark, tables_dir))


def kendall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Kendall S per station, variable and season."""
    return trend.kendall_score(seasonal_series(spark, tables_dir))


def kendall_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-corrected variance of S per station, variable and season."""
    return trend.kendall_variance(seasonal_series(spark, tables_dir), ties=True)


def kendall_variance_no_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance of S without the tie correction."""
    return trend.kendall_variance(seasonal_series(spark, tables_dir), ties=False)


def seasonal_tau_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal tau as the mean of the season taus."""
    return trend.seasonal_tau(seasonal_series(spark, tables_dir), "compat")


def seasonal_tau_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal tau as total S over total within-season pairs."""
    return trend.seasonal_tau(seasonal_series(spark, tables_dir), "standard")


def trend_significance_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S, variance, Z and label in compat form: continuity term +1, variance rounded per season."""
    return trend.trend_significance(seasonal_series(spark, tables_dir), "compat")


def trend_significance_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S, variance, Z and label in the textbook form."""
    return trend.trend_significance(seasonal_series(spark, tables_dir), "standard")


def sen_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal Sen slope per station and variable, in units per year."""
    return trend.sen_slope(seasonal_series(spark, tables_dir))


def seasonal_mann_kendall_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal Mann-Kendall test in compat form, keeping the project's published figures."""
    return trend.seasonal_mann_kendall(series_rows(spark, tables_dir), "compat")


def seasonal_mann_kendall_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal Mann-Kendall test in the textbook form."""
    return trend.seasonal_mann_kendall(series_rows(spark, tables_dir), "standard")


def trend_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows per variable and status."""
    return summary.status_counts(seasonal_mann_kendall_compat(spark, tables_dir))


def trend_period_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat trends with the first and last month each series covers."""
    stats = trend.with_mode_columns(trend.trend_table(series_rows(spark, tables_dir)), "compat")
    return stats.select("station", "variable", "status", F.col("s_ok").alias("s"), "tau", "z",
                        F.col("sen_ok").alias("sen_slope"), "significance", "first_period", "last_period")


def trends_wide_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station: status, Z and Sen slope of each variable side by side."""
    return summary.trends_wide(seasonal_mann_kendall_compat(spark, tables_dir))


def compat_standard_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends significant at .05 under one test form but not the other.

    Both forms come from the same per-season statistics in one pass.
    """
    stats = trend.trend_table(series_rows(spark, tables_dir))
    both = trend.with_mode_columns(trend.with_mode_columns(stats, "compat", "c_"), "standard", "s_")
    ok = (F.col("c_status") == trend.STATUS_OK) & (F.col("s_status") == trend.STATUS_OK)
    sig_c = F.col("c_significance").contains("below")
    sig_s = F.col("s_significance").contains("below")
    return (both.filter(ok & (sig_c != sig_s))
            .select("station", "variable", F.col("s_s_ok").alias("s"), F.col("c_z").alias("z_compat"),
                    F.col("s_z").alias("z_standard"), F.col("c_significance").alias("significance_compat"),
                    F.col("s_significance").alias("significance_standard")))


def trends_on_contiguous_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat trends over each station's longest run of consecutive years."""
    rows = series_rows(spark, tables_dir)
    years = rows.select("station", F.year("period").alias("year")).distinct()
    runs = longest_year_run(years, ["station"])
    kept = (rows.join(runs, "station", "inner")
            .filter(F.year("period").between(F.col("first_year"), F.col("last_year"))))
    trends = trend.seasonal_mann_kendall(kept.drop("first_year", "last_year", "n_years"), "compat")
    return (trends.join(runs.select("station", "first_year", "last_year"), "station", "inner")
            .select("station", "variable", "first_year", "last_year", "status", "s", "var_s", "tau", "z",
                    "sen_slope", "significance"))


def format_trend_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compat trends rendered as report sentences; written as station, tab, sentence."""
    out = job_output_dir(spark, "format_trend_report", out_dir)
    report = summary.format_trend_report(seasonal_mann_kendall_compat(spark, tables_dir))
    write_parquet(report, f"{out}/report_rows")
    stored = spark.read.parquet(f"{out}/report_rows")
    write_lines(summary.report_text(in_file_order(stored, "station", "variable")), f"{out}/report")
    return stored


def top_trends_by_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten strongest standard-mode trends by absolute Z."""
    return summary.top_trends(seasonal_mann_kendall_standard(spark, tables_dir), "z")


def trend_class_counts_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend class counts of standard-mode trends, direction from Z."""
    return summary.trend_class_counts(seasonal_mann_kendall_standard(spark, tables_dir), "z")


def median_slope_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median Sen slope per variable over standard-mode trends at full precision."""
    return summary.median_slope(seasonal_mann_kendall_standard(spark, tables_dir))


def approx_median_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median Sen slope per variable with a stated rank error."""
    return summary.approx_median_slope(seasonal_mann_kendall_compat(spark, tables_dir))


def approx_sen_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate seasonal Sen slope per station and variable from a sketch."""
    return approx.approx_sen_slope(seasonal_series(spark, tables_dir))


def seasonal_trend_stage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trend stage: trends from station-month text, then the report, and
    from the written report read back, the top ten, class counts and median
    slopes. The outputs are written in turn; an exception stops the stage at
    the first failure."""
    out = job_output_dir(spark, "seasonal_trend_stage", out_dir)
    trends = seasonal_mann_kendall_compat(spark, tables_dir)
    write_parquet(trends, f"{out}/trends")
    stored = spark.read.parquet(f"{out}/trends")
    rows = in_file_order(summary.format_trend_report(stored), "station", "variable")
    write_lines(summary.report_text(rows), f"{out}/report")
    report = _read_trend_report(
        spark.read.text(f"{out}/report").select(
            F.col("_metadata.file_path").alias("file_path"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line")))
    report = report.persist()
    write_parquet(summary.top_trends(report, "tau").coalesce(1), f"{out}/top10")
    write_parquet(summary.trend_class_counts(report, "tau").coalesce(1), f"{out}/class_counts")
    write_parquet(summary.median_slope(report), f"{out}/median_slopes")
    report.unpersist()
    return stored


# --- saved trend reports ---------------------------------------------------------

def read_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of saved trend report lines."""
    return _read_trend_report(read_table(spark, tables_dir, "report_lines"))


def top_trends_by_tau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten strongest saved trends by absolute printed tau."""
    return summary.top_trends(read_trend_report(spark, tables_dir), "tau")


def trend_class_counts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of saved trends, direction from printed tau (or Z at 0)."""
    return summary.trend_class_counts(read_trend_report(spark, tables_dir), "tau")


def median_slope_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median printed Sen slope per variable over saved trends."""
    return summary.median_slope(read_trend_report(spark, tables_dir))


# --- regression input ---------------------------------------------------------------

def regression_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regression_rows")


def air_water_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Pearson correlation of air and water over all station-months."""
    return regression.pearson_correlation(regression_input(spark, tables_dir))


def pearson_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of air and water per station."""
    return regression.pearson_correlation(regression_input(spark, tables_dir), by=["station"])


def fit_air_water_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled least-squares line of water on air temperature."""
    return regression.fit_linear(regression_input(spark, tables_dir))


def regress_out_air_effect(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regression job: fit the pooled line, then add the residual to every
    row; written as five-column headerless TSV."""
    out = job_output_dir(spark, "regress_out_air_effect", out_dir)
    rows = regression_input(spark, tables_dir)
    slope, intercept = regression.line_coefficients(regression.fit_linear(rows))
    adjusted = regression.regress_out(rows, slope, intercept)
    write_parquet(adjusted, f"{out}/adjusted")
    stored = spark.read.parquet(f"{out}/adjusted")
    write_delimited_text(stored, f"{out}/adjusted_tsv",
                         [F.col(c) for c in ("station", "date", "air_temp", "water_temp", "residual")])
    return stored
