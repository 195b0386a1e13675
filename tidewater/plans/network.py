"""Jobs that look across stations and measures, all from the raw station lines.

They answer what a single station's record cannot: the trend of water that has no air
sensor beside it, the trend of a region or the whole network, trends over trustworthy
readings or complete stations only, trends of every measure, and water heatwaves. Jobs
take ``(spark, tables_dir[, out_dir])`` and write below ``out_dir`` as those of
:mod:`tidewater.plans.raw` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import strip_to_number
from tidewater.functions.time import month_text
from tidewater.operators import audit, cleaning, header_scan, heatwaves, measures, pairing, regions, trend
from tidewater.plans.raw import (
    PAIRED_COLUMNS,
    adjusted_months,
    compat_readings,
    csv_lines,
    store_trends,
    write_trend_report,
)
from tidewater.session import job_output_dir
from tidewater.sources.sinks import in_file_order, write_csv_with_header, write_delimited_text, write_parquet
from tidewater.sources.tables import scan_text_files, spread_partitions

TREND_COLUMNS = trend.TREND_COLUMNS
# Percent of missing temperatures from which on a station is incomplete.
MAX_MISSING = 5.0


def water_trends_with_regional_air(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trends of every water station, its air effect removed with its region's air.

    Most water stations have no air sensor. Their months are paired with the mean of all
    air readings of the region, so they get residuals too. Writes the paired months (also
    as text) and the trend report.
    """
    out = job_output_dir(spark, "water_trends_with_regional_air", out_dir)
    write_parquet(regions.pair_regional_air(compat_readings(spark, tables_dir)), f"{out}/paired")
    paired = spark.read.parquet(f"{out}/paired")
    write_delimited_text(paired, f"{out}/paired_tsv",
                         [F.col("station"), month_text(F.col("period")), F.col("air_temp"), F.col("water_temp")])
    return store_trends(paired, out).select(
        "station", regions.region_of(F.col("station")).alias("region"), *TREND_COLUMNS[1:])


def network_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Is a region, or the whole network, warming? Seasonal trends pooled over its stations.

    Writes the paired months, the stations' seasons that the areas share, and the report.
    """
    out = job_output_dir(spark, "network_trends", out_dir)
    write_parquet(pairing.paired_from_readings(compat_readings(spark, tables_dir)), f"{out}/paired")
    adjusted = adjusted_months(spark.read.parquet(f"{out}/paired"))
    write_parquet(trend.season_statistics(trend.station_month_values(adjusted)), f"{out}/seasons")
    write_parquet(regions.area_trends(spark.read.parquet(f"{out}/seasons")), f"{out}/trends")
    stored = spark.read.parquet(f"{out}/trends")
    area = F.when(F.col("level") == "network", "network").otherwise(F.col("region"))
    write_trend_report(stored.withColumn("station", area), f"{out}/report")
    return stored


def trends_on_accepted_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal trends without the readings that quality control rejected or found missing.

    Files are read by their headers. A negative flag (``<-3>``), in the temperature's flag
    column or beside the temperature itself, takes the reading out; other flags are
    removed from the value. Writes the paired months and the trend report.
    """
    out = job_output_dir(spark, "trends_on_accepted_readings", out_dir)
    rows = header_scan.scan_by_header(csv_lines(spark, tables_dir), flags=True)
    refused = F.coalesce(F.col("flag_text").contains("<-"), F.lit(False)) | F.col("temp_text").contains("<-")
    readings = rows.filter(F.col("ts").isNotNull() & ~refused).withColumn(
        "temp_c", strip_to_number(F.col("temp_text"), "standard")).filter(F.col("temp_c").isNotNull())
    write_parquet(pairing.paired_from_readings(readings).select(*PAIRED_COLUMNS), f"{out}/paired")
    return store_trends(spark.read.parquet(f"{out}/paired"), out)


def trends_on_complete_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_missing: float = MAX_MISSING) -> DataFrame:
    """Seasonal trends of stations that miss less than ``max_missing`` percent of either temperature.

    Incomplete stations are left out before the pooled line is fitted, so they do not
    touch the residuals of the others. Writes the paired months and the trend report.
    """
    out = job_output_dir(spark, "trends_on_complete_stations", out_dir)
    lines = csv_lines(spark, tables_dir)
    complete = audit.missing_data_audit(lines).filter(
        (F.col("pct_missing_water") < max_missing) & (F.col("pct_missing_air") < max_missing)).select("station")
    paired = pairing.paired_from_readings(cleaning.clean_readings(lines, "compat")).join(complete, "station", "left_semi")
    write_parquet(paired.select(*PAIRED_COLUMNS), f"{out}/paired")
    return store_trends(spark.read.parquet(f"{out}/paired"), out)


def trends_of_every_measure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal trends of everything the water and air files record, such as salinity or humidity.

    Writes the monthly means of all measures and the trend report.
    """
    out = job_output_dir(spark, "trends_of_every_measure", out_dir)
    write_parquet(measures.monthly_measures(measures.measure_readings(csv_lines(spark, tables_dir))), f"{out}/monthly")
    write_parquet(measures.measure_trends(spark.read.parquet(f"{out}/monthly")), f"{out}/trends")
    stored = spark.read.parquet(f"{out}/trends")
    write_trend_report(stored.withColumn("variable", F.concat_ws(" ", "kind", "measure")), f"{out}/report")
    return stored


def water_heatwaves_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Are water heatwaves getting more frequent? Hot days and heatwaves per station and year.

    Writes each heatwave with its first and last date.
    """
    out = job_output_dir(spark, "water_heatwaves_by_year", out_dir)
    readings = cleaning.clean_readings(csv_lines(spark, tables_dir), "standard").filter(F.col("kind") == "wq")
    write_parquet(heatwaves.daily_means(readings), f"{out}/days")
    write_parquet(heatwaves.hot_days(spark.read.parquet(f"{out}/days")), f"{out}/rated_days")
    rated = spark.read.parquet(f"{out}/rated_days")
    write_parquet(heatwaves.heatwaves(rated), f"{out}/heatwaves")
    return heatwaves.heatwaves_by_year(rated, spark.read.parquet(f"{out}/heatwaves"))


def audit_station_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The completeness audit of a folder of station files, with all its subfolders.

    ``tables_dir`` holds the files themselves. A file that cannot be decoded adds nothing and does not stop the run. Writes the
    audit, also as CSV, and the list of files skipped (``skipped_files``).
    """
    out = job_output_dir(spark, "audit_station_folder", out_dir)
    lines, skipped = scan_text_files(spark, tables_dir)
    write_parquet(skipped, f"{out}/skipped_files")
    write_parquet(audit.missing_data_audit(spread_partitions(lines)), f"{out}/audit")
    stored = spark.read.parquet(f"{out}/audit")
    write_csv_with_header(in_file_order(stored, "station"), f"{out}/audit_csv")
    return stored
