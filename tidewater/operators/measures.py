"""Every measure that the sensor files record, not only temperature.

A file names its own measures: a column ``x`` is one if the file also has a column
``f_x`` with its quality flags. No list of measures is kept anywhere, so a new sensor
needs no change here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import fence
from tidewater.functions.numeric import exact_mean
from tidewater.functions.text import control_trim, csv_header_names, strip_to_number
from tidewater.functions.time import month_start, parse_sensor_time
from tidewater.operators.header_scan import FLAG_PREFIX, TIME_HEADER, cells_by_header
from tidewater.operators.trend import season_statistics, trend_statistics, with_mode_columns
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.file_names import with_name_parts

MEASURE_KEYS = ("station", "kind", "measure")


def measured_columns(csv_lines: DataFrame) -> DataFrame:
    """Per readable water or air file: ``ts_pos`` and its ``measures`` (name and position)."""
    heads = with_name_parts(csv_lines.filter(F.col("line_no") == 1)).filter(F.col("kind").isin("wq", "met"))
    names = fence(heads.select("file_path", "station", "kind", csv_header_names(F.col("line")).alias("names")))
    # Of columns with the same name the first counts.
    measures = F.transform(
        F.filter(F.array_distinct("names"), lambda x: F.array_contains("names", F.concat(F.lit(FLAG_PREFIX), x))),
        lambda x: F.struct(x.alias("name"), (F.array_position("names", x) - 1).cast("int").alias("pos")))
    return names.select("file_path", "station", "kind",
                        (F.array_position("names", F.lit(TIME_HEADER)) - 1).cast("int").alias("ts_pos"),
                        measures.alias("measures")).filter((F.col("ts_pos") >= 0) & (F.size("measures") > 0))


def measure_readings(csv_lines: DataFrame) -> DataFrame:
    """Readings of all measures: ``station, kind, measure, ts, value``.

    Cells lose their ``<...>`` flags and are read as numbers; rows without a time and
    cells without a number are left out. Repeated readings stay.
    """
    ensure_checkpoint_dir(csv_lines.sparkSession)
    heads = measured_columns(csv_lines).checkpoint()
    rows = cells_by_header(csv_lines, heads, F.greatest("ts_pos", F.array_max("measures.pos")))
    cells = F.transform("measures", lambda m: F.struct(
        m["name"].alias("measure"), F.get(F.col("_cells"), m["pos"]).alias("text")))
    # Each step is fenced, or the filter after it would parse every line and cell again.
    timed = fence(rows.withColumn("_time", control_trim(F.get(F.col("_cells"), F.col("ts_pos")))).select(
        "station", "kind", parse_sensor_time(F.col("_time")).alias("ts"), cells.alias("cells")))
    texts = timed.filter(F.col("ts").isNotNull()).select("station", "kind", "ts", F.inline("cells"))
    return fence(texts.select(
        "station", "kind", "measure", "ts", strip_to_number(F.col("text"), "standard").alias("value"))).filter(
        F.col("value").isNotNull())


def monthly_measures(readings: DataFrame) -> DataFrame:
    """Exact mean and count of every measure per station, kind and calendar month."""
    return readings.groupBy(*MEASURE_KEYS, month_start(F.col("ts")).alias("period")).agg(
        exact_mean(F.col("value")).alias("mean_value"), F.count("value").alias("n"))


def measure_trends(monthly: DataFrame) -> DataFrame:
    """The seasonal trend test (compat) on each measure's monthly means.

    A series is ``insufficient`` when its own months lie in fewer than two years.
    """
    values = monthly.select(*MEASURE_KEYS, "period", (F.col("mean_value") + F.lit(0.0)).alias("value"))
    stats = trend_statistics(season_statistics(values, MEASURE_KEYS), MEASURE_KEYS)
    return with_mode_columns(stats, "compat").select(
        *MEASURE_KEYS, F.col("n_points").alias("n_months"), "status", F.col("s_ok").alias("s"), "var_s", "tau", "z",
        F.col("sen_ok").alias("sen_slope"), "significance")
