"""Water heatwaves: runs of days that are unusually warm for the time of year.

A day is hot when it is warmer than nine in ten of the station's days at that time of
year, whatever the year. Five or more hot days in a row are a heatwave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import exact_mean

NEAR_DAYS = 5
PERCENT = 90
LEAST_DAYS = 5


def daily_means(readings: DataFrame) -> DataFrame:
    """Exact mean temperature per station and date: ``station, day, temp``."""
    return readings.groupBy("station", F.to_date("ts").alias("day")).agg(exact_mean(F.col("temp_c")).alias("temp"))


def seasonal_thresholds(days: DataFrame, near_days: int = NEAR_DAYS, percent: int = PERCENT) -> DataFrame:
    """Per station and date of the year (``month * 100 + day``) the temperature above which a day is hot.

    The pool of a date holds the station's days of all years that lie at most ``near_days``
    from it, across New Year too; 29 February is 28 February in other years. The threshold
    is the least temperature in the pool that ``percent`` of its days do not exceed.

    A pool has a few days for each year of the record, so it fits into one row.
    """
    def date_key(day):
        return F.month(day) * 100 + F.dayofmonth(day)

    near = F.transform(F.sequence(F.lit(-near_days), F.lit(near_days)), lambda k: F.date_add("day", k))
    keys = F.transform(near, date_key)
    # In a year without a 29 February, the day before stands for it.
    short_year = F.exists(near, lambda d: (date_key(d) == 228) & (F.dayofmonth(F.last_day(d)) == 28))
    keys = F.array_union(keys, F.when(short_year, F.array(F.lit(229))).otherwise(F.array().cast("array<int>")))
    pools = days.select("station", "temp", F.explode(keys).alias("date_key")).groupBy("station", "date_key").agg(
        F.array_sort(F.collect_list("temp")).alias("pool"))
    rank = F.expr(f"CAST(({percent} * CAST(size(pool) AS BIGINT) + 99) DIV 100 AS INT)")
    return pools.select("station", "date_key", F.element_at("pool", rank).alias("threshold"))


def hot_days(days: DataFrame, near_days: int = NEAR_DAYS, percent: int = PERCENT) -> DataFrame:
    """Every day of ``days`` with ``hot``: whether it is warmer than its threshold."""
    keyed = days.withColumn("date_key", F.month("day") * 100 + F.dayofmonth("day"))
    return keyed.join(seasonal_thresholds(days, near_days, percent), ["station", "date_key"]).select(
        "station", "day", "temp", (F.col("temp") > F.col("threshold")).alias("hot"))


def heatwaves(rated: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Unbroken runs of at least ``least_days`` hot dates: ``station, first_day, last_day, n_days``.

    A date without readings ends a run. Dates of one run differ from their place in the
    station's hot days by the same number.
    """
    order = Window.partitionBy("station").orderBy("day")
    runs = rated.filter("hot").withColumn("run", F.date_sub("day", F.row_number().over(order)))
    return runs.groupBy("station", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        F.max("temp").alias("peak_temp")).filter(F.col("n_days") >= least_days).drop("run")


def heatwaves_by_year(rated: DataFrame, waves: DataFrame) -> DataFrame:
    """Per station and year with a reading: days, hot days, heatwaves that start, and days in any heatwave."""
    zero = F.lit(0).cast("long")
    counted = rated.groupBy("station", F.year("day").alias("year")).agg(
        F.count("*").alias("n_days"), F.count_if("hot").alias("n_hot_days"))
    wave_days = waves.select("station", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    in_waves = wave_days.groupBy("station", F.year("day").alias("year")).agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("n_heatwaves"), F.count("*").alias("n_heatwave_days"))
    return counted.join(in_waves, ["station", "year"], "left").select(
        "station", "year", "n_days", "n_hot_days", F.coalesce("n_heatwaves", zero).alias("n_heatwaves"),
        F.coalesce("n_heatwave_days", zero).alias("n_heatwave_days"))
