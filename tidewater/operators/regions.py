"""Regions: stations whose codes share their first characters.

Most water stations have no air sensor of their own, but some station of their region
has. And a single station's trend says little about an estuary; pooling the seasons of
all its stations does, as long as values are only compared within one station and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import decimal_sum_parts, mean_from_parts, merged_parts
from tidewater.functions.time import month_start
from tidewater.operators.medians import exact_median
from tidewater.operators.trend import (
    STATUS_DEGENERATE,
    STATUS_INSUFFICIENT,
    STATUS_OK,
    z_and_label,
)

REGION_CHARS = 3


def region_of(station: Column) -> Column:
    """The region a station code names, case kept."""
    return F.substring(station, 1, REGION_CHARS)


def pair_regional_air(readings: DataFrame) -> DataFrame:
    """Monthly water means of each station beside the air of its whole region.

    Returns ``station, region, period, air_temp, water_temp, n_air, n_water``.
    ``air_temp`` is the exact mean of all air readings that any station of the region
    took in that month, each weighing the same. Months without water readings of the
    station or air readings of the region give no row.

    The readings are aggregated once, to exact partial sums per station and month. The
    region's air is the sum of these over a window of one row per station, so the two
    grains meet without a join.
    """
    def value(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("temp_c"))

    def parts(kind: str, prefix: str) -> list[Column]:
        names = ("sum_dec", "n", "n_dec", "sum_double")
        return [c.alias(prefix + name) for c, name in zip(decimal_sum_parts(value(kind)), names)]

    def mean(prefix: str) -> Column:
        return mean_from_parts(*[F.col(prefix + c) for c in ("sum_dec", "n", "n_dec", "sum_double")])

    months = readings.groupBy("station", month_start(F.col("ts")).alias("period")).agg(
        *parts("met", "air_"), *parts("wq", "water_")).withColumn("region", region_of(F.col("station")))
    water = [F.col("water_" + c) for c in ("sum_dec", "n", "n_dec", "sum_double")]
    pooled = months.select("station", "region", "period", *water,
                           *merged_parts("air_", Window.partitionBy("region", "period")))
    return pooled.filter((F.col("water_n") > 0) & (F.col("air_n") > 0)).select(
        "station", "region", "period", mean("air_").alias("air_temp"), mean("water_").alias("water_temp"),
        F.col("air_n").alias("n_air"), F.col("water_n").alias("n_water"))


def area_trends(season_stats: DataFrame) -> DataFrame:
    """The compat trend test over all stations of a region, and of the whole network.

    ``season_stats`` is a stored table of per-station seasons (``season_statistics``).
    Every station's season counts as a season of its own, so stations at different
    temperatures are never compared. Returns one row per ``level`` (``region`` or
    ``network``, whose region is empty), region and variable, with ``n_stations`` and the
    columns of the station test. An area is ``insufficient`` when none of its stations
    has months in two years.

    The median slope is taken over the slopes as rows, since those of a network do not
    fit into one.
    """
    area = F.explode(F.array(
        F.struct(F.lit("region").alias("level"), region_of(F.col("station")).alias("region")),
        F.struct(F.lit("network").alias("level"), F.lit("").alias("region")))).alias("area")
    keys = ["level", "region", "variable"]
    used = F.col("n") >= 2
    pairs = F.col("n") * (F.col("n") - 1) / 2
    stations = season_stats.groupBy("station", "variable").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("years")))) >= 2).alias("eligible"),
        F.count_if(used).alias("seasons"), F.sum(F.when(used, F.col("s_m"))).alias("s"),
        F.sum(F.when(used, F.round("v_m", 2))).alias("var_s"), F.sum(F.when(used, F.col("s_m") / pairs)).alias("taus"))
    totals = stations.select("*", area).select("*", "area.*").groupBy(*keys).agg(
        F.count("*").alias("n_stations"), F.bool_or("eligible").alias("eligible"), F.sum("seasons").alias("seasons"),
        F.sum("s").alias("s"), F.sum("var_s").alias("var_s"), F.sum("taus").alias("taus"))
    slopes = season_stats.filter(used).select("variable", "slopes", area).select(
        "area.*", "variable", F.explode("slopes").alias("slope"))
    z, label = z_and_label(F.col("s").cast("double"), F.col("var_s"), "compat")
    status = F.when(~F.col("eligible"), STATUS_INSUFFICIENT).when(
        F.coalesce(F.col("var_s"), F.lit(0.0)) > 0, STATUS_OK).otherwise(STATUS_DEGENERATE)
    rated = totals.join(exact_median(slopes, keys, "slope", "sen_slope"), keys, "left").withColumn("status", status)

    def if_ok(value: Column, name: str) -> Column:
        return F.when(F.col("status") == STATUS_OK, value).alias(name)

    return rated.select(
        *keys, "n_stations", "status", if_ok(F.col("s"), "s"), if_ok(F.col("var_s"), "var_s"),
        if_ok(F.try_divide("taus", "seasons"), "tau"), if_ok(z, "z"), if_ok(F.col("sen_slope"), "sen_slope"),
        if_ok(label, "significance"))
