"""Approximate statistics with a stated error, for when exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.trend import pair_slopes, series_points

# Sketch accuracy: the rank error of an approximate median is at most m / 10000.
SLOPE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_sen_slope(series: DataFrame, accuracy: int = SLOPE_ACCURACY) -> DataFrame:
    """Approximate seasonal Sen slope per station and variable.

    The pair slopes feed a mergeable quantile sketch (Greenwald-Khanna, as in
    ``percentile_approx``) one by one, in a single pass; memory grows with the points of
    a season, not with its pairs. The rank error is at most ``m / accuracy``. ``n_pairs``
    is exact.
    """
    slopes = pair_slopes(series_points(series))
    return (slopes.groupBy("station", "variable")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.percentile_approx("slope", 0.5, accuracy).alias("approx_sen_slope")))


def approx_station_counts(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct stations with readings, per kind (HyperLogLog++)."""
    return (readings.groupBy("kind")
            .agg(F.approx_count_distinct("station", rsd).cast("double").alias("approx_stations")))
