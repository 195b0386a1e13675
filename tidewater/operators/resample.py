"""Downsampling readings to monthly or weekly means.

Means are exact (decimal sums divided once), so equal monthly means compare
equal downstream whatever the partitioning. Spark aggregates partially on each
input partition before the shuffle, so a station that holds a large share of
the readings still sends one partial row per month and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import exact_mean
from tidewater.functions.time import month_start, week_start
from tidewater.operators.cleaning import REJECTED_COLUMNS, classify_lines


def monthly_mean(readings: DataFrame, keys: tuple[str, ...] = ("station", "kind")) -> DataFrame:
    """Mean and count of ``temp_c`` per key and calendar month (``period`` is
    the first day). Repeated readings count every time; empty months give no
    row."""
    return (readings.groupBy(*keys, month_start(F.col("ts")).alias("period"))
            .agg(exact_mean(F.col("temp_c")).alias("mean_temp"), F.count("temp_c").alias("n")))


def months_and_rejections(csv_lines: DataFrame, aggregates: list[Column] | None = None) -> DataFrame:
    """Monthly means (compat) and rejected lines from one pass over raw lines.

    Rows with ``rejected`` false are those of :func:`monthly_mean`. The others are the
    lines the cleaner does not keep, with their reason; ``n_lines`` counts copies of a line.
    One aggregation makes both: readings meet by station, kind and month, rejected lines
    each by their own place, so the raw lines are scanned and parsed once.

    ``aggregates`` over ``temp_c`` (null in rejected lines) may replace the mean.
    """
    rejected = F.col("reason").isNotNull()
    lines = classify_lines(csv_lines, "compat", [*REJECTED_COLUMNS, "station", "kind", "ts", "temp_c"]).withColumn(
        "temp_c", F.when(~rejected, F.col("temp_c")))
    keys = {"rejected": rejected, "period": F.when(~rejected, month_start(F.col("ts")))}
    keys |= {c: F.when(~rejected, F.col(c)) for c in ("station", "kind")}
    keys |= {c: F.when(rejected, F.col(c)) for c in REJECTED_COLUMNS}
    return lines.groupBy(*[value.alias(name) for name, value in keys.items()]).agg(
        *(aggregates or [exact_mean(F.col("temp_c")).alias("mean_temp")]), F.count("*").alias("n_lines"))


def rejected_lines(outcome: DataFrame) -> DataFrame:
    """The rejected lines of a stored :func:`months_and_rejections`, each as often as it occurred."""
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_lines")))
    return outcome.filter(F.col("rejected").cast("boolean")).select(*REJECTED_COLUMNS, copies.alias("_copy")).drop("_copy")


def weekly_mean(readings: DataFrame, keys: tuple[str, ...] = ("station", "kind")) -> DataFrame:
    """Mean and count of ``temp_c`` per key and week starting on Monday."""
    return (readings.groupBy(*keys, week_start(F.col("ts")).alias("week_start"))
            .agg(exact_mean(F.col("temp_c")).alias("mean_temp"), F.count("temp_c").alias("n")))
