"""Summaries over trend results: rankings, class counts, medians, reports.

Inputs are trend tables with ``station, variable, status, s, tau, z,
sen_slope, significance`` (computed by :mod:`tidewater.operators.trend` or read
back from a saved report). Only ``ok`` rows enter rankings and statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import round_half_up, two_decimals
from tidewater.operators.medians import exact_median
from tidewater.operators.trend import STATUS_OK, VARIABLES
from tidewater.sources.stage_text import REPORT_NAMES

CLASS_POSITIVE = "Significant Positive Trend"
CLASS_NEGATIVE = "Significant Negative Trend"
CLASS_NONE = "No Significant Trend"
TREND_CLASSES = (CLASS_POSITIVE, CLASS_NEGATIVE, CLASS_NONE)
RANKED_COLUMNS = ["rank", "station", "variable", "s", "tau", "z", "sen_slope", "significance"]
# Rank accuracy of the approximate medians: rank error at most n / 10000.
APPROX_ACCURACY = 10000


def ok_rows(trends: DataFrame) -> DataFrame:
    return trends.filter(F.col("status") == STATUS_OK)


def rounded_as_printed(trends: DataFrame) -> DataFrame:
    """Round tau, Z and Sen's slope to two decimals, as the report prints them."""
    return trends.withColumns({c: round_half_up(F.col(c), 2) for c in ("tau", "z", "sen_slope")})


def top_trends(trends: DataFrame, by: str = "tau", k: int = 10) -> DataFrame:
    """The ``k`` ok rows with the largest absolute ``by``, ties broken by
    station then variable; ``rank`` numbers them from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each partition keeps its own k best rows and
    only those reach the final merge.
    """
    order = [F.abs(F.col(by)).desc(), F.col("station").asc(), F.col("variable").asc()]
    best = ok_rows(trends).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(*RANKED_COLUMNS).orderBy("rank")


def _significant(trends: DataFrame) -> Column:
    return F.coalesce(F.col("significance").contains("below"), F.lit(False))


def trend_class_counts(trends: DataFrame, direction: str = "tau") -> DataFrame:
    """Counts and percentages of significant positive, significant negative and
    non-significant ok rows, always three rows in that order.

    ``direction="tau"`` takes the sign of tau, or of Z when tau is 0 (the saved
    reports' rule); ``direction="z"`` takes the sign of Z.
    """
    ok = ok_rows(trends)
    if direction == "tau":
        sign = F.when(F.signum("tau") != 0, F.signum("tau")).otherwise(F.signum("z"))
    elif direction == "z":
        sign = F.signum("z")
    else:
        raise ValueError("direction must be 'tau' or 'z'")
    sig = _significant(ok)
    totals = ok.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(sig & (sign > 0)).alias("pos"),
        F.count_if(sig & (sign < 0)).alias("neg"),
    )
    rows = F.array(
        F.struct(F.lit(1).alias("o"), F.lit(CLASS_POSITIVE).alias("trend_class"), F.col("pos").alias("n")),
        F.struct(F.lit(2).alias("o"), F.lit(CLASS_NEGATIVE).alias("trend_class"), F.col("neg").alias("n")),
        F.struct(F.lit(3).alias("o"), F.lit(CLASS_NONE).alias("trend_class"),
                 (F.col("total") - F.col("pos") - F.col("neg")).alias("n")),
    )
    out = totals.select(F.col("total"), F.explode(rows).alias("r")).select("total", "r.*")
    pct = F.try_divide(F.lit(100.0) * F.col("n"), F.col("total").cast("double"))
    return out.orderBy("o").select("trend_class", F.col("n").cast("bigint").alias("n"), pct.alias("pct"))


def median_slope(trends: DataFrame) -> DataFrame:
    """Exact median Sen slope per variable over ok rows (mean of the middle two
    for an even count).

    Each variable is one group holding a value per station; the distributed
    exact median ranks only the values a quantile sketch brackets, so no task
    holds a whole variable's slopes.
    """
    return exact_median(ok_rows(trends), ["variable"], "sen_slope", "median_sen_slope")


def approx_median_slope(trends: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median Sen slope per variable from a mergeable quantile
    sketch; the rank error is at most ``n / accuracy``."""
    return (ok_rows(trends).groupBy("variable")
            .agg(F.count("sen_slope").alias("n"),
                 F.percentile_approx("sen_slope", 0.5, accuracy).alias("approx_median_sen_slope")))


def status_counts(trends: DataFrame) -> DataFrame:
    """Number of trend rows per variable and status."""
    return trends.groupBy("variable", "status").agg(F.count(F.lit(1)).alias("n"))


def format_trend_report(trends: DataFrame) -> DataFrame:
    """The report sentence of every trend row.

    ok rows print ``<name>, Total S=.., T=.., Z=.., Sen=.., <label>`` with two
    decimals (half away from zero, ``-0.00`` kept); other rows print
    ``<name>, Insufficient data``. A variable without a report name keeps its own.
    """
    names = F.create_map(*[x for k, v in REPORT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(names[F.col("variable")], F.col("variable"))
    stats = F.format_string("%s, Total S=%s, T=%s, Z=%s, Sen=%s, %s", name,
                            two_decimals(F.col("s")), two_decimals(F.col("tau")), two_decimals(F.col("z")),
                            two_decimals(F.col("sen_slope")), F.col("significance"))
    line = F.when(F.col("status") == STATUS_OK, stats).otherwise(F.concat(name, F.lit(", Insufficient data")))
    return trends.select("station", "variable", line.alias("line"))


def report_text(report: DataFrame) -> DataFrame:
    """Report rows as text lines: station, tab, sentence."""
    return report.select(F.concat_ws("\t", "station", "line").alias("line"))


WIDE_PREFIX = {"air_temp": "air", "water_temp": "water", "residual": "residual"}


def trends_wide(trends: DataFrame) -> DataFrame:
    """One row per station with status, Z and Sen slope of each variable side by side.

    The pivot values are listed, so Spark skips the extra pass that would
    discover them.
    """
    wide = (trends.groupBy("station")
            .pivot("variable", list(VARIABLES))
            .agg(F.first("status").alias("status"), F.first("z").alias("z"),
                 F.first("sen_slope").alias("sen_slope")))
    cols = [F.col("station")]
    for var in VARIABLES:
        p = WIDE_PREFIX[var]
        cols += [F.col(f"{var}_status").alias(f"{p}_status"), F.col(f"{var}_z").alias(f"{p}_z"),
                 F.col(f"{var}_sen_slope").alias(f"{p}_sen_slope")]
    return wide.select(*cols)
