"""Seasonal Mann-Kendall trend test with Sen's slope, per station and variable.

For one station and variable, each calendar month is a season. Within a
season with ``n`` points in date order:

- ``S_m = sum over i<j of sign(x_j - x_i)``
- ``V_m = [n(n-1)(2n+5) - sum t(t-1)(2t+5)] / 18`` with ``t`` the sizes of
  groups of equal values
- Sen's slope is the median of ``(x_j - x_i) / days * 365.25`` over the pairs
  of every season pooled.

Two modes give the totals:

- ``compat`` keeps the figures the project has always published: variance is
  the sum of each season's variance rounded to two decimals, tau is the plain
  mean of the seasons' taus, ``Z = (S + 1) / sqrt(V)``, and only the .05 label
  is reachable. Adding 1 whatever the sign of S favours upward trends: two
  rising points count as significant and S = 0 gives Z = 0.5.
- ``standard`` is the textbook form (Hirsch, Slack and Smith 1982): unrounded
  variance, ``tau = S / sum C(n_m, 2)``, ``Z = (S - sign(S)) / sqrt(V)`` and
  labels at .01 and .05.

Plan shape: the station-month rows are hash-partitioned by station once; the
three aggregations that follow (per period, per season, per station and
variable) all reuse that partitioning, so the whole test costs one shuffle of
the monthly series. Within a season the points sit in one sorted array whose
length is the number of years the station reports that month. JVM higher-order
functions work on that array: the score is counted in ``n log^2 n`` steps, and the
slopes of a whole test are ``12 * C(years, 2)`` per station, whatever the raw data
volume. For longer series, :func:`sen_slope` takes the slopes one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import exact_mean
from tidewater.operators.medians import exact_median
from tidewater.session import ensure_checkpoint_dir

VARIABLES = ("air_temp", "water_temp", "residual")
MODES = ("compat", "standard")

STATUS_OK = "ok"
STATUS_INSUFFICIENT = "insufficient"
STATUS_DEGENERATE = "degenerate"
BELOW_01 = "p value below .01"
BELOW_05 = "p value below .05"
ABOVE_05 = "p value above .05"

TREND_COLUMNS = ["station", "variable", "status", "s", "var_s", "tau", "z", "sen_slope", "significance"]

# Per-season statistics over the date-sorted array ``pts`` of (day, value).
# The score is twice the number of rising pairs, plus the equal ones, less all pairs. Rising
# pairs are counted as merge sort meets them: at level k, neighbouring runs of 2^k points are
# sorted together, and each point of the later run rises over the smaller ones of the first.
# Later points stand first among equal values, so equal pairs do not count.
_S_M = """IF(n < 2, 0L, 2 * aggregate(sequence(0, CAST(ceil(log2(n)) AS INT) - 1), 0L, (total, k) -> total + aggregate(
        array_sort(transform(pts, (p, i) -> named_struct(
            'runs', shiftright(i, k + 1), 'value', p.value, 'first', 1 - (shiftright(i, k) & 1)))),
        named_struct('runs', -1, 'firsts', 0L, 'rising', 0L),
        (acc, x) -> named_struct('runs', x.runs, 'firsts', IF(x.runs = acc.runs, acc.firsts, 0L) + x.first,
            'rising', acc.rising + IF(x.runs = acc.runs AND x.first = 0, acc.firsts, 0L)),
        acc -> acc.rising))
    + aggregate(array_sort(transform(pts, p -> p.value)),
        named_struct('last', CAST(NULL AS DOUBLE), 'before', 0L, 'equal', 0L),
        (acc, x) -> named_struct('last', x, 'before', IF(x = acc.last, acc.before + 1, 0L),
            'equal', acc.equal + IF(x = acc.last, acc.before + 1, 0L)),
        acc -> acc.equal)
    - CAST(n AS BIGINT) * (n - 1) DIV 2)"""
# Equal values are neighbours once sorted, so a tie group ends where the value changes.
_TIES = """aggregate(array_sort(transform(pts, p -> p.value)),
    named_struct('last', CAST(NULL AS DOUBLE), 'run', 0L, 'sum', 0L),
    (acc, x) -> IF(x = acc.last,
        named_struct('last', x, 'run', acc.run + 1, 'sum', acc.sum),
        named_struct('last', x, 'run', 1L, 'sum', acc.sum + acc.run * (acc.run - 1) * (2 * acc.run + 5))),
    acc -> acc.sum + acc.run * (acc.run - 1) * (2 * acc.run + 5))"""
_SLOPES = """IF(n < 2, CAST(array() AS ARRAY<DOUBLE>), filter(flatten(transform(sequence(0, n - 2),
    i -> transform(sequence(i + 1, n - 1),
        j -> try_divide(pts[j].value - pts[i].value, CAST(pts[j].day - pts[i].day AS DOUBLE)) * 365.25D))),
    x -> x IS NOT NULL))"""
_MEDIAN_OF_SORTED = """CASE WHEN size(arr) = 0 THEN CAST(NULL AS DOUBLE)
    WHEN size(arr) % 2 = 1 THEN arr[size(arr) DIV 2]
    ELSE (arr[size(arr) DIV 2 - 1] + arr[size(arr) DIV 2]) / 2 END"""


def _with_missing_columns(adjusted: DataFrame, variables) -> DataFrame:
    cols = [F.col(v) if v in adjusted.columns else F.lit(None).cast("double").alias(v) for v in variables]
    return adjusted.select("station", "period", *cols)


def station_month_values(adjusted: DataFrame, variables=VARIABLES) -> DataFrame:
    """One row per station, variable and period; ``value`` is the exact mean of
    that variable's non-NULL values in the period, NULL when all are NULL.

    A variable missing from the input (such as the residual of a paired table)
    is all NULL. Rows stay even when NULL so that every station keeps all its
    periods for the eligibility count. The output is hash-partitioned by
    station, which every later trend aggregation reuses.
    """
    base = _with_missing_columns(adjusted, variables)
    long = base.unpivot(["station", "period"], list(variables), "variable", "value")
    long = long.repartition("station")
    # Adding 0.0 turns -0.0 into 0.0 so equal values compare and group alike.
    return (long.groupBy("station", "variable", "period")
            .agg(exact_mean(F.col("value") + F.lit(0.0), int_digits=6, scale=20).alias("value")))


def seasonal_series(adjusted: DataFrame, variables=VARIABLES) -> DataFrame:
    """Series per station and variable with the calendar month as the season.

    Returns ``station, variable, season, period, value``; NULL values are
    dropped per variable, not per row.
    """
    values = station_month_values(adjusted, variables)
    return (values.filter(F.col("value").isNotNull())
            .select("station", "variable", F.month("period").alias("season"), "period", "value"))


SERIES_KEYS = ("station", "variable")


def season_statistics(values: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series (``keys``) and season: ``n``, ``s_m``, ``ties``, ``v_m``,
    ``slopes`` (every within-season pair slope), the years present (NULL values
    included) and the first and last period with a value."""
    return (season_points(values, keys)
            .withColumn("s_m", F.expr(_S_M))
            .withColumn("ties", F.expr(_TIES))
            .withColumn("v_m", F.expr("CAST(CAST(n AS BIGINT) * (n - 1) * (2 * n + 5) - ties AS DOUBLE) / 18D"))
            .withColumn("slopes", F.expr(_SLOPES))
            .drop("pts"))


def season_points(values: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series and season: ``n`` points with a value, sorted by date in ``pts``, and the years and periods present."""
    v = values.withColumn("season", F.month("period"))
    point = F.when(F.col("value").isNotNull(),
                   F.struct(F.unix_date("period").alias("day"), F.col("value").alias("value")))
    seasons = (v.groupBy(*keys, "season")
               .agg(F.array_sort(F.collect_list(point)).alias("pts"),
                    F.collect_set(F.year("period")).alias("years"),
                    F.min(F.when(F.col("value").isNotNull(), F.col("period"))).alias("first_period"),
                    F.max(F.when(F.col("value").isNotNull(), F.col("period"))).alias("last_period")))
    return seasons.withColumn("n", F.size("pts"))


def pair_slopes(points: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Every within-season slope per year as a row of its own: ``keys`` and ``slope``.

    Rows are made one point at a time, so memory grows with the points, not the pairs.
    """
    later = points.filter(F.col("n") >= 2).select(*keys, "pts", F.posexplode("pts").alias("i", "p"))
    slope = "transform(slice(pts, i + 2, size(pts)), q -> (q.value - p.value) / CAST(q.day - p.day AS DOUBLE) * 365.25D)"
    return later.select(*keys, F.explode(F.expr(slope)).alias("slope"))


def trend_statistics(season_stats: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series (``keys``), the totals of both modes.

    Columns: ``n_points``, ``n_years``, ``n_seasons`` (seasons with n >= 2), ``s``,
    ``var_standard``, ``var_compat``, ``tau_compat``, ``tau_standard``,
    ``n_pairs``, ``sen_slope``, ``first_period``, ``last_period``.
    """
    used = F.col("n") >= 2

    def over_used(c):
        return F.when(used, c)

    pairs = F.col("n") * (F.col("n") - 1) / 2
    agg = season_stats.groupBy(*keys).agg(
        F.sum("n").alias("n_points"),
        F.size(F.array_distinct(F.flatten(F.collect_list("years")))).cast("bigint").alias("n_years"),
        F.count_if(used).alias("n_seasons"),
        F.sum(over_used(F.col("s_m"))).alias("s"),
        F.sum(over_used(F.col("v_m"))).alias("var_standard"),
        F.sum(over_used(F.round(F.col("v_m"), 2))).alias("var_compat"),
        F.avg(over_used(F.col("s_m") / pairs)).alias("tau_compat"),
        F.sum(over_used(F.expr("CAST(n AS BIGINT) * (n - 1) DIV 2"))).alias("_pair_total"),
        F.array_sort(F.flatten(F.collect_list(over_used(F.col("slopes"))))).alias("_slopes"),
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
    )
    return (agg
            .withColumn("tau_standard", F.try_divide(F.col("s").cast("double"), F.col("_pair_total").cast("double")))
            .withColumn("n_pairs", F.size("_slopes").cast("bigint"))
            .withColumn("sen_slope", F.expr(_MEDIAN_OF_SORTED.replace("arr", "_slopes")))
            .drop("_slopes", "_pair_total"))


def z_and_label(s, var_s, mode: str):
    """Z and significance label from the total score and variance; NULL when
    the variance is 0 or NULL."""
    defined = var_s > 0
    if mode == "compat":
        z = F.when(defined, (s + 1) / F.sqrt(var_s))
        label = F.when(defined, F.when(F.abs(z) > 1.96, BELOW_05).otherwise(ABOVE_05))
    else:
        z = F.when(defined, (s - F.signum(s)) / F.sqrt(var_s))
        label = F.when(defined, F.when(F.abs(z) > 2.576, BELOW_01)
                       .when(F.abs(z) > 1.96, BELOW_05).otherwise(ABOVE_05))
    return z, label


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def with_mode_columns(stats: DataFrame, mode: str, prefix: str = "") -> DataFrame:
    """Add ``status, var_s, tau, z, significance`` for one mode to trend statistics."""
    _check_mode(mode)
    var_s = F.col("var_compat") if mode == "compat" else F.col("var_standard")
    tau = F.col("tau_compat") if mode == "compat" else F.col("tau_standard")
    z, label = z_and_label(F.col("s").cast("double"), var_s, mode)
    status = (F.when(F.col("n_years") < 2, STATUS_INSUFFICIENT)
              .when(F.coalesce(F.col("n_seasons"), F.lit(0)) == 0, STATUS_DEGENERATE)
              .when(~(var_s > 0), STATUS_DEGENERATE)
              .otherwise(STATUS_OK))
    ok = F.col(prefix + "status") == STATUS_OK
    return (stats.withColumn(prefix + "status", status)
            .withColumn(prefix + "var_s", F.when(ok, var_s))
            .withColumn(prefix + "tau", F.when(ok, tau))
            .withColumn(prefix + "z", F.when(ok, z))
            .withColumn(prefix + "significance", F.when(ok, label))
            .withColumn(prefix + "s_ok", F.when(ok, F.col("s")))
            .withColumn(prefix + "sen_ok", F.when(ok, F.col("sen_slope"))))


def trend_table(adjusted: DataFrame, variables=VARIABLES) -> DataFrame:
    """Trend statistics of every station of ``adjusted`` and every variable."""
    return trend_statistics(season_statistics(station_month_values(adjusted, variables)))


def seasonal_mann_kendall(adjusted: DataFrame, mode: str = "compat", variables=VARIABLES) -> DataFrame:
    """The whole test: one row per station of ``adjusted`` and variable.

    ``adjusted`` has ``station, period`` and the variable columns (a missing
    one counts as all NULL). Status is ``insufficient`` when the station's
    periods span fewer than two distinct years (counted before NULLs are
    dropped, so all its variables agree), ``degenerate`` when no season has two
    points or the variance is 0, else ``ok``; statistics are NULL unless ok.
    """
    stats = with_mode_columns(trend_table(adjusted, variables), mode)
    return stats.select("station", "variable", "status", F.col("s_ok").alias("s"), "var_s", "tau", "z",
                        F.col("sen_ok").alias("sen_slope"), "significance")


def trend_eligibility(adjusted: DataFrame) -> DataFrame:
    """Per station: distinct calendar years of its periods (NULL values
    included) and whether there are at least two."""
    return (adjusted.groupBy("station")
            .agg(F.count_distinct(F.year("period")).alias("n_years"))
            .withColumn("eligible", F.col("n_years") >= 2))


# --- per-season and per-series views over a seasonal series -----------------

def series_points(series: DataFrame) -> DataFrame:
    """:func:`season_points` of a seasonal series."""
    return season_points(series.select("station", "variable", "period", "value").repartition("station"))


def _season_stats_of_series(series: DataFrame) -> DataFrame:
    return season_statistics(series.select("station", "variable", "period", "value").repartition("station"))


def kendall_score(series: DataFrame) -> DataFrame:
    """Mann-Kendall S per station, variable and season with at least two points."""
    return (_season_stats_of_series(series).filter(F.col("n") >= 2)
            .select("station", "variable", "season", F.col("n").cast("bigint").alias("n"), F.col("s_m").alias("s")))


def kendall_variance(series: DataFrame, ties: bool = True) -> DataFrame:
    """Variance of S per station, variable and season with at least two points;
    tie-corrected unless ``ties=False``."""
    stats = _season_stats_of_series(series).filter(F.col("n") >= 2)
    var = F.col("v_m") if ties else F.expr("CAST(CAST(n AS BIGINT) * (n - 1) * (2 * n + 5) AS DOUBLE) / 18D")
    return stats.select("station", "variable", "season", F.col("n").cast("bigint").alias("n"), var.alias("var_s"))


def series_trend_statistics(series: DataFrame) -> DataFrame:
    """Trend statistics of a seasonal series, for stations with a season of two points."""
    return trend_statistics(_season_stats_of_series(series)).filter(F.col("n_seasons") > 0)


def seasonal_tau(series: DataFrame, mode: str = "compat") -> DataFrame:
    """Seasonal Kendall tau: the mean of season taus (compat) or S over all
    within-season pairs (standard)."""
    _check_mode(mode)
    tau = F.col("tau_compat") if mode == "compat" else F.col("tau_standard")
    return series_trend_statistics(series).select("station", "variable", tau.alias("tau"))


def trend_significance(series: DataFrame, mode: str = "compat") -> DataFrame:
    """Total S, variance, Z and label per station and variable; eligibility is
    not applied. Z and label are NULL when the variance is 0."""
    _check_mode(mode)
    stats = series_trend_statistics(series)
    var_s = F.col("var_compat") if mode == "compat" else F.col("var_standard")
    z, label = z_and_label(F.col("s").cast("double"), var_s, mode)
    return stats.select("station", "variable", "s", var_s.alias("var_s"), z.alias("z"), label.alias("significance"))


def sen_slope(series: DataFrame) -> DataFrame:
    """Seasonal Sen slope: the median of all within-season pair slopes, per year.

    The median is selected by counting slopes below and inside a narrow bracket
    (:func:`tidewater.operators.medians.exact_median`), so no array holds them all. The
    points are stored first, since the selection goes over their pairs three times.
    """
    ensure_checkpoint_dir(series.sparkSession)
    points = series_points(series).select(*SERIES_KEYS, "n", "pts").checkpoint()
    counts = points.filter(F.col("n") >= 2).groupBy(*SERIES_KEYS).agg(
        F.sum(F.expr("CAST(n AS BIGINT) * (n - 1) DIV 2")).alias("n_pairs"))
    return counts.join(exact_median(pair_slopes(points), list(SERIES_KEYS), "slope", "sen_slope"), list(SERIES_KEYS)).select(
        *SERIES_KEYS, "n_pairs", "sen_slope")
