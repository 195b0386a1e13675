"""Readers for the text that the pipeline's stages hand to each other.

Each reader takes a DataFrame of lines (``file_path``, ``line_no``, ``line``),
as loaded from the line tables or from text files, and returns typed rows.
Lines that do not have the expected form are dropped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import NUMBER_PATTERN
from tidewater.functions.time import parse_period

# ---------------------------------------------------------------------------
# Monthly means: "<station><kind>_<M>-<yyyy>" TAB value

_MONTHLY_LINE = r"\A([^\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\t([^\t]*)\z"
SIDE_OF_KIND = {"wq": "water", "met": "air"}


def read_monthly_lines(lines: DataFrame) -> DataFrame:
    """Monthly means from the downsampling job's text output.

    Keeps lines of a month key, one tab and a decimal or scientific number; a
    key's code must end in ``wq`` (water) or ``met`` (air). Stale lines keyed by
    a 15-minute time and other forms are dropped. Repeated lines stay.
    Returns ``station, side, period, mean_temp``.
    """
    line = F.col("line")

    def grp(i: int):
        return F.regexp_extract(line, _MONTHLY_LINE, i)

    month = grp(3).try_cast("int")
    value = grp(5)
    valid = line.rlike(_MONTHLY_LINE) & value.rlike(NUMBER_PATTERN) & month.between(1, 12)
    return (lines
            .filter(valid)
            .select(
                grp(1).alias("station"),
                F.when(grp(2) == "wq", "water").otherwise("air").alias("side"),
                F.when(valid, F.make_date(grp(4).try_cast("int"), month, F.lit(1))).alias("period"),
                value.try_cast("double").alias("mean_temp")))


# ---------------------------------------------------------------------------
# Paired and adjusted station-months: 4 or 5 whitespace-separated tokens

_BLANK_EDGES = r"^[ \t]+|[ \t]+\z"


def _series_value(token):
    """A value token: NULL for ``NaN``, the number for a finite decimal or
    scientific number, and a marker of failure otherwise."""
    number = token.try_cast("double")
    ok = (token == "NaN") | (
        token.rlike(NUMBER_PATTERN) & ~F.isnan(number) & (F.abs(number) != float("inf")))
    return F.when(token == "NaN", F.lit(None).cast("double")).otherwise(number), ok


def read_series_text(lines: DataFrame) -> DataFrame:
    """Typed station-months from paired (4 tokens) or adjusted (5 tokens) text.

    The line is trimmed and split on runs of spaces and tabs. The period is
    ``M-yyyy`` or an ISO date, read as the first of its month. ``NaN`` reads as
    NULL; any other non-numeric token drops the line. ``residual`` is NULL for
    four tokens. Returns ``file_path, line_no, station, period, air_temp,
    water_temp, residual``.
    """
    tokens = F.split(F.regexp_replace(F.col("line"), _BLANK_EDGES, ""), r"[ \t]+", -1)
    staged = lines.select("file_path", "line_no", tokens.alias("_t"))
    n = F.size("_t")
    tok = [F.get(F.col("_t"), F.lit(i)) for i in range(5)]
    air, air_ok = _series_value(tok[2])
    water, water_ok = _series_value(tok[3])
    resid, resid_ok = _series_value(tok[4])
    period = parse_period(tok[1])
    return (staged
            .select(
                "file_path", "line_no",
                tok[0].alias("station"),
                period.alias("period"),
                air.alias("air_temp"),
                water.alias("water_temp"),
                F.when(n == 5, resid).alias("residual"),
                (n.isin(4, 5) & period.isNotNull() & air_ok & water_ok
                 & ((n == 4) | resid_ok)).alias("_ok"))
            .filter("_ok").drop("_ok"))


# ---------------------------------------------------------------------------
# Whitespace to strict TSV

_UNICODE_WS = r"(?U)[\s\x1c-\x1f]+"
_UNICODE_WS_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def normalize_delimiters(lines: DataFrame) -> DataFrame:
    """Rewrite whitespace-separated text of any width as tab-separated text.

    Leading and trailing white space goes, inner runs become one tab, and a
    blank line stays an empty line. Idempotent; keeps every line.
    """
    trimmed = F.regexp_replace(F.col("line"), _UNICODE_WS_EDGES, "")
    return lines.withColumn("line", F.regexp_replace(trimmed, _UNICODE_WS, "\t"))


# ---------------------------------------------------------------------------
# Saved trend reports

# Report names of the three variables, in the report's own spelling.
REPORT_NAMES = {"air_temp": "airTempC", "water_temp": "waterTempC",
                "residual": "waterTempCwAirRemoved"}

_REPORT_LINE = (r"\A([^\t ]+)(?:\t| +)(airTempC|waterTempC|waterTempCwAirRemoved), "
                r"(?:Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)|(Insufficient data))\z")
_REPORT_NUMBER = r"\A(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)|-?Infinity|NaN)\z"


def read_trend_report(lines: DataFrame) -> DataFrame:
    """Typed trend rows from saved report lines.

    A line is a station, a tab or run of spaces, then either
    ``<name>, Total S=.., T=.., Z=.., Sen=.., <label>`` or
    ``<name>, Insufficient data``. Status is ``insufficient`` for the second
    form, ``degenerate`` when T or Z is not finite, else ``ok``; statistics are
    NULL unless ok. When a station and variable has several lines, the one with
    the greatest ``file_path``, then ``line_no``, wins (an aggregate, so the
    choice is partial-aggregated before the shuffle).
    """
    line = F.col("line")

    def grp(i: int):
        return F.regexp_extract(line, _REPORT_LINE, i)

    name_to_var = F.create_map(*[x for k, v in REPORT_NAMES.items() for x in (F.lit(v), F.lit(k))])
    numbers_ok = (grp(3).rlike(_REPORT_NUMBER) & grp(4).rlike(_REPORT_NUMBER)
                  & grp(5).rlike(_REPORT_NUMBER) & grp(6).rlike(_REPORT_NUMBER))
    parsed = (lines
              .filter(line.rlike(_REPORT_LINE))
              .select(
                  "file_path", "line_no",
                  grp(1).alias("station"),
                  name_to_var[grp(2)].alias("variable"),
                  (grp(8) != "").alias("_insufficient"),
                  grp(3).try_cast("double").alias("_s"),
                  grp(4).try_cast("double").alias("_tau"),
                  grp(5).try_cast("double").alias("_z"),
                  grp(6).try_cast("double").alias("_sen"),
                  grp(7).alias("_label"),
                  numbers_ok.alias("_numbers_ok"))
              .filter(F.col("_insufficient") | F.col("_numbers_ok")))

    def finite(c):
        return ~F.isnan(c) & (F.abs(c) != float("inf"))

    status = (F.when(F.col("_insufficient"), "insufficient")
              .when(~(finite(F.col("_tau")) & finite(F.col("_z"))), "degenerate")
              .otherwise("ok"))
    ok = status == "ok"
    typed = parsed.select(
        "file_path", "line_no", "station", "variable", status.alias("status"),
        F.when(ok, F.col("_s").cast("bigint")).alias("s"),
        F.when(ok, F.col("_tau")).alias("tau"),
        F.when(ok, F.col("_z")).alias("z"),
        F.when(ok, F.col("_sen")).alias("sen_slope"),
        F.when(ok, F.col("_label")).alias("significance"),
    )
    cols = ["status", "s", "tau", "z", "sen_slope", "significance"]
    latest = (typed.groupBy("station", "variable")
              .agg(F.max_by(F.struct(*cols), F.struct("file_path", "line_no")).alias("r")))
    return latest.select("station", "variable", *[F.col(f"r.{c}").alias(c) for c in cols])
