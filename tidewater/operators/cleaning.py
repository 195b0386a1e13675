"""Positional reading and cleaning of raw station lines.

The raw files are comma-separated with the code at field 0, the time at field 2
and the temperature at field 6 (water files) or 7 (air files). One pass
classifies every line: the selected fields, the typed reading, and, for lines
that do not become a reading, the first reason they fail. Selection, cleaning,
the rejection list and the compat/standard comparison are all projections of
that one pass, so they never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import fence
from tidewater.functions.text import field, split_fields, strip_to_number, unquote_trim
from tidewater.functions.time import parse_sensor_time
from tidewater.sources.file_names import is_csv_name

MIN_FIELDS = 10
TEMP_FIELD = {"wq": 6, "met": 7}  # temperature position by kind
TIME_FIELD = 2
REASON_SHORT = "too few columns"
REASON_CODE = "invalid station code"
REASON_PARSE = "unparseable record"


def scan_station_files(lines: DataFrame) -> DataFrame:
    """Lines of files named ``*.csv`` (lower case), every line kept as it is.

    The name test is a string suffix predicate that Spark pushes into the
    Parquet scan.
    """
    return lines.filter(is_csv_name(F.col("file_name")))


def _code_kind(code: Column) -> Column:
    return F.when(code.endswith("wq"), F.lit("wq")).when(code.endswith("met"), F.lit("met"))


def classify_lines(lines: DataFrame, mode: str = "compat", columns: list[str] | None = None) -> DataFrame:
    """Every csv line with its selected fields, typed reading and outcome.

    Adds ``n_fields``, ``station``, ``kind``, ``ts_text``, ``temp_text``,
    ``ts``, ``temp_c`` and ``reason`` (NULL for a kept reading). Fields are
    split on every comma after a control-character trim, trailing empty fields
    do not count, and each field loses one outer quote at each end and is
    trimmed. The code must end in ``wq`` or ``met`` (case-sensitive).

    ``columns`` limits the output (and the work) to the columns a caller
    needs; the result is fenced so later filters read the computed columns.
    """
    fields = split_fields(F.col("line"))
    staged = lines.withColumn("_f", fields)
    f = F.col("_f")
    code = unquote_trim(field(f, 0))
    kind = _code_kind(code)
    staged = staged.withColumns({
        "n_fields": F.size(f),
        "kind": kind,
    })
    k = F.col("kind")
    station = F.when(k == "wq", F.expr("substring(_c, 1, length(_c) - 2)")).when(
        k == "met", F.expr("substring(_c, 1, length(_c) - 3)"))
    staged = staged.withColumn("_c", code).withColumns({
        "station": station,
        "ts_text": unquote_trim(field(f, TIME_FIELD)),
        "temp_text": F.when(k == "wq", unquote_trim(field(f, TEMP_FIELD["wq"])))
                      .when(k == "met", unquote_trim(field(f, TEMP_FIELD["met"]))),
    })
    # The parsers are NULL-safe and stay outside conditional wrappers: inside a
    # CASE branch Spark would not share the parsers' repeated subexpressions.
    # ``reason`` decides which rows are readings.
    staged = staged.withColumns({
        "ts": parse_sensor_time(F.col("ts_text")),
        "temp_c": strip_to_number(F.col("temp_text"), mode),
    })
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit(REASON_SHORT))
              .when(k.isNull(), F.lit(REASON_CODE))
              .when(F.col("ts").isNull() | F.col("temp_c").isNull(), F.lit(REASON_PARSE)))
    out = staged.withColumn("reason", reason).drop("_f", "_c")
    return fence(out.select(*(columns or out.columns)))


SELECTED_COLUMNS = ["file_path", "line_no", "station", "kind", "ts_text", "temp_text"]
READING_COLUMNS = ["file_path", "line_no", "station", "kind", "ts", "temp_c"]
REJECTED_COLUMNS = ["file_path", "line_no", "file_name", "line", "reason"]


def select_sensor_rows(csv_lines: DataFrame) -> DataFrame:
    """Water and air rows with station, kind, time text and temperature text."""
    c = classify_lines(csv_lines, "compat", SELECTED_COLUMNS + ["n_fields"])
    return (c.filter((F.col("n_fields") >= MIN_FIELDS) & F.col("kind").isNotNull())
            .select(*SELECTED_COLUMNS))


def clean_readings(csv_lines: DataFrame, mode: str = "compat") -> DataFrame:
    """Typed readings; rows whose time or temperature fails to parse are dropped.

    ``mode="compat"`` strips every non-numeric character from the temperature
    (flags fuse into values); ``mode="standard"`` removes ``<...>`` flags first.
    """
    return (classify_lines(csv_lines, mode, READING_COLUMNS + ["reason"])
            .filter(F.col("reason").isNull()).select(*READING_COLUMNS))


def rejected_rows(csv_lines: DataFrame) -> DataFrame:
    """Every line the compat cleaner does not keep, with the first failing test."""
    return classify_lines(csv_lines, "compat", REJECTED_COLUMNS).filter(F.col("reason").isNotNull())


def fused_flag_values(csv_lines: DataFrame) -> DataFrame:
    """Selected rows where the compat and standard cleaners disagree.

    Both readings come from the same selected row in one projection, so no join
    is needed: a row is reported when exactly one cleaner keeps it or both keep
    it with different temperatures.
    """
    c = classify_lines(csv_lines, "compat", SELECTED_COLUMNS + ["n_fields", "ts", "temp_c"])
    selected = c.filter((F.col("n_fields") >= MIN_FIELDS) & F.col("kind").isNotNull())
    ts_ok = F.col("ts").isNotNull()
    compat = F.when(ts_ok, F.col("temp_c"))
    standard = F.when(ts_ok, strip_to_number(F.col("temp_text"), "standard"))
    out = selected.select("file_path", "line_no", "station", "kind", "temp_text",
                          compat.alias("compat_temp"), standard.alias("standard_temp"))
    return out.filter(~F.col("compat_temp").eqNullSafe(F.col("standard_temp")))
