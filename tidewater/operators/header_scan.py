"""Reading raw files by their own header names, as the completeness audit does.

Column order differs between files (some air files move the temperature, some
name the time column differently), so each file's positions come from its
header line. Headers are one row per file; the data lines are joined to them on
``file_path`` and their cells parsed with Spark's CSV parser, only as wide as
the widest position any header names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import fence
from tidewater.functions.text import control_trim, csv_fields, csv_header_names, is_blank
from tidewater.functions.time import parse_sensor_time
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.file_names import with_name_parts
from tidewater.sources.tables import MAX_BROADCAST_BYTES

TIME_HEADER = "datetimestamp"
TEMP_HEADER = {"wq": "temp", "met": "atemp"}
FLAG_PREFIX = "f_"  # the quality flags of a column x stand in column f_x
POSITIONAL = {"ts": 2, "wq": 6, "met": 7}  # where the positional reader looks
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Cell texts pandas reads as missing by default, plus the empty cell.
NA_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def file_headers(csv_lines: DataFrame) -> DataFrame:
    """One row per water or air file: its header positions.

    Returns ``file_path, station, kind, ts_pos, temp_pos, flag_pos`` (0-based; NULL
    when the header lacks the name). ``flag_pos`` is the column of the temperature's
    quality flags. Nutrient files and files of unknown kind are left out; files without
    a time column are kept with ``ts_pos`` NULL.
    """
    heads = with_name_parts(csv_lines.filter(F.col("line_no") == 1), "file_name")
    heads = heads.filter(F.col("kind").isin("wq", "met"))
    names = csv_header_names(F.col("line"))
    temp_name = F.when(F.col("kind") == "wq", F.lit(TEMP_HEADER["wq"])).otherwise(F.lit(TEMP_HEADER["met"]))

    def position(name: Column) -> Column:
        p = F.array_position(F.col("_names"), name)
        return F.when(p > 0, (p - 1).cast("int"))

    return (fence(heads.select("file_path", "station", "kind", names.alias("_names")))
            .select("file_path", "station", "kind",
                    position(F.lit(TIME_HEADER)).alias("ts_pos"),
                    position(temp_name).alias("temp_pos"),
                    position(F.concat(F.lit(FLAG_PREFIX), temp_name)).alias("flag_pos")))


def readable_files(csv_lines: DataFrame) -> DataFrame:
    """Water and air files whose header has a time column."""
    return file_headers(csv_lines).filter(F.col("ts_pos").isNotNull())


def csv_cells(line: Column) -> Column:
    """All cells of a CSV line, split on commas outside double quotes.

    Lines without a quote take a plain split; only others pay for the quote-aware
    pattern. A quoted cell is unquoted (a doubled quote stands for
    one); empty cells are NULL.
    """
    cells = F.when(line.contains('"'), csv_fields(line)).otherwise(F.split(line, ",", -1))

    def unquote(cell: Column) -> Column:
        bare = F.when(cell.rlike(r'\A".*"\z'),
                      F.regexp_replace(F.substr(cell, F.lit(2), F.length(cell) - 2), '""', '"')).otherwise(cell)
        return F.when(bare != "", bare)

    return F.transform(cells, unquote)


def stored_headers(csv_lines: DataFrame) -> DataFrame:
    """The readable files' header positions, stored below the shared folder.

    One row per file. Jobs that need the headers more than once read this table, so the
    raw lines are scanned for headers once.
    """
    ensure_checkpoint_dir(csv_lines.sparkSession)
    return readable_files(csv_lines).checkpoint(eager=True)


def cells_by_header(csv_lines: DataFrame, heads: DataFrame, widest: Column,
                    max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Data lines of the files in ``heads`` with their cells in an array column ``_cells``.

    ``heads`` is a stored table with a row per file; ``widest`` is the last position that
    a file's lines are read at, which decides how many cells the CSV parser produces.
    The size of ``heads`` decides whether it is broadcast to the data lines or joined
    with a shuffle. Blank lines are not data rows.
    """
    row = heads.agg(F.coalesce(F.sum(F.octet_length("file_path") + 64), F.lit(0)).alias("size"),
                    F.coalesce(F.max(widest), F.lit(0)).alias("last")).first()
    side = F.broadcast(heads) if row["size"] <= max_broadcast_bytes else heads
    data = (csv_lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))
            .select("file_path", "line_no", "line"))
    width = row["last"] + 1
    parsed = F.from_csv(F.col("line"), ", ".join(f"c{i} string" for i in range(width)), _CSV_OPTIONS)
    # A projection of its own: the cells are computed once per line, and later
    # expressions refer to them by column.
    return data.join(side, "file_path", "inner").withColumn(
        "_cells", F.array(*[parsed[f"c{i}"] for i in range(width)])).drop("line")


def scan_by_header(csv_lines: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                   heads: DataFrame | None = None, flags: bool = False) -> DataFrame:
    """Data rows of readable water and air files, read by header name.

    Returns ``file_path, line_no, station, kind, ts, temp_text``. The time cell
    is parsed with the sensor time rule (NULL when it fails; the row stays);
    the temperature cell is kept exactly as written, NULL when the column or
    cell is absent or empty. With ``flags``, ``flag_text`` is the cell of the
    temperature's quality flag, read the same way. ``heads`` are the stored headers
    of these files, if the caller has them already.
    """
    heads = stored_headers(csv_lines) if heads is None else heads
    last = F.greatest("ts_pos", F.coalesce("temp_pos", F.lit(0)), *(["flag_pos"] if flags else []))
    cells = {"ts": "ts_pos", "temp_text": "temp_pos"} | ({"flag_text": "flag_pos"} if flags else {})
    staged = cells_by_header(csv_lines, heads, last, max_broadcast_bytes).select(
        "file_path", "line_no", "station", "kind",
        *[F.get(F.col("_cells"), F.col(position)).alias(f"_{name}") for name, position in cells.items()])
    staged = staged.withColumn("_ts_text", control_trim(F.col("_ts")))
    return fence(staged.select(
        "file_path", "line_no", "station", "kind", parse_sensor_time(F.col("_ts_text")).alias("ts"),
        *[F.when(F.col(f"_{name}") != "", F.col(f"_{name}")).alias(name) for name in cells if name != "ts"]))


def is_missing(temp_text: Column) -> Column:
    """Whether a temperature cell counts as missing: absent, empty or an NA token."""
    return temp_text.isNull() | temp_text.isin(*NA_TOKENS)


def header_layout_check(csv_lines: DataFrame) -> DataFrame:
    """Per readable file, where its header puts time and temperature, and
    whether the positional reader (time at 2, temperature at 6 or 7) reads it
    right."""
    heads = readable_files(csv_lines)
    expected = F.when(F.col("kind") == "wq", F.lit(POSITIONAL["wq"])).otherwise(F.lit(POSITIONAL["met"]))
    ok = (F.col("ts_pos") == POSITIONAL["ts"]) & F.coalesce(F.col("temp_pos") == expected, F.lit(False))
    return heads.select("file_path", "station", "kind", "ts_pos", "temp_pos", ok.alias("positional_ok"))
