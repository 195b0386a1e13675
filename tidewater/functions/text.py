"""String expressions shared by the readers and cleaners.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Patterns end with ``\\z`` (true end of input) rather than
``$``, which in Java also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, used where text is split on "white space".
_EDGE_UNICODE_WS = r"(?U)^\s+|\s+\z"


# Characters at or below U+0020 (what Java's String.trim removes), as a
# literal set for btrim, which trims without a regular expression.
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def control_trim(col: Column) -> Column:
    """Trim characters at or below U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(col, F.lit(_CONTROL_CHARS))


def unicode_trim(col: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col, _EDGE_UNICODE_WS, "")


def is_blank(col: Column) -> Column:
    """Whether a text is empty or Unicode white space only."""
    return ~col.rlike(r"(?U)\S")


def unquote_trim(col: Column) -> Column:
    """Drop one leading and one trailing double quote, then trim."""
    head = F.when(col.startswith('"'), F.substr(col, F.lit(2))).otherwise(col)
    drop_last = F.when(head.endswith('"'), F.lit(1)).otherwise(F.lit(0))
    return control_trim(F.substr(head, F.lit(1), F.length(head) - drop_last))


def split_fields(line: Column) -> Column:
    """Split a trimmed line on every comma, dropping trailing empty fields.

    Quotes are not special. This matches the positional reader of the raw
    files: a line ``a,b,,`` has two fields.
    """
    return F.split(F.rtrim(control_trim(line), F.lit(",")), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL past the end."""
    return F.get(fields, F.lit(index))


# A plain or scientific decimal number, as written by Java or Python.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Read a decimal or scientific number; NULL for any other text."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def strip_flags(text: Column) -> Column:
    """Remove every ``<...>`` quality flag from a cell."""
    return F.regexp_replace(text, r"<[^>]*>", "")


_STRIPPED_NUMBER = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strip_to_number(text: Column, mode: str = "compat") -> Column:
    """Temperature from a raw cell, NULL when it cannot be read.

    ``compat`` deletes every character other than digits, ``.`` and ``-`` and
    parses what is left, so flags fuse into values (``12 <4>`` reads 124).
    ``standard`` first removes ``<...>`` flags, so ``12 <4>`` reads 12. What is
    left must be an optional minus, then digits with at most one point.
    """
    if mode not in ("compat", "standard"):
        raise ValueError(f"mode must be 'compat' or 'standard', not {mode!r}")
    source = strip_flags(text) if mode == "standard" else text
    digits = F.regexp_replace(source, r"[^0-9.\-]", "")
    # Most cells are a plain number, which has nothing to strip.
    return F.coalesce(*[F.when(t.rlike(_STRIPPED_NUMBER), t.try_cast("double")) for t in (text, digits)])


def csv_fields(line: Column) -> Column:
    """Cells of a CSV line as written. A quote opens a quoted cell only where the cell begins;
    anywhere else it is an ordinary character."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'), F.lit(1))


def csv_header_names(line: Column) -> Column:
    """Normalised column names of a CSV header line.

    Cells are split on commas outside double quotes, unquoted (a doubled quote
    stands for one), stripped of white space and a byte-order mark, and
    lower-cased.
    """
    # White space and a byte-order mark before a quote do not belong to the first cell.
    cells = csv_fields(F.regexp_replace(line, r"(?U)\A[\s\x{FEFF}]+", ""))
    edge = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+\z"

    def normalise(cell: Column) -> Column:
        bare = F.regexp_replace(cell, edge, "")
        unquoted = F.when(
            bare.rlike(r'\A".*"\z'),
            F.regexp_replace(F.regexp_replace(bare, r'^"|"\z', ""), '""', '"'),
        ).otherwise(bare)
        return F.lower(F.regexp_replace(unquoted, edge, ""))

    return F.transform(cells, normalise)
