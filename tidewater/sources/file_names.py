"""Station, kind and year from raw file names (``<station><kind><year>.csv``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("wq", "met", "nut")  # water quality, meteorological, nutrient


def is_csv_name(file_name: Column) -> Column:
    """Names ending exactly in lower-case ``.csv`` (not ``.CSV`` or ``.csv.bak``)."""
    return file_name.endswith(".csv")


def with_name_parts(df: DataFrame, file_name: str = "file_name") -> DataFrame:
    """Add ``station``, ``kind`` and ``file_year`` parsed from the file name.

    Drop ``.csv``, then the trailing digits (the year); the kind is the suffix
    ``wq``, ``met`` or ``nut`` and the station the rest. With no known suffix,
    kind is NULL and station is the whole name without ``.csv``.
    """
    base = F.regexp_replace(F.col(file_name), r"\.csv\z", "")
    digits = F.regexp_extract(base, r"([0-9]+)\z", 1)
    stem = F.regexp_replace(base, r"[0-9]+\z", "")
    kind = F.regexp_extract(stem, r"(wq|met|nut)\z", 1)
    station = F.regexp_replace(stem, r"(wq|met|nut)\z", "")
    return df.withColumns({
        "station": F.when(kind != "", station).otherwise(base),
        "kind": F.when(kind != "", kind),
        "file_year": F.when(digits != "", digits.try_cast("int")),
    })


def folder_of(file_path: Column) -> Column:
    """Delivery folder of a file: its path up to the last ``/``."""
    return F.regexp_replace(file_path, r"/[^/]*\z", "")
