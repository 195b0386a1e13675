"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/d/yyyy H:mm with optional :ss; one or two digits for month, day and hour,
# exactly two for minutes and seconds, exactly four for the year.
SENSOR_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"


def parse_sensor_time(text: Column) -> Column:
    """Zone-less timestamp from ``M/d/yyyy H:mm[:ss]``; NULL unless a real date and time.

    Impossible dates such as 30 February and hours past 23 give NULL instead
    of rolling over. Old dates (1899) are kept.
    """
    parts = F.split(text, r"[/ :]")

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i)).cast("int")

    seconds = F.coalesce(part(5), F.lit(0))
    ts = F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), seconds)
    in_range = (part(3) < 24) & (part(4) < 60) & (seconds < 60)
    return F.when(text.rlike(SENSOR_TIME_PATTERN) & in_range, ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of a timestamp."""
    day = F.to_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


MONTH_TEXT_PATTERN = r"\A([0-9]{1,2})-([0-9]{4})\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_period(text: Column) -> Column:
    """First day of the month named by ``M-yyyy`` or by an ISO date ``yyyy-MM-dd``.

    NULL for other forms, months outside 1 to 12 and impossible dates.
    """
    month = F.regexp_extract(text, MONTH_TEXT_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(text, MONTH_TEXT_PATTERN, 2).try_cast("int")
    from_month = F.when(
        text.rlike(MONTH_TEXT_PATTERN) & month.between(1, 12),
        F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )
    from_iso = F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.trunc(F.try_to_date(text, "yyyy-MM-dd"), "month"),
    )
    return F.coalesce(from_month, from_iso)


def month_text(period: Column) -> Column:
    """Month as unpadded ``M-yyyy`` text, the form stage files use."""
    return F.concat(F.month(period).cast("string"), F.lit("-"),
                    F.lpad(F.year(period).cast("string"), 4, "0"))
