"""Column expressions used by the operators; all are built-in Spark functions."""

from tidewater.functions.numeric import (
    decimal_sum_parts,
    exact_mean,
    mean_from_parts,
    round_half_up,
    two_decimals,
)
from tidewater.functions.text import (
    control_trim,
    csv_header_names,
    parse_number,
    split_fields,
    strip_to_number,
    unicode_trim,
    unquote_trim,
)
from tidewater.functions.time import (
    month_start,
    month_text,
    parse_period,
    parse_sensor_time,
    week_start,
)

__all__ = [
    "control_trim", "csv_header_names", "decimal_sum_parts", "exact_mean",
    "mean_from_parts", "month_start", "month_text", "parse_number", "parse_period",
    "parse_sensor_time", "round_half_up", "split_fields", "strip_to_number",
    "two_decimals", "unicode_trim", "unquote_trim", "week_start",
]


def fence(df):
    """Return ``df`` with its columns produced by a generator node.

    Catalyst pushes filters below projections by inlining the projected
    expressions into the predicate. For a long chain of string parsing, a
    filter on a derived column would re-run the whole chain inside the
    predicate once for every reference. A filter on a generator's output
    cannot be pushed below it, so the derived columns are computed once and
    later filters and projections read them as plain columns.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
