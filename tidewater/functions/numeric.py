"""Numeric expressions: exact means and report number formatting."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Digits a decimal sum has beyond those of its values.
_SUM_DIGITS = 10


def _exact_quotient(total: Column, n: Column) -> Column:
    """A decimal sum divided by a count (up to 10^12), rounded once to a double.

    The whole part and the remainder are divided separately, so the fraction keeps
    25 digits whatever the size of the sum.
    """
    count = n.cast("decimal(12,0)")
    rest = total % count
    whole = ((total - rest) / count).try_cast("decimal(12,0)")
    return F.when(n > 0, (whole + rest / count).cast("double"))


def exact_mean(value: Column, int_digits: int = 12, scale: int = 12) -> Column:
    """Aggregate: the exact mean of ``value``, rounded once to a double.

    Summing doubles in whatever order the partitions arrive leaves noise in the
    last bits, and that noise decides ties in rank statistics downstream.
    Instead each value is summed as a decimal with ``scale`` fractional digits,
    the exact sum is divided once with 25 fractional digits and the quotient is
    rounded to the nearest double, whatever the size of the group. A group of
    equal values returns that value unchanged. Only a value of 10^``int_digits``
    or more, NaN or infinity makes its group fall back to the plain double mean.

    ``int_digits + scale + 11`` must not exceed 38.
    """
    if int_digits + scale + _SUM_DIGITS + 1 > 38:
        raise ValueError("int_digits + scale must leave room for the sum's digits")
    dec_type = f"decimal({int_digits + scale},{scale})"
    as_dec = value.try_cast(dec_type)
    total = F.try_sum(as_dec)
    n = F.count(value)
    exact = F.when(F.count(as_dec) == n, _exact_quotient(total, n))
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.coalesce(exact, F.avg(value)))


def decimal_sum_parts(value: Column, int_digits: int = 12, scale: int = 12) -> list[Column]:
    """Partial aggregates that combine into an exact mean across batches.

    Returns ``sum_dec`` (decimal sum, NULL on overflow), ``n`` (count),
    ``n_dec`` (values that fit the decimal) and ``sum_double`` (double sum for
    the fallback). Merge partials with ``sum`` and finish with
    :func:`mean_from_parts`.
    """
    dec_type = f"decimal({int_digits + scale},{scale})"
    as_dec = value.try_cast(dec_type)
    return [
        F.try_sum(as_dec).alias("sum_dec"),
        F.count(value).alias("n"),
        F.count(as_dec).alias("n_dec"),
        F.sum(value).alias("sum_double"),
    ]


def merged_parts(prefix: str = "", over: WindowSpec | None = None) -> list[Column]:
    """Sums of the partials of :func:`decimal_sum_parts`, as aggregates or over a window.

    ``prefix`` stands before the names of the columns read and made. A group that holds a
    partial sum which did not fit its decimal gets no decimal sum either.
    """
    total, n, n_dec, plain = (F.col(prefix + c) for c in ("sum_dec", "n", "n_dec", "sum_double"))
    sums = [F.try_sum(total), F.sum(n), F.sum(n_dec), F.sum(plain), F.count_if(total.isNull() & (n_dec > 0))]
    if over is not None:
        sums = [s.over(over) for s in sums]
    sums[0] = F.when(sums.pop() == 0, sums[0])
    return [s.alias(prefix + c) for s, c in zip(sums, ("sum_dec", "n", "n_dec", "sum_double"))]


def mean_from_parts(sum_dec: Column, n: Column, n_dec: Column, sum_double: Column) -> Column:
    """Row expression: exact mean from merged partials of :func:`decimal_sum_parts`."""
    return F.coalesce(F.when(n_dec == n, _exact_quotient(sum_dec, n)), F.try_divide(sum_double, n))


def two_decimals(value: Column) -> Column:
    """Text of a number with exactly two decimals, as the trend report prints it.

    Java's ``%.2f`` takes the shortest decimal text of the double, rounds half
    away from zero and keeps the sign of a negative that rounds to zero
    (``-0.00``).
    """
    return F.format_string("%.2f", value.cast("double"))


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round the shortest decimal text of a double half away from zero."""
    return F.round(value, digits)
