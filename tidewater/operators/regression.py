"""Correlation and the pooled least-squares line that removes the air effect.

All statistics are single-pass aggregates (``regr_*``) that Spark combines
partially on each partition, so a fit over any number of rows moves one small
row per partition to the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def counted_rows(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows where both values are present and not NaN; repeats count each time."""
    return df.filter(_usable(x) & _usable(y))


def _pearson(x: str, y: str) -> Column:
    # Plain corr() raises on a constant column under ANSI mode; this is NULL.
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pearson_correlation(df: DataFrame, x: str = "air_temp", y: str = "water_temp",
                        by: list[str] | None = None) -> DataFrame:
    """Pearson r of ``x`` and ``y`` with the row count ``n``, overall or per ``by``.

    r is NULL when fewer than two rows count or either column is constant.
    """
    rows = counted_rows(df, x, y)
    aggs = [F.count(F.lit(1)).alias("n"), _pearson(x, y).alias("r")]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


def fit_linear(df: DataFrame, y: str = "water_temp", x: str = "air_temp") -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` pooled over all rows.

    One row: ``n, slope, intercept``; slope and intercept are NULL when fewer
    than two rows count or ``x`` is constant.
    """
    rows = counted_rows(df, x, y)
    slope = F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.regr_sxx(F.col(y), F.col(x)))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        (F.regr_avgy(F.col(y), F.col(x)) - slope * F.regr_avgx(F.col(y), F.col(x))).alias("intercept"),
    )


def line_coefficients(fit: DataFrame) -> tuple[float | None, float | None]:
    """The fitted slope and intercept as Python numbers (one aggregate row)."""
    row = fit.first()
    return (row["slope"], row["intercept"]) if row is not None else (None, None)


def regress_out(df: DataFrame, slope: float | None, intercept: float | None,
                y: str = "water_temp", x: str = "air_temp", out: str = "residual") -> DataFrame:
    """Add ``residual = y - (intercept + slope * x)`` to every row.

    The two coefficients come from :func:`fit_linear` and enter the plan as
    literals, so the residual is a projection of each row with no join. It is
    NULL when either value is NULL or NaN or the line is undefined.
    """
    if slope is None or intercept is None:
        residual = F.lit(None).cast("double")
    else:
        fitted = F.lit(float(intercept)) + F.lit(float(slope)) * F.col(x)
        residual = F.when(_usable(x) & _usable(y), F.col(y) - fitted)
    return df.withColumn(out, residual)
