"""Correlation, the pooled line and residuals on small made-up samples."""

from __future__ import annotations

import math

import pytest

from tidewater.operators import regression

# Made-up sample: water = 2 + 0.5 * air + noise.
SAMPLE = [("s1", "2014-01-01", 1.0, 2.6), ("s1", "2014-02-01", 2.0, 2.9), ("s2", "2014-01-01", 3.0, 3.4),
          ("s2", "2014-02-01", 5.0, 4.6), ("s2", "2014-03-01", 8.0, 6.0),
          ("s3", "2014-01-01", None, 1.0), ("s3", "2014-02-01", float("nan"), 1.0)]
SCHEMA = "station string, date string, air_temp double, water_temp double"


def ols(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    syy = sum((y - my) ** 2 for y in ys)
    return sxy / sxx, my - sxy / sxx * mx, sxy / math.sqrt(sxx * syy)


def test_fit_matches_closed_form(spark):
    df = spark.createDataFrame(SAMPLE, SCHEMA)
    xs, ys = [r[2] for r in SAMPLE[:5]], [r[3] for r in SAMPLE[:5]]
    slope, intercept, r = ols(xs, ys)
    fit = regression.fit_linear(df).collect()[0]
    assert fit["n"] == 5
    assert fit["slope"] == pytest.approx(slope, abs=1e-12)
    assert fit["intercept"] == pytest.approx(intercept, abs=1e-12)
    corr = regression.pearson_correlation(df).collect()[0]
    assert corr["r"] == pytest.approx(r, abs=1e-12)


def test_fit_agrees_with_spark_ml(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = spark.createDataFrame(SAMPLE[:5], SCHEMA)
    model = LinearRegression(featuresCol="f", labelCol="water_temp").fit(
        VectorAssembler(inputCols=["air_temp"], outputCol="f").transform(df))
    fit = regression.fit_linear(df).collect()[0]
    assert fit["slope"] == pytest.approx(model.coefficients[0], abs=1e-9)
    assert fit["intercept"] == pytest.approx(model.intercept, abs=1e-9)


def test_residuals_sum_to_zero_and_null_where_undefined(spark):
    df = spark.createDataFrame(SAMPLE, SCHEMA)
    slope, intercept = regression.line_coefficients(regression.fit_linear(df))
    rows = regression.regress_out(df, slope, intercept).collect()
    assert len(rows) == len(SAMPLE)
    residuals = [r["residual"] for r in rows if r["residual"] is not None]
    assert len(residuals) == 5 and abs(sum(residuals)) < 1e-9
    assert [r["residual"] for r in rows if r["station"] == "s3"] == [None, None]


def test_constant_predictor_gives_null(spark):
    df = spark.createDataFrame([("a", "d", 2.0, 1.0), ("a", "d", 2.0, 3.0)], SCHEMA)
    fit = regression.fit_linear(df).collect()[0]
    assert fit["slope"] is None and fit["intercept"] is None
    assert regression.pearson_correlation(df).collect()[0]["r"] is None
    one = spark.createDataFrame([("a", "d", 2.0, 1.0)], SCHEMA)
    assert regression.pearson_correlation(one).collect()[0]["r"] is None
