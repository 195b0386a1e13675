"""Exact distributed medians against numpy on random groups with ties."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.medians import exact_median


@settings(max_examples=12, deadline=None)
@given(groups=st.lists(st.lists(st.integers(-30, 30), min_size=1, max_size=40), min_size=1, max_size=4))
def test_small_groups(spark, groups):
    rows = [(g, float(x)) for g, values in enumerate(groups) for x in values]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "x").collect()}
    assert got == {g: pytest.approx(float(np.median(values))) for g, values in enumerate(groups)}


@pytest.mark.parametrize("n", [20_000, 20_001])
def test_sketch_bracket_on_large_groups(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(0, 1, n), 2)  # many ties
    df = spark.createDataFrame([(0, float(x)) for x in values], "g int, x double")
    got = exact_median(df, ["g"], "x", accuracy=1000, small_group=100).collect()[0]["median"]
    assert got == pytest.approx(float(np.median(values)), abs=1e-12)


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([(0, 1.0), (0, None), (0, 3.0), (1, None)], "g int, x double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "x").collect()}
    assert got == {0: 2.0}
