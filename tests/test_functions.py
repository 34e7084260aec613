"""Column functions: worked values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from macrolake.functions import ar1_to_quarterly, format_value
from macrolake.functions.numbers import lenient_number


def test_annual_ar1_to_quarterly(spark):
    df = spark.createDataFrame([(0.931, 0.0395), (0.0, 0.04), (0.5, None)],
                               "rho double, variance double")
    rho_q, sigma_q = ar1_to_quarterly("rho", "variance")
    got = [tuple(r) for r in df.select(rho_q.alias("r"), sigma_q.alias("s")).collect()]
    r = 0.931 ** 0.25
    assert got[0][0] == pytest.approx(r)
    assert got[0][1] == pytest.approx(math.sqrt(0.0395 / (1 + r ** 2 + r ** 4 + r ** 6)))
    assert got[0][1] == pytest.approx(0.1021, abs=5e-4)
    assert got[1] == pytest.approx((0.0, 0.2))
    assert got[2][1] is None


def test_format_value_rounds_half_away_and_marks_missing(spark):
    df = spark.createDataFrame([(1.2345,), (-0.0005,), (None,)], "v double")
    got = [r[0] for r in df.select(format_value(F.col("v"), 3)).collect()]
    assert got == ["1.235", "-0.001", "TBD"]


def test_numbers_with_a_type_suffix_are_not_numbers(spark):
    rows = spark.createDataFrame([("12",), (" -1.5e3 ",), ("12d",), ("1f",), ("NaN",), ("",)], "x string")
    assert [r[0] for r in rows.select(lenient_number("x")).collect()] == [12.0, -1500.0] + [None] * 4
