"""Quarterly paths behind annual averages."""

from __future__ import annotations

import numpy as np
import pytest

from macrolake.operators.temporal import quarterly_from_annual, smoothest_path
from macrolake.plans.shares import quarterly_share_estimates, tidy_shares


def test_two_years_by_hand():
    value, se = smoothest_path(np.array([2000, 2001]), np.array([0.5, 0.6]))
    assert [value[0], value[3], se[0], se[3]] == pytest.approx([0.477273, 0.531818, 0.051626, 0.046577], abs=1e-6)


def test_a_known_path_is_recovered():
    """A smooth path comes back from its yearly means alone, also over a year without one."""
    quarters = np.arange(80)
    path = 0.6 + 0.1 * np.sin(quarters / 12)
    years = np.array([y for y in range(20) if y != 7])
    value, se = smoothest_path(years + 1990, path.reshape(20, 4).mean(axis=1)[years])
    assert np.abs(value - path).max() < 0.01
    assert np.allclose(value.reshape(20, 4).mean(axis=1)[years], path.reshape(20, 4).mean(axis=1)[years])
    assert se[28:32].min() > se[8:20].max()


def test_path_is_the_smoothest_with_its_means():
    rng = np.random.default_rng(4)
    means = rng.random(5)
    value, _ = smoothest_path(np.array([1, 2, 3, 5, 6]), means)
    for _ in range(50):
        other = rng.normal(size=(6, 4))
        other -= other.mean(axis=1, keepdims=True)
        assert np.sum(np.diff(value + 0.01 * other.ravel()) ** 2) > np.sum(np.diff(value) ** 2)


def test_single_year_is_flat(spark):
    rows = spark.createDataFrame([("A", 2001, 0.4)], "entity string, year int, share double")
    found = quarterly_from_annual(rows, ["entity"], "share").collect()
    assert [(r.quarter.month, r.se) for r in found] == [(m, None) for m in (1, 4, 7, 10)]
    assert [r.value for r in found] == pytest.approx([0.4] * 4)


def test_yearly_means_of_the_estimates_are_the_shares(spark, odd):
    means = quarterly_share_estimates(spark, odd).selectExpr(
        "entity", "variable", "year(quarter) year", "value").groupBy("entity", "variable", "year").avg("value")
    joined = tidy_shares(spark, odd).where("percentile = 'p90p100'").join(means, ["entity", "variable", "year"])
    rows = joined.collect()
    assert rows and all(r["avg(value)"] == pytest.approx(r.share) for r in rows)
