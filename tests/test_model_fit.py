"""Observables against a model: dense solutions, worked examples and plain Python versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from macrolake.operators.moving_average import ShockModel, explain_panels, forecast_panels
from macrolake.operators.observables import OBSERVABLE_COLUMNS
from macrolake.plans.observables import build_observables, observables_by_vintage


def _model(rng, columns=3, shocks=2, horizons=5) -> ShockModel:
    return ShockModel([f"c{i}" for i in range(columns)], [f"s{i}" for i in range(shocks)],
                      rng.normal(size=(columns, shocks, horizons)), rng.uniform(0.5, 2, shocks), 0.1)


def _least_squares(model: ShockModel, observed: np.ndarray) -> np.ndarray:
    """Contributions by stacking one row per observation and one per shock, written out."""
    periods, (columns, shocks, horizons) = len(observed), model.responses.shape
    rows, right = [], []
    for t in range(periods):
        for c in range(columns):
            if not math.isnan(observed[t, c]):
                row = np.zeros((periods, shocks))
                for s in range(shocks):
                    for h in range(min(t + 1, horizons)):
                        row[t - h, s] = model.responses[c, s, h]
                rows.append(row.ravel() / model.noise_sd)
                right.append(observed[t, c] / model.noise_sd)
    for t in range(periods):
        for s in range(shocks):
            row = np.zeros((periods, shocks))
            row[t, s] = 1 / model.shock_sd[s]
            rows.append(row.ravel())
            right.append(0.0)
    e = np.linalg.lstsq(np.array(rows), np.array(right), rcond=None)[0].reshape(periods, shocks)
    out = np.zeros((periods, columns, shocks))
    for t in range(periods):
        for h in range(min(t + 1, horizons)):
            out[t] += model.responses[:, :, h] * e[t - h]
    return out


@pytest.mark.parametrize("gaps", [0.0, 0.4, 0.9])
def test_contributions_equal_least_squares(gaps):
    rng = np.random.default_rng(3)
    model = _model(rng)
    observed = rng.normal(size=(12, 3))
    observed[rng.random(observed.shape) < gaps] = np.nan
    assert np.allclose(model.contributions(observed), _least_squares(model, observed))


def test_known_shocks_are_found_and_gaps_filled():
    rng = np.random.default_rng(5)
    model = _model(rng, columns=4)
    model.noise_sd = 1e-5
    shocks = rng.normal(size=(20, 2))
    data = np.einsum("tcrs,rs->tc", model.paths(20), shocks)
    observed = data.copy()
    observed[7:9, 1:3] = np.nan
    assert np.allclose(model.expected_shocks(observed), shocks, atol=1e-3)
    assert np.allclose(model.contributions(observed).sum(axis=2), data, atol=1e-3)


def test_absent_quarters_get_rows(spark):
    model = _model(np.random.default_rng(1), columns=1, shocks=2)
    rows = [("A", dt.date(2000, 1, 1), 0.4), ("A", dt.date(2000, 10, 1), None), ("B", dt.date(2001, 4, 1), 0.1)]
    panel = spark.createDataFrame(rows, "entity string, quarter date, c0 double")
    found = explain_panels(panel, "entity", "quarter", model).collect()
    assert sorted({(r.entity, r.quarter) for r in found}) == [
        *[("A", dt.date(2000, m, 1)) for m in (1, 4, 7, 10)], ("B", dt.date(2001, 4, 1))]
    assert len(found) == 10
    first = [r for r in found if r.entity == "B"]
    assert first[0].fitted == pytest.approx(sum(r.contribution for r in first))
    none = ShockModel([], [], np.zeros((0, 0, 1)), np.zeros(0))
    assert explain_panels(panel, "entity", "quarter", none).count() == 0


def _percentile(values: list[float], p: float) -> float:
    at = p * (len(values) - 1)
    low = int(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def test_likelihood_of_uncorrelated_values():
    """Without shocks, values are independent noise."""
    model = ShockModel(["a"], [], np.zeros((1, 0, 1)), np.zeros(0), 2.0)
    observed = np.array([[1.0], [np.nan], [-3.0]])
    expected = sum(-math.log(2 * math.sqrt(2 * math.pi)) - x * x / 8 for x in (1.0, 3.0))
    assert model.log_likelihood(observed) == pytest.approx(expected)


def test_likelihood_of_a_moving_average():
    """Covariances written out for responses 1 and 0.5 to one shock of variance 4."""
    model = ShockModel(["a"], ["s"], np.array([[[1.0, 0.5]]]), np.array([2.0]), 1.0)
    covariance = np.array([[5.0, 2.0, 0.0], [2.0, 6.0, 2.0], [0.0, 2.0, 6.0]])
    values = np.array([0.3, -1.0, 2.0])
    expected = -0.5 * (values @ np.linalg.inv(covariance) @ values + math.log(np.linalg.det(2 * np.pi * covariance)))
    assert model.log_likelihood(values[:, None]) == pytest.approx(expected)


def test_forecasts_equal_least_squares(spark):
    rng = np.random.default_rng(8)
    model = _model(rng)
    observed = rng.normal(size=(9, 3)) + 5
    observed[3, 1] = np.nan
    observed[:, 2] = np.nan
    starts = [dt.date(2001 + t // 4, 1 + t % 4 * 3, 1) for t in range(9)]
    rows = [("A", "1", q, *[None if math.isnan(v) else float(v) for v in values])
            for q, values in zip(starts, observed)]
    panel = spark.createDataFrame(rows, "entity string, pull string, quarter date, c0 double, c1 double, c2 double")
    found = {(r.column_name, r.horizon): r
             for r in forecast_panels(panel, ["entity", "pull"], "quarter", model, 6).collect()}
    assert sorted(found) == [(c, h) for c in ("c0", "c1") for h in range(1, 7)]
    mean = [np.nanmean(observed[:, c]) for c in (0, 1)]
    ahead = np.vstack([observed - [*mean, 0], np.full((6, 3), np.nan)])
    expected = _least_squares(model, ahead).sum(axis=2)
    for (column, h), r in found.items():
        c = int(column[1])
        assert r.mean == pytest.approx(mean[c])
        assert r.forecast == pytest.approx(expected[8 + h, c] + mean[c])
        assert r.quarter == dt.date(2003 + h // 4, 1 + h % 4 * 3, 1)
    # Beyond the longest response nothing is known but the mean.
    assert found["c0", 5].forecast == pytest.approx(mean[0])
