"""Balanced accounts against a solution by least squares over the accounts that add up."""

from __future__ import annotations

import numpy as np
import pytest

from macrolake.operators.balancing import balance, balance_rows, identity_matrix
from macrolake.plans.series import ACCOUNTING_IDENTITIES, balanced_accounts, latest_series_rows

NAMES = list(dict.fromkeys(n for left, parts in ACCOUNTING_IDENTITIES.items() for n in [left, *parts]))
MATRIX = identity_matrix(ACCOUNTING_IDENTITIES, NAMES)


def _by_least_squares(values: np.ndarray) -> np.ndarray:
    """All accounts that add up are ``basis @ z``; find the z nearest to the values."""
    basis = np.linalg.svd(MATRIX)[2][len(MATRIX):].T
    known = ~np.isnan(values)
    v = values[known]
    if not v.any():
        scale = np.ones(len(v))
    else:
        scale = np.maximum(np.abs(v), 0.001 * np.abs(v).max())
    rows = basis[known] / scale[:, None]
    z, _, rank, _ = np.linalg.lstsq(rows, v / scale, rcond=1e-11)
    unseen = np.linalg.svd(rows)[2][rank:]
    loose = np.abs(basis @ unseen.T).max(axis=1, initial=0) > 1e-7
    return np.where(loose & ~known, np.nan, basis @ z)


@pytest.mark.parametrize("absent", [0.0, 0.1, 0.4, 0.8])
def test_balance_equals_least_squares(absent):
    rng = np.random.default_rng(int(10 * absent))
    values = rng.uniform(-1, 10, size=(60, len(NAMES))) * 10.0 ** rng.integers(-1, 3, size=(60, 1))
    values[rng.random(values.shape) < absent] = np.nan
    found = balance(values, MATRIX)
    for v, b in zip(values, found):
        if not np.isnan(v).all():
            assert np.allclose(b, _by_least_squares(v), rtol=1e-6, atol=1e-7 * np.nanmax(np.abs(v)), equal_nan=True)
    full = ~np.isnan(found).any(axis=1)
    assert np.allclose(found[full] @ MATRIX.T, 0, atol=1e-10 * np.nanmax(np.abs(values)))


def test_accounts_that_agree_stay_and_units_do_not_matter():
    rng = np.random.default_rng(2)
    basis = np.linalg.svd(MATRIX)[2][len(MATRIX):].T
    agreed = rng.normal(size=(5, basis.shape[1])) @ basis.T
    assert np.allclose(balance(agreed, MATRIX), agreed, rtol=0, atol=1e-12)
    values = rng.uniform(1, 10, size=(5, len(NAMES)))
    assert np.allclose(balance(values * 1e6, MATRIX), balance(values, MATRIX) * 1e6)


def test_zero_absent_and_unknown_series(spark):
    rows = [("A", "total", 0.0), ("A", "a", 0.0), ("B", "total", 10.0), ("B", "a", 4.0), ("B", "b", None),
            ("C", "total", 9.0), ("C", "a", 5.0), ("C", "b", 5.0), ("D", "total", 3.0), ("E", "other", 1.0),
            ("F", "total", 1.0), ("F", "a", float("nan")), ("F", "b", float("inf"))]
    table = spark.createDataFrame(rows, "k string, series string, value double")
    found = {(r.k, r.series): r for r in balance_rows(table, ["k"], {"total": {"a": 1, "b": 1}}).collect()}
    assert sorted(found) == [
        ("A", "a"), ("A", "b"), ("A", "total"), ("B", "a"), ("B", "b"), ("B", "total"),
        ("C", "a"), ("C", "b"), ("C", "total"), ("D", "total"), ("F", "total")]
    assert [found["A", s].balanced for s in ("total", "a", "b")] == [0, 0, 0]
    assert found["B", "b"].balanced == pytest.approx(6) and found["B", "b"].is_filled
    assert found["B", "b"].value is None and not found["B", "a"].is_filled
    # The gap of 1 is shared out by squared size: 81, 25 and 25 of 131.
    assert found["C", "total"].balanced == pytest.approx(9 + 81 / 131)
    assert found["C", "a"].balanced == pytest.approx(5 - 25 / 131)


def test_balanced_accounts_hold_every_identity(spark, odd):
    found = balanced_accounts(spark, odd).collect()
    given = {(r.entity, r.date, r.series): r.value for r in latest_series_rows(spark, odd).collect()
             if r.series in NAMES}
    assert {(r.entity, r.date, r.series): r.value for r in found if not r.is_filled} == given
    dates: dict = {}
    for r in found:
        dates.setdefault((r.entity, r.date), {})[r.series] = r.balanced
    checked = 0
    for values in dates.values():
        for left, parts in ACCOUNTING_IDENTITIES.items():
            if {left, *parts} <= set(values):
                total = sum(sign * values[n] for n, sign in parts.items())
                assert values[left] == pytest.approx(total, abs=1e-9 * max(map(abs, values.values())))
                checked += 1
    assert checked
