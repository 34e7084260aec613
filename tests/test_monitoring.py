"""Pull plan, scorecard and parameter reports, against SQL and the jobs they sum up."""

from __future__ import annotations

import datetime as dt

import pytest

from macrolake.operators.observables import OBSERVABLE_COLUMNS
from macrolake.plans import monitoring, observables, series


def test_scorecard_sums_up_the_other_reports(spark, odd):
    found = {r.entity: r for r in monitoring.entity_data_scorecard(spark, odd, "20270101_120000").collect()}
    newest = {r.entity: r.latest_snapshot for r in series.latest_snapshots(spark, odd).collect()}
    assert {e: r.snapshot for e, r in found.items()} == newest
    missing = {(r.entity, r.snapshot): r.missing_required for r in series.missing_required_series(spark, odd).collect()}
    residual = {(r.entity, r.snapshot): r.max_abs_residual for r in series.gdp_identity_check(spark, odd).collect()}
    filled = {(r.entity, r.column_name) for r in observables.observables_coverage(spark, odd).collect() if r.n_finite}
    for entity, r in found.items():
        age = dt.datetime(2027, 1, 1, 12) - dt.datetime.strptime(r.snapshot, "%Y%m%d_%H%M%S")
        empty = sorted(c for c in OBSERVABLE_COLUMNS if (entity, c) not in filled)
        assert (r.age_days, r.missing_required) == (age.days, missing[entity, r.snapshot])
        assert (r.empty_columns, r.n_empty) == (",".join(empty), len(empty))
        expected = residual.get((entity, r.snapshot))
        assert r.max_abs_residual == (None if expected is None else pytest.approx(expected, abs=1e-6))
