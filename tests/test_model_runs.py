"""Model-output jobs against reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from macrolake.plans import model_runs as M
from macrolake.plans import model_runs_sql as Q
from tests.oracle import assert_matches_sql

CASES = [
    (M.variance_decomposition, Q.VARIANCE_DECOMPOSITION_SQL),
    (M.band_variance, Q.BAND_VARIANCE_SQL),
    (M.historical_decomposition, Q.HISTORICAL_DECOMPOSITION_SQL),
    (M.category_variance_shares, Q.CATEGORY_VARIANCE_SHARES_SQL),
    (M.historical_contributions_by_category, Q.HISTORICAL_CONTRIBUTIONS_BY_CATEGORY_SQL),
    (M.compare_runs, Q.COMPARE_RUNS_SQL),
    (M.posterior_irf_bands, Q.POSTERIOR_IRF_BANDS_SQL),
    (M.posterior_summary, Q.POSTERIOR_SUMMARY_SQL),
    (M.chain_convergence, Q.CHAIN_CONVERGENCE_SQL),
    (M.rank_calibration_runs, Q.RANK_CALIBRATION_RUNS_SQL),
    (M.ascii_variable_labels, Q.ASCII_VARIABLE_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_model_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_variance_shares_worked_example(spark):
    resp = spark.createDataFrame(
        [(1, "a", "y", 0, 1.0), (1, "a", "y", 1, 0.5), (1, "b", "y", 0, 0.0), (1, "b", "y", 1, 1.0)],
        "run bigint, shock string, variable string, horizon int, response double")
    got = {(r.shock, r.horizon): r.share for r in M.variance_shares(resp).collect()}
    assert got[("a", 0)] == pytest.approx(1.0)
    assert got[("a", 1)] == pytest.approx(0.555556, abs=1e-6)
    assert got[("a", 1)] + got[("b", 1)] == pytest.approx(1.0)


def test_contributions_match_direct_convolution(spark):
    resp = spark.createDataFrame([(1, "a", "y", h, r) for h, r in enumerate([1.0, 0.5, 0.25])],
                                 "run bigint, shock string, variable string, horizon int, response double")
    shocks = spark.createDataFrame([(1, "a", t, e) for t, e in [(1, 2.0), (2, 0.0), (4, -1.0)]],
                                   "run bigint, shock string, t int, innovation double")
    got = {r.t: r.contribution for r in M.contributions(resp, shocks).collect()}
    innov = {1: 2.0, 2: 0.0, 4: -1.0}
    path = [1.0, 0.5, 0.25]
    for t in (1, 2, 4):
        want = sum(path[h] * innov.get(t - h, 0.0) for h in range(min(2, t - 1) + 1))
        assert got[t] == pytest.approx(want)


def test_contributions_with_horizon_gaps_match_brute_force(spark):
    # Horizons with gaps and one negative horizon, which never contributes.
    path = {-1: 9.0, 0: 1.0, 2: 0.5, 5: -0.25, 6: 2.0}
    innov = {1: 1.0, 2: -2.0, 3: 0.5, 6: 1.5, 9: -1.0}
    resp = spark.createDataFrame([(7, "a", "y", h, r) for h, r in path.items()],
                                 "run bigint, shock string, variable string, horizon int, response double")
    shocks = spark.createDataFrame([(7, "a", t, e) for t, e in innov.items()],
                                   "run bigint, shock string, t int, innovation double")
    got = {r.t: r.contribution for r in M.contributions(resp, shocks).collect()}
    assert sorted(got) == sorted(innov)
    for t in innov:
        want = sum(r * innov.get(t - h, 0.0) for h, r in path.items() if 0 <= h <= t - 1)
        assert got[t] == pytest.approx(want)
