"""Survey jobs against reference SQL, plus worked examples with known answers."""

from __future__ import annotations

import pytest
from macrolake.operators.survey import SURVEY_COLUMNS, clean_households
from macrolake.plans import survey as S
from macrolake.plans import survey_sql as Q
from tests.oracle import assert_matches_sql

CASES = [
    (S.clean_survey, Q.CLEAN_SURVEY_SQL),
    (S.survey_counts, Q.SURVEY_COUNTS_SQL),
    (S.survey_imputation_check, Q.SURVEY_IMPUTATION_CHECK_SQL),
    (S.survey_targets, Q.SURVEY_TARGETS_SQL),
    (S.survey_wave_changes, Q.SURVEY_WAVE_CHANGES_SQL),
    (S.survey_target_errors, Q.SURVEY_TARGET_ERRORS_SQL),
    (S.survey_estimates_by_imputation, Q.SURVEY_ESTIMATES_BY_IMPUTATION_SQL),
    (S.lorenz_curve, Q.LORENZ_CURVE_SQL),
    (S.top_shares, Q.TOP_SHARES_SQL),
    (S.wealth_gini, Q.WEALTH_GINI_SQL),
    (S.income_log_dispersion, Q.INCOME_LOG_DISPERSION_SQL),
    (S.borrower_mass, Q.BORROWER_MASS_SQL),
    (S.wealth_histogram, Q.WEALTH_HISTOGRAM_SQL),
    (S.household_moments, Q.HOUSEHOLD_MOMENTS_SQL),
    (S.transfer_incidence, Q.TRANSFER_INCIDENCE_SQL),
    (S.approx_wealth_percentiles, Q.APPROX_WEALTH_PERCENTILES_SQL),
    (S.pooled_wealth_percentiles, Q.POOLED_WEALTH_PERCENTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_survey_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


def _household(spark, rows):
    """Rows of (id, imp, weight, illiquid, liquid, net wealth), made up for the test."""
    full = []
    for hid, imp, w, ill, liq, nw in rows:
        rec = dict.fromkeys(SURVEY_COLUMNS)
        rec.update(id=hid, imp=imp, wave=2020, entity="E", factor=float(w), act_vp=float(ill),
                   act_otp=0.0, d_vp=0.0, act_ahcta=float(liq), act_fin=0.0, d_nhip=0.0,
                   act_toth=float(nw), d_toth=0.0)
        full.append(tuple(rec[c] for c in SURVEY_COLUMNS))
    schema = ("id bigint, imp int, wave int, entity string, factor double, ylabh double, "
              "ypenh double, ytoth double, ytotef double, act_vp double, act_otp double, "
              "act_vehic double, act_ahcta double, act_fin double, act_toth double, "
              "d_toth double, d_vp double, d_nhip double")
    return clean_households(spark.createDataFrame(full, schema))


def test_survey_targets_worked_example(spark):
    rows = [(1, 1, 2, 100, 20, 130), (1, 2, 2, 100, -10, 100)]
    for imp in (1, 2):
        rows += [(2, imp, 1, 50, -10, 40), (3, imp, 1, -30, 10, 5), (4, imp, 1, -40, 5, -35),
                 (5, imp, 3, 0, 0, 0)]
    got = {r.rule: r for r in S.targets_table(_household(spark, rows)).collect()}
    assert got["total"].weight_dropped == pytest.approx(0.25)
    assert got["total"].borrower_share == pytest.approx(0.25)
    assert got["total"].liquidity == pytest.approx(-0.064815, abs=1e-6)
    assert got["total"].n_dropped == 2
    assert got["wealth"].weight_dropped == pytest.approx(0.125)
    assert got["wealth"].borrower_share == pytest.approx(0.285714, abs=1e-6)
    assert got["wealth"].liquidity == pytest.approx(0.045455, abs=1e-6)
    assert got["wealth"].n_dropped == 1 and got["wealth"].n_imp == 2
