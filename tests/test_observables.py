"""Observables matrix and monotone interpolation: worked examples and a brute-force check."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrolake.operators.common import ensure_columns
from macrolake.operators.observables import OBSERVABLE_COLUMNS, observables_matrix
from macrolake.operators.timeseries import monotone_quarterly
from macrolake.plans.observables import (
    build_observables, observables_by_vintage, observables_coverage, observables_revision_impact)
from macrolake.plans.series import quarterly_population
from macrolake.plans.series_sql import PARSED_ROWS_CTE
from macrolake.plans.shares_sql import TIDY_SHARES_CTE
from tests.oracle import duck_rows


def _spline(spark, knots):
    df = spark.createDataFrame([("E", 2000 + i, float(v)) for i, v in enumerate(knots)],
                               "entity string, year int, value double")
    out = monotone_quarterly(df, ["entity"]).toPandas()
    return {(q.year, (q.month - 1) // 3 + 1): v for q, v in zip(out["quarter"], out["value"])}, out


def test_spline_plain_case_and_linear_extension(spark):
    got, out = _spline(spark, [100, 104, 112])
    assert got[(2000, 3)] == pytest.approx(101.75)
    assert got[(2001, 3)] == pytest.approx(107.75)
    assert got[(2002, 3)] == pytest.approx(116.0)
    assert len(out) == 12 and int(out["is_knot"].sum()) == 3


def test_spline_slope_limiter(spark):
    got, _ = _spline(spark, [0, 10, 10.5, 20])
    assert got[(2000, 3)] == pytest.approx(6.114224, abs=1e-6)
    assert got[(2001, 3)] == pytest.approx(10.256466, abs=1e-6)
    assert got[(2002, 3)] == pytest.approx(14.191810, abs=1e-6)


def test_spline_single_knot_is_constant(spark):
    got, out = _spline(spark, [7.0])
    assert len(out) == 4 and set(got.values()) == {7.0}


def test_worked_example_growth_and_inflation(spark):
    rows = [("E", f"2001-{m:02d}-01", d, f) for m, d, f in
            [(1, 100.0, 100.0), (4, 110.0, 100.0), (7, 121.0, 110.0), (10, 121.0, 110.0)]]
    wide = spark.createDataFrame(rows, "entity string, q string, ddi double, deflator double") \
        .selectExpr("entity", "to_date(q) as quarter", "ddi", "deflator",
                    *[f"cast(null as double) as {c}" for c in
                      ["pib", "cpr", "cog", "fbkf", "vax", "xbs", "ibs", "hours_worked",
                       "wage_index", "interbank_rate_1d"]])
    pop = wide.selectExpr("entity", "quarter", "1000.0 as population")
    shares = spark.createDataFrame([], "entity string, quarter date, w90share double, I90share double")
    out = observables_matrix(wide, pop, shares, ["entity"]).orderBy("quarter").toPandas()
    assert list(out["Ygrowth"]) == pytest.approx([0.063540, -0.031770, -0.031770], abs=1e-6)
    assert list(out["pi"]) == pytest.approx([-0.031770, 0.063540, -0.031770], abs=1e-6)
    assert out["sigma2"].isna().all() and out["tauprog"].isna().all()


def _fc_spline(xs, ys, x):
    n = len(xs)
    if n == 1:
        return ys[0]
    s = [(ys[k + 1] - ys[k]) / (xs[k + 1] - xs[k]) for k in range(n - 1)]
    m = [s[0]] + [(s[k - 1] + s[k]) / 2 for k in range(1, n - 1)] + [s[-1]]
    for k in range(n - 1):
        if s[k] == 0:
            m[k] = m[k + 1] = 0.0
            continue
        a_, b_ = m[k] / s[k], m[k + 1] / s[k]
        a, b = 2 * a_ + b_ - 3, a_ + 2 * b_ - 3
        if a > 0 and b > 0 and a_ * (a + b) < a * a:
            tau = 3 / math.sqrt(a_ * a_ + b_ * b_)
            m[k], m[k + 1] = tau * a_ * s[k], tau * b_ * s[k]
    if x > xs[-1]:
        return ys[-1] + m[-1] * (x - xs[-1])
    k = min(max(i for i in range(n) if xs[i] <= x), n - 2)
    h = xs[k + 1] - xs[k]
    t = (x - xs[k]) / h
    return ((2 * t**3 - 3 * t**2 + 1) * ys[k] + (t**3 - 2 * t**2 + t) * h * m[k]
            + (-2 * t**3 + 3 * t**2) * ys[k + 1] + (t**3 - t**2) * h * m[k + 1])


def _ln(v):
    return math.log(v) if v is not None and not pd.isna(v) and v > 0 else None


def _brute_force(root, every_pull=False, years=None):
    if every_pull:
        sql = f"WITH {PARSED_ROWS_CTE} SELECT entity, snapshot, series, date, value FROM parsed"
    else:
        sql = f"""WITH {PARSED_ROWS_CTE},
        latest AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity)
        SELECT p.entity, p.snapshot, p.series, p.date, p.value
        FROM parsed p JOIN latest USING (entity, snapshot)"""
    cols, rows = duck_rows(root, sql)
    series = pd.DataFrame(rows, columns=cols)
    _, srows = duck_rows(root, f"WITH {TIDY_SHARES_CTE} SELECT * FROM shares WHERE percentile = 'p90p100'")
    shares = pd.DataFrame(srows, columns=["entity", "percentile", "year", "variable", "share"])
    out = []
    for (entity, snapshot), g in series.groupby(["entity", "snapshot"]):
        g = g.assign(q=pd.to_datetime(g["date"]).dt.to_period("Q"))
        grid = sorted(set(g[g.series.isin(["pib", "ddi", "cpr", "cog", "fbkf", "vax"])]["q"]))
        if not grid:
            continue
        pop_rows = g[g.series == "population"].sort_values("date")
        xs = [d.year for d in pd.to_datetime(pop_rows["date"])]
        ys = list(pop_rows["value"])
        lv = {s: g[g.series == s].set_index("q")["value"].to_dict() for s in ["pib", "ddi", "cpr", "cog", "fbkf", "vax", "xbs", "ibs", "deflator"]}
        mon = {s: g[g.series == s].groupby("q")["value"].mean().to_dict()
               for s in ["hours_worked", "wage_index", "interbank_rate_1d"]}
        sh = shares[shares.entity == entity]
        has_ddi = len(lv["ddi"]) > 0
        recs = []
        for q in grid:
            x = q.year + (q.quarter - 1) / 4
            pop = _fc_spline(xs, ys, x) if xs and x <= xs[-1] + 0.75 else None
            def get(s, q=q):
                return lv[s].get(q)
            d = get("deflator")

            def rpc(v):
                a, b, c = _ln(v), _ln(d / 100 if d is not None else None), _ln(pop)
                return None if None in (a, b, c) else a - b - c

            def add(*vs):
                return None if any(v is None for v in vs) else sum(vs)
            y = get("ddi") if has_ddi else add(get("pib"), -get("xbs") if get("xbs") is not None else None, get("ibs"))
            wq = sh[(sh.year == q.year) & (q.quarter == 4)]
            def pick(var, wq=wq):
                hit = wq[wq.variable == var]["share"]
                return hit.iloc[0] if len(hit) else None
            recs.append(dict(
                quarter=q, Y=rpc(y), I=rpc(add(get("fbkf"), get("vax"))), C=rpc(get("cpr")),
                T=rpc(get("cog")), P=_ln(d / 100 if d is not None else None),
                N=_ln(mon["hours_worked"].get(q)), W=_ln(mon["wage_index"].get(q)),
                RB=mon["interbank_rate_1d"].get(q), w90=pick("shweal"), I90=pick("sptinc")))
        df = pd.DataFrame(recs)

        def diff(c):
            return [None] + [None if a is None or b is None or pd.isna(a) or pd.isna(b) else a - b
                             for a, b in zip(df[c][1:], df[c][:-1])]
        res = pd.DataFrame({
            "quarter": df["quarter"], "Ygrowth": diff("Y"), "Igrowth": diff("I"), "Cgrowth": diff("C"),
            "N": df["N"], "wgrowth": diff("W"), "RB": df["RB"], "pi": diff("P"),
            "sigma2": None, "w90share": df["w90"], "I90share": df["I90"], "Tgrowth": diff("T"),
            "tauprog": None}).iloc[1:].copy()
        if years is not None:
            qy = res["quarter"].dt.year
            res = res[(qy >= years[0]) & (qy <= years[1])].copy()
        for c in OBSERVABLE_COLUMNS:
            v = pd.to_numeric(res[c], errors="coerce")
            res[c] = v - v.mean() if v.notna().any() else v
        res.insert(0, "entity", entity)
        if every_pull:
            res.insert(1, "snapshot", snapshot)
        out.append(res)
    return pd.concat(out, ignore_index=True)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_observables_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _brute_force(root)
    got = build_observables(spark, root).toPandas()
    assert len(got) == len(expected)
    expected["key"] = expected["entity"] + expected["quarter"].astype(str)
    got["key"] = got["entity"] + pd.to_datetime(got["quarter"]).dt.to_period("Q").astype(str)
    merged = got.merge(expected, on="key", suffixes=("", "_e"))
    assert len(merged) == len(got)
    for c in OBSERVABLE_COLUMNS:
        a = pd.to_numeric(merged[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(merged[c + "_e"], errors="coerce").to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-6, atol=1e-9), c


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quarterly_population_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    cols, rows = duck_rows(root, f"""WITH {PARSED_ROWS_CTE},
        latest AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity)
        SELECT p.entity, p.date, p.value FROM parsed p JOIN latest USING (entity, snapshot)
        WHERE p.series = 'population'""")
    pop = pd.DataFrame(rows, columns=cols)
    expected = {}
    for entity, g in pop.groupby("entity"):
        g = g.sort_values("date")
        xs = [d.year for d in pd.to_datetime(g["date"])]
        ys = list(g["value"])
        for year in range(xs[0], xs[-1] + 1):
            for q in range(1, 5):
                expected[(entity, year, q)] = (_fc_spline(xs, ys, year + (q - 1) / 4),
                                               q == 1 and year in xs)
    got = quarterly_population(spark, root).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        want, knot = expected[(r.entity, r.quarter.year, (r.quarter.month - 1) // 3 + 1)]
        assert r.population == pytest.approx(want, rel=1e-9)
        assert r.is_knot == knot


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_observables_coverage_counts_finite_values(spark, request, folder):
    root = request.getfixturevalue(folder)
    matrix = build_observables(spark, root).toPandas()
    got = observables_coverage(spark, root).toPandas()
    assert len(got) == matrix["entity"].nunique() * len(OBSERVABLE_COLUMNS)
    for r in got.itertuples():
        col = pd.to_numeric(matrix.loc[matrix.entity == r.entity, r.column_name], errors="coerce")
        n_finite = int(np.isfinite(col.to_numpy(dtype=float)).sum())
        assert (r.n_rows, r.n_finite) == (len(col), n_finite)
        assert (r.label == "ALL-NaN") == (n_finite == 0)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_observables_by_vintage_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _brute_force(root, every_pull=True)
    got = observables_by_vintage(spark, root).toPandas()
    assert len(got) == len(expected)
    expected["key"] = expected["entity"] + expected["snapshot"] + expected["quarter"].astype(str)
    got["key"] = (got["entity"] + got["snapshot"]
                  + pd.to_datetime(got["quarter"]).dt.to_period("Q").astype(str))
    merged = got.merge(expected, on="key", suffixes=("", "_e"))
    assert len(merged) == len(got)
    for c in OBSERVABLE_COLUMNS:
        a = pd.to_numeric(merged[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(merged[c + "_e"], errors="coerce").to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-6, atol=1e-9), c


def test_observables_sample_bounds_match_brute_force(spark, sf01):
    expected = _brute_force(sf01, years=(2005, 2015))
    got = build_observables(spark, sf01, start_year=2005, end_year=2015).toPandas()
    assert len(got) == len(expected) > 0
    assert pd.to_datetime(got["quarter"]).dt.year.between(2005, 2015).all()
    expected["key"] = expected["entity"] + expected["quarter"].astype(str)
    got["key"] = got["entity"] + pd.to_datetime(got["quarter"]).dt.to_period("Q").astype(str)
    merged = got.merge(expected, on="key", suffixes=("", "_e"))
    assert len(merged) == len(got)
    for c in OBSERVABLE_COLUMNS:
        a = pd.to_numeric(merged[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(merged[c + "_e"], errors="coerce").to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-6, atol=1e-9), c


def test_dense_grid_breaks_growth_across_gaps(spark):
    rows = [("E", f"2001-{m:02d}-01", d, f) for m, d, f in
            [(1, 100.0, 100.0), (4, 110.0, 100.0), (10, 121.0, 110.0)]]
    wide = spark.createDataFrame(rows, "entity string, q string, ddi double, deflator double") \
        .selectExpr("entity", "to_date(q) as quarter", "ddi", "deflator",
                    *[f"cast(null as double) as {c}" for c in
                      ["pib", "cpr", "cog", "fbkf", "vax", "xbs", "ibs", "hours_worked",
                       "wage_index", "interbank_rate_1d"]])
    pop = wide.selectExpr("entity", "quarter", "1000.0 as population")
    shares = spark.createDataFrame([], "entity string, quarter date, w90share double, I90share double")
    sparse = observables_matrix(wide, pop, shares, ["entity"]).orderBy("quarter").toPandas()
    dense = observables_matrix(wide, pop, shares, ["entity"], dense=True).orderBy("quarter").toPandas()
    assert [q.month for q in sparse["quarter"]] == [4, 10]
    assert sparse["Ygrowth"].notna().all()
    assert [q.month for q in dense["quarter"]] == [4, 7, 10]
    assert dense["Ygrowth"].notna().tolist() == [True, False, False]
    assert dense["Ygrowth"].iloc[0] == pytest.approx(0.0)


def test_revision_impact_matches_brute_force(spark, sf01):
    pulls = _brute_force(sf01, every_pull=True)
    long = pulls.melt(id_vars=["entity", "snapshot", "quarter"], value_vars=OBSERVABLE_COLUMNS,
                      var_name="column_name", value_name="v")
    long["v"] = pd.to_numeric(long["v"], errors="coerce")
    long = long[long["v"].notna()]
    want = long.groupby(["entity", "quarter", "column_name"])["v"].agg(["count", "min", "max", "std"])
    got = observables_revision_impact(spark, sf01).toPandas()
    got["quarter"] = pd.to_datetime(got["quarter"]).dt.to_period("Q")
    got = got.set_index(["entity", "quarter", "column_name"]).sort_index()
    want = want.sort_index()
    assert len(got) == len(want) > 0
    assert (got["n_pulls"].to_numpy() == want["count"].to_numpy()).all()
    assert np.allclose(got["value_range"], want["max"] - want["min"], rtol=1e-6, atol=1e-9)
    a, b = got["sd"].to_numpy(dtype=float), want["std"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-6, atol=1e-9)


def test_check_observables_stops_on_an_empty_grid(spark, tmp_path):
    import datetime as dt
    import json

    from macrolake.plans.observables import check_observables
    from macrolake.sources.tables import SCHEMAS

    # Made-up landed responses: AA has output but no population, BB only population.
    def body(date, value):
        return json.dumps({"Series": {"seriesId": "X", "Obs": [
            {"indexDateString": date, "value": value, "statusCode": "OK"}]}})
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "AA", "20240101_000000", "pib", "X", t, t, 200, body("01-01-2020", "5.0")),
            (2, "BB", "20240101_000000", "population", "X", t, t, 200, body("01-01-2020", "9.0"))]
    both, only_aa = str(tmp_path / "both"), str(tmp_path / "only_aa")
    spark.createDataFrame(rows, SCHEMAS["payloads"]).write.parquet(f"{both}/payloads.parquet")
    spark.createDataFrame(rows[:1], SCHEMAS["payloads"]).write.parquet(f"{only_aa}/payloads.parquet")
    with pytest.raises(ValueError, match="BB"):
        check_observables(spark, both)
    checks = check_observables(spark, only_aa).collect()
    assert [(r.entity, r.n_grid, r.n_population) for r in checks] == [("AA", 1, 0)]


def test_absent_series_cost_only_their_own_observables(spark):
    # Two made-up quarters without investment, hours or internal demand, and with income risk.
    rows = [("A", dt.date(2000, 1, 1), 10.0, 4.0, 100.0, 0.1), ("A", dt.date(2000, 4, 1), 20.0, 5.0, 100.0, 0.2),
            ("A", dt.date(2000, 7, 1), 80.0, 5.0, 100.0, 0.4)]
    wide = spark.createDataFrame(rows, "entity string, quarter date, pib double, cpr double, deflator double, sigma2 double")
    people = wide.select("entity", "quarter", F.lit(1.0).alias("population"))
    shares = spark.createDataFrame([], "entity string, quarter date, w90share double, I90share double")
    found = observables_matrix(wide, people, shares, ["entity"], use_internal_demand=False, demean=False)
    assert found.columns == ["entity", "quarter", *OBSERVABLE_COLUMNS]
    last = found.orderBy("quarter").collect()[-1]
    assert last.Ygrowth == pytest.approx(math.log(4)) and last.Cgrowth == 0 and last.sigma2 == 0.4
    assert [last[c] for c in ("Igrowth", "N", "wgrowth", "RB", "Tgrowth", "tauprog")] == [None] * 6


def test_ensure_columns_says_what_is_missing(spark):
    table = spark.createDataFrame([(1, [2])], "a int, b array<int>")
    columns, problems = ensure_columns(table, {"x": F.col("a") + 1, "y": F.col("c") * 2, "z": F.col("b") + 1})
    assert table.select(*columns).first().asDict() == {"x": 2.0, "y": None, "z": None}
    assert set(problems) == {"y", "z"} and "UNRESOLVED_COLUMN" in problems["y"]
