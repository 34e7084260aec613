"""Reference SQL (DuckDB dialect) for the survey jobs."""

CLEAN_CTE = """
dist AS (SELECT DISTINCT id, imp, wave, entity, factor, ylabh, ypenh, ytoth, ytotef, act_vp,
           act_otp, act_vehic, act_ahcta, act_fin, act_toth, d_toth, d_vp, d_nhip FROM survey_raw),
base AS (
  SELECT *, act_vp + act_otp - d_vp AS net_illiquid_assets,
         act_ahcta + act_fin - d_nhip AS net_liquid_assets FROM dist),
clean AS (
  SELECT *, net_illiquid_assets + net_liquid_assets AS net_total_assets,
    CASE WHEN net_illiquid_assets + net_liquid_assets <> 0
         THEN net_liquid_assets / (net_illiquid_assets + net_liquid_assets) END AS portfolio_liquidity,
    net_liquid_assets < 0 AS borrower, act_toth - d_toth AS net_wealth
  FROM base),
flags AS (
  SELECT *, coalesce(NOT (net_liquid_assets > 0 AND net_total_assets <= 0), false) AS keep_total,
            coalesce(NOT (net_liquid_assets > 0 AND net_wealth < 0), false) AS keep_wealth
  FROM clean)
"""

CLEAN_SURVEY_SQL = f"""WITH {CLEAN_CTE}
SELECT id, imp, wave, entity, factor, ylabh, ypenh, ytoth, ytotef, act_vp, act_otp, act_vehic,
  act_ahcta, act_fin, act_toth, d_toth, d_vp, d_nhip, net_illiquid_assets, net_liquid_assets,
  net_total_assets, portfolio_liquidity, borrower, net_wealth FROM clean"""

SURVEY_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT entity, wave, count(DISTINCT id) AS n_households, count(DISTINCT imp) AS n_imputations
FROM clean GROUP BY entity, wave"""

SURVEY_IMPUTATION_CHECK_SQL = """
WITH raw AS (SELECT DISTINCT * FROM survey_raw),
per_imp AS (
  SELECT entity, wave, id, imp, count(*) AS n,
    count(*) FILTER (WHERE factor IS NULL) AS nw, count(*) FILTER (WHERE factor = 0) AS zw
  FROM raw GROUP BY entity, wave, id, imp),
per_id AS (
  SELECT entity, wave, id, count(*) FILTER (WHERE imp IN (1, 2, 3, 4, 5)) AS ne,
    max(n) AS mx, sum(nw) AS nw, sum(zw) AS zw
  FROM per_imp GROUP BY entity, wave, id)
SELECT p.entity, p.wave, CAST(count(*) AS BIGINT) AS n_households,
  CAST(count(*) FILTER (WHERE ne < 5) AS BIGINT) AS n_incomplete,
  CAST(count(*) FILTER (WHERE mx > 1) AS BIGINT) AS n_repeated,
  CAST(count(*) FILTER (WHERE nw > 0) AS BIGINT) AS n_null_weight,
  CAST(count(*) FILTER (WHERE zw > 0) AS BIGINT) AS n_zero_weight,
  (SELECT array_to_string(list_sort(list(DISTINCT q.imp)), ',') FROM per_imp q
    WHERE q.entity = p.entity AND q.wave = p.wave) AS imps
FROM per_id p GROUP BY p.entity, p.wave
"""

# Per-imputation estimates under both rules.
PER_IMP_CTE = CLEAN_CTE + """,
per_total AS (
  SELECT entity, wave, imp,
    CASE WHEN count(*) FILTER (WHERE net_liquid_assets IS NOT NULL AND factor IS NULL) = 0 THEN
      sum(factor * CAST(borrower AS INTEGER)) FILTER (WHERE net_liquid_assets IS NOT NULL)
      / nullif(sum(factor) FILTER (WHERE net_liquid_assets IS NOT NULL), 0) END AS borrower_share,
    CASE WHEN count(*) FILTER (WHERE keep_total AND isfinite(portfolio_liquidity) AND factor IS NULL) = 0 THEN
      sum(factor * portfolio_liquidity) FILTER (WHERE keep_total AND isfinite(portfolio_liquidity))
      / nullif(sum(factor) FILTER (WHERE keep_total AND isfinite(portfolio_liquidity)), 0) END AS liquidity
  FROM flags GROUP BY entity, wave, imp),
per_wealth AS (
  SELECT entity, wave, imp,
    CASE WHEN count(*) FILTER (WHERE keep_wealth AND net_liquid_assets IS NOT NULL AND factor IS NULL) = 0 THEN
      sum(factor * CAST(borrower AS INTEGER)) FILTER (WHERE keep_wealth AND net_liquid_assets IS NOT NULL)
      / nullif(sum(factor) FILTER (WHERE keep_wealth AND net_liquid_assets IS NOT NULL), 0) END AS borrower_share,
    coalesce(sum(factor * net_liquid_assets) FILTER (WHERE keep_wealth), 0) AS agg_liquid,
    coalesce(sum(factor * net_illiquid_assets) FILTER (WHERE keep_wealth), 0) AS agg_illiquid,
    count(*) FILTER (WHERE keep_wealth AND (net_liquid_assets IS NOT NULL OR net_illiquid_assets IS NOT NULL)
                     AND factor IS NULL) AS nullw
  FROM flags GROUP BY entity, wave, imp),
per_wealth2 AS (
  SELECT entity, wave, imp, borrower_share,
    CASE WHEN nullw = 0 AND agg_illiquid <> 0 THEN agg_liquid / agg_illiquid END AS liquidity,
    agg_liquid, agg_illiquid FROM per_wealth)
"""

SURVEY_TARGETS_SQL = f"""WITH {PER_IMP_CTE},
pooled AS (
  SELECT entity, wave, 'total' AS rule, count(*) AS n_imp,
    CASE WHEN count(borrower_share) = count(*) THEN avg(borrower_share) END AS borrower_share,
    CASE WHEN count(liquidity) = count(*) THEN avg(liquidity) END AS liquidity
  FROM per_total GROUP BY entity, wave
  UNION ALL
  SELECT entity, wave, 'wealth', count(*),
    CASE WHEN count(borrower_share) = count(*) THEN avg(borrower_share) END,
    CASE WHEN count(liquidity) = count(*) THEN avg(liquidity) END
  FROM per_wealth2 GROUP BY entity, wave),
attr AS (
  SELECT entity, wave, r.rule, count(DISTINCT id) AS n_households,
    count(DISTINCT CASE WHEN NOT (CASE WHEN r.rule = 'total' THEN keep_total ELSE keep_wealth END) THEN id END) AS n_dropped,
    coalesce(sum(factor) FILTER (WHERE NOT (CASE WHEN r.rule = 'total' THEN keep_total ELSE keep_wealth END)), 0)
      / nullif(sum(factor), 0) AS weight_dropped
  FROM flags CROSS JOIN (VALUES ('total'), ('wealth')) r(rule)
  WHERE imp = 1 GROUP BY entity, wave, r.rule)
SELECT p.entity, p.wave, p.rule, CAST(p.n_imp AS BIGINT) AS n_imp, p.borrower_share, p.liquidity,
  CAST(coalesce(a.n_households, 0) AS BIGINT) AS n_households,
  CAST(coalesce(a.n_dropped, 0) AS BIGINT) AS n_dropped, a.weight_dropped
FROM pooled p LEFT JOIN attr a USING (entity, wave, rule)
"""

SURVEY_ESTIMATES_BY_IMPUTATION_SQL = f"""WITH {PER_IMP_CTE},
lists AS (
  SELECT entity, wave, string_agg(CASE WHEN borrower_share IS NULL THEN 'NA'
    ELSE printf('%.4f', round(borrower_share, 4)) END, ', ' ORDER BY imp) AS estimate_list
  FROM per_wealth2 GROUP BY entity, wave)
SELECT w.entity, w.wave, w.imp, w.borrower_share, w.liquidity, w.agg_liquid, w.agg_illiquid,
  l.estimate_list
FROM per_wealth2 w JOIN lists l USING (entity, wave)
"""

POINTS_CTE = CLEAN_CTE + """,
pts AS (
  SELECT entity, wave, imp, net_wealth AS x, sum(factor) AS w, sum(factor * net_wealth) AS wx
  FROM clean WHERE net_wealth IS NOT NULL AND factor > 0 GROUP BY entity, wave, imp, net_wealth),
cum AS (
  SELECT *, sum(w) OVER o - w AS wb, sum(wx) OVER o - wx AS wxb,
    sum(w) OVER g AS tw, sum(wx) OVER g AS twx
  FROM pts
  WINDOW o AS (PARTITION BY entity, wave, imp ORDER BY x ROWS UNBOUNDED PRECEDING),
         g AS (PARTITION BY entity, wave, imp))
"""

LORENZ_CURVE_SQL = f"""WITH {POINTS_CTE}
SELECT entity, wave, imp, x, w AS weight, (wb + w) / tw AS pop_share,
  CASE WHEN twx > 0 THEN (wxb + wx) / twx END AS wealth_share FROM cum"""

TOP_SHARES_CTE = POINTS_CTE + """,
tops AS (
  SELECT entity, wave, imp, any_value(twx) AS twx,
    sum(x * least(greatest(0.9 * tw - wb, 0), w)) AS l90,
    sum(x * least(greatest(0.99 * tw - wb, 0), w)) AS l99,
    sum(x * least(greatest(0.5 * tw - wb, 0), w)) AS l50
  FROM cum GROUP BY entity, wave, imp),
ginis AS (
  SELECT entity, wave, imp,
    CASE WHEN any_value(twx) > 0 THEN 1 - sum((w / tw) * (2 * wxb + wx) / twx) END AS gini
  FROM cum GROUP BY entity, wave, imp)
"""

TOP_SHARES_SQL = f"""WITH {TOP_SHARES_CTE}
SELECT entity, wave, imp, CASE WHEN twx > 0 THEN 1 - l90 / twx END AS top10,
  CASE WHEN twx > 0 THEN 1 - l99 / twx END AS top1,
  CASE WHEN twx > 0 THEN l50 / twx END AS bottom50 FROM tops"""

WEALTH_GINI_SQL = f"WITH {TOP_SHARES_CTE} SELECT entity, wave, imp, gini FROM ginis"

INCOME_LOG_DISPERSION_SQL = f"""WITH {CLEAN_CTE},
r AS (SELECT entity, wave, imp, factor AS f, ln(ytoth) AS l FROM clean WHERE ytoth > 0 AND factor > 0),
m AS (SELECT entity, wave, imp, sum(f * l) / sum(f) AS m, count(*) AS n FROM r GROUP BY entity, wave, imp)
SELECT r.entity, r.wave, r.imp, sqrt(sum(r.f * (r.l - m.m) * (r.l - m.m)) / sum(r.f)) AS sd_log_income,
  CAST(any_value(m.n) AS BIGINT) AS n_used
FROM r JOIN m USING (entity, wave, imp) GROUP BY r.entity, r.wave, r.imp"""

BORROWER_MASS_CTE = CLEAN_CTE + """,
bm AS (
  SELECT entity, wave, imp,
    coalesce(sum(factor) FILTER (WHERE net_liquid_assets <= 0), 0) / sum(factor) AS borrower_mass,
    coalesce(sum(factor * net_liquid_assets) FILTER (WHERE net_liquid_assets <= 0), 0) / sum(factor) AS gross_debt
  FROM clean WHERE net_liquid_assets IS NOT NULL AND factor > 0 GROUP BY entity, wave, imp)
"""

BORROWER_MASS_SQL = f"WITH {BORROWER_MASS_CTE} SELECT * FROM bm"

WEALTH_HISTOGRAM_SQL = f"""WITH {CLEAN_CTE},
edges AS (
  SELECT list(exp(i * ln(1e10 - (-1e8) + 1) / 59) + (-1e8) - 1 ORDER BY i) AS le,
         list(exp(i * ln(1e10 - 0 + 1) / 59) + 0 - 1 ORDER BY i) AS ie
  FROM range(60) t(i)),
b AS (
  SELECT entity, wave, factor,
    CASE WHEN net_liquid_assets IS NOT NULL
      THEN len(list_filter(le, lambda e: e <= net_liquid_assets)) END AS lb,
    CASE WHEN net_illiquid_assets IS NOT NULL
      THEN len(list_filter(ie, lambda e: e <= net_illiquid_assets)) END AS ib
  FROM clean, edges WHERE factor > 0),
cells AS (
  SELECT entity, wave, lb, ib, sum(factor) AS w, count(*) AS n, 'joint' AS kind FROM b
  WHERE lb IS NOT NULL AND ib IS NOT NULL GROUP BY entity, wave, lb, ib
  UNION ALL
  SELECT entity, wave, lb, NULL, sum(factor), count(*), 'liquid' FROM b
  WHERE lb IS NOT NULL GROUP BY entity, wave, lb
  UNION ALL
  SELECT entity, wave, NULL, ib, sum(factor), count(*), 'illiquid' FROM b
  WHERE ib IS NOT NULL GROUP BY entity, wave, ib)
SELECT entity, wave, CAST(lb AS INTEGER) AS liquid_bin, CAST(ib AS INTEGER) AS illiquid_bin,
  w / sum(w) OVER (PARTITION BY entity, wave, kind) AS mass, CAST(n AS BIGINT) AS n_rows
FROM cells"""

HOUSEHOLD_MOMENTS_SQL = f"""WITH {TOP_SHARES_CTE},
bm AS (
  SELECT entity, wave, imp,
    coalesce(sum(factor) FILTER (WHERE net_liquid_assets <= 0), 0) / sum(factor) AS borrower_mass
  FROM clean WHERE net_liquid_assets IS NOT NULL AND factor > 0 GROUP BY entity, wave, imp),
bk AS (
  SELECT entity, wave, imp,
    CASE WHEN coalesce(sum(factor * net_illiquid_assets), 0) <> 0 THEN
      coalesce(sum(factor * net_liquid_assets), 0) / sum(factor * net_illiquid_assets) END AS bk
  FROM clean WHERE factor > 0 GROUP BY entity, wave, imp),
per AS (
  SELECT bk.entity, bk.wave, bk.imp, bk.bk,
    CASE WHEN t.twx > 0 THEN 1 - t.l90 / t.twx END AS t10, bm.borrower_mass AS fb, g.gini
  FROM bk LEFT JOIN tops t USING (entity, wave, imp) LEFT JOIN bm USING (entity, wave, imp)
  LEFT JOIN ginis g USING (entity, wave, imp)),
long AS (
  SELECT entity, wave, 'B/K' AS moment, bk AS value FROM per
  UNION ALL SELECT entity, wave, 'T10W', t10 FROM per
  UNION ALL SELECT entity, wave, 'Frac Borrowers', fb FROM per
  UNION ALL SELECT entity, wave, 'Gini wealth', gini FROM per)
SELECT entity, wave, moment, CASE WHEN count(value) = count(*) THEN avg(value) END AS value
FROM long GROUP BY entity, wave, moment"""

TRANSFER_INCIDENCE_SQL = f"""WITH {CLEAN_CTE},
pay AS (
  SELECT entity, wave, imp,
    sum(factor * ylabh) FILTER (WHERE ylabh IS NOT NULL AND factor IS NOT NULL)
      / nullif(sum(factor) FILTER (WHERE ylabh IS NOT NULL AND factor IS NOT NULL), 0) AS agg_pay
  FROM clean GROUP BY entity, wave, imp),
t AS (
  SELECT c.id, c.imp, c.entity, c.wave, c.factor,
    CASE WHEN c.ytotef IS NOT NULL AND p.agg_pay IS NOT NULL
      THEN greatest(0.0, 0.1 * p.agg_pay - 0.25 * c.ytotef) END AS transfer
  FROM clean c LEFT JOIN pay p USING (entity, wave, imp)),
m AS (
  SELECT entity, wave, imp,
    sum(factor * transfer) FILTER (WHERE transfer IS NOT NULL AND factor IS NOT NULL)
      / nullif(sum(factor) FILTER (WHERE transfer IS NOT NULL AND factor IS NOT NULL), 0) AS mean_transfer
  FROM t GROUP BY entity, wave, imp)
SELECT t.id, t.imp, t.entity, t.wave, t.transfer, m.mean_transfer
FROM t LEFT JOIN m USING (entity, wave, imp)"""

APPROX_WEALTH_PERCENTILES_SQL = f"""WITH {CLEAN_CTE},
pts AS (
  SELECT entity, wave, net_wealth AS x, sum(factor) AS w FROM clean
  WHERE net_wealth IS NOT NULL AND factor > 0 AND imp = 1 GROUP BY entity, wave, net_wealth),
cum AS (
  SELECT *, sum(w) OVER (PARTITION BY entity, wave ORDER BY x ROWS UNBOUNDED PRECEDING) AS cw,
    sum(w) OVER (PARTITION BY entity, wave) AS tw FROM pts),
ps(p) AS (VALUES (0.1), (0.25), (0.5), (0.75), (0.9), (0.99))
SELECT entity, wave, CAST(p AS DOUBLE) AS p, min(x) FILTER (WHERE cw >= p * tw) AS value
FROM cum CROSS JOIN ps GROUP BY entity, wave, p"""

POOLED_WEALTH_PERCENTILES_SQL = f"""WITH {CLEAN_CTE},
pts AS (
  SELECT entity, wave, imp, net_wealth AS x, sum(factor) AS w FROM clean
  WHERE net_wealth IS NOT NULL AND factor > 0 GROUP BY entity, wave, imp, net_wealth),
cum AS (
  SELECT *, sum(w) OVER (PARTITION BY entity, wave, imp ORDER BY x ROWS UNBOUNDED PRECEDING) AS cw,
    sum(w) OVER (PARTITION BY entity, wave, imp) AS tw FROM pts),
ps(p) AS (VALUES (0.1), (0.25), (0.5), (0.75), (0.9), (0.99)),
per_imp AS (
  SELECT entity, wave, imp, CAST(p AS DOUBLE) AS p, min(x) FILTER (WHERE cw >= p * tw) AS value
  FROM cum CROSS JOIN ps GROUP BY entity, wave, imp, p)
SELECT entity, wave, p, CAST(count(*) AS BIGINT) AS n_imp, avg(value) AS value
FROM per_imp GROUP BY entity, wave, p"""

SURVEY_WAVE_CHANGES_SQL = f"""
WITH t AS ({SURVEY_TARGETS_SQL}),
paired AS (
  SELECT entity, rule, wave, borrower_share, liquidity,
    lag(wave) OVER (PARTITION BY entity, rule ORDER BY wave) AS prev_wave,
    lag(borrower_share) OVER (PARTITION BY entity, rule ORDER BY wave) AS prev_borrower_share,
    lag(liquidity) OVER (PARTITION BY entity, rule ORDER BY wave) AS prev_liquidity
  FROM t)
SELECT entity, rule, prev_wave, wave, prev_borrower_share, borrower_share,
  borrower_share - prev_borrower_share AS borrower_share_change,
  prev_liquidity, liquidity, liquidity - prev_liquidity AS liquidity_change
FROM paired WHERE prev_wave IS NOT NULL
"""

SURVEY_TARGET_ERRORS_SQL = f"""WITH {CLEAN_CTE},
used AS (
  SELECT entity, wave, imp, 'borrower_share' AS target, factor AS f,
    CAST(borrower AS INTEGER) AS a, 1.0 AS b
  FROM flags WHERE keep_wealth AND factor > 0 AND net_liquid_assets IS NOT NULL
  UNION ALL
  SELECT entity, wave, imp, 'liquidity', factor, coalesce(net_liquid_assets, 0),
    coalesce(net_illiquid_assets, 0)
  FROM flags WHERE keep_wealth AND factor > 0),
ratios AS (
  SELECT entity, wave, imp, target, count(*) AS n, sum(f * b) AS base,
    sum(f * a) / nullif(sum(f * b), 0) AS r
  FROM used GROUP BY ALL),
per_imp AS (
  SELECT entity, wave, imp, target, r,
    any_value(n) / nullif(any_value(n) - 1, 0) * sum(pow(f * (a - r * b), 2)) / nullif(any_value(base * base), 0) AS u
  FROM used JOIN ratios USING (entity, wave, imp, target) GROUP BY entity, wave, imp, target, r),
pooled AS (
  SELECT entity, wave, target, count(*) AS n_imp,
    CASE WHEN count(r) = count(*) THEN avg(r) END AS estimate,
    CASE WHEN count(u) = count(*) THEN avg(u) END AS within,
    CASE WHEN count(r) = count(*) THEN var_samp(r) END AS between_imps
  FROM per_imp GROUP BY entity, wave, target)
SELECT entity, wave, target, n_imp, estimate, within, between_imps AS "between",
  sqrt(within + (1 + 1.0 / n_imp) * between_imps) AS se FROM pooled"""
