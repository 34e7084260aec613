"""Reference SQL (DuckDB dialect) for the annual panel and calibration table."""

from macrolake.plans.series_sql import PARSED_ROWS_CTE, PARSED_SERIES_ROWS_SQL
from macrolake.plans.shares_sql import TIDY_SHARES_CTE
from macrolake.plans.survey_sql import HOUSEHOLD_MOMENTS_SQL, PER_IMP_CTE

PANEL_CTE = PARSED_ROWS_CTE + """,
cap_cells AS (
  SELECT split_part(file_path, '/', 2) AS entity, * FROM sheet_cells
  WHERE file_path LIKE 'capital/%' AND sheet_idx IN (1, 2) AND row_num >= 9 AND col_num IN (1, 5)),
cap_latest AS (
  SELECT split_part(file_path, '/', 2) AS entity, max(file_path) AS file_path FROM sheet_cells
  WHERE file_path LIKE 'capital/%' GROUP BY 1),
cap_rows AS (
  SELECT c.entity, c.sheet_idx, c.row_num,
    max(CASE WHEN col_num = 1 THEN cell_text END) AS ytext,
    max(CASE WHEN col_num = 5 THEN cell_text END) AS vtext
  FROM cap_cells c JOIN cap_latest USING (entity, file_path)
  GROUP BY c.entity, c.sheet_idx, c.row_num),
cap_typed AS (
  SELECT entity, sheet_idx, row_num,
    CASE WHEN regexp_full_match(ytext, '\\s*([0-9]{4})(\\s*\\([^)]*\\))?\\s*')
         THEN CAST(regexp_extract(ytext, '^\\s*([0-9]{4})', 1) AS INTEGER) END AS year,
    CASE WHEN isfinite(TRY_CAST(trim(vtext) AS DOUBLE)) THEN TRY_CAST(trim(vtext) AS DOUBLE) END AS value
  FROM cap_rows),
cap_year AS (
  SELECT entity, sheet_idx, year, arg_max(value, row_num) AS value FROM cap_typed
  WHERE year IS NOT NULL AND year >= 1985 GROUP BY entity, sheet_idx, year),
capital AS (
  SELECT s.entity, s.year, s.value AS capital_stock, c.value AS capital_consumption
  FROM cap_year s JOIN cap_year c ON s.entity = c.entity AND s.year = c.year
  WHERE s.sheet_idx = 1 AND c.sheet_idx = 2),
latest_snap AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity),
flows AS (
  SELECT p.entity, year(p.date) AS year,
    sum(value) FILTER (WHERE series = 'pib') AS pib, sum(value) FILTER (WHERE series = 'ddi') AS ddi,
    sum(value) FILTER (WHERE series = 'xbs') AS xbs, sum(value) FILTER (WHERE series = 'ibs') AS ibs,
    sum(value) FILTER (WHERE series = 'cog') AS cog, count(*) FILTER (WHERE series = 'pib') AS nq
  FROM parsed p JOIN latest_snap USING (entity, snapshot)
  WHERE series IN ('pib', 'ddi', 'xbs', 'ibs', 'cog') GROUP BY p.entity, year(p.date)),
panel AS (
  SELECT c.entity, c.year, c.capital_stock, c.capital_consumption,
    CASE WHEN c.capital_stock <> 0 THEN c.capital_consumption / c.capital_stock END AS delta_annual,
    f.pib AS gdp_pib, coalesce(f.ddi, f.pib - coalesce(f.xbs, 0) + coalesce(f.ibs, 0)) AS gdp_ddi,
    f.cog AS gov_spending, CAST(coalesce(f.nq, 0) AS INTEGER) AS n_quarters
  FROM capital c LEFT JOIN flows f USING (entity, year))
"""

ANNUAL_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

ANNUAL_PANEL_SUMMARY_SQL = f"""WITH {PANEL_CTE},
long AS (
  SELECT entity, 'capital_stock' AS column_name, capital_stock AS v FROM panel
  UNION ALL SELECT entity, 'capital_consumption', capital_consumption FROM panel
  UNION ALL SELECT entity, 'delta_annual', delta_annual FROM panel
  UNION ALL SELECT entity, 'gdp_pib', gdp_pib FROM panel
  UNION ALL SELECT entity, 'gdp_ddi', gdp_ddi FROM panel
  UNION ALL SELECT entity, 'gov_spending', gov_spending FROM panel)
SELECT entity, column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, avg(v) AS mean, max(v) AS max,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_missing
FROM long GROUP BY entity, column_name"""

CALIBRATION_TABLE_SQL = f"""WITH {PANEL_CTE}, {TIDY_SHARES_CTE}, {PER_IMP_CTE},
latest_wave AS (SELECT entity, max(wave) AS wave FROM clean GROUP BY entity),
pooled AS (
  SELECT w.entity,
    CASE WHEN count(borrower_share) = count(*) THEN avg(borrower_share) END AS fb,
    CASE WHEN count(liquidity) = count(*) THEN avg(liquidity) END AS bk
  FROM per_wealth2 w JOIN latest_wave USING (entity, wave) GROUP BY w.entity),
macro AS (
  SELECT entity,
    avg(CASE WHEN gdp_ddi <> 0 AND isfinite(4 * capital_stock / gdp_ddi) THEN 4 * capital_stock / gdp_ddi END) AS ky,
    avg(CASE WHEN isfinite(delta_annual) THEN delta_annual END) / 4 AS delta,
    avg(CASE WHEN gdp_ddi <> 0 AND isfinite(gov_spending / gdp_ddi) THEN gov_spending / gdp_ddi END) AS gy
  FROM panel GROUP BY entity),
t10 AS (
  SELECT entity, avg(share) AS t10w FROM shares
  WHERE percentile = 'p90p100' AND variable = 'shweal' AND year BETWEEN 2000 AND 2019 GROUP BY entity),
ents AS (
  SELECT entity FROM panel UNION SELECT entity FROM shares UNION SELECT entity FROM survey_raw),
vals AS (
  SELECT e.entity, m.moment,
    CASE m.moment WHEN 'K/Y' THEN macro.ky WHEN 'delta' THEN macro.delta WHEN 'G/Y' THEN macro.gy
      WHEN 'T10W' THEN t10.t10w WHEN 'Frac Borrowers' THEN pooled.fb WHEN 'B/K' THEN pooled.bk END AS value
  FROM ents e
  CROSS JOIN (VALUES ('K/Y'), ('delta'), ('G/Y'), ('T10W'), ('Frac Borrowers'), ('B/K')) m(moment)
  LEFT JOIN macro USING (entity) LEFT JOIN t10 USING (entity) LEFT JOIN pooled USING (entity))
SELECT entity, moment, value,
  CASE WHEN value IS NULL THEN 'TBD' ELSE printf('%.3f', round(value, 3)) END AS display
FROM vals"""

YEARLY_FLOWS_SQL = f"""WITH {PANEL_CTE}
SELECT entity, year, pib AS gdp_pib, coalesce(ddi, pib - coalesce(xbs, 0) + coalesce(ibs, 0)) AS gdp_ddi,
  cog AS gov_spending, nq AS n_quarters
FROM flows"""

CALIBRATION_REPORT_SQL = f"""WITH moments AS ({CALIBRATION_TABLE_SQL}),
income AS (SELECT pow(0.931, 0.25) AS r),
parameters(position, parameter, fixed, status, target_moment) AS (
  SELECT 1, 'rho_h', r, 'fixed', NULL FROM income
  UNION ALL SELECT 2, 'sigma_h', sqrt(0.0395 / (1 + pow(r, 2) + pow(r, 4) + pow(r, 6))), 'fixed', NULL FROM income
  UNION ALL VALUES (3, 'iota', 0.063, 'fixed', NULL), (4, 'zeta', NULL, 'calibrated', 'T10W'),
    (5, 'lambda', NULL, 'calibrated', 'B/K'), (6, 'R_bar', NULL, 'calibrated', 'Frac Borrowers'),
    (7, 'q_II', NULL, 'missing', NULL), (8, 'beta', NULL, 'calibrated', 'K/Y'), (9, 'xi', 4, 'fixed', NULL),
    (10, 'gamma', 2, 'fixed', NULL), (11, 'alpha', NULL, 'missing', NULL), (12, 'delta_0', NULL, 'computed', NULL),
    (13, 'eta', 11, 'fixed', NULL), (14, 'zeta_w', 11, 'fixed', NULL), (15, 'tau_L', NULL, 'missing', 'G/Y'),
    (16, 'tau_P', 0, 'fixed', NULL), (17, 'R_B', 1, 'fixed', NULL), (18, 'pi', 1, 'fixed', NULL)),
filled AS (
  SELECT e.entity, p.position, p.parameter, p.status, p.target_moment, t.value AS target_value,
    CASE WHEN p.parameter = 'delta_0' THEN d.value ELSE CAST(p.fixed AS DOUBLE) END AS value
  FROM (SELECT DISTINCT entity FROM moments) e CROSS JOIN parameters p
  LEFT JOIN moments t ON t.entity = e.entity AND t.moment = p.target_moment
  LEFT JOIN moments d ON d.entity = e.entity AND d.moment = 'delta')
SELECT entity, position, parameter, value,
  CASE WHEN status = 'calibrated' THEN '[calib]' WHEN value IS NULL THEN 'TBD'
       WHEN parameter = 'delta_0' THEN printf('%.4f', round(value, 4))
       ELSE printf('%.3f', round(value, 3)) END AS display,
  status, target_moment, target_value
FROM filled"""

MOMENT_TABLE_SQL = f"""WITH of_households AS ({HOUSEHOLD_MOMENTS_SQL}), yearly AS ({ANNUAL_PANEL_SQL}),
parsed_rows AS ({PARSED_SERIES_ROWS_SQL}),
newest AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity),
debt AS (
  SELECT entity, year(date) AS wave, arg_max(value, date) / 100 AS value
  FROM parsed_rows JOIN newest USING (entity, snapshot) WHERE series = 'd_to_gdp' GROUP BY entity, year(date)),
waves AS (SELECT DISTINCT entity, wave FROM of_households),
every AS (
  SELECT entity, wave, moment, value FROM of_households
  UNION ALL SELECT w.entity, w.wave, 'K/Y', capital_stock / nullif(gdp_ddi, 0)
  FROM waves w LEFT JOIN yearly y ON y.entity = w.entity AND y.year = w.wave
  UNION ALL SELECT w.entity, w.wave, 'G/Y', gov_spending / nullif(gdp_ddi, 0)
  FROM waves w LEFT JOIN yearly y ON y.entity = w.entity AND y.year = w.wave
  UNION ALL SELECT w.entity, w.wave, 'Debt/Y', d.value FROM waves w LEFT JOIN debt d USING (entity, wave))
SELECT entity, wave, e.moment, value, target, value / nullif(target, 0) - 1 AS rel_gap
FROM every e LEFT JOIN targets t ON t.moment = e.moment"""
