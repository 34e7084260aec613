"""Reference SQL (DuckDB dialect) for the model-output jobs."""

RESP_CTE = """
resp AS (
  SELECT run, shock, variable, horizon, coalesce(avg(response), 0) AS response
  FROM (SELECT DISTINCT * FROM responses) GROUP BY run, shock, variable, horizon),
resp_raw AS (
  SELECT run, shock, variable, horizon, avg(response) AS response
  FROM (SELECT DISTINCT * FROM responses) GROUP BY run, shock, variable, horizon),
sh AS (
  SELECT run, shock, t, coalesce(avg(innovation), 0) AS innovation
  FROM (SELECT DISTINCT * FROM shocks) GROUP BY run, shock, t)
"""

VD_CTE = RESP_CTE + """,
cum AS (
  SELECT run, variable, horizon, shock, sum(response * response) OVER (
    PARTITION BY run, shock, variable ORDER BY horizon ROWS UNBOUNDED PRECEDING) AS c
  FROM resp),
vd AS (
  SELECT run, variable, horizon, shock,
    CASE WHEN sum(c) OVER (PARTITION BY run, variable, horizon) <> 0
         THEN c / sum(c) OVER (PARTITION BY run, variable, horizon) END AS share
  FROM cum)
"""

VARIANCE_DECOMPOSITION_SQL = f"WITH {VD_CTE} SELECT * FROM vd"

BAND_VARIANCE_SQL = f"""WITH {RESP_CTE},
freqs AS (
  SELECT pi() * k / 128 AS w FROM range(129) t(k)
  WHERE pi() * k / 128 >= 2 * pi() / 32 AND pi() * k / 128 <= 2 * pi() / 6),
per_freq AS (
  SELECT run, shock, variable, f.w,
    pow(sum(response * cos(f.w * horizon)), 2) + pow(sum(response * sin(f.w * horizon)), 2) AS p
  FROM resp, freqs f GROUP BY run, shock, variable, f.w),
bp AS (SELECT run, shock, variable, sum(p) AS band_power FROM per_freq GROUP BY run, shock, variable)
SELECT run, variable, shock, band_power,
  CASE WHEN sum(band_power) OVER (PARTITION BY run, variable) <> 0
       THEN band_power / sum(band_power) OVER (PARTITION BY run, variable) END AS share
FROM bp"""

HD_CTE = RESP_CTE + """,
hd AS (
  SELECT s.run, s.shock, r.variable, s.t,
    sum(CASE WHEN r.horizon <= s.t - 1 THEN r.response * coalesce(s2.innovation, 0) ELSE 0 END)
      AS contribution
  FROM sh s JOIN resp r ON r.run = s.run AND r.shock = s.shock
  LEFT JOIN sh s2 ON s2.run = s.run AND s2.shock = s.shock AND s2.t = s.t - r.horizon
  GROUP BY s.run, s.shock, r.variable, s.t)
"""

HISTORICAL_DECOMPOSITION_SQL = f"WITH {HD_CTE} SELECT * FROM hd"

CATEGORY_VARIANCE_SHARES_SQL = f"""WITH {VD_CTE}
SELECT v.run, v.variable, v.horizon, coalesce(c.category, 'Other') AS category,
  CASE WHEN count(v.share) = count(*) THEN sum(v.share) END AS share
FROM vd v LEFT JOIN shock_categories c USING (shock)
GROUP BY v.run, v.variable, v.horizon, coalesce(c.category, 'Other')"""

HISTORICAL_CONTRIBUTIONS_BY_CATEGORY_SQL = f"""WITH {HD_CTE},
bc AS (
  SELECT h.run, h.variable, h.t, coalesce(c.category, 'Other') AS category,
    sum(h.contribution) AS contribution
  FROM hd h LEFT JOIN shock_categories c USING (shock)
  GROUP BY h.run, h.variable, h.t, coalesce(c.category, 'Other'))
SELECT * FROM bc
UNION ALL
SELECT run, variable, t, 'All', sum(contribution) FROM bc GROUP BY run, variable, t"""

COMPARE_RUNS_SQL = f"""WITH {RESP_CTE},
sel AS (SELECT * FROM resp_raw WHERE shock IN ('Rshock', 'Gshock') AND variable IN ('Ygrowth', 'π')),
base AS (SELECT * FROM sel WHERE run = (SELECT min(run) FROM sel))
SELECT s.run, s.shock, s.variable, s.horizon, s.response AS value, b.response AS baseline_value,
  s.response - b.response AS diff
FROM sel s JOIN base b USING (shock, variable, horizon)
WHERE s.run <> (SELECT min(run) FROM sel)"""

POSTERIOR_IRF_BANDS_SQL = f"""WITH {RESP_CTE}
SELECT shock, variable, horizon, CAST(count(*) AS BIGINT) AS n_runs, avg(response) AS mean,
  quantile_cont(response, 0.05) AS p05, quantile_cont(response, 0.5) AS p50,
  quantile_cont(response, 0.95) AS p95
FROM resp_raw WHERE response IS NOT NULL GROUP BY shock, variable, horizon"""

POSTERIOR_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT chain, draw, param, param_value FROM draws),
vec AS (
  SELECT chain, draw, string_agg(param || '=' || CAST(param_value AS VARCHAR), ';'
    ORDER BY param, param_value) AS v
  FROM d GROUP BY chain, draw),
acc AS (
  SELECT a.chain, avg(CASE WHEN a.v <> b.v THEN 1.0 ELSE 0.0 END) AS acceptance_rate
  FROM vec a JOIN vec b ON a.chain = b.chain AND a.draw = b.draw + 1
  WHERE a.draw > 100 GROUP BY a.chain)
SELECT d.chain, d.param AS parameter, CAST(count(*) AS BIGINT) AS n_draws, avg(param_value) AS mean,
  stddev_samp(param_value) AS sd, quantile_cont(param_value, 0.05) AS p05,
  quantile_cont(param_value, 0.5) AS p50, quantile_cont(param_value, 0.95) AS p95,
  any_value(acc.acceptance_rate) AS acceptance_rate
FROM d LEFT JOIN acc USING (chain) WHERE d.draw > 100 GROUP BY d.chain, d.param"""

RANK_CALIBRATION_RUNS_SQL = """
WITH m AS (SELECT run, moment, avg(moment_value) AS value FROM moments GROUP BY run, moment),
j AS (SELECT m.*, t.target FROM m JOIN targets t USING (moment)),
k AS (SELECT count(DISTINCT moment) AS k FROM j),
per AS (
  SELECT run, count(value) AS n_moments,
    sum(pow((value - target) / nullif(target, 0), 2)) AS score
  FROM j GROUP BY run),
ok AS (SELECT * FROM per WHERE n_moments = (SELECT k FROM k) AND score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY score, run) AS INTEGER) AS rank, run, score,
  CAST(n_moments AS INTEGER) AS n_moments
FROM ok ORDER BY score, run LIMIT 10"""

ASCII_VARIABLE_LABELS_SQL = """
WITH names AS (
  SELECT DISTINCT 'variable' AS kind, variable AS name FROM responses WHERE variable IS NOT NULL
  UNION SELECT DISTINCT 'shock', shock FROM responses WHERE shock IS NOT NULL
  UNION SELECT DISTINCT 'parameter', param FROM draws WHERE param IS NOT NULL)
SELECT kind, name, replace(replace(replace(replace(replace(name, 'τ', 'tau'), 'σ', 'sigma'),
  'π', 'pi'), 'μ', 'mu'), 'ρ', 'rho') AS ascii_name FROM names"""

CHAIN_CONVERGENCE_SQL = """
WITH chains AS (
  SELECT param, chain, count(*) AS n, avg(param_value) AS m, var_samp(param_value) AS v
  FROM (SELECT DISTINCT * FROM draws)
  WHERE draw > 100 AND param_value IS NOT NULL
  GROUP BY param, chain HAVING count(*) > 1)
SELECT param AS parameter, count(*) AS n_chains, avg(m) AS mean, sqrt(avg(v)) AS within_sd,
  sqrt(var_samp(m)) AS between_sd,
  CASE WHEN avg(v) > 0 THEN sqrt(((min(n) - 1) / min(n) * avg(v) + var_samp(m)) / avg(v)) END AS r_hat
FROM chains GROUP BY param
"""
