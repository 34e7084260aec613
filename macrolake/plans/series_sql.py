"""Reference SQL (DuckDB dialect) stating what the series jobs return.

Each constant is a self-contained query over views named after the landing
tables.  The test suite runs them in DuckDB and compares the answers with the
Spark jobs in ``macrolake.plans.series``; they are specifications, not an
execution path.
"""

# Clean observations: usable payloads, one payload per (entity, snapshot, series),
# element rules, and the last listing of a repeated date.
PARSED_ROWS_CTE = """
dedup AS (
  SELECT DISTINCT payload_id, entity, snapshot, series, series_id, requested_at,
         landed_at, http_status, body
  FROM payloads),
usable AS (
  SELECT * FROM dedup
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.Series.Obs') = 'ARRAY'),
elems AS (
  SELECT u.payload_id, u.entity, u.snapshot, u.series, u.series_id, u.landed_at,
         CAST(e.key AS INTEGER) AS pos,
         CAST(try_strptime(e.value ->> 'indexDateString', '%d-%m-%Y') AS DATE) AS date,
         TRY_CAST(trim(e.value ->> 'value') AS DOUBLE) AS value,
         e.value ->> 'statusCode' AS status
  FROM usable u, json_each(u.body, '$.Series.Obs') e),
kept AS (
  SELECT * FROM elems
  WHERE status = 'OK' AND date IS NOT NULL AND value IS NOT NULL AND isfinite(value)),
chosen AS (
  SELECT payload_id FROM (
    SELECT payload_id, row_number() OVER (
      PARTITION BY entity, snapshot, series ORDER BY landed_at DESC, payload_id DESC) AS rn
    FROM usable) WHERE rn = 1),
parsed AS (
  SELECT entity, snapshot, series, series_id, date, value, 'OK' AS status FROM (
    SELECT k.*, row_number() OVER (PARTITION BY k.payload_id, k.date ORDER BY k.pos DESC) AS rn
    FROM kept k JOIN chosen c USING (payload_id)) WHERE rn = 1)
"""

PARSED_SERIES_ROWS_SQL = f"WITH {PARSED_ROWS_CTE} SELECT * FROM parsed"

PAYLOAD_STATUS_SQL = f"""
WITH {PARSED_ROWS_CTE},
counts AS (
  SELECT payload_id, count(*) AS n, min(date) AS f, max(date) AS l FROM kept GROUP BY payload_id)
SELECT DISTINCT d.payload_id, d.entity, d.snapshot, d.series, d.http_status,
  CASE WHEN d.http_status <> 200 THEN 'http_error'
       WHEN d.body IS NULL OR d.body = '' THEN 'no_body'
       WHEN NOT json_valid(d.body) THEN 'malformed'
       WHEN json_type(d.body, '$.Series.Obs') IS DISTINCT FROM 'ARRAY'
            OR json_array_length(d.body, '$.Series.Obs') = 0 THEN 'no_observations'
       WHEN coalesce(c.n, 0) = 0 THEN 'no_valid_observations'
       ELSE 'ok' END AS reason,
  CAST(CASE WHEN d.http_status = 200 THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS n_obs,
  CASE WHEN d.http_status = 200 THEN c.f END AS first_date,
  CASE WHEN d.http_status = 200 THEN c.l END AS last_date
FROM dedup d LEFT JOIN counts c USING (payload_id)
"""

LATEST_SNAPSHOTS_SQL = """
WITH latest AS (
  SELECT entity, max(snapshot) AS latest_snapshot, count(DISTINCT snapshot) AS n_snapshots
  FROM payloads GROUP BY entity)
SELECT l.entity, l.latest_snapshot, CAST(l.n_snapshots AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT p.payload_id) AS BIGINT) AS n_payloads,
       CAST(count(DISTINCT CASE WHEN p.http_status = 200 THEN p.payload_id END) AS BIGINT) AS n_ok
FROM latest l JOIN payloads p ON p.entity = l.entity AND p.snapshot = l.latest_snapshot
GROUP BY l.entity, l.latest_snapshot, l.n_snapshots
"""

LATE_PAYLOAD_REPORT_SQL = """
WITH per_id AS (
  SELECT payload_id, any_value(entity) AS entity, any_value(snapshot) AS snapshot,
         any_value(series) AS series, min(requested_at) AS requested_at,
         min(landed_at) AS landed_at, count(*) AS n_copies
  FROM payloads GROUP BY payload_id),
d AS (
  SELECT *, epoch_us(landed_at) - epoch_us(requested_at) AS delay_us FROM per_id)
SELECT payload_id, entity, snapshot, series,
       CAST(trunc(delay_us / 1000000.0) AS BIGINT) AS delay_seconds,
       CAST(n_copies AS BIGINT) AS n_copies, delay_us > 3600000000 AS is_late
FROM d WHERE delay_us > 3600000000 OR n_copies > 1
"""

SERIES_COVERAGE_SQL = f"""
WITH {PARSED_ROWS_CTE},
latest AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity)
SELECT p.entity, p.snapshot, p.series, CAST(count(*) AS BIGINT) AS n_obs,
       min(p.date) AS first_date, max(p.date) AS last_date
FROM parsed p JOIN latest l USING (entity, snapshot)
GROUP BY p.entity, p.snapshot, p.series
"""

MISSING_REQUIRED_SERIES_SQL = f"""
WITH {PARSED_ROWS_CTE},
req(series) AS (VALUES ('pib'), ('cpr'), ('cog'), ('fbkf'), ('vax'), ('xbs'), ('ibs'),
  ('deflator'), ('hours_worked'), ('wage_index'), ('interbank_rate_1d'), ('population')),
requested AS (SELECT DISTINCT entity, snapshot, series FROM payloads),
received AS (SELECT DISTINCT entity, snapshot, series FROM parsed),
groups AS (SELECT DISTINCT entity, snapshot FROM payloads),
skipped AS (
  SELECT entity, snapshot, string_agg(series, ',' ORDER BY series) AS s
  FROM (SELECT * FROM requested EXCEPT SELECT * FROM received) GROUP BY entity, snapshot),
missing AS (
  SELECT g.entity, g.snapshot, string_agg(r.series, ',' ORDER BY r.series) AS s
  FROM groups g CROSS JOIN req r
  WHERE NOT EXISTS (SELECT 1 FROM received x WHERE x.entity = g.entity
                    AND x.snapshot = g.snapshot AND x.series = r.series)
  GROUP BY g.entity, g.snapshot)
SELECT g.entity, g.snapshot,
  (SELECT CAST(count(*) AS BIGINT) FROM requested q WHERE q.entity = g.entity AND q.snapshot = g.snapshot) AS n_requested,
  (SELECT CAST(count(*) AS BIGINT) FROM received q WHERE q.entity = g.entity AND q.snapshot = g.snapshot) AS n_received,
  coalesce(sk.s, '') AS skipped, coalesce(m.s, '') AS missing_required,
  coalesce(m.s, '') = '' AS complete
FROM groups g LEFT JOIN skipped sk USING (entity, snapshot) LEFT JOIN missing m USING (entity, snapshot)
"""

GDP_IDENTITY_CHECK_SQL = f"""
WITH {PARSED_ROWS_CTE},
wide AS (
  SELECT entity, snapshot, date,
    max(CASE WHEN series = 'pib' THEN value END) AS pib,
    max(CASE WHEN series = 'cpr' THEN value END) AS cpr,
    max(CASE WHEN series = 'cog' THEN value END) AS cog,
    max(CASE WHEN series = 'fbkf' THEN value END) AS fbkf,
    max(CASE WHEN series = 'vax' THEN value END) AS vax,
    max(CASE WHEN series = 'xbs' THEN value END) AS xbs,
    max(CASE WHEN series = 'ibs' THEN value END) AS ibs
  FROM parsed WHERE series IN ('pib', 'cpr', 'cog', 'fbkf', 'vax', 'xbs', 'ibs')
  GROUP BY entity, snapshot, date),
res AS (SELECT *, pib - (cpr + cog + fbkf + vax + xbs - ibs) AS r FROM wide),
full_groups AS (
  SELECT entity, snapshot FROM parsed
  WHERE series IN ('pib', 'cpr', 'cog', 'fbkf', 'vax', 'xbs', 'ibs')
  GROUP BY entity, snapshot HAVING count(DISTINCT series) = 7)
SELECT entity, snapshot, CAST(count(r) AS BIGINT) AS n_dates, max(abs(r)) AS max_abs_residual,
  arg_min(date, (-abs(r), date)) FILTER (WHERE r IS NOT NULL) AS date_of_max,
  max(CASE WHEN pib <> 0 THEN abs(r) / abs(pib) END) AS max_rel_residual
FROM res JOIN full_groups USING (entity, snapshot)
GROUP BY entity, snapshot
"""

GDP_IDENTITY_BY_DATE_SQL = f"""
WITH {PARSED_ROWS_CTE}
SELECT entity, snapshot, date,
  max(CASE WHEN series = 'pib' THEN value END) AS pib,
  max(CASE WHEN series = 'cpr' THEN value END) AS cpr,
  max(CASE WHEN series = 'cog' THEN value END) AS cog,
  max(CASE WHEN series = 'fbkf' THEN value END) AS fbkf,
  max(CASE WHEN series = 'vax' THEN value END) AS vax,
  max(CASE WHEN series = 'xbs' THEN value END) AS xbs,
  max(CASE WHEN series = 'ibs' THEN value END) AS ibs,
  max(CASE WHEN series = 'pib' THEN value END) - (max(CASE WHEN series = 'cpr' THEN value END)
    + max(CASE WHEN series = 'cog' THEN value END) + max(CASE WHEN series = 'fbkf' THEN value END)
    + max(CASE WHEN series = 'vax' THEN value END) + max(CASE WHEN series = 'xbs' THEN value END)
    - max(CASE WHEN series = 'ibs' THEN value END)) AS residual
FROM parsed WHERE series IN ('pib', 'cpr', 'cog', 'fbkf', 'vax', 'xbs', 'ibs')
GROUP BY entity, snapshot, date
"""

ACCOUNTING_IDENTITY_CHECK_SQL = f"""
WITH {PARSED_ROWS_CTE},
parts(identity, series, sign) AS (VALUES
  ('pib', 'pib', 1), ('pib', 'ddi', -1), ('pib', 'xbs', -1), ('pib', 'ibs', 1),
  ('ddi', 'ddi', 1), ('ddi', 'cto', -1), ('ddi', 'fbkf', -1), ('ddi', 'vax', -1),
  ('cto', 'cto', 1), ('cto', 'cpr', -1), ('cto', 'cog', -1),
  ('cpr', 'cpr', 1), ('cpr', 'cdu', -1), ('cpr', 'cnd', -1), ('cpr', 'cse', -1),
  ('fbkf', 'fbkf', 1), ('fbkf', 'fbkf_const', -1), ('fbkf', 'fbkf_maq', -1),
  ('xbs', 'xbs', 1), ('xbs', 'xbi', -1), ('xbs', 'xse', -1),
  ('xbi', 'xbi', 1), ('xbi', 'xap', -1), ('xbi', 'xmi', -1), ('xbi', 'xin', -1),
  ('ibs', 'ibs', 1), ('ibs', 'ibi', -1), ('ibs', 'ise', -1),
  ('ibi', 'ibi', 1), ('ibi', 'iap', -1), ('ibi', 'imi', -1), ('ibi', 'iin', -1)),
needed AS (
  SELECT entity, snapshot, identity, series, sign
  FROM (SELECT DISTINCT entity, snapshot FROM parsed), parts),
missing AS (
  SELECT n.entity, n.snapshot, identity,
    coalesce(string_agg(n.series, ',' ORDER BY n.series) FILTER (WHERE h.series IS NULL), '')
      AS missing_series
  FROM needed n LEFT JOIN (SELECT DISTINCT entity, snapshot, series FROM parsed) h
    ON n.entity IS NOT DISTINCT FROM h.entity AND n.snapshot IS NOT DISTINCT FROM h.snapshot
      AND n.series = h.series
  GROUP BY ALL),
residuals AS (
  SELECT entity, snapshot, identity, date, abs(round(sum(sign * value), 6)) AS r,
    max(CASE WHEN series = identity THEN abs(value) END) AS size
  FROM parsed JOIN parts USING (series)
  GROUP BY entity, snapshot, identity, date
  HAVING count(*) = (SELECT count(*) FROM parts p WHERE p.identity = parts.identity)),
worst AS (
  SELECT entity, snapshot, identity, count(*) AS n_dates, max(r) AS max_abs_residual,
    arg_min(date, (-r, date)) AS date_of_max, max(r / nullif(size, 0)) AS max_rel_residual
  FROM residuals GROUP BY ALL)
SELECT m.entity, m.snapshot, m.identity, missing_series,
  CAST(coalesce(n_dates, 0) AS BIGINT) AS n_dates, max_abs_residual, date_of_max, max_rel_residual
FROM missing m LEFT JOIN worst w
  ON m.entity IS NOT DISTINCT FROM w.entity AND m.snapshot IS NOT DISTINCT FROM w.snapshot
    AND m.identity = w.identity
"""

IDENTITY_RESIDUAL_REVISIONS_SQL = f"""
WITH residuals AS (
  SELECT entity, snapshot, date, round(residual, 6) AS residual
  FROM ({GDP_IDENTITY_BY_DATE_SQL}) WHERE residual IS NOT NULL),
pulls AS (
  SELECT entity, snapshot, lag(snapshot) OVER (PARTITION BY entity ORDER BY snapshot) AS prev_snapshot
  FROM (SELECT DISTINCT entity, snapshot FROM residuals))
SELECT r.entity, r.date, p.prev_snapshot, r.snapshot, b.residual AS prev_residual, r.residual,
  r.residual - b.residual AS change
FROM residuals r JOIN pulls p USING (entity, snapshot)
JOIN residuals b ON b.entity = r.entity AND b.snapshot = p.prev_snapshot AND b.date = r.date
WHERE r.residual <> b.residual
"""

DUPLICATE_SERIES_KEYS_SQL = f"""
WITH {PARSED_ROWS_CTE}
SELECT entity, snapshot, series, date, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT payload_id) AS BIGINT) AS n_payloads,
  CAST(count(DISTINCT value) AS BIGINT) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM kept GROUP BY entity, snapshot, series, date HAVING count(*) > 1
"""

MERGE_SERIES_VINTAGES_SQL = f"""
WITH {PARSED_ROWS_CTE}
SELECT entity, series, date,
  arg_max(value, snapshot) AS value, arg_max(series_id, snapshot) AS series_id,
  arg_max(status, snapshot) AS status, max(snapshot) AS snapshot,
  min(snapshot) AS first_snapshot, CAST(count(DISTINCT snapshot) AS BIGINT) AS n_vintages
FROM parsed GROUP BY entity, series, date
"""

SERIES_REVISIONS_SQL = f"""
WITH {PARSED_ROWS_CTE},
held AS (
  SELECT entity, series, snapshot,
    lag(snapshot) OVER (PARTITION BY entity, series ORDER BY snapshot) AS prev_snapshot
  FROM (SELECT DISTINCT entity, series, snapshot FROM parsed))
SELECT c.entity, c.series, c.date, h.prev_snapshot, c.snapshot, p.value AS prev_value, c.value,
  CASE WHEN p.value <> 0 THEN c.value / p.value - 1 END AS rel_change
FROM parsed c
JOIN held h ON h.entity = c.entity AND h.series = c.series AND h.snapshot = c.snapshot
JOIN parsed p ON p.entity = c.entity AND p.series = c.series AND p.date = c.date
  AND p.snapshot = h.prev_snapshot
WHERE c.value <> p.value
"""

MONTHLY_TO_QUARTERLY_SQL = f"""
WITH {PARSED_ROWS_CTE},
latest AS (SELECT entity, max(snapshot) AS snapshot FROM payloads GROUP BY entity)
SELECT p.entity, p.series, CAST(date_trunc('quarter', p.date) AS DATE) AS quarter,
  avg(p.value) AS value, CAST(count(*) AS BIGINT) AS n_months
FROM parsed p JOIN latest l USING (entity, snapshot)
WHERE p.series IN ('hours_worked', 'wage_index', 'interbank_rate_1d')
GROUP BY p.entity, p.series, quarter
"""

CURRENT_SERIES_WIDE_SQL = f"""
WITH {PARSED_ROWS_CTE},
cur AS (
  SELECT entity, series, date, arg_max(value, snapshot) AS value
  FROM parsed GROUP BY entity, series, date)
SELECT entity, date AS quarter,
  max(value) FILTER (WHERE series = 'pib') AS pib,
  max(value) FILTER (WHERE series = 'ddi') AS ddi,
  max(value) FILTER (WHERE series = 'cto') AS cto,
  max(value) FILTER (WHERE series = 'cpr') AS cpr,
  max(value) FILTER (WHERE series = 'cdu') AS cdu,
  max(value) FILTER (WHERE series = 'cnd') AS cnd,
  max(value) FILTER (WHERE series = 'cse') AS cse,
  max(value) FILTER (WHERE series = 'cog') AS cog,
  max(value) FILTER (WHERE series = 'fbkf') AS fbkf,
  max(value) FILTER (WHERE series = 'fbkf_const') AS fbkf_const,
  max(value) FILTER (WHERE series = 'fbkf_maq') AS fbkf_maq,
  max(value) FILTER (WHERE series = 'vax') AS vax,
  max(value) FILTER (WHERE series = 'xbs') AS xbs,
  max(value) FILTER (WHERE series = 'xbi') AS xbi,
  max(value) FILTER (WHERE series = 'xap') AS xap,
  max(value) FILTER (WHERE series = 'xmi') AS xmi,
  max(value) FILTER (WHERE series = 'xin') AS xin,
  max(value) FILTER (WHERE series = 'xse') AS xse,
  max(value) FILTER (WHERE series = 'ibs') AS ibs,
  max(value) FILTER (WHERE series = 'ibi') AS ibi,
  max(value) FILTER (WHERE series = 'iap') AS iap,
  max(value) FILTER (WHERE series = 'imi') AS imi,
  max(value) FILTER (WHERE series = 'iin') AS iin,
  max(value) FILTER (WHERE series = 'ise') AS ise,
  max(value) FILTER (WHERE series = 'deflator') AS deflator
FROM cur
WHERE series IN ('pib', 'ddi', 'cto', 'cpr', 'cdu', 'cnd', 'cse', 'cog', 'fbkf', 'fbkf_const', 'fbkf_maq', 'vax', 'xbs', 'xbi', 'xap', 'xmi', 'xin', 'xse', 'ibs', 'ibi', 'iap', 'imi', 'iin', 'ise', 'deflator') AND date = date_trunc('quarter', date)
GROUP BY entity, date
"""

REVISION_SUMMARY_SQL = f"""
SELECT entity, series, CAST(count(*) AS BIGINT) AS n_revisions,
  CAST(count(DISTINCT date) AS BIGINT) AS n_dates_revised,
  avg(abs(rel_change)) AS mean_abs_rel_change, max(abs(rel_change)) AS max_abs_rel_change,
  max(snapshot) AS last_revising_snapshot
FROM ({SERIES_REVISIONS_SQL}) r
GROUP BY entity, series
"""

PAYLOAD_LATENCY_BY_ENTITY_SQL = """
WITH per_id AS (
  SELECT payload_id, any_value(entity) AS entity, any_value(snapshot) AS snapshot,
    count(*) AS n_rows,
    date_diff('microsecond', min(requested_at), min(landed_at)) / 1e6 AS delay
  FROM payloads GROUP BY payload_id)
SELECT entity, snapshot, CAST(count(*) AS BIGINT) AS n_payloads,
  CAST(count(*) FILTER (WHERE n_rows > 1) AS BIGINT) AS n_redelivered,
  CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS n_late,
  quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.9) AS p90_delay,
  max(delay) AS max_delay
FROM per_id GROUP BY entity, snapshot
"""
