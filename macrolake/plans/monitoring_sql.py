"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from macrolake.plans.series_sql import PARSED_SERIES_ROWS_SQL

NEXT_PULL_PLAN_SQL = f"""WITH parsed_rows AS ({PARSED_SERIES_ROWS_SQL}),
newest_catalogue AS (SELECT frequency, max(snapshot) AS snapshot FROM catalog_payloads GROUP BY frequency),
listed AS (
  SELECT e.value ->> 'seriesId' AS series_id,
    max(CAST(try_strptime(e.value ->> 'lastObservation', '%d-%m-%Y') AS DATE)) AS last_listed
  FROM catalog_payloads c JOIN newest_catalogue USING (frequency, snapshot), json_each(c.body, '$.SeriesInfos') e
  WHERE json_valid(c.body) AND json_type(c.body, '$.SeriesInfos') = 'ARRAY' GROUP BY 1),
requested AS (
  SELECT entity, series, arg_max(series_id, (landed_at, payload_id)) AS series_id
  FROM payloads GROUP BY entity, series),
newest AS (SELECT entity, max(snapshot) AS newest FROM payloads GROUP BY entity),
held AS (SELECT entity, series, max(date) AS last_held, max(snapshot) AS last_pull FROM parsed_rows GROUP BY 1, 2),
plan AS (
  SELECT r.entity, r.series, r.series_id, last_held, last_listed,
    CASE WHEN l.series_id IS NULL THEN 'unlisted' WHEN last_held IS NULL THEN 'never_received'
         WHEN last_pull <> newest THEN 'missing' WHEN last_listed > last_held THEN 'outdated'
         ELSE 'current' END AS reason
  FROM requested r JOIN newest USING (entity) LEFT JOIN held USING (entity, series)
  LEFT JOIN listed l ON l.series_id = r.series_id)
SELECT *, reason IN ('never_received', 'missing', 'outdated') AS request FROM plan"""
