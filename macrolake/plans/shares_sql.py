"""Reference SQL (DuckDB dialect) for the inequality-share jobs."""

TIDY_SHARES_CTE = """
latest AS (
  SELECT split_part(file_path, '/', 2) AS entity, max(file_path) AS file_path
  FROM share_lines GROUP BY 1),
fields AS (
  SELECT l.entity, s.line_no,
    regexp_replace(trim(split_part(s.line, ';', 1)), '^"(.*)"$', '\\1') AS percentile,
    regexp_replace(trim(split_part(s.line, ';', 2)), '^"(.*)"$', '\\1') AS y,
    regexp_replace(trim(split_part(s.line, ';', 3)), '^"(.*)"$', '\\1') AS inc,
    regexp_replace(trim(split_part(s.line, ';', 4)), '^"(.*)"$', '\\1') AS wea
  FROM share_lines s JOIN latest l USING (file_path)
  WHERE s.line_no > 8 AND trim(s.line) <> ''),
typed AS (
  SELECT entity, line_no, percentile,
    CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
    TRY_CAST(inc AS DOUBLE) AS sptinc, TRY_CAST(wea AS DOUBLE) AS shweal
  FROM fields),
long AS (
  SELECT entity, line_no, percentile, year, 'sptinc' AS variable, sptinc AS share FROM typed
  UNION ALL
  SELECT entity, line_no, percentile, year, 'shweal', shweal FROM typed),
shares AS (
  SELECT entity, percentile, year, variable, arg_max(share, line_no) AS share
  FROM long
  WHERE year IS NOT NULL AND share IS NOT NULL AND isfinite(share)
    AND percentile IS NOT NULL AND percentile <> ''
  GROUP BY entity, percentile, year, variable)
"""

TIDY_SHARES_SQL = f"WITH {TIDY_SHARES_CTE} SELECT * FROM shares"

SHARES_Q4_PANEL_SQL = f"""
WITH {TIDY_SHARES_CTE}
SELECT entity, make_date(year, 10, 1) AS quarter,
  max(CASE WHEN variable = 'shweal' THEN share END) AS w90share,
  max(CASE WHEN variable = 'sptinc' THEN share END) AS I90share
FROM shares WHERE percentile = 'p90p100' GROUP BY entity, year
"""

TIDY_SHARE_COVERAGE_SQL = f"""
WITH {TIDY_SHARES_CTE}
SELECT entity, variable, percentile, count(*) AS n_rows, min(year) AS first_year,
  max(year) AS last_year
FROM shares GROUP BY entity, variable, percentile
"""
