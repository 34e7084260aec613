"""Reference SQL (DuckDB dialect) for the workbook jobs."""

HEADER_CTE = """
hdr AS (
  SELECT file_path AS path, col_num AS col, cell_text AS header,
    trim(split_part(cell_text, '@', 1)) AS code
  FROM sheet_cells
  WHERE file_path LIKE 'vendor/%' AND sheet_idx = 1 AND row_num = 1 AND col_num >= 2),
classes AS (
  SELECT path, col, header, code,
    header IS NULL OR trim(header) = '' AS is_blank,
    coalesce(starts_with(header, '.'), false) AS is_artifact,
    coalesce(regexp_matches(code, '233'), false) AS is_excluded,
    code IS NOT NULL AND row_number() OVER (PARTITION BY path, code ORDER BY col) > 1 AS is_duplicate
  FROM hdr),
kept_cols AS (
  SELECT *, NOT (is_blank OR is_artifact OR is_excluded OR is_duplicate) AS kept FROM classes)
"""

WORKBOOK_HEADER_CLASSES_SQL = f"WITH {HEADER_CTE} SELECT * FROM kept_cols"

WORKBOOK_HEADER_COUNTS_SQL = f"""WITH {HEADER_CTE}
SELECT path, count(*) FILTER (WHERE is_blank) AS n_blank,
  count(*) FILTER (WHERE is_artifact) AS n_artifact,
  count(*) FILTER (WHERE is_excluded) AS n_excluded,
  count(*) FILTER (WHERE is_duplicate) AS n_duplicate,
  count(*) FILTER (WHERE kept) AS n_kept
FROM kept_cols GROUP BY path"""

WORKBOOK_METADATA_SQL = f"""WITH {HEADER_CTE}
SELECT c.file_path AS path, c.col_num AS col, k.code,
  (['.DESC', '.T1', '.TN', '.LSOURCE', '.AGG', '.DTLM', '.FRQ', '.DATA_TYPE', '.MAG', '.GRP',
    '.GRPDESC', '.GEO'])[c.row_num - 1] AS field,
  trim(c.cell_text) AS value
FROM sheet_cells c JOIN kept_cols k ON k.path = c.file_path AND k.col = c.col_num AND k.kept
WHERE c.file_path LIKE 'vendor/%' AND c.sheet_idx = 1 AND c.row_num BETWEEN 2 AND 13
  AND c.cell_text IS NOT NULL AND trim(c.cell_text) <> ''"""

TIDY_CTE = HEADER_CTE + """,
dates AS (
  SELECT file_path AS path, row_num AS row,
    make_date(CAST(substr(trim(cell_text), 1, 4) AS INTEGER),
              (CAST(substr(trim(cell_text), 5, 1) AS INTEGER) - 1) * 3 + 1, 1) AS date
  FROM sheet_cells
  WHERE file_path LIKE 'vendor/%' AND sheet_idx = 1 AND row_num >= 14 AND col_num = 1
    AND regexp_full_match(trim(cell_text), '[0-9]{4}[1-4]')),
vals AS (
  SELECT file_path AS path, row_num AS row, col_num AS col,
    TRY_CAST(trim(cell_text) AS DOUBLE) AS value
  FROM sheet_cells
  WHERE file_path LIKE 'vendor/%' AND sheet_idx = 1 AND row_num >= 14 AND col_num >= 2),
tidy AS (
  SELECT v.path, k.code, k.header AS series_id, d.date, l.country, l.series_name, v.value
  FROM vals v JOIN dates d USING (path, row)
  JOIN kept_cols k ON k.path = v.path AND k.col = v.col AND k.kept
  LEFT JOIN series_lookup l ON l.code_prefix = k.code
  WHERE v.value IS NOT NULL AND isfinite(v.value)),
resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, series_name, date
                                 ORDER BY path DESC, code ASC) AS rn
    FROM tidy WHERE country IS NOT NULL) WHERE rn = 1)
"""

TIDY_WORKBOOK_SQL = f"WITH {TIDY_CTE} SELECT * FROM tidy"

MISSING_COUNTRY_SERIES_SQL = f"""WITH {TIDY_CTE}
SELECT code_prefix, country, series_name FROM series_lookup
WHERE code_prefix NOT IN (SELECT DISTINCT code FROM tidy WHERE code IS NOT NULL)"""

COUNTRY_SERIES_WIDE_SQL = f"""WITH {TIDY_CTE}
SELECT country, date,
  max(CASE WHEN series_name = 'interest_rate' THEN value END) AS interest_rate,
  max(CASE WHEN series_name = 'consumption' THEN value END) AS consumption,
  max(CASE WHEN series_name = 'gdp' THEN value END) AS gdp,
  max(CASE WHEN series_name = 'cpi' THEN value END) AS cpi,
  max(CASE WHEN series_name = 'core_cpi' THEN value END) AS core_cpi,
  max(CASE WHEN series_name = 'investment' THEN value END) AS investment
FROM resolved
WHERE series_name IN ('interest_rate', 'consumption', 'gdp', 'cpi', 'core_cpi', 'investment')
GROUP BY country, date"""

LATEST_COUNTRY_QUARTERS_SQL = f"""WITH {TIDY_CTE}
SELECT country, series_name, date, value, CAST(rank_desc AS INTEGER) AS rank_desc FROM (
  SELECT *, row_number() OVER (PARTITION BY country, series_name ORDER BY date DESC) AS rank_desc
  FROM resolved) WHERE rank_desc <= 8"""
