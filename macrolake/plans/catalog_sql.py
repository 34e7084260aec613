"""Reference SQL (DuckDB dialect) for the catalogue jobs."""

CATALOG_CTE = """
parsed AS (
  SELECT c.catalog_id, c.frequency, c.snapshot, CAST(e.key AS INTEGER) + 1 AS position,
    e.value ->> 'seriesId' AS series_id, e.value ->> 'spanishTitle' AS spanish_title,
    e.value ->> 'englishTitle' AS english_title
  FROM catalog_payloads c, json_each(c.body, '$.SeriesInfos') e
  WHERE json_valid(c.body) AND json_type(c.body, '$.SeriesInfos') = 'ARRAY')
"""

PARSE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM parsed"

SEARCH_CATALOG_SQL = f"""WITH {CATALOG_CTE},
q AS (SELECT * FROM parsed WHERE frequency = 'QUARTERLY'),
latest AS (SELECT frequency, max(snapshot) AS snapshot FROM q GROUP BY frequency)
SELECT catalog_id, frequency, snapshot, series_id, spanish_title, english_title
FROM q JOIN latest USING (frequency, snapshot)
WHERE coalesce(regexp_matches(spanish_title, 'consumo|consumption', 'i'), false)
   OR coalesce(regexp_matches(english_title, 'consumo|consumption', 'i'), false)"""
