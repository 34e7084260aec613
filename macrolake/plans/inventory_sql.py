"""Reference SQL (DuckDB dialect) for the distinct-count inventory."""


def _counts(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct, "
            f"CAST(count(*) - count({column}) AS BIGINT) AS n_null FROM {table}")


DATASET_COUNTS_SQL = "\nUNION ALL\n".join(
    _counts(t, c) for t, c in [
        ("payloads", "entity"), ("payloads", "series"), ("payloads", "snapshot"),
        ("survey_raw", "id"), ("survey_raw", "imp"), ("survey_raw", "entity"),
        ("responses", "run"), ("responses", "shock"), ("draws", "chain"), ("draws", "param")])
