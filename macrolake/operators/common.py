"""Small shared helpers: latest snapshot per entity, listing values."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version_col: str = "snapshot") -> DataFrame:
    """``(keys..., version_col)`` holding the greatest version string of each key.

    Snapshot folders are named ``YYYYMMDD_HHMMSS``, so the lexicographic maximum is
    the newest pull.
    """
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col))


def only_latest(rows: DataFrame, latest: DataFrame, keys: list[str],
                version_col: str = "snapshot") -> DataFrame:
    """Rows whose version is their key's latest (a semi-join on key and version)."""
    return rows.join(latest, on=[*keys, version_col], how="left_semi")


def sorted_join(values: Column, sep: str = ",") -> Column:
    """Sort an array of strings and join it with ``sep`` (empty string for none)."""
    return F.coalesce(F.array_join(F.array_sort(values), sep), F.lit(""))


def ensure_columns(df: DataFrame, columns: dict[str, Column], kind: str = "double"
                   ) -> tuple[list[Column], dict[str, str]]:
    """``columns`` of type ``kind`` under their names, those that ``df`` has no source for as NULL.

    Each is tried on the schema of ``df`` alone, so a source column that is absent, or of a
    type that doesn't fit, costs only the columns made from it.  Also returns why each of
    these failed, by name.
    """
    rows = df.sparkSession.createDataFrame([], df.schema)
    usable, problems = [], {}
    for name, column in columns.items():
        try:
            rows.select(column.cast(kind))
        except AnalysisException as problem:
            problems[name] = problem.getCondition() or str(problem)
            column = F.lit(None)
        usable.append(column.cast(kind).alias(name))
    return usable, problems
