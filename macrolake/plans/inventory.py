"""Exact distinct counts across the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators.quality import distinct_counts
from macrolake.sources.tables import read_table

# Columns counted per table.
COUNTED = {
    "payloads": ["entity", "series", "snapshot"],
    "survey_raw": ["id", "imp", "entity"],
    "responses": ["run", "shock"],
    "draws": ["chain", "param"],
}


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct values (NULL counted as one more) and NULLs per counted column."""
    parts = [distinct_counts(read_table(spark, root, t, cols), t, cols) for t, cols in COUNTED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
