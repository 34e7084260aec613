"""Data-quality operators: coverage, distinct counts, identity residuals, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.functions.numbers import finite_or_null, safe_ratio


def coverage(df: DataFrame, by: list[str], date_col: str = "date") -> DataFrame:
    """Row count and first and last period per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_obs"),
                               F.min(date_col).alias("first_date"),
                               F.max(date_col).alias("last_date"))


def distinct_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows, exact distinct values (NULL counted as one more value) and NULLs per column.

    One aggregation over the table; Spark expands the distinct counts so that each
    column is de-duplicated in parallel rather than one after another.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs += [F.count_distinct(c).alias(f"d_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("n_rows").alias("n_rows"),
                     (F.col(f"d_{c}") + F.when(F.col(f"n_{c}") > 0, 1).otherwise(0))
                     .cast("bigint").alias("n_distinct"),
                     F.col(f"n_{c}").cast("bigint").alias("n_null")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def identity_residuals(wide: DataFrame, lhs: str, terms: dict[str, int]) -> DataFrame:
    """``lhs - sum(sign * term)`` on rows where the left side and every term exist."""
    present = F.col(lhs).isNotNull()
    total = F.lit(0.0)
    for name, sign in terms.items():
        present = present & F.col(name).isNotNull()
        total = total + F.lit(float(sign)) * F.col(name)
    return wide.withColumn("residual", F.when(present, F.col(lhs) - total))


def summarize_columns(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Min, quartiles (linear interpolation), mean, max and missing count per column.

    Intended for small per-entity panels (yearly rows); the exact ``percentile``
    aggregate holds one group's values in memory.
    """
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite_or_null(F.col(c)).alias("v"))
        for c in columns])))
    return (long.groupBy(*keys, "column_name").agg(
        F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("q1"),
        F.percentile("v", 0.5).alias("median"),
        F.percentile("v", 0.75).alias("q3"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max"),
        F.count_if(F.col("v").isNull()).cast("bigint").alias("n_missing")))


def finite_coverage(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows and finite values per column, labelling all-missing columns ``ALL-NaN``."""
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite_or_null(F.col(c)).alias("v"))
        for c in columns])))
    out = long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_finite"))
    return out.withColumn("label", F.when(F.col("n_finite") == 0, "ALL-NaN").otherwise("ok"))


__all__ = ["coverage", "distinct_counts", "identity_residuals", "summarize_columns",
           "finite_coverage", "safe_ratio"]
