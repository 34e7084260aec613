"""Inequality exports: latest file per entity to a long table of income and wealth shares.

``share_lines`` holds one row per text line of each export file
(``shares/ENTITY/FILE``).  Parsing is row-local; the only shuffles are the tiny
"latest file per entity" aggregate and the final per-key de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.functions.numbers import lenient_number
from macrolake.operators.temporal import quarterly_from_annual
from macrolake.sources.tables import read_table

HEADER_LINES = 8
SHARE_FIELDS = ["percentile", "year", "sptinc", "shweal"]
SHARE_VARIABLES = ["sptinc", "shweal"]


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (1-based) trimmed and stripped of surrounding double quotes."""
    raw = F.trim(F.try_element_at(parts, F.lit(i)))
    return F.regexp_replace(raw, r'^"(.*)"$', "$1")


def _whole_number(text: Column) -> Column:
    """Text of an optionally signed integer as int; anything else gives NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def latest_files(lines: DataFrame) -> DataFrame:
    """``(entity, file_path)`` of each entity's greatest file path."""
    return (lines.select(F.split("file_path", "/").getItem(1).alias("entity"), "file_path")
            .groupBy("entity").agg(F.max("file_path").alias("file_path")))


def parse_share_lines(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Export lines (one file per entity) to ``entity, percentile, year, variable, share``.

    Banner and header lines and blank lines are skipped; fields are split on ``;``.
    Rows with a NULL year or share or an empty percentile are dropped, and when a
    key repeats the later line wins.
    """
    data = lines.where((F.col("line_no") > header_lines) & (F.trim(F.col("line")) != ""))
    parts = F.split(F.col("line"), ";")
    fields = data.select(
        F.split("file_path", "/").getItem(1).alias("entity"), "line_no",
        _field(parts, 1).alias("percentile"),
        _whole_number(_field(parts, 2)).alias("year"),
        lenient_number(_field(parts, 3)).alias("sptinc"),
        lenient_number(_field(parts, 4)).alias("shweal"))
    long = fields.unpivot(["entity", "line_no", "percentile", "year"], SHARE_VARIABLES,
                          "variable", "share")
    kept = long.where(F.col("year").isNotNull() & F.col("share").isNotNull()
                      & F.col("percentile").isNotNull() & (F.col("percentile") != ""))
    return (kept.groupBy("entity", "percentile", "year", "variable")
            .agg(F.max_by("share", "line_no").alias("share"))
            .select("entity", "percentile", "year", "variable", "share"))


def tidy_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's latest inequality export as a long table of shares."""
    lines = read_table(spark, root, "share_lines", ["file_path", "line_no", "line"])
    latest = latest_files(lines)
    return parse_share_lines(lines.join(latest.select("file_path"), "file_path", "left_semi"))


def shares_q4(shares: DataFrame, percentile: str = "p90p100") -> DataFrame:
    """Top-decile wealth (``shweal``) and income (``sptinc``) shares placed on Q4 of their year."""
    top = shares.where(F.col("percentile") == percentile)
    return (top.groupBy("entity", "year").agg(
        F.max(F.when(F.col("variable") == "shweal", F.col("share"))).alias("w90share"),
        F.max(F.when(F.col("variable") == "sptinc", F.col("share"))).alias("I90share"))
        .select("entity", F.make_date("year", F.lit(10), F.lit(1)).alias("quarter"),
                "w90share", "I90share"))


def shares_q4_panel(spark: SparkSession, root: str) -> DataFrame:
    """Annual top-decile shares on the fourth quarter of each year; other quarters absent."""
    return shares_q4(tidy_shares(spark, root))


def quarterly_share_estimates(spark: SparkSession, root: str, percentile: str = "p90p100") -> DataFrame:
    """Quarterly top-decile shares whose yearly averages are the published annual ones.

    The smoothest such path of each entity and variable, with standard errors (see
    ``operators.temporal``).
    """
    top = tidy_shares(spark, root).where(F.col("percentile") == percentile)
    return quarterly_from_annual(top, ["entity", "variable"], "share")


def share_coverage(shares: DataFrame) -> DataFrame:
    """Row count and year range per variable and percentile, per entity."""
    return (shares.groupBy("entity", "variable", "percentile")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def tidy_share_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per entity's newest export: rows and first and last year of each variable and percentile.

    The report printed after cleaning an export, to spot a band or a variable
    that stops early before it reaches the observables matrix.
    """
    return share_coverage(tidy_shares(spark, root))
