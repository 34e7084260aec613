"""Household balance sheets, sample rules and weighted survey estimators.

Microdata carry one row per (household, imputation) with an expansion weight.
Every estimator here is written as sums, so Spark aggregates them map-side and
only a few partial rows per group cross the network, however large or skewed a
group is.  Missing-value rules:

* a derived balance-sheet value is NULL when any input is NULL;
* a weighted mean uses the rows where its variable is present; a NULL weight on
  such a row makes the estimate NULL, and a zero weight sum gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SURVEY_COLUMNS = ["id", "imp", "wave", "entity", "factor", "ylabh", "ypenh", "ytoth", "ytotef",
                  "act_vp", "act_otp", "act_vehic", "act_ahcta", "act_fin", "act_toth",
                  "d_toth", "d_vp", "d_nhip"]

DERIVED_COLUMNS = ["net_illiquid_assets", "net_liquid_assets", "net_total_assets",
                   "portfolio_liquidity", "borrower", "net_wealth"]

SAMPLE_RULES = ("total", "wealth")


def balance_sheet(df: DataFrame) -> DataFrame:
    """Add illiquid, liquid and total net assets, liquidity, borrower flag and net wealth.

    illiquid = home + other property - mortgage (vehicles are left out);
    liquid = accounts + financial assets - consumer debt; total = their sum;
    liquidity = liquid / total (NULL when total is 0); borrower = liquid < 0;
    net wealth = all assets - all debt.
    """
    illiquid = F.col("act_vp") + F.col("act_otp") - F.col("d_vp")
    liquid = F.col("act_ahcta") + F.col("act_fin") - F.col("d_nhip")
    return (df.withColumn("net_illiquid_assets", illiquid)
            .withColumn("net_liquid_assets", liquid)
            .withColumn("net_total_assets", F.col("net_illiquid_assets") + F.col("net_liquid_assets"))
            .withColumn("portfolio_liquidity",
                        F.try_divide(F.col("net_liquid_assets"), F.col("net_total_assets")))
            .withColumn("borrower", F.col("net_liquid_assets") < 0)
            .withColumn("net_wealth", F.col("act_toth") - F.col("d_toth")))


def clean_households(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (identical copies count once) with their balance sheets.

    Rows sharing (id, imp) are copies of one household record, so keeping one
    row per (entity, wave, id, imp) equals de-duplicating whole rows, and it
    lets every job read only the columns it uses (a whole-row distinct needs
    them all).  ``survey_imputation_check`` reports any key whose rows differ.
    """
    return balance_sheet(raw.select(*SURVEY_COLUMNS).dropDuplicates(["entity", "wave", "id", "imp"]))


def kept_by_rule(rule: str) -> Column:
    """TRUE when a row stays in the sample under ``rule``; unknown counts as dropped.

    ``total`` drops liquid > 0 with total <= 0; ``wealth`` drops liquid > 0 with
    net wealth < 0.
    """
    liquid = F.col("net_liquid_assets")
    if rule == "total":
        drop = (liquid > 0) & (F.col("net_total_assets") <= 0)
    elif rule == "wealth":
        drop = (liquid > 0) & (F.col("net_wealth") < 0)
    else:
        raise ValueError(f"unknown sample rule {rule!r}")
    return F.coalesce(~drop, F.lit(False))


def weighted_sums(x: Column, weight: Column, used: Column, prefix: str) -> list[Column]:
    """Aggregates for a weighted mean of ``x`` over rows where ``used`` holds.

    Produces ``<prefix>_wx`` (sum of w*x), ``<prefix>_w`` (sum of w) and
    ``<prefix>_nullw`` (rows with a NULL weight).
    """
    on = used & x.isNotNull()
    return [F.sum(F.when(on, weight * x)).alias(f"{prefix}_wx"),
            F.sum(F.when(on, weight)).alias(f"{prefix}_w"),
            F.count_if(on & weight.isNull()).alias(f"{prefix}_nullw")]


def weighted_mean_from(prefix: str) -> Column:
    """Weighted mean from :func:`weighted_sums` columns, with the NULL rules above."""
    return F.when(F.col(f"{prefix}_nullw") == 0,
                  F.try_divide(F.coalesce(F.col(f"{prefix}_wx"), F.lit(0.0)), F.col(f"{prefix}_w")))


def ratio_sums(num: Column, den: Column, weight: Column, used: Column, prefix: str) -> list[Column]:
    """Aggregates for ``sum(w*num) / sum(w*den)``, each sum skipping its own NULLs."""
    on_n, on_d = used & num.isNotNull(), used & den.isNotNull()
    return [F.coalesce(F.sum(F.when(on_n, weight * num)), F.lit(0.0)).alias(f"{prefix}_num"),
            F.coalesce(F.sum(F.when(on_d, weight * den)), F.lit(0.0)).alias(f"{prefix}_den"),
            F.count_if((on_n | on_d) & weight.isNull()).alias(f"{prefix}_nullw")]


def ratio_from(prefix: str) -> Column:
    return F.when(F.col(f"{prefix}_nullw") == 0,
                  F.try_divide(F.col(f"{prefix}_num"), F.col(f"{prefix}_den")))


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def pool_imputations(per_imp: DataFrame, keys: list[str], estimates: list[str]) -> DataFrame:
    """Plain mean over imputations of each estimate; NULL when any imputation's is NULL."""
    aggs = [F.count(F.lit(1)).alias("n_imp")]
    for e in estimates:
        aggs.append(F.when(F.count(e) == F.count(F.lit(1)), F.avg(e)).alias(e))
    return per_imp.groupBy(*keys).agg(*aggs)
