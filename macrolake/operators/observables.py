"""The quarterly observables matrix: real per-capita growth rates and friends.

Input is a long series table of one snapshot per entity.  The plan is:

1. one conditional aggregation by ``(keys, quarter)`` that reads every series in
   a single pass (quarterly levels and monthly quarter means side by side);
2. the grid: quarters on which any anchor series is observed (not a dense
   calendar, so a difference may span a gap);
3. joins of the per-entity population path and the Q4 inequality shares;
4. windows partitioned by ``keys``: lagged differences, the first grid row
   dropped, each column demeaned within its entity.

All windows share one partitioning by ``keys``; an entity's grid is bounded by
the calendar (a few hundred quarters), so every window partition is small no
matter how many entities or pulls there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.numbers import finite_or_null, safe_log
from macrolake.operators.common import ensure_columns

log = logging.getLogger(__name__)

OBSERVABLE_COLUMNS = ["Ygrowth", "Igrowth", "Cgrowth", "N", "wgrowth", "RB", "pi", "sigma2",
                      "w90share", "I90share", "Tgrowth", "tauprog"]

# Series observed on the grid: a quarter belongs to it when any of these has a value.
ANCHOR_SERIES = ["pib", "ddi", "cpr", "cog", "fbkf", "vax"]
QUARTERLY_SERIES = ["pib", "ddi", "cpr", "cog", "fbkf", "vax", "xbs", "ibs", "deflator"]
MONTHLY_SERIES = ["hours_worked", "wage_index", "interbank_rate_1d"]


def quarterly_wide(rows: DataFrame, keys: list[str],
                   quarterly: list[str] = QUARTERLY_SERIES,
                   monthly: list[str] = MONTHLY_SERIES) -> DataFrame:
    """One row per (keys, quarter): quarterly series as columns, monthly ones as quarter means.

    A quarterly value counts only on its own date (the first day of its quarter).
    """
    quarter = F.trunc("date", "quarter")
    on_q = F.col("date") == quarter
    aggs = [F.max(F.when((F.col("series") == s) & on_q, F.col("value"))).alias(s)
            for s in quarterly]
    aggs += [F.avg(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in monthly]
    return (rows.where(F.col("series").isin([*quarterly, *monthly]))
            .groupBy(*keys, quarter.alias("quarter")).agg(*aggs))


def _rpc(x: Column, deflator: Column, population: Column) -> Column:
    return safe_log(x) - safe_log(deflator / 100) - safe_log(population)


def observables_matrix(wide: DataFrame, population: DataFrame, shares_q4: DataFrame,
                       keys: list[str], anchors: list[str] = ANCHOR_SERIES,
                       use_internal_demand: bool = True, start_year: int | None = None,
                       end_year: int | None = None, dense: bool = False, demean: bool = True) -> DataFrame:
    """The twelve demeaned observables per (keys, quarter); without ``demean``, as they are.

    ``wide`` comes from :func:`quarterly_wide`; ``population`` is
    ``(keys, quarter, population)``; ``shares_q4`` is ``(keys, quarter, w90share,
    I90share)``.  Output rows skip each entity's first grid quarter.  With
    ``start_year`` / ``end_year`` (inclusive, either optional) only quarters of
    that sample are kept, and columns are demeaned over the sample; growth
    rates are still taken against the previous grid quarter.

    The grid holds the quarters on which an anchor series is observed, so a
    growth rate may span a gap.  With ``dense`` it holds every quarter from a
    key's first to its last anchor quarter instead, and a gap gives NULL
    growth on both sides.

    ``wide`` may lack series: the observables made from them are NULL.  The income risk
    ``sigma2`` and tax progressivity ``tauprog`` are taken as they are if it has them.
    """
    on_grid = F.lit(False)
    for a in anchors:
        if a in wide.columns:
            on_grid = on_grid | F.col(a).isNotNull()
    observed = wide.where(on_grid)
    if dense:
        span = observed.groupBy(*keys).agg(F.min("quarter").alias("_lo"), F.max("quarter").alias("_hi"))
        calendar = span.select(*keys, F.explode(F.sequence(
            "_lo", "_hi", F.make_ym_interval(F.lit(0), F.lit(3)))).alias("quarter"))
        observed = calendar.join(observed, [*keys, "quarter"], "left")
    grid = (observed
            .join(population.select(*keys, "quarter", "population"), [*keys, "quarter"], "left")
            .join(shares_q4.select(*keys, "quarter", "w90share", "I90share"),
                  [*keys, "quarter"], "left"))

    entity = Window.partitionBy(*keys)
    ordered = entity.orderBy("quarter")

    def growth(level: Column) -> Column:
        return finite_or_null(level - F.lag(level).over(ordered))

    defl, pop = F.col("deflator"), F.col("population")
    output = F.col("pib")
    if use_internal_demand:
        output = output - F.col("xbs") + F.col("ibs")
        if "ddi" in wide.columns:
            output = F.when(F.count("ddi").over(entity) > 0, F.col("ddi")).otherwise(output)
    columns, problems = ensure_columns(grid, {
        "Ygrowth": growth(_rpc(output, defl, pop)),
        "Igrowth": growth(_rpc(F.col("fbkf") + F.col("vax"), defl, pop)),
        "Cgrowth": growth(_rpc(F.col("cpr"), defl, pop)),
        "N": safe_log("hours_worked"),
        "wgrowth": growth(safe_log("wage_index")),
        "RB": finite_or_null("interbank_rate_1d"),
        "pi": growth(safe_log(defl / 100)),
        "sigma2": finite_or_null("sigma2"),
        "w90share": finite_or_null("w90share"),
        "I90share": finite_or_null("I90share"),
        "Tgrowth": growth(_rpc(F.col("cog"), defl, pop)),
        "tauprog": finite_or_null("tauprog")})
    for name, problem in problems.items():
        log.info("observable %s has no source (%s) and is left empty", name, problem)
    levels = grid.select(*keys, "quarter", *columns, F.row_number().over(ordered).alias("_grid_row"))
    in_sample = F.col("_grid_row") > 1
    if start_year is not None:
        in_sample = in_sample & (F.year("quarter") >= start_year)
    if end_year is not None:
        in_sample = in_sample & (F.year("quarter") <= end_year)
    trimmed = levels.where(in_sample).drop("_grid_row")
    if not demean:
        return trimmed
    return trimmed.select(*keys, "quarter", *[
        (F.col(c) - F.avg(c).over(entity)).alias(c) for c in OBSERVABLE_COLUMNS])
