"""Jobs over household survey microdata (``survey_raw``).

Groups are (entity, wave) or (entity, wave, imputation).  Every estimator is
a map-side-combinable aggregate, so a group holding a large share of all
households costs no more than its partial sums; the Lorenz-type statistics use
the bucketed running sums of ``operators.distribution``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.operators import distribution as D
from macrolake.operators.survey import (
    SAMPLE_RULES, clean_households, finite, kept_by_rule, pool_imputations, ratio_from,
    ratio_sums, weighted_mean_from, weighted_sums)
from macrolake.sources.tables import read_table

GROUP = ["entity", "wave"]
GROUP_IMP = ["entity", "wave", "imp"]
PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def households(spark: SparkSession, root: str) -> DataFrame:
    return clean_households(read_table(spark, root, "survey_raw"))


def clean_survey(spark: SparkSession, root: str) -> DataFrame:
    """Distinct survey rows with balance sheets, liquidity, borrower flag and net wealth."""
    return households(spark, root)


def survey_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct households and imputations per entity and wave of the cleaned table.

    The sample size behind every pooled estimate of a wave; exact distinct
    counts, grouped by the (small) set of entity waves.
    """
    return sample_counts(households(spark, root))


def sample_counts(hh: DataFrame) -> DataFrame:
    """Distinct households and imputations per entity and wave of a cleaned table."""
    return hh.groupBy(*GROUP).agg(
        F.count_distinct("id").alias("n_households"), F.count_distinct("imp").alias("n_imputations"))


def survey_imputation_check(spark: SparkSession, root: str, n_imputations: int = 5) -> DataFrame:
    """Per entity and wave: households lacking an imputation, repeated ones, unusable weights."""
    raw = read_table(spark, root, "survey_raw").dropDuplicates()
    per_imp = raw.groupBy(*GROUP, "id", "imp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("factor").isNull()).alias("null_w"),
        F.count_if(F.col("factor") == 0).alias("zero_w"))
    expected = list(range(1, n_imputations + 1))
    per_id = per_imp.groupBy(*GROUP, "id").agg(
        F.count_if(F.col("imp").isin(expected)).alias("n_expected"),
        F.max("n").alias("max_n"), F.sum("null_w").alias("null_w"),
        F.sum("zero_w").alias("zero_w"))
    imps = per_imp.groupBy(*GROUP).agg(
        F.array_join(F.array_sort(F.collect_set("imp")), ",").alias("imps"))
    counts = per_id.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_households"),
        F.count_if(F.col("n_expected") < len(expected)).alias("n_incomplete"),
        F.count_if(F.col("max_n") > 1).alias("n_repeated"),
        F.count_if(F.col("null_w") > 0).alias("n_null_weight"),
        F.count_if(F.col("zero_w") > 0).alias("n_zero_weight"))
    return counts.join(imps, GROUP).select(
        *GROUP, *[F.col(c).cast("bigint").alias(c) for c in
                  ["n_households", "n_incomplete", "n_repeated", "n_null_weight", "n_zero_weight"]],
        "imps")


def per_imputation(hh: DataFrame, rule: str) -> DataFrame:
    """Borrower share and liquidity per (entity, wave, imp) under one sample rule."""
    kept = kept_by_rule(rule)
    f = F.col("factor")
    borrower = F.col("borrower").cast("double")
    liquid, illiquid = F.col("net_liquid_assets"), F.col("net_illiquid_assets")
    if rule == "total":
        aggs = (weighted_sums(F.when(liquid.isNotNull(), borrower), f, F.lit(True), "b")
                + weighted_sums(F.col("portfolio_liquidity"), f,
                                kept & finite(F.col("portfolio_liquidity")), "l"))
        liquidity = weighted_mean_from("l")
    else:
        aggs = (weighted_sums(F.when(liquid.isNotNull(), borrower), f, kept, "b")
                + ratio_sums(liquid, illiquid, f, kept, "r"))
        liquidity = ratio_from("r")
    per = hh.groupBy(*GROUP_IMP).agg(*aggs)
    cols = [*GROUP_IMP, weighted_mean_from("b").alias("borrower_share"), liquidity.alias("liquidity")]
    if rule == "wealth":
        cols += [F.col("r_num").alias("agg_liquid"), F.col("r_den").alias("agg_illiquid")]
    return per.select(*cols)


def _attrition(hh: DataFrame, rule: str) -> DataFrame:
    """Households and weight dropped by ``rule``, on imputation 1."""
    first = hh.where(F.col("imp") == 1)
    dropped = ~kept_by_rule(rule)
    # The cleaned table holds one row per (id, imp) (repeated rows are copies),
    # so within imputation 1 households are counted by rows, no distinct needed.
    out = first.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_households"),
        F.count_if(dropped).alias("n_dropped"),
        F.coalesce(F.sum(F.when(dropped, F.col("factor"))), F.lit(0.0)).alias("_wd"),
        F.sum("factor").alias("_w"))
    return out.select(*GROUP, "n_households", "n_dropped",
                      F.try_divide(F.col("_wd"), F.col("_w")).alias("weight_dropped"))


def survey_targets(spark: SparkSession, root: str) -> DataFrame:
    """Pooled borrower share and liquidity per entity and wave under both sample rules."""
    return targets_table(households(spark, root))


def targets_table(hh: DataFrame) -> DataFrame:
    """Survey targets of a cleaned household table (see :func:`survey_targets`)."""
    parts = []
    for rule in SAMPLE_RULES:
        pooled = pool_imputations(per_imputation(hh, rule), GROUP, ["borrower_share", "liquidity"])
        parts.append(pooled.join(_attrition(hh, rule), GROUP, "left")
                     .withColumn("rule", F.lit(rule)))
    out = parts[0].unionByName(parts[1])
    return out.select(
        *GROUP, "rule", F.col("n_imp").cast("bigint").alias("n_imp"), "borrower_share", "liquidity",
        F.coalesce(F.col("n_households"), F.lit(0)).cast("bigint").alias("n_households"),
        F.coalesce(F.col("n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        "weight_dropped")


def survey_target_errors(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors of the pooled targets under rule ``wealth``, per entity and wave.

    Each target is a ratio of weighted sums.  ``within`` is its sampling variance by
    linearisation, averaged over imputations; ``between`` is the variance of the estimate
    from one imputation to the next; ``se`` combines them.  Scaling all weights changes
    nothing.
    """
    f, liquid = F.col("factor"), F.col("net_liquid_assets")
    targets = {"borrower_share": (F.col("borrower").cast("double"), F.when(liquid.isNotNull(), 1.0)),
               "liquidity": (F.coalesce(liquid, F.lit(0.0)), F.coalesce("net_illiquid_assets", F.lit(0.0)))}
    rows = (households(spark, root).where(kept_by_rule("wealth") & (f > 0))
            .select(*GROUP_IMP, F.inline(F.array(*[
                F.struct(F.lit(t).alias("target"), (f * a).alias("fa"), (f * b).alias("fb"))
                for t, (a, b) in targets.items()])))
            .where(F.col("fb").isNotNull()))
    keys = [*GROUP_IMP, "target"]
    ratios = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("fb").alias("base"),
        F.try_divide(F.sum("fa"), F.sum("fb")).alias("ratio"))
    residual = F.col("fa") - F.col("ratio") * F.col("fb")
    n = F.first("n")
    per_imp = rows.join(ratios, keys).groupBy(*keys).agg(
        F.first("ratio").alias("ratio"),
        (F.try_divide(n, n - 1) * F.try_divide(F.sum(residual * residual), F.first(F.col("base") * F.col("base")))
         ).alias("variance"))
    m = F.col("n_imp")
    pooled = pool_imputations(per_imp, [*GROUP, "target"], ["ratio", "variance"]).join(
        per_imp.groupBy(*GROUP, "target").agg(F.var_samp("ratio").alias("between")), [*GROUP, "target"])
    between = F.when(F.col("ratio").isNotNull(), F.col("between"))
    return pooled.select(
        *GROUP, "target", "n_imp", F.col("ratio").alias("estimate"), F.col("variance").alias("within"),
        between.alias("between"), F.sqrt(F.col("variance") + (1 + 1 / m) * between).alias("se"))


def survey_wave_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of the pooled targets between consecutive survey waves, per entity and rule.

    One row per entity, rule and wave that has an earlier wave: both waves'
    borrower share and liquidity and their differences (NULL where either is
    NULL).  The window runs over the pooled table, a few rows per entity.
    """
    t = targets_table(households(spark, root))
    w = Window.partitionBy("entity", "rule").orderBy("wave")
    paired = t.select("entity", "rule", "wave", "borrower_share", "liquidity",
                      F.lag("wave").over(w).alias("prev_wave"),
                      F.lag("borrower_share").over(w).alias("prev_borrower_share"),
                      F.lag("liquidity").over(w).alias("prev_liquidity"))
    return paired.where(F.col("prev_wave").isNotNull()).select(
        "entity", "rule", "prev_wave", "wave", "prev_borrower_share", "borrower_share",
        (F.col("borrower_share") - F.col("prev_borrower_share")).alias("borrower_share_change"),
        "prev_liquidity", "liquidity",
        (F.col("liquidity") - F.col("prev_liquidity")).alias("liquidity_change"))


def _fmt4(c):
    return F.when(c.isNull(), F.lit("NA")).otherwise(F.format_string("%.4f", F.round(c, 4)))


def survey_estimates_by_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Per-imputation estimates under rule ``wealth`` with a printable list per group."""
    per = per_imputation(households(spark, root), "wealth")
    listing = per.groupBy(*GROUP).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("imp", _fmt4(F.col("borrower_share")).alias("t")))),
        lambda e: e.getField("t")), ", ").alias("estimate_list"))
    return per.join(listing, GROUP).select(
        *GROUP_IMP, "borrower_share", "liquidity", "agg_liquid", "agg_illiquid", "estimate_list")


def _wealth_rows(spark: SparkSession, root: str) -> DataFrame:
    return households(spark, root).where(
        F.col("net_wealth").isNotNull() & (F.col("factor") > 0))


def wealth_points(spark: SparkSession, root: str, n_buckets: int | None = None) -> DataFrame:
    return D.lorenz_points(_wealth_rows(spark, root), GROUP_IMP, "net_wealth", "factor", n_buckets)


def lorenz_curve(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Lorenz curve of net wealth per entity, wave and imputation."""
    return D.lorenz_curve(wealth_points(spark, root), GROUP_IMP)


def top_shares(spark: SparkSession, root: str) -> DataFrame:
    """Top-10%, top-1% and bottom-50% wealth shares per entity, wave and imputation."""
    return D.top_shares(wealth_points(spark, root), GROUP_IMP)


def wealth_gini(spark: SparkSession, root: str) -> DataFrame:
    """Gini coefficient of net wealth per entity, wave and imputation."""
    return D.gini(wealth_points(spark, root), GROUP_IMP)


def approx_wealth_percentiles(spark: SparkSession, root: str,
                              probs: list[float] | None = None) -> DataFrame:
    """Weighted net-wealth percentiles per entity and wave, imputation 1.

    The value returned is the least net wealth whose cumulative weight share
    reaches p, from the bucketed running sums: exact, and distributed.
    """
    rows = _wealth_rows(spark, root).where(F.col("imp") == 1)
    points = D.lorenz_points(rows, GROUP, "net_wealth", "factor")
    return D.weighted_quantiles(points, GROUP, probs or PERCENTILES)


def pooled_wealth_percentiles(spark: SparkSession, root: str,
                              probs: list[float] | None = None) -> DataFrame:
    """Weighted net-wealth percentiles per imputation, averaged over imputations.

    Per (entity, wave, imp) the least net wealth whose cumulative weight share
    reaches p (as in approx_wealth_percentiles, but for every imputation); the
    pooled value is the plain mean over the imputations present, Rubin's point
    estimate.
    """
    probs = probs or PERCENTILES
    per_imp = D.weighted_quantiles(wealth_points(spark, root), GROUP_IMP, probs)
    return per_imp.groupBy(*GROUP, "p").agg(
        F.count(F.lit(1)).alias("n_imp"), F.avg("value").alias("value"))


def income_log_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Weighted population standard deviation of log household income."""
    rows = households(spark, root).where((F.col("ytoth") > 0) & (F.col("factor") > 0))
    stats = D.weighted_log_power_stats(rows, GROUP_IMP, "ytoth", "factor")
    return stats.select(*GROUP_IMP, F.col("sd_log").alias("sd_log_income"),
                        F.col("n_used").cast("bigint").alias("n_used"))


def _borrower_mass(hh: DataFrame) -> DataFrame:
    rows = hh.where(F.col("net_liquid_assets").isNotNull() & (F.col("factor") > 0))
    liquid, f = F.col("net_liquid_assets"), F.col("factor")
    out = rows.groupBy(*GROUP_IMP).agg(
        F.sum(f).alias("_w"),
        F.coalesce(F.sum(F.when(liquid <= 0, f)), F.lit(0.0)).alias("_m"),
        F.coalesce(F.sum(F.when(liquid <= 0, f * liquid)), F.lit(0.0)).alias("_d"))
    return out.select(*GROUP_IMP, (F.col("_m") / F.col("_w")).alias("borrower_mass"),
                      (F.col("_d") / F.col("_w")).alias("gross_debt"))


def borrower_mass(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mass and partial total of net liquid assets at or below zero."""
    return _borrower_mass(households(spark, root))


HIST_BINS = 60
LIQUID_RANGE = (-1e8, 1e10)
ILLIQUID_RANGE = (0.0, 1e10)


def wealth_histogram(spark: SparkSession, root: str, n: int = HIST_BINS) -> DataFrame:
    """Weighted joint and marginal mass of liquid and illiquid assets on log-spaced bins."""
    rows = households(spark, root).where(F.col("factor") > 0)
    binned = rows.select(
        *GROUP, "factor",
        D.bin_index(F.col("net_liquid_assets"), D.log_edges(*LIQUID_RANGE, n)).alias("liquid_bin"),
        D.bin_index(F.col("net_illiquid_assets"), D.log_edges(*ILLIQUID_RANGE, n)).alias("illiquid_bin"))
    cells = binned.groupBy(*GROUP, "liquid_bin", "illiquid_bin").agg(
        F.sum("factor").alias("w"), F.count(F.lit(1)).alias("n_rows"))
    lb, ib = F.col("liquid_bin"), F.col("illiquid_bin")
    joint = cells.where(lb.isNotNull() & ib.isNotNull())
    liq = cells.where(lb.isNotNull()).groupBy(*GROUP, "liquid_bin").agg(
        F.sum("w").alias("w"), F.sum("n_rows").alias("n_rows")).withColumn(
        "illiquid_bin", F.lit(None).cast("int"))
    ill = cells.where(ib.isNotNull()).groupBy(*GROUP, "illiquid_bin").agg(
        F.sum("w").alias("w"), F.sum("n_rows").alias("n_rows")).withColumn(
        "liquid_bin", F.lit(None).cast("int"))
    parts = []
    for part, kind in [(joint, "joint"), (liq, "liquid"), (ill, "illiquid")]:
        parts.append(part.select(*GROUP, "liquid_bin", "illiquid_bin", "w", "n_rows",
                                 F.lit(kind).alias("_kind")))
    allcells = parts[0].unionByName(parts[1]).unionByName(parts[2])
    denom = F.sum("w").over(Window.partitionBy(*GROUP, "_kind"))
    return allcells.select(*GROUP, "liquid_bin", "illiquid_bin", (F.col("w") / denom).alias("mass"),
                           F.col("n_rows").cast("bigint").alias("n_rows"))


MOMENTS = ["B/K", "T10W", "Frac Borrowers", "Gini wealth"]


def household_moments(spark: SparkSession, root: str) -> DataFrame:
    """B/K, top-10% wealth share, borrower mass and wealth Gini, pooled over imputations."""
    hh = households(spark, root).where(F.col("factor") > 0)
    f = F.col("factor")
    liquid = F.col("net_liquid_assets")
    # One aggregation over households (B/K and the borrower mass, as in
    # borrower_mass: weight at or below zero over weight with known liquid
    # assets) and one over the Lorenz points (top share and Gini).
    sums = hh.groupBy(*GROUP_IMP).agg(
        *ratio_sums(liquid, F.col("net_illiquid_assets"), f, F.lit(True), "r"),
        F.sum(F.when(liquid.isNotNull(), f)).alias("_w"),
        F.coalesce(F.sum(F.when(liquid <= 0, f)), F.lit(0.0)).alias("_m"))
    per_hh = sums.select(*GROUP_IMP, ratio_from("r").alias("B/K"),
                         (F.col("_m") / F.col("_w")).alias("Frac Borrowers"))
    points = D.lorenz_points(hh.where(F.col("net_wealth").isNotNull()), GROUP_IMP,
                             "net_wealth", "factor")
    stats = D.lorenz_stats(points, GROUP_IMP).select(
        *GROUP_IMP, F.col("top10").alias("T10W"), F.col("gini").alias("Gini wealth"))
    per = per_hh.join(stats, GROUP_IMP, "left")
    long = per.select(*GROUP_IMP, F.inline(F.array(*[
        F.struct(F.lit(m).alias("moment"), F.col(f"`{m}`").alias("value")) for m in MOMENTS])))
    return long.groupBy(*GROUP, "moment").agg(
        F.when(F.count("value") == F.count(F.lit(1)), F.avg("value")).alias("value"))


TRANSFER_FLOOR = 0.1
TRANSFER_TAPER = 0.25


def transfer_incidence(spark: SparkSession, root: str, floor: float = TRANSFER_FLOOR,
                       taper: float = TRANSFER_TAPER) -> DataFrame:
    """Per-household transfer ``max(0, floor * mean pay - taper * income)`` and its group mean.

    Group statistics are aggregated first (map-side combined) and joined back;
    adaptive execution broadcasts the small per-group table or splits a skewed
    group's partition.
    """
    hh = households(spark, root).select("id", "imp", "entity", "wave", "factor", "ylabh", "ytotef")
    f = F.col("factor")
    pay_on = F.col("ylabh").isNotNull() & f.isNotNull()
    pay = hh.groupBy(*GROUP_IMP).agg(
        F.try_divide(F.sum(F.when(pay_on, f * F.col("ylabh"))), F.sum(F.when(pay_on, f)))
        .alias("agg_pay"))
    with_pay = hh.join(pay, GROUP_IMP, "left").withColumn(
        "transfer", F.when(F.col("ytotef").isNotNull() & F.col("agg_pay").isNotNull(),
                           F.greatest(F.lit(0.0), F.lit(floor) * F.col("agg_pay")
                                      - F.lit(taper) * F.col("ytotef"))))
    t_on = F.col("transfer").isNotNull() & f.isNotNull()
    mean = with_pay.groupBy(*GROUP_IMP).agg(
        F.try_divide(F.sum(F.when(t_on, f * F.col("transfer"))), F.sum(F.when(t_on, f)))
        .alias("mean_transfer"))
    return with_pay.join(mean, GROUP_IMP, "left").select(
        "id", "imp", "entity", "wave", "transfer", "mean_transfer")
