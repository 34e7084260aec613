"""Analytics over model output tables: impulse responses, shock series, sampler draws
and calibration moments.

Every job is keyed by model run (or sampler chain), so the work spreads over
runs.  Per-run arrays (a response path over horizons, a shock series over
periods) are bounded by the model's dimensions, not by the amount of data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.functions.text import ascii_names
from macrolake.operators.distribution import exact_percentiles
from macrolake.sources.tables import read_table

RESP_KEYS = ["run", "shock", "variable", "horizon"]


def response_table(spark: SparkSession, root: str, nulls_as_zero: bool = True) -> DataFrame:
    """One response per (run, shock, variable, horizon).

    Identical rows count once; a key still repeated takes the mean of its
    non-NULL responses.  With ``nulls_as_zero`` a missing response counts as 0.
    """
    raw = read_table(spark, root, "responses").dropDuplicates()
    value = F.avg("response")
    if nulls_as_zero:
        value = F.coalesce(value, F.lit(0.0))
    return raw.groupBy(*RESP_KEYS).agg(value.alias("response"))


def shock_table(spark: SparkSession, root: str) -> DataFrame:
    """One innovation per (run, shock, t); NULL innovations count as 0."""
    raw = read_table(spark, root, "shocks").dropDuplicates()
    return raw.groupBy("run", "shock", "t").agg(
        F.coalesce(F.avg("innovation"), F.lit(0.0)).alias("innovation"))


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shock_categories", ["shock", "category"])


def with_category(df: DataFrame, cats: DataFrame, other: str = "Other") -> DataFrame:
    """Attach each shock's group; unmapped shocks fall in ``other``."""
    return (df.join(cats, "shock", "left")
            .withColumn("category", F.coalesce(F.col("category"), F.lit(other))))


def variance_shares(resp: DataFrame) -> DataFrame:
    """Each shock's share of the cumulative squared response up to each horizon."""
    path = Window.partitionBy("run", "shock", "variable").orderBy("horizon").rowsBetween(
        Window.unboundedPreceding, 0)
    cum = resp.select("run", "variable", "horizon", "shock",
                      F.sum(F.col("response") * F.col("response")).over(path).alias("cum"))
    total = Window.partitionBy("run", "variable", "horizon")
    return cum.select("run", "variable", "horizon", "shock",
                      F.try_divide(F.col("cum"), F.sum("cum").over(total)).alias("share"))


def variance_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Share of each shock in the cumulative squared response, per run, variable, horizon."""
    return variance_shares(response_table(spark, root))


BAND_GRID = 128
BAND_PERIODS = (6, 32)


def band_frequencies(periods: tuple[int, int] = BAND_PERIODS, grid: int = BAND_GRID) -> list[float]:
    """Frequencies pi*k/grid (k = 0..grid) within [2pi/long, 2pi/short]."""
    lo, hi = 2 * math.pi / periods[1], 2 * math.pi / periods[0]
    return [math.pi * k / grid for k in range(grid + 1) if lo <= math.pi * k / grid <= hi]


def band_power(resp: DataFrame, freqs: list[float]) -> DataFrame:
    """Spectral power of each response path summed over ``freqs``.

    One aggregation per (run, shock, variable) accumulates the cosine and sine
    sums at every frequency at once (map-side combined, no fan-out of rows).
    """
    h = F.col("horizon").cast("double")
    v = F.col("response")
    sums = []
    for i, w in enumerate(freqs):
        sums += [F.sum(v * F.cos(F.lit(w) * h)).alias(f"c{i}"),
                 F.sum(v * F.sin(F.lit(w) * h)).alias(f"s{i}")]
    agg = resp.groupBy("run", "shock", "variable").agg(*sums)
    power = sum((F.col(f"c{i}") * F.col(f"c{i}") + F.col(f"s{i}") * F.col(f"s{i}")
                 for i in range(len(freqs))), F.lit(0.0))
    return agg.select("run", "shock", "variable", power.alias("band_power"))


def band_variance(spark: SparkSession, root: str) -> DataFrame:
    """Each shock's share of response variance within the 6-32 quarter band."""
    bp = band_power(response_table(spark, root), band_frequencies())
    total = Window.partitionBy("run", "variable")
    return bp.select("run", "variable", "shock", "band_power",
                     F.try_divide(F.col("band_power"), F.sum("band_power").over(total)).alias("share"))


def contributions(resp: DataFrame, shocks: DataFrame) -> DataFrame:
    """Contribution of each shock to each variable at each shock period t.

    contribution(t) = sum over horizons h <= t - 1 of response(h) * innovation(t - h),
    with absent innovations taken as 0, so a period before the first has a contribution of 0.  Each (run, shock) series becomes one
    dense array indexed by period and each response path one array (both
    bounded by the model's periods and horizons); the convolution then runs as
    array functions, row-locally, without materialising period-horizon pairs.
    """
    series = shocks.groupBy("run", "shock").agg(
        F.map_from_entries(F.collect_list(F.struct("t", "innovation"))).alias("innov"),
        F.array_sort(F.collect_list("t")).alias("ts"))
    dense = series.select("run", "shock", "ts", F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.array_max("ts"))),
        lambda t: F.coalesce(F.try_element_at(F.col("innov"), t), F.lit(0.0))).alias("e"))
    # The convolution costs far more CPU than its compact rows suggest, so the
    # paths are hash-partitioned by (run, shock) into the session's shuffle
    # partitions: the aggregation and the join reuse that partitioning, and
    # adaptive coalescing, which sizes partitions by bytes, cannot fold the
    # convolution into a few tasks.
    n_parts = int(resp.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = resp.repartition(n_parts, "run", "shock").groupBy("run", "shock", "variable").agg(
        F.array_sort(F.filter(F.collect_list(F.struct("horizon", "response")),
                              lambda p: p.getField("horizon") >= 0)).alias("path"))
    joined = paths.join(dense, ["run", "shock"], "inner")

    def at(t):
        # The path holds distinct non-negative horizons in ascending order, so the
        # ones <= t - 1 are a prefix of at most t elements: only that slice is
        # visited.  A gap in the horizons can let a later one into the slice,
        # which the guard skips.
        def add(acc, p):
            h = p.getField("horizon")
            return acc + F.when(h <= t - 1, p.getField("response") * F.element_at(F.col("e"), t - h)) \
                .otherwise(F.lit(0.0))
        return F.aggregate(F.slice("path", 1, F.greatest(t, F.lit(0))), F.lit(0.0), add)

    return joined.select("run", "shock", "variable", F.inline(F.transform(
        "ts", lambda t: F.struct(t.alias("t"), at(t).alias("contribution")))))


def historical_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Contribution of each shock to each variable over time, per run."""
    return contributions(response_table(spark, root), shock_table(spark, root))


def category_variance_shares(spark: SparkSession, root: str) -> DataFrame:
    """Variance shares summed into shock groups (unmapped shocks in ``Other``)."""
    shares = with_category(variance_decomposition(spark, root), categories(spark, root))
    return shares.groupBy("run", "variable", "horizon", "category").agg(
        F.when(F.count("share") == F.count(F.lit(1)), F.sum("share")).alias("share"))


def historical_contributions_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Historical contributions summed into shock groups, plus an ``All`` total."""
    contrib = with_category(historical_decomposition(spark, root), categories(spark, root))
    by_cat = contrib.groupBy("run", "variable", "t", "category").agg(
        F.sum("contribution").alias("contribution"))
    total = by_cat.groupBy("run", "variable", "t").agg(
        F.sum("contribution").alias("contribution")).withColumn("category", F.lit("All"))
    return by_cat.unionByName(total).select("run", "variable", "t", "category", "contribution")


COMPARE_SHOCKS = ["Rshock", "Gshock"]
COMPARE_VARIABLES = ["Ygrowth", "π"]


def compare_runs(spark: SparkSession, root: str, shocks: list[str] | None = None,
                 variables: list[str] | None = None) -> DataFrame:
    """Responses of every run next to the baseline run (the least run id)."""
    every = response_table(spark, root, nulls_as_zero=False)
    baseline_run = every.agg(F.min("run").alias("baseline_run"))
    resp = every.where(F.col("shock").isin(shocks or COMPARE_SHOCKS)
                       & F.col("variable").isin(variables or COMPARE_VARIABLES))
    base = (resp.join(baseline_run, resp["run"] == baseline_run["baseline_run"], "left_semi")
            .select("shock", "variable", "horizon", F.col("response").alias("baseline_value")))
    others = resp.join(baseline_run, resp["run"] != baseline_run["baseline_run"], "left_semi")
    return (others.join(base, ["shock", "variable", "horizon"], "inner")
            .select("run", "shock", "variable", "horizon", F.col("response").alias("value"),
                    "baseline_value", (F.col("response") - F.col("baseline_value")).alias("diff")))


def posterior_irf_bands(spark: SparkSession, root: str) -> DataFrame:
    """Across-run mean and 5/50/95 percentile bands of impulse responses."""
    resp = response_table(spark, root, nulls_as_zero=False).where(F.col("response").isNotNull())
    keys = ["shock", "variable", "horizon"]
    pct = exact_percentiles(resp, keys, "response", [0.05, 0.5, 0.95], ["p05", "p50", "p95"],
                            with_mean=True)
    return pct.select(*keys, F.col("n").alias("n_runs"), "mean", "p05", "p50", "p95")


BURN_IN = 100


def posterior_summary(spark: SparkSession, root: str, burn_in: int = BURN_IN) -> DataFrame:
    """Posterior mean, spread, percentiles and chain acceptance rate after burn-in."""
    draws = read_table(spark, root, "draws", ["chain", "draw", "param", "param_value"]).dropDuplicates()
    kept = draws.where(F.col("draw") > burn_in).withColumnRenamed("param", "parameter")
    keys = ["chain", "parameter"]
    moments = kept.groupBy(*keys).agg(F.avg("param_value").alias("mean"),
                                      F.stddev_samp("param_value").alias("sd"))
    pct = exact_percentiles(kept, keys, "param_value", [0.05, 0.5, 0.95], ["p05", "p50", "p95"])

    vectors = draws.groupBy("chain", "draw").agg(
        F.array_sort(F.collect_list(F.struct("param", "param_value"))).alias("vec"))
    prev = vectors.select("chain", (F.col("draw") + 1).alias("draw"), F.col("vec").alias("prev_vec"))
    moves = (vectors.where(F.col("draw") > burn_in).join(prev, ["chain", "draw"], "inner")
             .groupBy("chain").agg(
                 (F.count_if(F.col("vec") != F.col("prev_vec")) / F.count(F.lit(1)))
                 .alias("acceptance_rate")))
    return (pct.join(moments, keys).join(moves, "chain", "left")
            .select(*keys, F.col("n").alias("n_draws"), "mean", "sd", "p05", "p50", "p95",
                    "acceptance_rate"))


def chain_convergence(spark: SparkSession, root: str, burn_in: int = BURN_IN) -> DataFrame:
    """Whether the chains agree on each parameter: spread within and between them, and R-hat.

    R-hat compares the variance of all chains together with that inside them; near 1 they
    agree.  It is NULL for one chain and for draws that never move.  Chains with fewer than
    two draws after burn-in are left out.
    """
    kept = read_table(spark, root, "draws").dropDuplicates().where(
        (F.col("draw") > burn_in) & F.col("param_value").isNotNull())
    chains = kept.groupBy("param", "chain").agg(
        F.count("*").alias("n"), F.avg("param_value").alias("mean"),
        F.var_samp("param_value").alias("variance")).where("n > 1")
    both = chains.groupBy(F.col("param").alias("parameter")).agg(
        F.count("*").alias("n_chains"), F.avg("mean").alias("mean"), F.avg("variance").alias("within"),
        F.var_samp("mean").alias("between"), F.min("n").alias("n"))
    within, between, n = F.col("within"), F.col("between"), F.col("n")
    return both.select(
        "parameter", "n_chains", "mean", F.sqrt(within).alias("within_sd"),
        F.sqrt(between).alias("between_sd"),
        F.when(within > 0, F.sqrt(((n - 1) / n * within + between) / within)).alias("r_hat"))


def rank_calibration_runs(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` candidate runs closest to the targets (sum of squared relative errors)."""
    moments = read_table(spark, root, "moments").groupBy("run", "moment").agg(
        F.avg("moment_value").alias("value"))
    targets = read_table(spark, root, "targets")
    matched = moments.join(targets, "moment", "inner")
    n_used = matched.agg(F.count_distinct("moment").alias("k"))
    per_run = matched.groupBy("run").agg(
        F.count("value").alias("n_moments"),
        F.sum(F.pow(F.try_divide(F.col("value") - F.col("target"), F.col("target")), 2)).alias("score"))
    ranked = (per_run.join(n_used, per_run["n_moments"] == n_used["k"], "left_semi")
              .where(F.col("score").isNotNull())
              .orderBy("score", "run").limit(top))
    return ranked.select(
        F.row_number().over(Window.orderBy("score", "run")).alias("rank"), "run", "score",
        F.col("n_moments").cast("int").alias("n_moments"))


def ascii_variable_labels(spark: SparkSession, root: str) -> DataFrame:
    """Variable, shock and parameter names with Greek letters spelled out."""
    resp = read_table(spark, root, "responses", ["variable", "shock"])
    names = (resp.select(F.lit("variable").alias("kind"), F.col("variable").alias("name"))
             .unionByName(resp.select(F.lit("shock").alias("kind"), F.col("shock").alias("name")))
             .unionByName(read_table(spark, root, "draws", ["param"]).select(
                 F.lit("parameter").alias("kind"), F.col("param").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("kind", "name", ascii_names(F.col("name")).alias("ascii_name"))
