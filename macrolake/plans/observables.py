"""Flagship job: each entity's demeaned quarterly observables matrix, plus its checks.

Reads the newest series snapshot of every entity (from ``payloads``) and the
newest inequality export (from ``share_lines``).  Also offers the export of the
matrix as one CSV per entity and the per-column finite-value report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.operators.observables import (
    ANCHOR_SERIES, MONTHLY_SERIES, OBSERVABLE_COLUMNS, QUARTERLY_SERIES, observables_matrix,
    quarterly_wide)
from macrolake.operators.quality import finite_coverage
from macrolake.operators.statespace import kalman_smooth, kalman_smooth_local_level
from macrolake.operators.timeseries import annual_knots, monotone_quarterly
from macrolake.plans.series import latest_series_rows, series_rows
from macrolake.plans.shares import shares_q4, tidy_shares
from macrolake.sources.tables import read_table

log = logging.getLogger(__name__)

INPUT_SERIES = [*QUARTERLY_SERIES, *MONTHLY_SERIES, "population"]


def population_path(rows: DataFrame, series: str = "population") -> DataFrame:
    """Annual population rows interpolated to ``(entity, quarter, population, is_knot)``."""
    knots = annual_knots(rows.where(F.col("series") == series), ["entity"])
    return monotone_quarterly(knots, ["entity"]).select(
        "entity", "quarter", F.col("value").alias("population"), "is_knot")


def build_observables(spark: SparkSession, root: str, use_internal_demand: bool = True,
                      start_year: int | None = None, end_year: int | None = None,
                      dense: bool = False) -> DataFrame:
    """The twelve demeaned observables per (entity, quarter).

    ``start_year`` / ``end_year`` bound the sample (all data by default);
    ``dense`` puts every calendar quarter on the grid (see ``observables_matrix``).
    """
    # Both the series and the population come from these rows: bodies are parsed once.
    rows = latest_series_rows(spark, root).where(F.col("series").isin(INPUT_SERIES)).checkpoint()
    return observables_of(rows, tidy_shares(spark, root), use_internal_demand=use_internal_demand,
                          start_year=start_year, end_year=end_year, dense=dense)


def observables_of(rows: DataFrame, shares: DataFrame, **options: object) -> DataFrame:
    """The matrix from clean series ``rows`` of one pull per entity and the long ``shares`` table.

    ``options`` are those of ``observables_matrix``.
    """
    return observables_matrix(quarterly_wide(rows, ["entity"]), population_path(rows), shares_q4(shares),
                              ["entity"], **options)


def observables_by_vintage(spark: SparkSession, root: str,
                           use_internal_demand: bool = True, demean: bool = True) -> DataFrame:
    """The twelve demeaned observables per (entity, snapshot, quarter), for every pull.

    The same matrix as ``build_observables`` built from each pull instead of
    the newest only, to measure how data revisions move the model inputs.
    Every operator takes (entity, snapshot) as its keys; the inequality shares,
    which are not versioned by pull, are attached to each pull of their entity.
    """
    keys = ["entity", "snapshot"]
    rows = series_rows(spark, root)
    knots = annual_knots(rows.where(F.col("series") == "population"), keys)
    population = monotone_quarterly(knots, keys).select(
        *keys, "quarter", F.col("value").alias("population"))
    pulls = read_table(spark, root, "payloads", keys).distinct()
    shares = shares_q4(tidy_shares(spark, root)).join(pulls, "entity")
    return observables_matrix(quarterly_wide(rows, keys), population, shares, keys,
                              use_internal_demand=use_internal_demand, demean=demean)


def observables_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far pulls disagree on each observable: per entity, quarter and column.

    From ``observables_by_vintage``: the number of pulls with a value, the
    least and greatest value, their range and the sample standard deviation
    across pulls (NULL with fewer than two).  Columns no pull fills are left out.
    """
    by_pull = observables_by_vintage(spark, root)
    long = by_pull.select("entity", "quarter", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in OBSERVABLE_COLUMNS])))
    return (long.where(F.col("v").isNotNull())
            .groupBy("entity", "quarter", "column_name")
            .agg(F.count(F.lit(1)).alias("n_pulls"), F.min("v").alias("min_value"),
                 F.max("v").alias("max_value"), F.stddev_samp("v").alias("sd"))
            .select("entity", "quarter", "column_name", "n_pulls", "min_value", "max_value",
                    (F.col("max_value") - F.col("min_value")).alias("value_range"), "sd"))


def observables_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Finite count of each observables column per entity, ``ALL-NaN`` when there is none."""
    return finite_coverage(build_observables(spark, root), ["entity"], OBSERVABLE_COLUMNS).select(
        "entity", "column_name", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_finite").cast("bigint").alias("n_finite"), "label")


def observables_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per entity of the newest snapshots: grid size and whether population is present.

    An entity with an empty grid yields no observables; one without population
    yields NULL for every per-capita column.  ``check_observables`` turns these
    into an error and warnings.
    """
    return grid_checks(latest_series_rows(spark, root))


def grid_checks(rows: DataFrame) -> DataFrame:
    """``n_grid`` quarters with an anchor series and ``n_population`` years, per entity of ``rows``."""
    return rows.groupBy("entity").agg(
        F.count_distinct(F.when(F.col("series").isin(ANCHOR_SERIES), F.col("date")))
        .alias("n_grid"),
        F.count_if(F.col("series") == "population").alias("n_population"))


def check_observables(spark: SparkSession, root: str) -> DataFrame:
    """Stop when an entity has an empty grid; warn for each entity without population."""
    checks = observables_checks(spark, root).cache()
    empty = [r.entity for r in checks.where(F.col("n_grid") == 0).select("entity").collect()]
    if empty:
        raise ValueError(f"empty quarterly grid for entities {empty}")
    for r in checks.where(F.col("n_population") == 0).select("entity").collect():
        log.warning("population is absent for entity %s; per-capita columns are NULL", r.entity)
    return checks


def export_observables(observables: DataFrame, path: str) -> None:
    """One headered CSV per entity: the twelve columns in fixed order, sorted by quarter.

    The quarter itself is not written, so row order is the time index; missing
    values are written as ``NaN``.  Each entity lands in its own folder
    ``entity=...`` as a single sorted file.
    """
    (observables.repartition("entity")
     .sortWithinPartitions("entity", "quarter")
     .select("entity", *OBSERVABLE_COLUMNS)
     .write.partitionBy("entity")
     .option("header", True).option("nullValue", "NaN")
     .csv(path))


def smooth_panel(spark: SparkSession, root: str, signal_to_noise: float = 1.0,
                 system: DataFrame | None = None) -> DataFrame:
    """Kalman-smoothed observables per entity, with a row for every calendar quarter.

    ``system`` holds the state-space matrices of each entity (see
    ``operators.statespace.kalman_smooth``).  Without it, each column follows a
    local-level system estimated from the entity's own data, inside the grouped
    pass, so the matrix is built once.
    """
    obs = build_observables(spark, root, dense=True)
    if system is not None:
        return kalman_smooth(obs, system, ["entity"], "quarter", OBSERVABLE_COLUMNS)
    return kalman_smooth_local_level(obs, ["entity"], "quarter", OBSERVABLE_COLUMNS, signal_to_noise)
