"""What the team that pulls the data looks at: what to request next, and how each entity stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.functions.dates import parse_day_first
from macrolake.functions.json_text import object_array
from macrolake.operators.common import sorted_join
from macrolake.operators.observables import OBSERVABLE_COLUMNS
from macrolake.plans.catalog import SERIES_INFO
from macrolake.plans.observables import observables_of
from macrolake.plans.series import (
    GDP_IDENTITY, REQUIRED_SERIES, identity_by_date, identity_check, latest_entity_snapshot,
    latest_series_rows, series_rows)
from macrolake.plans.shares import tidy_shares
from macrolake.sources.tables import read_table


def listed_until(spark: SparkSession, root: str) -> DataFrame:
    """``series_id`` and ``last_listed``, the last observation that the newest catalogues name."""
    catalogues = read_table(spark, root, "catalog_payloads")
    newest = catalogues.groupBy("frequency").agg(F.max("snapshot").alias("snapshot"))
    listed = catalogues.join(newest, ["frequency", "snapshot"], "left_semi").select(
        F.explode(object_array(F.col("body"), ["SeriesInfos"], SERIES_INFO)).alias("e"))
    return listed.where(F.col("e.seriesId").isNotNull()).groupBy(F.col("e.seriesId").alias("series_id")).agg(
        F.max(parse_day_first(F.col("e.lastObservation"))).alias("last_listed"))


def next_pull_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which series of each entity to request again, and why.

    ``reason`` is the first that applies: ``unlisted`` (the catalogue doesn't know the
    series), ``never_received``, ``missing`` (not in the entity's newest pull), ``outdated``
    (the catalogue lists later observations than any pull brought) or ``current``.
    """
    key = ["entity", "series"]
    requested = read_table(spark, root, "payloads", [*key, "series_id", "landed_at", "payload_id"]).groupBy(
        *key).agg(F.max_by("series_id", F.struct("landed_at", "payload_id")).alias("series_id"))
    newest = latest_entity_snapshot(spark, root).withColumnRenamed("snapshot", "newest")
    held = series_rows(spark, root).groupBy(*key).agg(
        F.max("date").alias("last_held"), F.max("snapshot").alias("last_pull"))
    listed = listed_until(spark, root).withColumn("listed", F.lit(True))
    reason = (F.when(F.col("listed").isNull(), "unlisted")
              .when(F.col("last_held").isNull(), "never_received")
              .when(F.col("last_pull") < F.col("newest"), "missing")
              .when(F.col("last_listed") > F.col("last_held"), "outdated")
              .otherwise("current"))
    return (requested.join(newest, "entity").join(held, key, "left").join(listed, "series_id", "left")
            .select(*key, "series_id", "last_held", "last_listed", reason.alias("reason"))
            .withColumn("request", F.col("reason").isin("never_received", "missing", "outdated")))


def _moment(snapshot: Column) -> Column:
    """The time that a pull's name gives, or NULL."""
    return F.when(snapshot.rlike("^[0-9]{8}_[0-9]{6}$"),
                  F.try_to_timestamp(snapshot, F.lit("yyyyMMdd_HHmmss"))).cast("timestamp_ntz")


def entity_data_scorecard(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per entity: its newest pull's age, gaps and largest identity residual.

    The age is counted in whole days until ``as_of`` (``yyyyMMdd_HHmmss``, by default the
    latest pull of any entity).  ``empty_columns`` are the observables without a value.
    """
    newest = latest_entity_snapshot(spark, root)
    if as_of is None:
        as_of = read_table(spark, root, "payloads", ["snapshot"]).agg(
            F.max_by("snapshot", _moment(F.col("snapshot")))).first()[0]
    # Every figure comes from the newest pulls, so their bodies are parsed once for all.
    rows = latest_series_rows(spark, root).checkpoint()
    received = rows.where(F.col("series").isin(REQUIRED_SERIES)).groupBy("entity").agg(
        F.collect_set("series").alias("received"))
    residuals = identity_check(identity_by_date(rows), ["pib", *GDP_IDENTITY]).select(
        "entity", F.round("max_abs_residual", 6).alias("max_abs_residual"))
    filled = observables_of(rows, tidy_shares(spark, root)).groupBy("entity").agg(*[
        F.count(c).alias(c) for c in OBSERVABLE_COLUMNS])
    empty = F.array_compact(F.array(*[
        F.when(F.coalesce(F.col(c), F.lit(0)) == 0, F.lit(c)) for c in sorted(OBSERVABLE_COLUMNS)]))
    age = F.timestamp_diff("SECOND", _moment(F.col("snapshot")), _moment(F.lit(as_of)))
    missing = F.array_except(F.array(*[F.lit(s) for s in REQUIRED_SERIES]),
                             F.coalesce("received", F.array().cast("array<string>")))
    return (newest.join(received, "entity", "left").join(residuals, "entity", "left")
            .join(filled, "entity", "left")
            .select("entity", "snapshot", (age / 86400).cast("int").alias("age_days"),
                    sorted_join(missing).alias("missing_required"), "max_abs_residual",
                    F.array_join(empty, ",").alias("empty_columns"), F.size(empty).alias("n_empty")))
