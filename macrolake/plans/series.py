"""Jobs over landed series-provider responses (the ``payloads`` table).

The clean series table is ``(entity, snapshot, series, series_id, date, value,
status)``.  Everything here is keyed by entity and snapshot, so one plan handles
every region and every pull; nothing is collected to the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.operators.balancing import balance_rows
from macrolake.operators.common import latest_per_key, only_latest, sorted_join
from macrolake.operators.distribution import exact_percentiles
from macrolake.operators.quality import coverage, identity_residuals
from macrolake.operators.timeseries import annual_knots, monotone_quarterly, resample_mean
from macrolake.session import checkpoint_root
from macrolake.sources import payloads as P
from macrolake.sources.tables import read_table
from macrolake.sources.versioned import read_versioned, replace_partitions, upsert

# Series the observables and calibration jobs cannot do without.
REQUIRED_SERIES = ["pib", "cpr", "cog", "fbkf", "vax", "xbs", "ibs", "deflator",
                   "hours_worked", "wage_index", "interbank_rate_1d", "population"]

# Output identity: pib = cpr + cog + fbkf + vax + xbs - ibs.
GDP_IDENTITY = {"cpr": 1, "cog": 1, "fbkf": 1, "vax": 1, "xbs": 1, "ibs": -1}

# Every documented identity: the series on the left and the signed parts it equals.
ACCOUNTING_IDENTITIES = {
    "pib": {"ddi": 1, "xbs": 1, "ibs": -1},
    "ddi": {"cto": 1, "fbkf": 1, "vax": 1},
    "cto": {"cpr": 1, "cog": 1},
    "cpr": {"cdu": 1, "cnd": 1, "cse": 1},
    "fbkf": {"fbkf_const": 1, "fbkf_maq": 1},
    "xbs": {"xbi": 1, "xse": 1},
    "xbi": {"xap": 1, "xmi": 1, "xin": 1},
    "ibs": {"ibi": 1, "ise": 1},
    "ibi": {"iap": 1, "imi": 1, "iin": 1},
}

MONTHLY_SERIES = ["hours_worked", "wage_index", "interbank_rate_1d"]

# Quarterly national-accounts series the provider delivers.
QUARTERLY_SERIES = ["pib", "ddi", "cto", "cpr", "cdu", "cnd", "cse", "cog", "fbkf", "fbkf_const",
                    "fbkf_maq", "vax", "xbs", "xbi", "xap", "xmi", "xin", "xse", "ibs", "ibi",
                    "iap", "imi", "iin", "ise", "deflator"]

_PAYLOAD_COLS = ["payload_id", "entity", "snapshot", "series", "series_id",
                 "landed_at", "http_status", "body"]


def load_payloads(spark: SparkSession, root: str, with_body: bool = True) -> DataFrame:
    if not with_body:
        cols = [c for c in _PAYLOAD_COLS if c != "body"] + ["requested_at"]
        return read_table(spark, root, "payloads", cols)
    return read_table(spark, root, "payloads", _PAYLOAD_COLS)


def series_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean observations of every payload (see ``sources.payloads``)."""
    return P.parse_series_payloads(load_payloads(spark, root))


def latest_entity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """``(entity, snapshot)`` of each entity's newest pull, whether or not it parses."""
    return latest_per_key(read_table(spark, root, "payloads", ["entity", "snapshot"]), ["entity"])


def latest_series_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean observations of each entity's newest pull only.

    The raw payloads are cut to the newest pull before any body is parsed: the
    semi-join key (entity, snapshot) is part of the payload-choice key, so the
    result equals filtering afterwards, but older pulls, which grow with every
    refresh, are never parsed.  The newest-pull table holds one row per entity,
    so adaptive execution broadcasts it from its measured size.
    """
    latest = latest_entity_snapshot(spark, root)
    return P.parse_series_payloads(only_latest(load_payloads(spark, root), latest, ["entity"]))


# ----------------------------------------------------------------------------- jobs


def parse_series_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One clean observation per entity, snapshot, series and date."""
    return series_rows(spark, root)


def payload_status(spark: SparkSession, root: str) -> DataFrame:
    """Every payload with the reason it yields observations or not."""
    return P.payload_status(read_table(
        spark, root, "payloads",
        ["payload_id", "entity", "snapshot", "series", "http_status", "body"]))


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's newest snapshot, its number of snapshots and the newest pull's payloads."""
    p = read_table(spark, root, "payloads", ["entity", "snapshot", "payload_id", "http_status"])
    # Rows sharing a payload_id are copies, so collapsing them first (combined
    # map-side) turns both distinct counts into plain counts.
    per_payload = p.groupBy("entity", "snapshot", "payload_id").agg(
        F.max((F.col("http_status") == 200).cast("int")).alias("ok"))
    per_snapshot = per_payload.groupBy("entity", "snapshot").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count_if(F.col("ok") == 1).alias("n_ok"))
    return per_snapshot.groupBy("entity").agg(
        F.max("snapshot").alias("latest_snapshot"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max_by("n_payloads", "snapshot").alias("n_payloads"),
        F.max_by("n_ok", "snapshot").alias("n_ok"))


def late_payload_report(spark: SparkSession, root: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Payloads that landed more than ``max_delay_seconds`` late or arrived more than once."""
    p = read_table(spark, root, "payloads",
                   ["payload_id", "entity", "snapshot", "series", "requested_at", "landed_at"])
    per_id = p.groupBy("payload_id").agg(
        F.any_value("entity").alias("entity"), F.any_value("snapshot").alias("snapshot"),
        F.any_value("series").alias("series"), F.min("requested_at").alias("requested_at"),
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_copies"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("landed_at"))
    out = per_id.select(
        "payload_id", "entity", "snapshot", "series",
        (delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        "n_copies", (delay_us > F.lit(max_delay_seconds * 1_000_000)).alias("is_late"))
    return out.where(F.col("is_late") | (F.col("n_copies") > 1))


def payload_latency_by_entity(spark: SparkSession, root: str,
                              max_delay_seconds: int = 3600) -> DataFrame:
    """Per entity and pull: payloads, re-deliveries, late landings and the delay distribution.

    A payload's delay is its earliest landing minus its request, in seconds.
    Median and 90th percentile interpolate linearly between order statistics;
    they come from bucketed running counts, so a pull with very many payloads
    is never gathered into one task.
    """
    p = read_table(spark, root, "payloads",
                   ["payload_id", "entity", "snapshot", "requested_at", "landed_at"])
    per_id = p.groupBy("payload_id").agg(
        F.any_value("entity").alias("entity"), F.any_value("snapshot").alias("snapshot"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.timestamp_diff("MICROSECOND", F.min("requested_at"), F.min("landed_at"))
         / F.lit(1_000_000)).alias("delay"))
    keys = ["entity", "snapshot"]
    pct = exact_percentiles(per_id, keys, "delay", [0.5, 0.9], ["p50_delay", "p90_delay"])
    counts = per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_if(F.col("n_rows") > 1).alias("n_redelivered"),
        F.count_if(F.col("delay") > max_delay_seconds).alias("n_late"),
        F.max("delay").alias("max_delay"))
    return counts.join(pct, keys, "left").select(
        *keys, "n_payloads", "n_redelivered", "n_late", "p50_delay", "p90_delay", "max_delay")


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count, first and last date of every series in each entity's newest pull."""
    rows = latest_series_rows(spark, root)
    return coverage(rows, ["entity", "snapshot", "series"]).select(
        "entity", "snapshot", "series", "n_obs", "first_date", "last_date")


def missing_required_series(spark: SparkSession, root: str,
                            required: list[str] | None = None) -> DataFrame:
    """Per entity and snapshot: requested series without rows and required series absent."""
    required = required or REQUIRED_SERIES
    requested = read_table(spark, root, "payloads", ["entity", "snapshot", "series"]).distinct()
    received = series_rows(spark, root).select("entity", "snapshot", "series").distinct() \
        .withColumn("got", F.lit(True))
    flagged = requested.join(received, ["entity", "snapshot", "series"], "left")
    per = flagged.groupBy("entity", "snapshot").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count("got").alias("n_received"),
        F.collect_list(F.when(F.col("got").isNull(), F.col("series"))).alias("skipped_list"),
        F.collect_list(F.when(F.col("got").isNotNull(), F.col("series"))).alias("got_list"))
    missing = F.array_except(F.array(*[F.lit(s) for s in required]), F.col("got_list"))
    return per.select(
        "entity", "snapshot", "n_requested", "n_received",
        sorted_join(F.col("skipped_list")).alias("skipped"),
        sorted_join(missing).alias("missing_required"),
        (F.size(missing) == 0).alias("complete"))


def identity_by_date(rows: DataFrame, identity: dict[str, int] | None = None,
                     lhs: str = "pib") -> DataFrame:
    """Per (entity, snapshot, date): the identity's series side by side and the residual.

    One conditional aggregation reads every series of the identity in a single
    pass; the residual exists only on dates where all of them have a value.
    """
    identity = identity or GDP_IDENTITY
    names = [lhs, *identity]
    wide = (rows.where(F.col("series").isin(names))
            .groupBy("entity", "snapshot", "date")
            .agg(*[F.max(F.when(F.col("series") == n, F.col("value"))).alias(n) for n in names]))
    return identity_residuals(wide, lhs, identity)


def identity_check(by_date: DataFrame, names: list[str], lhs: str = "pib") -> DataFrame:
    """Largest absolute and relative residual per (entity, snapshot) having every series.

    ``date_of_max`` is the earliest date reaching the largest absolute residual
    (a max over ``(|r|, -date)`` so ties go to the earlier date).
    """
    abs_res = F.abs(F.col("residual"))
    out = by_date.groupBy("entity", "snapshot").agg(
        *[F.count(n).alias(f"_n_{n}") for n in names],
        F.count("residual").alias("n_dates"),
        F.max(abs_res).alias("max_abs_residual"),
        F.max(F.when(abs_res.isNotNull(),
                     F.struct(abs_res.alias("a"), (-F.unix_date("date")).alias("d")))).alias("best"),
        F.max(F.try_divide(abs_res, F.abs(F.col(lhs)))).alias("max_rel_residual"))
    has_all = F.lit(True)
    for n in names:
        has_all = has_all & (F.col(f"_n_{n}") > 0)
    return out.where(has_all).select(
        "entity", "snapshot", "n_dates", "max_abs_residual",
        F.date_from_unix_date(-F.col("best.d")).alias("date_of_max"), "max_rel_residual")


def gdp_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Largest absolute and relative residual of output minus its expenditure parts."""
    by_date = identity_by_date(series_rows(spark, root))
    return identity_check(by_date, ["pib", *GDP_IDENTITY])


def gdp_identity_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Output, its expenditure parts and the identity residual per entity, pull and date.

    The rows behind ``gdp_identity_check``: the residual is NULL on dates where
    output or any part is missing.
    """
    return identity_by_date(series_rows(spark, root)).select(
        "entity", "snapshot", "date", "pib", *GDP_IDENTITY, "residual")


def accounting_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Every documented identity per entity and pull: its largest residual, or what it lacks.

    One row per identity, named by the series on its left.  ``missing_series`` lists its
    series without any observation in the pull; residuals exist on dates where all of its
    series have one.  All identities share one aggregation by date and one by pull.
    """
    names = sorted({n for left, parts in ACCOUNTING_IDENTITIES.items() for n in [left, *parts]})
    # Dates of other series count for nothing, so these share one row for each pull.
    date = F.when(F.col("series").isin(names), F.col("date")).alias("date")
    wide = series_rows(spark, root).groupBy("entity", "snapshot", date).agg(
        *[F.max(F.when(F.col("series") == n, F.col("value"))).alias(n) for n in names])
    found, rows = [F.count(n).alias(f"n_{n}") for n in names], []
    for left, parts in ACCOUNTING_IDENTITIES.items():
        right = sum(F.col(n) * sign for n, sign in parts.items())
        size = F.abs(F.round(F.col(left) - right, 6))
        found.append(F.struct(
            F.count(size).alias("n_dates"),
            F.max(F.when(size.isNotNull(), F.struct(size.alias("size"), (-F.unix_date("date")).alias("day")))
                  ).alias("worst"),
            F.max(F.try_divide(size, F.abs(F.col(left)))).alias("relative")).alias(f"of_{left}"))
        of = F.col(f"of_{left}")
        missing = F.array_compact(F.array(*[
            F.when(F.col(f"n_{n}") == 0, F.lit(n)) for n in sorted([left, *parts])]))
        rows.append(F.struct(
            F.lit(left).alias("identity"), F.array_join(missing, ",").alias("missing_series"),
            of["n_dates"].alias("n_dates"), of["worst"]["size"].alias("max_abs_residual"),
            F.date_from_unix_date(-of["worst"]["day"]).alias("date_of_max"),
            of["relative"].alias("max_rel_residual")))
    return wide.groupBy("entity", "snapshot").agg(*found).select(
        "entity", "snapshot", F.inline(F.array(*rows)))


def balanced_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's newest accounts, adjusted as little as possible until every identity holds.

    Series that the provider did not deliver for a date are filled where the identities and
    the other series determine them (``is_filled``).  Dates are balanced one by one.
    """
    return balance_rows(latest_series_rows(spark, root), ["entity", "date"], ACCOUNTING_IDENTITIES)


def identity_residual_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose output-identity residual changed between consecutive pulls of an entity.

    Pulls without any residual are passed over.  A date counts only if both pulls have a
    residual there and the two, rounded to 6 decimals, differ.
    """
    residuals = (identity_by_date(series_rows(spark, root))
                 .select("entity", "snapshot", "date", F.round("residual", 6).alias("residual"))
                 .where(F.col("residual").isNotNull()))
    pulls = residuals.select("entity", "snapshot").distinct().withColumn(
        "before", F.lag("snapshot").over(Window.partitionBy("entity").orderBy("snapshot")))
    earlier = Window.partitionBy("entity", "date").orderBy("snapshot")
    return (residuals.join(pulls, ["entity", "snapshot"])
            .withColumn("prev_snapshot", F.lag("snapshot").over(earlier))
            .withColumn("prev_residual", F.lag("residual").over(earlier))
            .where((F.col("prev_snapshot") == F.col("before"))
                   & (F.col("prev_residual") != F.col("residual")))
            .select("entity", "date", "prev_snapshot", "snapshot", "prev_residual", "residual",
                    (F.col("residual") - F.col("prev_residual")).alias("change")))


def duplicate_series_keys(spark: SparkSession, root: str) -> DataFrame:
    """Series dates listed more than once in one entity snapshot (any payload, any position).

    A date can only recur if its payload lists it twice or its series landed more than once
    in the pull.  Other payloads, most of them, are left out before their elements become
    rows.  The distinct counts are small per-key sets (a date occurs in few payloads), so
    they are collected as sets instead of planned as separate distinct aggregates, which
    would replicate every element row once per counted column.
    """
    landed = load_payloads(spark, root).where(F.col("http_status") == 200)
    # No filter may touch the parsed array alone: the optimizer would push it below the
    # join and parse every body again there.  ``inline_outer`` (for which no emptiness filter
    # is inferred) and a filter on the generated date drop bodies without kept elements.
    parsed = landed.select(*P.SERIES_KEYS, "payload_id",
                           P.kept_elements(P.obs_array(F.col("body"))).alias("kept"))
    dates = F.transform("kept", lambda e: e.getField("date"))
    parsed = parsed.select("*", (F.size(F.array_distinct(dates)) < F.size("kept")).alias("recurs"))
    # Reads the keys only, and is small unless most series land repeatedly.
    repeated = (landed.groupBy(*[F.col(k).alias(f"_{k}") for k in P.SERIES_KEYS])
                .agg(F.count(F.lit(1)).alias("n_landed")).where(F.col("n_landed") > 1))
    same_series = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in P.SERIES_KEYS])
    elems = (parsed.join(repeated, same_series, "left")
             .where(F.col("recurs") | F.col("n_landed").isNotNull())
             .select(*P.SERIES_KEYS, "payload_id", F.inline_outer("kept"))
             .where(F.col("date").isNotNull()))
    out = elems.groupBy(*P.SERIES_KEYS, "date").agg(
        F.size(F.collect_set(F.struct("payload_id", "neg_pos"))).cast("bigint").alias("n_rows"),
        F.size(F.collect_set("payload_id")).cast("bigint").alias("n_payloads"),
        F.size(F.collect_set("value")).cast("bigint").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return out.where(F.col("n_rows") > 1)


def merge_series_vintages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge all pulls into the current series table: the newest pull's value of each date.

    The table lies in ``folder`` (a new one under the shared checkpoint folder by default)
    and is keyed by entity, series and date.  Another run with the same folder adds what
    has landed since: it rewrites only the buckets with changed rows, can be repeated at
    no harm, and readers see all of it or nothing (see ``sources.versioned``).  A date that
    a later pull lacks keeps its last value.
    """
    folder = folder or f"{checkpoint_root(spark)}/current-series-{uuid.uuid4().hex}"
    return merge_pulls(series_rows(spark, root), folder)


def merge_pulls(rows: DataFrame, folder: str) -> DataFrame:
    """Merge parsed ``rows`` of any pulls into the current series table in ``folder``."""
    values = ["value", "series_id", "status", "snapshot"]
    updates = rows.select("entity", "series", "date", F.struct(*values).alias("newest"),
                          F.array_compact(F.array("snapshot")).alias("snapshots"))
    # Of two rows from the same pull, the one being merged replaces the one held.
    order = F.when(F.col("newest.snapshot").isNotNull(), F.struct("newest.snapshot", "is_new"))
    table = upsert(updates, folder, ["entity", "series", "date"], {
        "newest": F.max_by("newest", order),
        "snapshots": F.array_sort(F.array_distinct(F.flatten(F.collect_list("snapshots"))))})
    return table.select("entity", "series", "date", "newest.*", F.col("snapshots")[0].alias("first_snapshot"),
                        F.size("snapshots").cast("bigint").alias("n_vintages"))


def merge_vintages(rows: DataFrame) -> DataFrame:
    """Collapse snapshots to the newest value per (entity, series, date); dates never vanish.

    ``rows`` hold one row per (entity, snapshot, series, date), as the parser
    emits them, so the row count of a group is its number of snapshots: a plain
    count replaces a distinct count, which Spark would plan as an extra
    expand-and-shuffle pass.
    """
    latest = F.max_by(F.struct("value", "series_id", "status", "snapshot"), F.col("snapshot"))
    return (rows.groupBy("entity", "series", "date")
            .agg(latest.alias("w"), F.min("snapshot").alias("first_snapshot"),
                 F.count(F.lit(1)).alias("n_vintages"))
            .select("entity", "series", "date", "w.value", "w.series_id", "w.status",
                    "w.snapshot", "first_snapshot", "n_vintages"))


def current_series_wide(spark: SparkSession, root: str,
                        series: list[str] | None = None) -> DataFrame:
    """The current quarterly series as one row per entity and quarter, a column per series.

    Values come from the merged current table (newest pull holding each
    date), so a quarter dropped by a later pull keeps its last value.  Only
    quarter-start dates count; a series without a value in a quarter is NULL.
    """
    names = series or QUARTERLY_SERIES
    current = merge_vintages(series_rows(spark, root)).where(
        F.col("series").isin(names) & (F.col("date") == F.trunc("date", "quarter")))
    return (current.groupBy("entity", F.col("date").alias("quarter"))
            .agg(*[F.max(F.when(F.col("series") == n, F.col("value"))).alias(n) for n in names]))


def series_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Values that changed between consecutive snapshots holding the same series."""
    # Both branches start from the chosen payloads, whose shuffle (holding the
    # parsed arrays) is then computed once and reused.  That needs identical
    # scans in both, so the key filters the join would infer for one branch
    # only are stated up front (a NULL key never joins).  A snapshot holds a
    # series when its chosen payload kept an observation.
    payloads = load_payloads(spark, root).where(
        F.col("entity").isNotNull() & F.col("series").isNotNull() & F.col("snapshot").isNotNull())
    chosen = P.choose_payload(P.usable_payloads(payloads))
    rows = P.explode_obs(chosen).select("entity", "series", "snapshot", "date", "value")
    held = chosen.where(F.size("obs") > 0).select("entity", "series", "snapshot")
    prev = held.withColumn("prev_snapshot", F.lag("snapshot").over(
        Window.partitionBy("entity", "series").orderBy("snapshot")))
    w = Window.partitionBy("entity", "series", "date").orderBy("snapshot")
    paired = (rows.join(prev, ["entity", "series", "snapshot"])
              .withColumn("lag_snapshot", F.lag("snapshot").over(w))
              .withColumn("prev_value", F.lag("value").over(w)))
    return (paired.where((F.col("lag_snapshot") == F.col("prev_snapshot"))
                         & (F.col("value") != F.col("prev_value")))
            .select("entity", "series", "date", "prev_snapshot", "snapshot", "prev_value", "value",
                    (F.try_divide(F.col("value"), F.col("prev_value")) - 1).alias("rel_change")))


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and series: how often and how much consecutive pulls revised values.

    Counts revised (date, pull) pairs and distinct revised dates, the mean and
    largest absolute relative change (over revisions whose previous value is
    not zero) and the newest pull that revised anything.
    """
    rev = series_revisions(spark, root)
    abs_rel = F.abs(F.col("rel_change"))
    return rev.groupBy("entity", "series").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct("date").alias("n_dates_revised"),
        F.avg(abs_rel).alias("mean_abs_rel_change"),
        F.max(abs_rel).alias("max_abs_rel_change"),
        F.max("snapshot").alias("last_revising_snapshot"))


def monthly_to_quarterly(spark: SparkSession, root: str,
                         series: list[str] | None = None) -> DataFrame:
    """Quarterly means of each entity's monthly series, using the months present."""
    rows = latest_series_rows(spark, root).where(F.col("series").isin(series or MONTHLY_SERIES))
    return resample_mean(rows, ["entity", "series"]).select(
        "entity", "series", "quarter", "value", "n_months")


def quarterly_population(spark: SparkSession, root: str, series: str = "population") -> DataFrame:
    """Annual population interpolated to quarters by a monotone cubic spline."""
    knots = annual_knots(latest_series_rows(spark, root).where(F.col("series") == series), ["entity"])
    return monotone_quarterly(knots, ["entity"]).select(
        "entity", "quarter", F.col("value").alias("population"), "is_knot")


# ------------------------------------------------------------------- versioned ingest


def ingest_series(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the series table and its reports, a partition for each pull; return the input's pulls.

    ``folder`` (by default one for ``root`` under the shared checkpoint folder) gets the
    tables ``series``, ``skipped`` (requested series without observations), ``coverage``
    (count, first and last date of each series) and ``identity`` (largest residual of the
    output identity).  Another run replaces the pulls it holds, also where nothing is left
    to report, and leaves others alone.  ``read_versioned`` reads each table.
    """
    if folder is None:
        folder = f"{checkpoint_root(spark)}/series-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    key = ["entity", "snapshot", "series"]
    requested = read_table(spark, root, "payloads", key).distinct()
    pulls = [r[0] for r in requested.select("snapshot").distinct().collect()]
    replace_partitions(series_rows(spark, root), f"{folder}/series", "snapshot", pulls)
    written = read_versioned(spark, f"{folder}/series", pulls)

    def report(name: str, rows: DataFrame) -> None:
        # A pull has few rows in a report, too few for files of its own.
        replace_partitions(rows, f"{folder}/{name}", "snapshot", pulls, own_files=False)

    report("coverage", coverage(written, key))
    report("skipped", requested.join(read_versioned(spark, f"{folder}/coverage", pulls), key, "left_anti"))
    report("identity", identity_check(identity_by_date(written), ["pib", *GDP_IDENTITY]))
    return written
