"""Landed series-provider responses: parse, classify and flatten.

A payload row carries one raw JSON response.  Parsing happens row-locally (no
shuffle); only compact parsed arrays ever cross the network, never the raw
bodies.

Element rules (shared by every reader here): an ``Obs`` element is kept when its
``statusCode`` is exactly ``OK``, its ``indexDateString`` reads as a day-first
date and its ``value`` reads as a finite double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.functions.dates import parse_day_first
from macrolake.functions.json_text import is_json, object_array
from macrolake.functions.numbers import lenient_number

OBS_ELEMENT = T.StructType([
    T.StructField("indexDateString", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("statusCode", T.StringType()),
])

SERIES_KEYS = ["entity", "snapshot", "series"]


def obs_array(body: Column) -> Column:
    """``Series.Obs`` of a body, or NULL when the body has no such array."""
    return object_array(body, ["Series", "Obs"], OBS_ELEMENT)


def kept_elements(obs: Column) -> Column:
    """Obs elements that pass the element rules, as ``struct(date, neg_pos, value)``.

    ``neg_pos`` is minus the 0-based position in the response, so the natural
    struct order (date, then neg_pos) puts the element listed last first within a
    date.  The lambdas reference only their own element, never the whole array,
    so every element costs O(1).
    """
    typed = F.transform(obs, lambda e, i: F.struct(
        parse_day_first(e.getField("indexDateString")).alias("date"),
        (-i).alias("neg_pos"),
        lenient_number(e.getField("value")).alias("value"),
        e.getField("statusCode").alias("status")))
    return F.transform(
        F.filter(typed, lambda e: (e.getField("status") == F.lit("OK"))
                 & e.getField("date").isNotNull() & e.getField("value").isNotNull()),
        lambda e: F.struct(e.getField("date").alias("date"),
                           e.getField("neg_pos").alias("neg_pos"),
                           e.getField("value").alias("value")))


def last_per_date(sorted_col: str) -> Column:
    """Keep, per date, the element listed last.

    ``sorted_col`` names a column already sorted by (date, neg_pos), so the last
    listing of a date is the first element of its run; an element survives when
    its predecessor has another date.  The column must be an attribute of the
    input (not an expression) because the lambda looks up the previous element.
    """
    arr = F.col(sorted_col)
    return F.filter(arr, lambda e, i: (i == 0) | (
        F.element_at(arr, i).getField("date") != e.getField("date")))


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """HTTP-200 payloads with their cleaned observations.

    Output: ``entity, snapshot, series, series_id, landed_at, payload_id, obs`` where
    ``obs`` is ``array<struct<date, neg_pos, value>>`` after both element rules,
    sorted by date, and NULL when the body holds no ``Series.Obs`` array (such a
    payload is not usable).  Parsing and cleaning are row-local: no shuffle.
    Unusable rows are kept rather than filtered here, because a filter on the
    parsed array would be pushed below any repartitioning of the input and
    parse every body a second time.
    """
    cols = [*SERIES_KEYS, "series_id", "landed_at", "payload_id"]
    parsed = (payloads
              .where(F.col("http_status") == 200)
              .select(*cols, F.array_sort(kept_elements(obs_array(F.col("body")))).alias("sorted_obs")))
    return parsed.select(*cols, last_per_date("sorted_obs").alias("obs"))


def choose_payload(usable: DataFrame) -> DataFrame:
    """One usable payload per (entity, snapshot, series): latest ``landed_at``, then highest id.

    A single aggregation on the series key; payloads without an observation
    array get a NULL ordering value, which ``max_by`` skips, so they never win.
    Re-delivered copies of one payload are identical, so they need no separate
    de-duplication pass.

    All series of a pull come to one task.  Aggregations by pull, or by pull and date,
    then need no further shuffle and hold a pull's dates once, not once for each series.
    """
    order = F.when(F.col("obs").isNotNull(), F.struct("landed_at", "payload_id"))
    return (usable.repartition("entity", "snapshot").groupBy(*SERIES_KEYS)
            .agg(F.max_by(F.struct("series_id", "landed_at", "payload_id", "obs"), order).alias("w"))
            .where(F.col("w").isNotNull())
            .select(*SERIES_KEYS, "w.series_id", "w.landed_at", "w.payload_id", "w.obs"))


def explode_obs(chosen: DataFrame) -> DataFrame:
    """One row per kept observation of each chosen payload."""
    return (chosen
            .select(*SERIES_KEYS, "series_id", F.explode("obs").alias("o"))
            .select(*SERIES_KEYS, "series_id",
                    F.col("o.date").alias("date"), F.col("o.value").alias("value"),
                    F.lit("OK").alias("status")))


def parse_series_payloads(payloads: DataFrame) -> DataFrame:
    """Landed responses to clean observations, one row per (entity, snapshot, series, date).

    Columns: entity, snapshot, series, series_id, date, value, status.
    """
    return explode_obs(choose_payload(usable_payloads(payloads)))


def payload_status(payloads: DataFrame) -> DataFrame:
    """Why each payload yields observations or not, with the count and range of kept ones.

    Only a body without an observation array is parsed again, to tell text that
    is not JSON at all (``malformed``) from JSON that lacks the array.  Rows are
    classified where they lie and only the compact result is grouped by
    ``payload_id`` (re-delivered copies are identical, so any copy speaks for
    all).
    """
    body = F.col("body")
    staged = payloads.select(
        "payload_id", "entity", "snapshot", "series", "http_status", "body",
        F.when(F.col("http_status") == 200, obs_array(body)).alias("obs"))
    kept = staged.select("*", kept_elements(F.col("obs")).alias("kept"))
    obs = F.col("obs")
    n_kept = F.coalesce(F.size("kept"), F.lit(0))
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(body.isNull() | (body == ""), "no_body")
              .when(obs.isNull() & ~is_json(body), "malformed")
              .when(obs.isNull() | (F.size(obs) == 0), "no_observations")
              .when(n_kept == 0, "no_valid_observations")
              .otherwise("ok"))
    per_row = kept.select(
        "payload_id", "entity", "snapshot", "series", "http_status",
        reason.alias("reason"),
        F.when(F.col("http_status") == 200, n_kept).otherwise(0).cast("bigint").alias("n_obs"),
        F.array_min(F.transform("kept", lambda e: e.getField("date"))).alias("first_date"),
        F.array_max(F.transform("kept", lambda e: e.getField("date"))).alias("last_date"))
    return (per_row.groupBy("payload_id")
            .agg(*[F.any_value(c).alias(c) for c in
                   ["entity", "snapshot", "series", "http_status", "reason", "n_obs",
                    "first_date", "last_date"]]))
