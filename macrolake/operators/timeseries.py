"""Resampling, alignment and growth transforms on long or wide series tables.

The long layout is ``(keys..., series, date, value)``.  Window operators are
partitioned by entity keys; an entity's quarterly grid is bounded by the
calendar, so each window partition stays small no matter how much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.numbers import finite_or_null, safe_log


def resample_mean(df: DataFrame, keys: list[str], date_col: str = "date",
                  value_col: str = "value", to: str = "quarter") -> DataFrame:
    """Mean of the values present per period (one month is enough for a quarter).

    Output: ``keys..., <to>, value, n_months``.
    """
    return (df.withColumn(to, F.trunc(F.col(date_col), to))
            .groupBy(*keys, to)
            .agg(F.avg(value_col).alias("value"), F.count(value_col).alias("n_months")))


def annual_knots(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., year, value``: each year's value, the latest dated one if it has several."""
    return rows.groupBy(*keys, F.year("date").alias("year")).agg(
        F.max_by("value", "date").alias("value"))


def monotone_quarterly(knots: DataFrame, keys: list[str], year_col: str = "year",
                       value_col: str = "value") -> DataFrame:
    """Annual knots to quarters with a Fritsch-Carlson monotone cubic Hermite spline.

    Knots sit at Q1 of each year (``x = year``) and quarters at
    ``x = year + (q - 1) / 4``.  Interior slopes start at the mean of the adjacent
    secants and end slopes at the end secants; a left-to-right sweep then zeroes
    slopes at flat secants and rescales pairs that would overshoot.  Beyond the
    last knot the curve continues linearly with the end slope.  One knot gives a
    constant.  Output: ``keys..., quarter, value, is_knot`` from Q1 of the first
    knot year to Q4 of the last.

    Plan: the knots of one key (one per year, so bounded by the calendar) are
    gathered into an array once; the sequential sweep is a single O(n) array
    fold that carries the next slope; the result is exploded back to knot rows,
    and each knot row generates the quarters up to the next knot and evaluates
    the Hermite polynomial row by row.
    """
    per_key = (knots.where(F.col(value_col).isNotNull() & F.col(year_col).isNotNull())
               .groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col(year_col).cast("double").alias("x"),
                   F.col(value_col).cast("double").alias("y")))).alias("k")))
    xs = F.transform("k", lambda e: e.getField("x"))
    ys = F.transform("k", lambda e: e.getField("y"))
    n = F.size("k")

    # Secants s_k (k = 0..n-2) and starting slopes m0_k (k = 0..n-1).
    secants = F.transform(F.slice(F.col("k"), 1, F.greatest(n - 1, F.lit(0))),
                          lambda e, i: (F.element_at("k", i + 2).getField("y") - e.getField("y"))
                          / (F.element_at("k", i + 2).getField("x") - e.getField("x")))
    staged = per_key.select(*keys, xs.alias("xs"), ys.alias("ys"), secants.alias("s"))
    start = F.transform("xs", lambda _, i: F.when(F.size("s") == 0, F.lit(0.0))
                        .when(i == 0, F.element_at("s", 1))
                        .when(i == F.size("s"), F.element_at("s", -1))
                        .otherwise((F.element_at("s", i) + F.element_at("s", i + 1)) / 2))
    staged = staged.select(*keys, "xs", "ys", "s", start.alias("m0"))

    def sweep(acc: Column, k: Column) -> Column:
        sk = F.element_at("s", k + 1)
        mk = acc.getField("carry")
        mk1 = F.element_at("m0", k + 2)
        alpha, beta = mk / sk, mk1 / sk
        a = 2 * alpha + beta - 3
        b = alpha + 2 * beta - 3
        limit = (a > 0) & (b > 0) & (alpha * (a + b) < a * a)
        tau = F.lit(3.0) / F.sqrt(alpha * alpha + beta * beta)
        new_k = F.when(sk == 0, F.lit(0.0)).when(limit, tau * alpha * sk).otherwise(mk)
        new_k1 = F.when(sk == 0, F.lit(0.0)).when(limit, tau * beta * sk).otherwise(mk1)
        return F.struct(new_k1.alias("carry"),
                        F.array_append(acc.getField("out"), new_k).alias("out"))

    init = F.struct(F.element_at("m0", 1).alias("carry"),
                    F.array().cast("array<double>").alias("out"))
    swept = F.aggregate(F.sequence(F.lit(0), F.size("s") - 1), init, sweep,
                        lambda acc: F.array_append(acc.getField("out"), acc.getField("carry")))
    slopes = F.when(F.size("s") == 0, F.col("m0")).otherwise(swept)
    knot_rows = staged.select(*keys, F.posexplode(F.arrays_zip(
        F.col("xs").alias("x"), F.col("ys").alias("y"), slopes.alias("m"))).alias("i", "kn"))
    knot_rows = knot_rows.select(*keys, "i", "kn.x", "kn.y", "kn.m")

    nxt = Window.partitionBy(*keys).orderBy("i")
    spans = knot_rows.select(*keys, "x", "y", "m",
                             F.lead("x").over(nxt).alias("x1"), F.lead("y").over(nxt).alias("y1"),
                             F.lead("m").over(nxt).alias("m1"))
    n_quarters = F.when(F.col("x1").isNull(), F.lit(4)).otherwise(
        F.round((F.col("x1") - F.col("x")) * 4).cast("int"))
    quarters = spans.select("*", F.explode(F.sequence(F.lit(0), n_quarters - 1)).alias("j"))

    x = F.col("x") + F.col("j") / 4.0
    h = F.col("x1") - F.col("x")
    t = (x - F.col("x")) / h
    t2, t3 = t * t, t * t * t
    hermite = ((2 * t3 - 3 * t2 + 1) * F.col("y") + (t3 - 2 * t2 + t) * h * F.col("m")
               + (-2 * t3 + 3 * t2) * F.col("y1") + (t3 - t2) * h * F.col("m1"))
    linear = F.col("y") + F.col("m") * (x - F.col("x"))
    value = F.when(F.col("j") == 0, F.col("y")).when(F.col("x1").isNull(), linear).otherwise(hermite)
    year = (F.col("x") + F.floor(F.col("j") / 4)).cast("int")
    month = (F.col("j") % 4) * 3 + 1
    return quarters.select(*keys, F.make_date(year, month, F.lit(1)).alias("quarter"),
                           value.alias("value"), (F.col("j") == 0).alias("is_knot"))
