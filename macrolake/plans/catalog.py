"""Series catalogue responses: flatten and search.

Catalogue payloads are few and fixed in size; parsing is row-local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.functions.json_text import object_array
from macrolake.sources.tables import read_table

SERIES_INFO = T.StructType([
    T.StructField("seriesId", T.StringType()),
    T.StructField("frequencyCode", T.StringType()),
    T.StructField("spanishTitle", T.StringType()),
    T.StructField("englishTitle", T.StringType()),
    T.StructField("firstObservation", T.StringType()),
    T.StructField("lastObservation", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])

DEFAULT_KEYWORD = "consumo|consumption"
DEFAULT_FREQUENCY = "QUARTERLY"


def flatten_catalog(payloads: DataFrame) -> DataFrame:
    """One row per listed series; bodies that are not JSON or lack the array yield nothing."""
    infos = object_array(F.col("body"), ["SeriesInfos"], SERIES_INFO)
    return (payloads.select("catalog_id", "frequency", "snapshot", F.posexplode(infos).alias("i", "e"))
            .select("catalog_id", "frequency", "snapshot", (F.col("i") + 1).alias("position"),
                    F.col("e.seriesId").alias("series_id"),
                    F.col("e.spanishTitle").alias("spanish_title"),
                    F.col("e.englishTitle").alias("english_title")))


def parse_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue responses flattened to one row per listed series."""
    return flatten_catalog(read_table(spark, root, "catalog_payloads"))


def search_catalog(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                   frequency: str | None = DEFAULT_FREQUENCY) -> DataFrame:
    """Latest-snapshot catalogue rows whose Spanish or English title matches ``keyword``.

    Matching ignores letter case (Unicode-aware, so accented letters match
    their other case and nothing else); an empty keyword keeps every row.
    """
    rows = parse_catalog(spark, root)
    if frequency is not None:
        rows = rows.where(F.col("frequency") == frequency)
    latest = rows.groupBy("frequency").agg(F.max("snapshot").alias("snapshot"))
    rows = rows.join(latest, ["frequency", "snapshot"], "left_semi")
    if keyword:
        pattern = "(?iu)" + keyword
        hit = (F.coalesce(F.col("spanish_title").rlike(pattern), F.lit(False))
               | F.coalesce(F.col("english_title").rlike(pattern), F.lit(False)))
        rows = rows.where(hit)
    return rows.select("catalog_id", "frequency", "snapshot", "series_id", "spanish_title",
                       "english_title")
