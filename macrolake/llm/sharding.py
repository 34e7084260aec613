"""Shards balanced by bytes, tokens and rows at once.

Documents of equal text form a group that stays together unless it would fill more
than a shard; such groups are split evenly.  Groups are hashed into a
fixed number of bundles, so what is packed has the same size at any input size,
and the bundles are packed as vectors: largest first, each into the shard whose
remaining capacity has the highest dot product with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.llm.common import WORD, read, whole_text

# Bundles hashed for each shard.
BUNDLES_PER_SHARD = 256


def pack(vectors: np.ndarray, shards: int, weights: tuple[float, ...] = (8.0, 1.0, 1.0)
         ) -> np.ndarray:
    """The shard of each row of ``vectors``: one row per bundle, one column per resource.

    Every resource is scaled to a total of its weight, and every shard has an equal
    capacity; a heavier resource is balanced more closely.
    """
    total = vectors.sum(axis=0)
    weight = np.sqrt(weights)
    scaled = vectors / np.where(total > 0, total, 1) * weight
    residual = np.full((shards, vectors.shape[1]), 1.0 / shards) * weight
    placed = np.zeros(len(vectors), dtype=int)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        placed[i] = np.argmax(np.maximum(residual, 0) @ scaled[i])
        residual[placed[i]] -= scaled[i]
    return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Each document's shard and its place there.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus ``overhead``), ``tokens`` (words),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).  A null text counts as empty.  Rows that repeat an id are rows of
    their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = whole_text(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).alias("tokens"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("content_hash"))
    # Texts are read once; what follows reads some 50 bytes a document.
    rows = rows.checkpoint()

    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    # A group's largest part of any resource, in shards.  Fewer than 3 * shards groups
    # can be above 1; pieces of those fill half a shard at most, on average.
    shards_filled = F.greatest(*[
        total * shards / F.lit(max(1.0, float(n or 0)))
        for total, n in zip((F.sum("size"), F.sum("tokens"), F.count("*")), totals)])
    large = (rows.groupBy("content_hash").agg(shards_filled.alias("filled"))
             .filter("filled > 1")
             .select("content_hash", F.ceil(2 * F.col("filled")).alias("pieces")))
    piece = F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0))
    n_bundles = shards * BUNDLES_PER_SHARD
    bundled = rows.join(F.broadcast(large), "content_hash", "left").select(
        "id", "size", "tokens", "text_crc32",
        F.pmod(F.xxhash64("content_hash", piece), F.lit(n_bundles)).cast("int").alias("bundle"))

    sums = bundled.groupBy("bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect()
    sums.sort()
    placed = pack(np.array([r[1:] for r in sums], dtype=float).reshape(-1, 3), shards)
    filled = [0] * shards
    places = []
    for r, shard in zip(sums, placed.tolist()):
        places.append((r[0], shard, filled[shard]))
        filled[shard] += r[3]
    places = spark.createDataFrame(places, T.StructType([
        T.StructField("bundle", T.IntegerType()), T.StructField("shard", T.IntegerType()),
        T.StructField("first_slot", T.LongType())]))

    order = Window.partitionBy("bundle").orderBy("id", "text_crc32", "size")
    return (bundled.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(places), "bundle")
            .select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, tokens and rows."""
    shards = assign_shards(read(spark, root, "documents", ["doc_id", "text"]), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")
