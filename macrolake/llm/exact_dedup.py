"""Exact de-duplication of whole texts.

Texts are grouped by a 128-bit content hash together with their bytes, so two
different texts that share a hash stay apart.  Map-side aggregation leaves at
most one copy of a text per task to shuffle, however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import read, whole_text


def exact_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep: str = "smallest") -> DataFrame:
    """Each document's class of equal texts.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of the
    class, or the largest with ``keep="largest"``), ``group_size``, ``kept`` and
    ``text_sha256``.  A null text counts as empty; so all null and empty texts form
    one class.  Rows that repeat an id are counted like any other row.  An empty
    table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    content_hash = F.unhex(F.md5("text"))
    # Grouping by hash and text compares the bytes of texts that share a hash.
    classes = (texts.groupBy(content_hash.alias("content_hash"), "text")
               .agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("content_hash", F.sha2("text", 256).alias("text_sha256"),
                       "keep_id", "group_size"))
    rows = texts.select("id", content_hash.alias("content_hash"),
                        F.sha2("text", 256).alias("text_sha256"))
    return (rows.join(classes, ["content_hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each class of equal texts, all columns unchanged.

    The row of the smallest (or largest) id stays.  Where rows repeat that id, the one
    whose columns sort first (or last) stays; rows without an id go before others.
    """
    pick, has_id = (F.min, F.col(id_col).isNull()) if keep == "smallest" else (F.max, F.col(id_col).isNotNull())
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    row = F.struct(has_id, id_col, others.alias("others"), F.col(text_col).isNull().alias("is_null"))
    text = whole_text(text_col)
    stays = docs.groupBy(F.unhex(F.md5(text)).alias("content_hash"), text.alias("whole")).agg(pick(row).alias("row"))
    return stays.select(*[
        F.when(~F.col("row.is_null"), F.col("whole")).alias(c) if c == text_col else F.col("row.others")[c].alias(c)
        for c in docs.columns])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the newest (largest) id of its class of equal texts."""
    return exact_classes(read(spark, root, "documents", ["doc_id", "text"]), keep="largest")
