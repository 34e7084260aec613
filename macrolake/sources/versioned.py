"""Tables whose readers move to a new version all at once.

A table is a folder with two parts:

- ``data/version=ID/COLUMN=VALUE``: the partitions that one run wrote, never changed later;
  small partitions can share files instead, which lie in ``data/version=ID``
- ``commits/NUMBER.json``: which version holds each partition, and the table's schema

A run writes its partitions first and the commit file last.  Readers follow the commit of
the highest number, so they see all of a run or nothing of it, and a run that fails leaves
nothing but an unused folder.  Partitions that a run does not replace stay where they are.

`upsert` keeps a table with one row per key this way: keys are dealt into hash buckets, and
only buckets with a changed row are written again.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
# A new keyed table gets a bucket for about so many rows, and a few in any case.
ROWS_PER_BUCKET, FEWEST_BUCKETS = 2_000_000, 8


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def last_commit(spark: SparkSession, folder: str) -> dict | None:
    """The newest commit: its ``number``, ``schema``, ``column`` and ``partitions``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/commits/*.json")
    found = _file_system(spark, folder).globStatus(path)
    if not found:
        return None
    newest = max((status.getPath() for status in found), key=lambda p: p.getName())
    commit = json.loads(spark.read.text(newest.toString(), wholetext=True).first()[0])
    return commit | {"number": int(newest.getName().split(".")[0])}


def _publish(spark: SparkSession, folder: str, number: int, commit: dict) -> None:
    """Make ``commit`` the table's newest; fails if another run took its number."""
    system, path = _file_system(spark, folder), spark._jvm.org.apache.hadoop.fs.Path
    target = path(f"{folder}/commits/{number:08d}.json")
    draft = path(f"{folder}/commits/draft-{uuid.uuid4().hex}")
    out = system.create(draft, False)
    out.write(bytearray(json.dumps(commit).encode()))
    out.close()
    if system.exists(target) or not system.rename(draft, target):
        raise RuntimeError(f"{folder} was changed by another run; run again")


def replace_partitions(rows: DataFrame, folder: str, column: str, values: list,
                       start_anew: bool = False, own_files: bool = True) -> None:
    """Replace the partitions ``values`` of ``column`` by ``rows`` and leave others alone.

    A partition in ``values`` that ``rows`` has nothing for becomes empty.  ``rows`` must
    not hold other partitions.  With ``start_anew`` the table has only the new ones.
    Without ``own_files`` partitions share files: writing and reading many small ones then
    takes time by their rows, not by their number.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    before = last_commit(spark, folder)
    # Few files for each partition, several where one is large.
    (rows.hint("rebalance", column).write.partitionBy(*[column] * own_files)
     .parquet(f"{folder}/data/version={version}"))
    partitions = {} if before is None or start_anew else before["partitions"]
    partitions |= {str(v): version for v in values}
    written = (before or {}).get("written", {}) | {version: [len(set(map(str, values))), own_files]}
    _publish(spark, folder, before["number"] + 1 if before else 1, {
        "column": column, "schema": json.loads(rows.schema.json()), "partitions": partitions,
        # Of each version in use: how many partitions it wrote, and whether to files of their own.
        "written": {v: written[v] for v in set(partitions.values()) if v in written}})


def replace_table(rows: DataFrame, folder: str, by: list[str] | None = None) -> None:
    """Replace the whole table by ``rows``, in partitions of the columns ``by``."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    before = last_commit(spark, folder)
    if by:
        rows = rows.hint("rebalance", *by)
    rows.write.partitionBy(*by or []).parquet(f"{folder}/data/version={version}")
    _publish(spark, folder, before["number"] + 1 if before else 1, {
        "whole": version, "schema": json.loads(rows.schema.json()), "partitions": {}})


def read_versioned(spark: SparkSession, folder: str, values: list | None = None) -> DataFrame:
    """The table as of its newest commit, or its partitions ``values`` alone.

    A DataFrame keeps to the version that was the newest when it was made.
    """
    commit = last_commit(spark, folder)
    if commit is None:
        raise FileNotFoundError(f"{folder} holds no table")
    schema, wanted = T.StructType.fromJson(commit["schema"]), None if values is None else set(map(str, values))
    if "whole" in commit:
        path = f"{folder}/data/version={commit['whole']}"
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())
    versions: dict[str, list[str]] = {}
    for value, version in commit["partitions"].items():
        if wanted is None or value in wanted:
            versions.setdefault(version, []).append(value)
    if not versions:
        return spark.createDataFrame([], schema)
    partition, written = F.col(commit["column"]).cast("string"), commit.get("written", {})

    def held_by(version: str) -> Column:
        held = versions[version]
        whole = len(held) == written.get(version, [None])[0]
        return (F.col("version") == version) & (partition.isNotNull() if whole else partition.isin(held))

    def found(among: list[str]) -> DataFrame:
        # The version is a partition column, and so is one with files of its own: files of
        # others are never opened.
        return (spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
                .option("basePath", f"{folder}/data")
                .parquet(*[f"{folder}/data/version={v}" for v in among])
                .where(reduce(Column.__or__, map(held_by, among))).select(*schema.fieldNames()))

    shared = [v for v in versions if not written.get(v, [None, True])[1]]
    own = [v for v in versions if v not in shared]
    return reduce(DataFrame.union, [found(among) for among in (own, shared) if among])


def upsert(updates: DataFrame, folder: str, keys: list[str], resolve: dict[str, Column],
           buckets: int | None = None) -> DataFrame:
    """Merge ``updates`` into the keyed table in ``folder`` and return the whole table.

    ``resolve`` gives each column but the keys as an aggregate over all rows of a key, the
    one held and new ones, which the column ``is_new`` tells apart.  New rows are resolved
    first, then their result with the held row.  It must give a held row back unchanged
    when nothing new is added; then a run can be repeated at no harm, and writes nothing.
    Keys that are not in ``updates`` stay.  ``buckets`` deals the table into another number
    of buckets.
    """
    spark, columns = updates.sparkSession, [*keys, *resolve]

    def merged(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by, *keys).agg(*[c.alias(name) for name, c in resolve.items()])

    # One row for each key: a new table takes them as they are.
    news = merged(updates.withColumn("is_new", F.lit(True)))
    staged_path = f"{folder}/updates/{uuid.uuid4().hex}"
    news.write.parquet(staged_path)
    staged = spark.read.schema(news.schema).parquet(staged_path)
    before = last_commit(spark, folder)
    held = len(before["partitions"]) if before else None
    n = buckets or held or max(FEWEST_BUCKETS, -(-staged.count() // ROWS_PER_BUCKET))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.select(*columns, F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int").alias(BUCKET))

    def with_held(rows: DataFrame, held_rows: DataFrame) -> DataFrame:
        return merged(rows.withColumn("is_new", F.lit(True)).union(
            held_rows.withColumn("is_new", F.lit(False))), BUCKET)

    if n != held:
        rows = dealt(staged)
        if before:
            rows = with_held(rows, dealt(read_versioned(spark, folder)))
        replace_partitions(rows.select(*columns, BUCKET), folder, BUCKET, list(range(n)), start_anew=True)
        return read_versioned(spark, folder).select(*columns)

    def touched(rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(BUCKET).distinct().collect()]

    news = dealt(staged)
    current = read_versioned(spark, folder, touched(news)).select(*columns, BUCKET)
    values = F.struct(*resolve)
    compared = with_held(news, current).join(
        current.select(*keys, values.alias("held")), keys, "left")
    changed = touched(compared.where(~values.eqNullSafe(F.col("held"))))
    if changed:
        rows = with_held(news, current).where(F.col(BUCKET).isin(changed))
        replace_partitions(rows.select(*columns, BUCKET), folder, BUCKET, changed)
    return read_versioned(spark, folder).select(*columns)
