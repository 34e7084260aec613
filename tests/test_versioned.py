"""Versioned tables: what readers see after complete, repeated and failed runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from macrolake.plans.series import merge_pulls
from macrolake.sources import versioned
from macrolake.sources.versioned import last_commit, read_versioned, replace_partitions, upsert

def _largest() -> dict:
    return {"value": F.max("value")}


def _rows(spark, rows):
    return spark.createDataFrame(rows, "snapshot string, value int")


def _table(folder, spark):
    return sorted(map(tuple, read_versioned(spark, folder).collect()), key=str)


def test_partitions_are_replaced_also_by_nothing(spark, tmp_path):
    folder = str(tmp_path)
    replace_partitions(_rows(spark, [("a", 1), ("a/=b c", 2), ("c", 3)]), folder, "snapshot", ["a", "a/=b c", "c"])
    earlier = read_versioned(spark, folder)
    replace_partitions(_rows(spark, [("a", 4)]), folder, "snapshot", ["a", "c"])
    assert _table(folder, spark) == [("a", 4), ("a/=b c", 2)]
    assert [tuple(r) for r in read_versioned(spark, folder, ["a/=b c", "x"]).collect()] == [("a/=b c", 2)]
    assert earlier.count() == 3
    replace_partitions(_rows(spark, []), folder, "snapshot", ["a", "a/=b c"])
    assert _table(folder, spark) == []


def test_small_partitions_share_files(spark, tmp_path):
    folder, names = str(tmp_path), [f"pull {i}" for i in range(40)]
    replace_partitions(_rows(spark, [("old", 7), ("pull 3", 8)]), folder, "snapshot", ["old", "pull 3"])
    replace_partitions(_rows(spark, [(n, 1) for n in names]), folder, "snapshot", names, own_files=False)
    version = last_commit(spark, folder)["partitions"]["pull 3"]
    assert len(list((tmp_path / "data" / f"version={version}").rglob("*.parquet"))) < 20
    assert _table(folder, spark) == sorted([("old", 7), *[(n, 1) for n in names]])
    replace_partitions(_rows(spark, [("pull 5", 2)]), folder, "snapshot", ["pull 4", "pull 5"], own_files=False)
    assert _table(folder, spark) == sorted(
        [("old", 7), ("pull 5", 2), *[(n, 1) for n in names if n not in ("pull 4", "pull 5")]])
    assert [tuple(r) for r in read_versioned(spark, folder, ["pull 6"]).collect()] == [("pull 6", 1)]


def test_write_replaces_only_its_own_pull(spark, tmp_path):
    target = str(tmp_path / "series")
    schema = "entity string, snapshot string, series string, value double"
    rows = spark.createDataFrame([("AA", "20240101_000000", "pib", 1.0),
                                  ("AA", "20240201_000000", "pib", 2.0)], schema)
    replace_partitions(rows, target, "snapshot", ["20240101_000000", "20240201_000000"])
    again = spark.createDataFrame([("AA", "20240201_000000", "pib", 5.0)], schema)
    replace_partitions(again, target, "snapshot", ["20240201_000000"])
    back = read_versioned(spark, target)
    assert back.schema == rows.schema
    assert sorted(tuple(r) for r in back.select("snapshot", "value").collect()) == [
        ("20240101_000000", 1.0), ("20240201_000000", 5.0)]


def test_failed_run_changes_nothing_for_readers(spark, tmp_path):
    folder = str(tmp_path)
    replace_partitions(_rows(spark, [("a", 1)]), folder, "snapshot", ["a"])
    broken = _rows(spark, [("a", 2), ("b", 0)]).withColumn("value", F.when(
        F.col("value") == 0, F.raise_error(F.lit("broken on purpose")).cast("int")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="broken on purpose"):
        replace_partitions(broken, folder, "snapshot", ["a", "b"])
    assert _table(folder, spark) == [("a", 1)]
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, str(tmp_path / "none"))


def test_upsert_writes_only_buckets_that_change(spark, tmp_path):
    folder = str(tmp_path)
    rows = spark.range(500).select("id", F.lit(1).alias("value"))
    assert upsert(rows, folder, ["id"], _largest()).count() == 500
    first = last_commit(spark, folder)
    upsert(rows.where("id < 100"), folder, ["id"], _largest())
    assert last_commit(spark, folder) == first
    news = spark.createDataFrame([(7, 5), (8, 0), (1000, 2)], "id long, value int")
    found = {r.id: r.value for r in upsert(news, folder, ["id"], _largest()).collect()}
    assert found == {i: 1 for i in range(500)} | {7: 5, 1000: 2}
    second = last_commit(spark, folder)["partitions"]
    assert 1 <= sum(second[b] != v for b, v in first["partitions"].items()) <= 2
    assert upsert(news, folder, ["id"], _largest(), buckets=3).count() == 501
    assert len(last_commit(spark, folder)["partitions"]) == 3


def test_pulls_merge_in_any_order(spark, tmp_path):
    def pull(snapshot, values):
        rows = [("E", snapshot, "pib", "X", date, value, "OK") for date, value in values.items()]
        return spark.createDataFrame(rows, "entity string, snapshot string, series string, series_id string, "
                                     "date string, value double, status string")

    pulls = [pull("1", {"a": 1.0, "b": 2.0}), pull("2", {"a": 1.5}), pull("3", {"b": 2.5, "c": 3.0})]
    tables = []
    for name, order in [("forth", [0, 1, 2]), ("back", [2, 1, 0, 0, 1])]:
        folder = os.path.join(tmp_path, name)
        for i in order:
            merged = merge_pulls(pulls[i], folder)
        tables.append(sorted((r.date, r.value, r.snapshot, r.first_snapshot, r.n_vintages) for r in merged.collect()))
    assert tables[0] == tables[1] == [("a", 1.5, "2", "1", 2), ("b", 2.5, "3", "1", 2), ("c", 3.0, "3", "3", 1)]
    corrected = merge_pulls(pull("3", {"c": 4.0}), folder)
    assert {r.date: r.value for r in corrected.collect()} == {"a": 1.5, "b": 2.5, "c": 4.0}


def test_new_table_takes_resolved_rows_without_another_shuffle(spark, tmp_path, monkeypatch):
    plans = []

    def noted(rows, *args, write=replace_partitions, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, *args, **kwargs)

    monkeypatch.setattr(versioned, "replace_partitions", noted)
    rows = spark.createDataFrame([(1, 5), (1, 7), (None, 2), (None, 3), (4, None)], "id long, value int")
    table = upsert(rows, str(tmp_path), ["id"], _largest())
    assert {r.id: r.value for r in table.collect()} == {1: 7, None: 3, 4: None}
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_rows_without_a_pull_count_for_nothing(spark, tmp_path):
    rows = [("E", pull, "pib", "X", "a", value, "OK") for pull, value in [(None, 9.0), ("1", 1.0), ("2", 2.0)]]
    merged = merge_pulls(spark.createDataFrame(
        rows, "entity string, snapshot string, series string, series_id string, date string, value double, "
        "status string"), str(tmp_path))
    assert [(r.value, r.snapshot, r.first_snapshot, r.n_vintages) for r in merged.collect()] == [(2.0, "2", "1", 2)]
