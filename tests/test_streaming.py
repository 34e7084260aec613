"""Streaming ingest: restarts, re-delivered rows and late payloads give the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from macrolake.plans.series import parse_series_payloads
from macrolake.sources.tables import SCHEMAS
from macrolake.streaming.series_stream import (
    compact, payload_stream, read_current, start_ingest, stream_series_ingest)


def _land(table: pa.Table, folder: str, name: str) -> None:
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_restarted_stream_equals_batch_parse(spark, sf01):
    full = pq.read_table(os.path.join(sf01, "payloads.parquet")).sort_by("landed_at")
    n = full.num_rows
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    out, progress = f"{work}/table", f"{work}/progress"

    # Newest payloads land first; the oldest quarter lands last, long after.
    _land(full.slice(n // 2, n // 4), landing, "part1")
    _land(full.slice(3 * n // 4), landing, "part2")
    q = start_ingest(payload_stream(spark, landing, max_files_per_trigger=1), out, progress)
    q.awaitTermination()

    # Restart with more files: a re-delivery of already ingested rows and the late ones.
    _land(full.slice(n // 2, 50), landing, "part3_redelivered")
    _land(full.slice(n // 4, n // 4), landing, "part4")
    _land(full.slice(0, n // 4), landing, "part5_late")
    q = start_ingest(payload_stream(spark, landing, max_files_per_trigger=2), out, progress)
    q.awaitTermination()

    got = read_current(spark, out)
    want = parse_series_payloads(spark, sf01)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # Compaction rewrites the resolved table; it reads back the same rows.
    compact(spark, out, f"{work}/compacted")
    back = spark.read.parquet(f"{work}/compacted").select(*want.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_stream_schema_is_declared(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    df = payload_stream(spark, landing)
    assert df.schema == SCHEMAS["payloads"]


def test_batches_hold_one_row_for_each_payload(spark, tmp_path):
    # Made-up response of a provider with many observations.
    obs = [{"indexDateString": f"01-01-{year}", "value": "1.5", "statusCode": "OK"} for year in range(1900, 2000)]
    at = dt.datetime(2024, 1, 1)
    rows = [(i, "E", "20240101_000000", f"series {i}", "X", at, at, 200, json.dumps({"Series": {"Obs": obs}}))
            for i in range(3)]
    spark.createDataFrame(rows, SCHEMAS["payloads"]).write.parquet(str(tmp_path / "landing"))
    out = str(tmp_path / "table")
    start_ingest(payload_stream(spark, str(tmp_path / "landing")), out, str(tmp_path / "progress")).awaitTermination()
    assert spark.read.parquet(out).count() == 3
    assert read_current(spark, out).count() == 300


def test_ingest_reads_a_folder_of_files_of_any_name_and_resumes(spark, sf01):
    full = pq.read_table(os.path.join(sf01, "payloads.parquet"))
    root = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(root, "payloads.parquet")
    os.mkdir(folder)
    half = full.num_rows // 2
    _land(full.slice(0, half), folder, "part-00000")
    first = stream_series_ingest(spark, root)
    assert first.exceptAll(parse_series_payloads(spark, root)).count() == 0
    _land(full.slice(half), folder, "part-00001")
    got, want = stream_series_ingest(spark, root), parse_series_payloads(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_takes_a_replaced_file_and_late_files_of_any_name(spark, sf01):
    full = pq.read_table(os.path.join(sf01, "payloads.parquet"))
    want, half = parse_series_payloads(spark, sf01), full.num_rows // 2
    root = tempfile.mkdtemp(prefix="tables-")
    _land(full.slice(0, half), root, "payloads")
    stream_series_ingest(spark, root)
    _land(full, root, "payloads")
    got = stream_series_ingest(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    root = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(root, "payloads.parquet")
    os.mkdir(folder)
    pq.write_table(full.slice(0, half), os.path.join(folder, "part-0"))
    stream_series_ingest(spark, root)
    pq.write_table(full.slice(half), os.path.join(folder, "part-1"))
    month_ago = os.path.getmtime(os.path.join(folder, "part-0")) - 30 * 86400
    os.utime(os.path.join(folder, "part-1"), (month_ago, month_ago))
    got = stream_series_ingest(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
