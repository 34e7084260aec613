"""Incremental, restartable ingestion of landed series responses.

Landed payload files are read as a file stream.  Each micro-batch parses its
payloads where they lie and keeps, per (entity, snapshot, series), the payload
with the greatest (landed_at, payload_id) among the batch's own rows; the
batch writes those payloads, a row with all observations for each, to a folder
named after the batch id.  Readers resolve the current table by taking, per key, the
row of the greatest version over all batches: an upsert applied on read, so a payload
landing weeks late still replaces an older one, and the order in which files
arrive does not change the result.  There is no watermark and no streaming
state: what a key needs to be resolved lives in the written batches, so
nothing grows in executor memory as the history grows.

A batch replayed after a failure rewrites the same folder (overwrite), and the
file source's offsets are checkpointed, so the output is exactly-once.
``compact`` rewrites the resolved table when the batch folders pile up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrolake.session import checkpoint_root
from macrolake.sources import payloads as P
from macrolake.sources.tables import SCHEMAS, table_path

KEYS = ["entity", "snapshot", "series"]
OUTPUT_COLUMNS = ["entity", "snapshot", "series", "series_id", "date", "value", "status"]


def payload_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream with the declared schema."""
    # By default a file more than a week older than the newest one seen is passed over.
    reader = (spark.readStream.schema(SCHEMAS["payloads"]).format("parquet")
              .option("pathGlobFilter", file_glob).option("maxFileAge", "100000d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def batch_winners(batch: DataFrame) -> DataFrame:
    """The winning payload of each (entity, snapshot, series) among one batch's rows."""
    return P.choose_payload(P.usable_payloads(batch))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_winners(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what has landed, then stops."""
    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_batch(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current series table: rows of each key's winning payload from its latest batch.

    A payload without any kept observation still occupies its key (it wins
    over older payloads) but contributes no row.
    """
    winners = spark.read.parquet(out_dir)
    version = F.struct("landed_at", "payload_id", "batch_id")
    current = winners.groupBy(*KEYS).agg(F.max_by(F.struct("series_id", "obs"), version).alias("w"))
    return P.explode_obs(current.select(*KEYS, "w.*")).select(*OUTPUT_COLUMNS)


def compact(spark: SparkSession, out_dir: str, target: str) -> None:
    """Write the resolved current table to ``target``, partitioned by snapshot."""
    read_current(spark, out_dir).write.mode("overwrite").partitionBy("snapshot").parquet(target)


def _file_version(spark: SparkSession, path: str) -> str:
    """Modification time and length of the file ``path``; empty for a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    status = place.getFileSystem(conf).getFileStatus(place)
    return f"-{status.getModificationTime()}-{status.getLen()}" if status.isFile() else ""


def stream_series_ingest(spark: SparkSession, root: str, name: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest what landed in the table ``payloads`` of ``root`` and return the current series table.

    The table may be one file or a folder of files of any name.  Output and progress lie
    under the shared checkpoint folder in a folder for ``name``, or for ``root`` if none is
    given, so another call takes only files that landed since.  A table of one file is
    ingested anew when that file has been replaced.  In a folder, a file is known by its
    name: corrections must land as new files.
    """
    key = name or hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    version = _file_version(spark, table_path(root, "payloads"))
    # Folders named "series-ingest" hold tables of a row for each observation: left alone.
    base = f"{checkpoint_root(spark)}/payload-ingest-{key}{version}"
    # As a pattern: a stream takes a plain path for a folder, and the table may be a file.
    query = start_ingest(payload_stream(spark, table_path(root, "payload[s]"), file_glob="*",
                                        max_files_per_trigger=max_files_per_trigger),
                         f"{base}/table", f"{base}/progress")
    query.awaitTermination()
    return read_current(spark, f"{base}/table")
