"""Readers for raw landed files and writers for the clean outputs.

The jobs in ``plans`` read landing tables (``share_lines``, ``sheet_cells``,
``survey_raw``).  These readers build those tables from the files as they
arrive from their producers, one Spark job over any number of files:

- text exports with banner lines  -> ``(file_path, line_no, line)``;
- headered CSV files              -> typed rows, ``NA`` read as missing;
- Stata survey files              -> typed survey rows (one task per file);
- spreadsheet workbooks (.xlsx)   -> ``(file_path, sheet, sheet_idx, row_num,
  col_num, cell_text)``, one task per sheet (``sources.workbooks``).

The driver never holds file contents.
"""

from __future__ import annotations

import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.sources.tables import SCHEMAS
from macrolake.sources.workbooks import decode_workbooks

# The decoders run in Python workers; shipping this module's functions by value
# means executors need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _relative(path_col, base: str):
    """``path_col`` (a full file URI) with everything up to the ``base`` folder removed."""
    folder = base.split("://")[-1]
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return F.substring_index(path_col, folder.rstrip("/") + "/", -1)


def read_text_lines(spark: SparkSession, base: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of every file under ``base`` whose name matches ``pattern``, numbered from 1.

    Output ``file_path`` (relative to ``base``), ``line_no``, ``line`` is the
    layout of the ``share_lines`` table.  A final newline yields a last, empty
    line as in the export files themselves; an empty file has no lines.

    A long file is read by many tasks, each from its own part.  Lines are counted
    within a part, and the parts' counts say how many lines come before it.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .option("lineSep", "\n").text(base)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("at"), "value"))
    # A part's lines follow each other in one task, so their ids do too.
    parts = lines.groupBy("path", "part", "size").agg(
        F.min("at").alias("first"), F.count("*").alias("n"),
        F.sum(F.octet_length("value") + 1).alias("bytes"))
    earlier = F.sum("n").over(Window.partitionBy("path").orderBy("part")) - F.col("n")
    numbered = lines.join(parts.select("path", "part", "first", earlier.alias("earlier")), ["path", "part"]).select(
        "path", (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("line_no"),
        F.regexp_replace("value", r"\r$", "").alias("line"))
    # With a newline at its end, a file is as long as its lines and their newlines; a byte
    # order mark of three bytes belongs to no line.
    closed = parts.groupBy("path", "size").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).where(
        (F.col("bytes") - F.col("size")).isin(0, -3))
    return numbered.union(closed.select("path", F.col("n") + 1, F.lit(""))).select(
        _relative(F.col("path"), base).alias("file_path"), F.col("line_no").cast("int").alias("line_no"), "line")


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A headered CSV with declared types; the text ``NA`` is a missing value."""
    return (spark.read.option("header", True).option("nullValue", "NA")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_survey_files(spark: SparkSession, path: str, pattern: str = "*.dta",
                      schema: T.StructType | None = None) -> DataFrame:
    """Stata survey files to rows of ``schema`` (default: the ``survey_raw`` layout).

    Each file is decoded whole by ``pandas.read_stata`` inside a task; columns the
    schema names but a file lacks come out NULL, other file columns are
    dropped, and numbers are cast to the schema's types.
    """
    schema = schema or SCHEMAS["survey_raw"]
    names = schema.fieldNames()
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(path).select("content"))

    def decode(batches):
        for batch in batches:
            for content in batch["content"]:
                frame = pd.read_stata(io.BytesIO(content), convert_categoricals=False)
                yield _conform(frame, schema, names)

    return files.mapInPandas(decode, schema)


def _conform(frame: pd.DataFrame, schema: T.StructType, names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=frame.index)
    for field in schema.fields:
        col = frame[field.name] if field.name in frame.columns else pd.Series(
            [None] * len(frame), index=frame.index, dtype="object")
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            col = pd.to_numeric(col, errors="coerce").astype("Int64")
        elif isinstance(field.dataType, T.DoubleType):
            col = pd.to_numeric(col, errors="coerce").astype("float64")
        else:
            col = col.astype("object").where(col.notna(), None)
            col = col.map(lambda v: None if v is None else str(v))
        out[field.name] = col
    return out[names]


SHEET_CELLS = SCHEMAS["sheet_cells"]

def read_workbook_cells(spark: SparkSession, base: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every valued cell of every sheet of the matching workbooks under ``base``.

    The layout of the ``sheet_cells`` table: ``file_path`` relative to ``base``, sheet name
    and 1-based index, 1-based row and column, and the cell's text as stored in the workbook.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(base)
             .select(_relative(F.col("path"), base).alias("file_path"), "content"))
    return decode_workbooks(files).to(SHEET_CELLS)


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV (missing values written empty)."""
    df.write.mode("overwrite").option("header", True).csv(path)
