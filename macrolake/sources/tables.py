"""Declared schemas of the landing tables and a pruning-friendly reader.

Every source is read with an explicit ``StructType`` so no schema depends on the
data.  Callers pass the columns they need; the Parquet scan then reads only
those (``ReadSchema`` in the plan) and filters placed right after the scan are
pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payloads": _schema(
        ("payload_id", _L), ("entity", _S), ("snapshot", _S), ("series", _S),
        ("series_id", _S), ("requested_at", _TS), ("landed_at", _TS),
        ("http_status", _I), ("body", _S)),
    "catalog_payloads": _schema(
        ("catalog_id", _L), ("frequency", _S), ("snapshot", _S), ("body", _S)),
    "share_lines": _schema(("file_path", _S), ("line_no", _I), ("line", _S)),
    "sheet_cells": _schema(
        ("file_path", _S), ("sheet", _S), ("sheet_idx", _I), ("row_num", _I),
        ("col_num", _I), ("cell_text", _S)),
    "series_lookup": _schema(("code_prefix", _S), ("country", _S), ("series_name", _S)),
    "survey_raw": _schema(
        ("id", _L), ("imp", _I), ("wave", _I), ("entity", _S), ("factor", _D),
        ("ylabh", _D), ("ypenh", _D), ("ytoth", _D), ("ytotef", _D),
        ("act_vp", _D), ("act_otp", _D), ("act_vehic", _D), ("act_ahcta", _D),
        ("act_fin", _D), ("act_toth", _D), ("d_toth", _D), ("d_vp", _D), ("d_nhip", _D)),
    "responses": _schema(
        ("run", _L), ("shock", _S), ("variable", _S), ("horizon", _I), ("response", _D)),
    "shocks": _schema(("run", _L), ("shock", _S), ("t", _I), ("innovation", _D)),
    "shock_categories": _schema(("shock", _S), ("category", _S)),
    "draws": _schema(
        ("chain", _L), ("draw", _I), ("param", _S), ("param_value", _D),
        ("log_posterior", _D)),
    "moments": _schema(("run", _L), ("moment", _S), ("moment_value", _D)),
    "targets": _schema(("moment", _S), ("target", _D)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of ``NAME.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a landing table with its declared schema, keeping only ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df

