"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import os
import sys
import types
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions that run in Python workers are shipped by value: executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a run of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """Columns of the table ``NAME.parquet`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def fold(id_col: str = "doc_id") -> Column:
    """0 to 3, by the CRC-32 of the decimal id; fold 2 is held out from all training."""
    return F.crc32(F.col(id_col).cast("string")) % 4


HELD_OUT = 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or the one named by TOKENIZER_DIR.

    The driver reads it once (a few MB at most) and ships it with the task's function.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def release_memory() -> None:
    """Give memory that a Python worker no longer uses back to the machine.

    Workers outlive tasks and stages, and what they keep is missing elsewhere.
    """
    gc.collect()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries lack it
        if trim:
            trim(0)


def worker_cache(key: str, make: Callable[[], object]) -> object:
    """An object kept in a Python worker process until another one is asked for.

    Functions shipped by value get fresh globals in every task, so what should
    outlive a task (a loaded vocabulary, words already encoded) is kept here.  What earlier
    stages left in memory goes first.
    """
    store = sys.modules.setdefault("_macrolake_worker_cache",
                                   types.ModuleType("_macrolake_worker_cache"))
    if getattr(store, "key", None) != key:
        store.key = store.kept = None
        release_memory()
        store.key, store.kept = key, make()
    return store.kept


def drop_worker_cache() -> None:
    """Free what earlier stages left in a Python worker, for tasks that keep nothing there."""
    worker_cache("", lambda: None)
