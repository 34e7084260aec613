"""Reading spreadsheet workbooks (.xlsx) of any length into rows.

A workbook is a zip archive of XML parts: one for each sheet, and one for the strings that
the sheets share.  A first pass only takes the archives apart.  Each part is then read by a
task of its own, as a stream of which it holds one row at a time, and Spark joins the
shared strings to the cells that refer to them.
"""

from __future__ import annotations

import io
import posixpath
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
# Bytes of XML read, and rows passed on, at a time.
CHUNK, BATCH = 1 << 20, 10_000


def workbook_parts(content: bytes) -> Iterator[tuple[str | None, int, bytes]]:
    """Name, number (from 1) and compressed XML of each sheet; the shared strings are number 0."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        sheets = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets")
        parts = [(s.get("name"), i, posixpath.join("/xl", targets[s.get(f"{_REL}id")])[1:])
                 for i, s in enumerate(sheets, start=1)]
        if "xl/sharedStrings.xml" in book.namelist():
            parts.append((None, 0, "xl/sharedStrings.xml"))
        for name, number, part in parts:
            packer, packed = zlib.compressobj(1), []
            with book.open(part) as source:
                while chunk := source.read(CHUNK):
                    packed.append(packer.compress(chunk))
            yield name, number, b"".join([*packed, packer.flush()])


def _unpacked(packed: bytes) -> Iterator[bytes]:
    unpacker = zlib.decompressobj()
    while packed:
        yield unpacker.decompress(packed, CHUNK)
        packed = unpacker.unconsumed_tail
    yield unpacker.flush()


def _elements(packed: bytes, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a compressed part one by one, each forgotten after use."""
    parser = ET.XMLPullParser(["start", "end"])
    parents: list[ET.Element] = []
    for chunk in _unpacked(packed):
        parser.feed(chunk)
        for event, element in parser.read_events():
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == _MAIN + tag:
                yield element
                parents[-1].clear()


def _text(element: ET.Element) -> str:
    """The text of a string, without the phonetic hints that may follow it."""
    runs = [element, *element.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _place(reference: str) -> int:
    """``"AB12"`` to column 28."""
    column = 0
    for letter in reference.upper().rstrip("0123456789"):
        column = 26 * column + ord(letter) - ord("A") + 1
    return column


def sheet_cells(packed: bytes) -> Iterator[tuple[int, int, str | None, int | None]]:
    """Row, column and text of each cell with a value, or the number of its shared string.

    Formulas count by their last result.  A cell without a reference takes the next column
    of its row, a row without one the next row.
    """
    row_num = 0
    for row in _elements(packed, "row"):
        row_num, column = int(row.get("r") or row_num + 1), 0
        for cell in row.iter(f"{_MAIN}c"):
            column = _place(cell.get("r")) if cell.get("r") else column + 1
            if cell.get("t") == "inlineStr":
                inline = cell.find(f"{_MAIN}is")
                yield row_num, column, "" if inline is None else _text(inline), None
            elif value := cell.findtext(f"{_MAIN}v"):
                shared = cell.get("t") == "s"
                yield row_num, column, None if shared else value, int(value) if shared else None


def decode_workbooks(files: DataFrame) -> DataFrame:
    """``file_path, sheet, sheet_idx, row_num, col_num, cell_text`` of all cells with a value.

    ``files`` has each workbook's ``file_path`` and ``content``.  A shared string that the
    workbook lacks gives a null text.
    """
    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                for name, number, packed in workbook_parts(content):
                    yield pd.DataFrame({"file_path": [path], "sheet": [name], "sheet_idx": [number], "part": [packed]})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["row_num", "col_num", "cell_text", "string"]
        for batch in batches:
            for path, sheet, number, packed in batch.itertuples(index=False):
                cells = sheet_cells(packed) if number else (
                    (0, 0, _text(s), i) for i, s in enumerate(_elements(packed, "si")))
                while rows := [c for _, c in zip(range(BATCH), cells)]:
                    out = pd.DataFrame(rows, columns=names).astype({"cell_text": object, "string": "Int64"})
                    yield out.assign(file_path=path, sheet=sheet, sheet_idx=number)

    parts = files.select("file_path", "content").mapInPandas(
        take_apart, "file_path string, sheet string, sheet_idx int, part binary")
    rows = parts.repartition("file_path", "sheet_idx").mapInPandas(
        decode, "file_path string, sheet string, sheet_idx int, row_num int, col_num int, cell_text string, string long"
    ).checkpoint()
    strings = rows.where("sheet_idx = 0").select("file_path", "string", F.col("cell_text").alias("shared"))
    cells = rows.where("sheet_idx > 0")
    columns = ["file_path", "sheet", "sheet_idx", "row_num", "col_num"]
    own = cells.where(F.col("string").isNull()).select(*columns, "cell_text")
    return own.union(cells.where(F.col("string").isNotNull()).join(strings, ["file_path", "string"], "left")
                     .select(*columns, "shared"))
