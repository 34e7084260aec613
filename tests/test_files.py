"""Raw-file readers and writers: exact round trips on small files the tests write."""

from __future__ import annotations

import os
import tracemalloc
import zipfile
import zlib

import numpy as np
import pandas as pd

from macrolake.plans.shares import latest_files, parse_share_lines
from macrolake.sources import files as FS
from macrolake.sources.workbooks import sheet_cells


def test_text_lines_keep_numbers_and_feed_the_share_parser(spark, tmp_path):
    # A made-up export: eight banner and header lines, data, a blank last line.
    banner = [f"banner line {i}" for i in range(1, 9)]
    data = ["p90p100;2001;0.41;0.62", "p0p50;2001;0.12;", "p90p100;2002;0.40;0.60"]
    text = "\n".join(banner + data) + "\n"
    folder = tmp_path / "shares" / "AA"
    folder.mkdir(parents=True)
    (folder / "ineq_export_20240101.csv").write_text(text)
    (folder / "notes.txt").write_text("not an export\n")

    lines = FS.read_text_lines(spark, str(tmp_path))
    got = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    want = [("shares/AA/ineq_export_20240101.csv", i + 1, line)
            for i, line in enumerate(text.split("\n"))]
    assert got == want

    shares = parse_share_lines(lines.join(latest_files(lines).select("file_path"), "file_path",
                                          "left_semi"))
    rows = sorted(tuple(r) for r in shares.collect())
    assert rows == [("AA", "p0p50", 2001, "sptinc", 0.12),
                    ("AA", "p90p100", 2001, "shweal", 0.62), ("AA", "p90p100", 2001, "sptinc", 0.41),
                    ("AA", "p90p100", 2002, "shweal", 0.60), ("AA", "p90p100", 2002, "sptinc", 0.40)]


def test_clean_csv_reads_na_as_missing(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text("year,capital,output\n2001,10.5,NA\n2002,NA,3\n")
    df = FS.read_clean_csv(spark, str(path), "year int, capital double, output double")
    assert sorted(tuple(r) for r in df.collect()) == [(2001, 10.5, None), (2002, None, 3.0)]


def test_survey_files_round_trip_with_missing_columns(spark, tmp_path):
    # Two made-up survey waves; the second lacks two asset columns.
    rng = np.random.default_rng(7)
    one = pd.DataFrame({"id": np.arange(1, 6, dtype="int32"), "imp": np.ones(5, dtype="int8"),
                        "wave": np.full(5, 2017, dtype="int16"), "entity": ["AA"] * 5,
                        "factor": rng.uniform(1, 9, 5), "act_toth": rng.uniform(0, 100, 5),
                        "d_toth": [1.0, np.nan, 3.0, 0.0, 2.5], "extra": rng.uniform(size=5)})
    two = pd.DataFrame({"id": np.arange(10, 13, dtype="int32"), "imp": np.full(3, 2, dtype="int8"),
                        "wave": np.full(3, 2021, dtype="int16"), "entity": ["BB"] * 3,
                        "factor": [1.0, 2.0, 3.0]})
    (tmp_path / "w2017").mkdir()
    one.to_stata(tmp_path / "w2017" / "efh2017.dta", write_index=False)
    two.to_stata(tmp_path / "efh2021.dta", write_index=False)

    df = FS.read_survey_files(spark, str(tmp_path))
    assert df.columns == FS.SCHEMAS["survey_raw"].fieldNames()
    got = df.orderBy("id").toPandas()
    assert got["id"].tolist() == [1, 2, 3, 4, 5, 10, 11, 12]
    assert got["entity"].tolist() == ["AA"] * 5 + ["BB"] * 3
    assert np.allclose(got["factor"], [*one["factor"], 1.0, 2.0, 3.0])
    assert np.allclose(got["act_toth"][:5], one["act_toth"])
    assert got["act_toth"][5:].isna().all()
    assert got["d_toth"][:5].isna().tolist() == [False, True, False, False, False]
    assert got["act_vp"].isna().all()


def test_lines_of_a_long_file_are_numbered_across_its_parts(spark, tmp_path):
    texts = {"long.csv": "".join(f"line {i} {'x' * (i % 90)}\r\n" for i in range(3000)), "open.csv": "a\n\nb",
             "closed.csv": "a\n\n", "accents.csv": "\ufeff\u00e9\nb\n", "other.txt": "no"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r.file_path, r.line_no): r.line for r in FS.read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {(name, i): line for name, text in texts.items() if name.endswith("csv")
                for i, line in enumerate(text.lstrip("\ufeff").replace("\r\n", "\n").split("\n"), 1)}
    assert found == expected


def test_clean_csv_write_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2001, 1.5), (2002, None)], "year int, k double")
    target = str(tmp_path / "out")
    FS.write_clean_csv(df, target)
    back = FS.read_clean_csv(spark, target, "year int, k double")
    assert sorted(tuple(r) for r in back.collect()) == [(2001, 1.5), (2002, None)]


def _write_xlsx(path, sheets):
    """A minimal workbook: ``sheets`` maps a name to rows of cell XML strings."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    entries = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>'
                      for i, name in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                   for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{main}"><si><t>CODE@DB</t></si><si><r><t>n.</t></r><r><t>a.</t></r></si></sst>')
        for i, rows in enumerate(sheets.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<worksheet xmlns="{main}"><sheetData>{"".join(rows)}</sheetData></worksheet>')


def test_workbook_cells_round_trip(spark, tmp_path):
    # A made-up vendor workbook: shared, inline, numeric and empty cells, a sparse row.
    first = ['<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>x y</t></is></c></row>',
             '<row r="3"><c r="A3"><v>20041</v></c><c r="B3"/><c r="AB3" t="s"><v>1</v></c></row>']
    second = ['<row r="9"><c r="A9"><v>1985</v></c><c r="E9"><v>12.5</v></c></row>']
    os.makedirs(tmp_path / "vendor")
    _write_xlsx(tmp_path / "vendor" / "book.xlsx", {"Quarterly": first, "Notes": second})
    (tmp_path / "vendor" / "readme.txt").write_text("not a workbook")

    cells = FS.read_workbook_cells(spark, str(tmp_path))
    assert cells.schema == FS.SHEET_CELLS
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [("vendor/book.xlsx", "Notes", 2, 9, 1, "1985"),
                   ("vendor/book.xlsx", "Notes", 2, 9, 5, "12.5"),
                   ("vendor/book.xlsx", "Quarterly", 1, 1, 1, "CODE@DB"),
                   ("vendor/book.xlsx", "Quarterly", 1, 1, 3, "x y"),
                   ("vendor/book.xlsx", "Quarterly", 1, 3, 1, "20041"),
                   ("vendor/book.xlsx", "Quarterly", 1, 3, 28, "n.a.")]


def test_long_sheets_are_read_as_a_stream():
    # Made-up rows: 60,000 of them, 9 MB of XML, in several chunks.
    row = '<row><c t="s"><v>1</v></c><c><v>2.5</v></c><c r="D1" t="inlineStr"><is><t>a</t><rPh><t>b</t></rPh></is></c></row>'
    pad = f"<!--{'x' * 40}-->"
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    xml = f'<worksheet xmlns="{main}"><sheetData>{(row + pad) * 60_000}</sheetData></worksheet>'.encode()
    packed = zlib.compress(xml)
    tracemalloc.start()
    n = 0
    for at, cell in enumerate(sheet_cells(packed)):
        assert cell == (at // 3 + 1, *[(1, None, 1), (2, "2.5", None), (4, "a", None)][at % 3])
        n += 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 180_000
    # One chunk's elements, not the sheet's.
    assert peak < 30e6


def test_workbook_without_strings_or_cells(spark, tmp_path):
    # A made-up workbook: a string that isn't there, an empty sheet.
    _write_xlsx(tmp_path / "a.xlsx", {"One": ['<row><c t="s"><v>7</v></c><c t="s"><v>0</v></c></row>'], "Empty": []})
    got = sorted((r.sheet, r.row_num, r.col_num, r.cell_text) for r in FS.read_workbook_cells(spark, str(tmp_path)).collect())
    assert got == [("One", 1, 1, None), ("One", 1, 2, "CODE@DB")]
