"""The .xlsx decoder on small workbooks assembled here from their XML parts."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from vintager.sources import workbooks
from vintager.sources.workbooks import decode_workbooks_from

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheets: list[tuple[str, str]], shared: list[str], styles: str | None) -> bytes:
    """A minimal workbook: sheets as (name, sheetData xml with optional dimension)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{RELS}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        if styles:
            zf.writestr("xl/styles.xml", styles)
        for i, (_, body) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}">{body}</worksheet>')
    return buf.getvalue()


STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="mmm\\-yy"/></numFmts>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>'
)


def test_decodes_types_blank_rows_and_width(spark):
    # Made-up sheet: a header with a shared string and a date, a gap (row 2 absent), rich text,
    # a boolean, an inline string with padding, a number styled as '0.00', and a wider dimension.
    data = (
        '<dimension ref="A1:E4"/><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" s="1"><v>45352</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t xml:space="preserve">  Managers </t></is></c>'
        '<c r="B3" t="b"><v>1</v></c><c r="C3" s="2"><v>12.5</v></c></row>'
        '<row r="4"><c r="B4" t="str"><v>_x0009_tabbed</v></c></row>'
        "</sheetData>"
    )
    content = _xlsx([("Notes", "<sheetData/>"), ("Trend", data)], ["Code"], STYLES)
    files = spark.createDataFrame([("file:/landing/a%20b.xlsx", content)], "path string, content binary")
    rows = sorted(decode_workbooks_from(files).collect(), key=lambda r: (r.sheet_idx, r.row_idx))
    assert [r.row_idx for r in rows] == [0, 1, 2, 3]
    assert {r.sheet_idx for r in rows} == {1} and rows[0].sheet_name == "Trend"
    assert all(r.n_cols == 5 and len(r.cells) == 5 and r.error is None for r in rows)
    assert rows[0].filename == "a b.xlsx"
    header = rows[0].cells
    assert header[0].text == "Code" and header[2].ts == dt.datetime(2024, 3, 1)
    assert all(c.text is None and c.num is None and c.ts is None for c in rows[1].cells)
    assert rows[2].cells[0].text == "  Managers " and rows[2].cells[1].num == 1.0 and rows[2].cells[2].num == 12.5
    assert rows[3].cells[1].text == "\ttabbed"


def test_corrupt_file_gives_one_error_row_and_others_still_decode(spark):
    good = _xlsx([("Sheet1", '<sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData>')], [], None)
    # Made-up bytes standing in for a truncated download.
    files = spark.createDataFrame(
        [("file:/landing/good.xlsx", good), ("file:/landing/bad.xlsx", b"PK\x03\x04 truncated")],
        "path string, content binary",
    )
    rows = {r.path: r for r in decode_workbooks_from(files).collect()}
    assert rows["file:/landing/good.xlsx"].cells[0].num == 7.0
    bad = rows["file:/landing/bad.xlsx"]
    assert bad.error and bad.sheet_idx is None and bad.cells is None


def test_files_of_one_partition_are_decoded_by_many_tasks(spark):
    good = _xlsx([("Sheet1", '<sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData>')], [], None)
    files = spark.createDataFrame([(f"file:/landing/{i}.xlsx", good) for i in range(40)], "path string, content binary")
    decoded = decode_workbooks_from(files.coalesce(1)).withColumn("task", F.spark_partition_id())
    assert decoded.count() == 40 and decoded.select("task").distinct().count() > 1


def test_each_sheet_is_parsed_once(monkeypatch):
    sheet = '<sheetData><row r="1"><c r="A1"><v>7</v></c></row><row r="9"><c r="C9"><v>8</v></c></row></sheetData>'
    parsed = []
    monkeypatch.setattr(workbooks, "_sheet_rows", lambda *a, rows=workbooks._sheet_rows: parsed.append(a[1]) or rows(*a))
    batches = list(workbooks.decode_file("file:/landing/a.xlsx", _xlsx([("A", sheet), ("B", sheet)], [], None)))
    assert sum(batch.num_rows for batch in batches) == 18 and len(parsed) == 2


def test_sheets_are_read_without_a_tree_of_their_cells(monkeypatch):
    # Made-up cells: a formula beside its value, rich inline text, an entity, an empty text, blank cells, and one without a reference.
    sheet = (
        '<sheetData><row r="1"><c r="A1"><f>1+1</f><v>2</v></c><c t="str"><v>a &amp; b</v></c><c r="D1" s="0"/>'
        '<c r="F1" t="inlineStr"><is><r><t>rich </t></r><r><t>text</t></r></is></c>'
        '<c r="AA1" t="inlineStr"><is><t></t></is></c></row></sheetData>'
    )
    content = _xlsx([("A", sheet)], [], None)
    monkeypatch.delattr(workbooks.ElementTree, "iterparse")
    (batch,) = workbooks.decode_file("file:/landing/a.xlsx", content)
    cells = {i: c["num"] if c["text"] is None else c["text"] for i, c in enumerate(batch["cells"][0].as_py())}
    assert len(cells) == 27 and {i: v for i, v in cells.items() if v is not None} == {0: 2.0, 1: "a & b", 5: "rich text", 26: ""}
