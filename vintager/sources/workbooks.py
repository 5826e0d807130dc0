"""Decoding landed .xlsx workbooks into sheet rows, on the executors.

The landing folder is read with Spark's ``binaryFile`` source, one row per file
(path and bytes); the files are spread over tasks by Spark and each task decodes
its files with ``mapInArrow``, emitting Arrow batches of at most ``ROWS_PER_BATCH``
sheet rows so that a large workbook never has to fit in memory as rows.

The output has the columns of the ``sheet_rows`` table plus ``error``: one row
per spreadsheet row (blank rows included, every row padded to the sheet width),
and a single row with ``error`` set and NULL sheet columns for a file that cannot
be decoded, so a corrupt file never stops the others.

An .xlsx file is a zip of XML parts: ``xl/workbook.xml`` names the sheets,
``xl/_rels/workbook.xml.rels`` maps them to their parts, ``xl/sharedStrings.xml``
holds the text of shared-string cells and ``xl/styles.xml`` the number formats
that mark a numeric cell as a date.
"""

from __future__ import annotations

import datetime as dt
import io
import pickle
import posixpath
import re
import sys
import tempfile
import zipfile
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote
from xml.etree import ElementTree
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Executors receive this module's code with the functions that use it, so the package
# need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS_DDL = (
    "path string, filename string, sheet_idx int, sheet_name string, row_idx int, n_cols int, "
    "cells array<struct<text:string,num:double,ts:timestamp_ntz>>, error string"
)

CELL_TYPE = pa.struct([("text", pa.string()), ("num", pa.float64()), ("ts", pa.timestamp("us"))])
ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("filename", pa.string()),
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_idx", pa.int32()),
        ("n_cols", pa.int32()),
        ("cells", pa.list_(CELL_TYPE)),
        ("error", pa.string()),
    ]
)

# The cells with values of a sheet, as they are kept until the whole file is known to be sound.
FOUND_SCHEMA = pa.schema([("row", pa.int32()), ("col", pa.int32()), *((f.name, f.type) for f in CELL_TYPE)])

ROWS_PER_BATCH = 4096
CELLS_PER_BATCH = 400_000  # wide sheets leave in fewer rows
DECODING_TASKS = 8  # for each core
READ_BYTES = 256 << 10  # of a worksheet at a time
HELD_BYTES = 32 << 20  # what a file's cells may take in memory before they go to a temporary file

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number format ids that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])

# Day zero of the 1900 date system as spreadsheets count it (serial 1 is 1900-01-01,
# with the phantom 1900-02-29 absorbed by starting on 1899-12-30).
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

_ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")
_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_TOKEN = re.compile(r"[dmyhs]")
_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


# Elements of a worksheet, as the event parser names them.
DIMENSION, ROW, CELL, VALUE, INLINE, TEXT = (f"{MAIN_NS}}}{tag}" for tag in ("dimension", "row", "c", "v", "is", "t"))
BLANK = (None, None, None)


def _unescape(text: str) -> str:
    """Undo the _xHHHH_ escapes spreadsheet XML uses for characters XML cannot carry."""
    return _ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    cleaned = _QUOTED_OR_BRACKETED.sub("", code).lower()
    return bool(_DATE_TOKEN.search(cleaned))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for si in ElementTree.fromstring(data).iter(_q("si")):
        # Rich text is several runs; phonetic hints (rPh) are not part of the text.
        parts = [t.text or "" for r in si if r.tag != _q("rPh") for t in ([r] if r.tag == _q("t") else r.iter(_q("t")))]
        out.append(_unescape("".join(parts)))
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats (the ``s`` attribute) whose number format is a date."""
    try:
        root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId", "-1"))] = f.get("formatCode", "")
    dates = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                dates.add(i)
    return dates


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part name) in workbook order, and whether the 1904 date system is used."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target", "") for r in rels.iter(_q("Relationship", PKG_REL_NS))}
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    out = []
    for sheet in wb.iter(_q("sheet")):
        target = targets.get(sheet.get(_q("id", REL_NS)), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name", ""), part))
    return out, date1904


def _cell_value(c: dict[str, str], raw: str | None, inline: str | None, shared: list[str], date_styles: set[int], epoch: dt.datetime):
    """(text, num, ts) of a cell with these attributes, value and inline text; all None for a blank cell."""
    kind = c.get("t")
    if kind == "inlineStr":
        return (_unescape(inline) if inline is not None else None), None, None
    if raw is None:
        return BLANK
    if kind is None and "s" not in c and 0 not in date_styles:  # by far the most cells
        return None, float(raw), None
    if kind == "s":
        return shared[int(raw)], None, None
    if kind in ("str", "e"):
        return _unescape(raw), None, None
    if kind == "b":
        return None, float(raw), None
    if kind == "d":
        return None, None, dt.datetime.fromisoformat(raw)
    num = float(raw)
    if int(c.get("s", "0")) in date_styles:
        micros = round(num * 86_400_000_000)
        return None, None, epoch + dt.timedelta(microseconds=micros)
    return None, num, None


def _sheet_rows(zf: zipfile.ZipFile, part: str, shared, date_styles, epoch) -> Iterator[tuple[int, int, list[tuple]]]:
    """(row_idx, width, [(col_idx, text, num, ts)]) for each row of a worksheet part, without blank cells.

    The width that the sheet declares comes as a row of index -1. The part is read in pieces, and
    the parser's events are used as they come: no tree of elements is built for the many cells.
    """
    rows, cells, tag, cell, value, inline = [], [], None, {}, None, None
    row_no, col_no, width = -1, -1, 0

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, tag, cell, value, inline, row_no, col_no, width
        tag = name
        if name == VALUE:
            return
        if name == CELL:
            cell, value, inline = attributes, None, None
        elif name == INLINE:
            inline = ""
        elif name == ROW:
            before, row_no = row_no, int(attributes["r"]) - 1 if attributes.get("r") else row_no + 1
            if row_no <= before:
                raise ValueError(f"row {row_no + 1} after row {before + 1} in {part}")
            cells, col_no, width = [], -1, 0
        elif name == DIMENSION:
            if last := _CELL_REF.fullmatch(attributes.get("ref", "").split(":")[-1]):
                rows.append((-1, _column_index(last.group(1)) + 1, []))

    def characters(data: str) -> None:
        nonlocal value, inline
        if tag == VALUE:
            value = data if value is None else value + data
        elif tag == TEXT and inline is not None:
            inline += data

    def end(name: str) -> None:
        nonlocal tag, col_no, width
        tag = None
        if name == VALUE:
            return
        if name == CELL:
            letters = cell.get("r", "").rstrip("0123456789")
            col_no = _column_index(letters) if letters.isalpha() else col_no + 1
            text, num, ts = _cell_value(cell, value, inline, shared, date_styles, epoch)
            if num is not None or text is not None or ts is not None:
                cells.append((col_no, text, num, ts))
                if col_no >= width:
                    width = col_no + 1
        elif name == ROW:
            rows.append((row_no, width, cells))

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, characters, end
    with zf.open(part) as stream:
        while piece := stream.read(READ_BYTES):
            parser.Parse(piece)
            yield from rows
            rows.clear()
        parser.Parse(b"", True)


def _found_cells(rows: Iterator[tuple[int, int, list[tuple]]], size: list[int]) -> Iterator[pa.RecordBatch]:
    """Batches of a sheet's cells, cut between rows. ``size`` becomes the width of the sheet.

    A sheet reaches to its last row with a value, and is as wide as its cells with values or as it
    declares: writers leave formatted empty cells far below and beside the data.
    """
    found = []
    for row_idx, width, cells in rows:
        size[0] = max(size[0], width)
        found += [(row_idx, *cell) for cell in cells]
        if len(found) >= CELLS_PER_BATCH // 4:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True), FOUND_SCHEMA.types)), schema=FOUND_SCHEMA)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True), FOUND_SCHEMA.types)), schema=FOUND_SCHEMA)


def _padded_cells(found: pa.RecordBatch, start: int, width: int) -> Iterator[tuple[int, pa.ListArray]]:
    """Every row from ``start`` to the last one of ``found``, blank ones too, all of the sheet's width.

    Comes in parts, each with the number of its first row.
    """
    at, col = found["row"].to_numpy(), found["col"].to_numpy()
    step = max(1, min(ROWS_PER_BATCH, CELLS_PER_BATCH // width))
    for first in range(start, int(at[-1]) + 1, step):
        n = min(step, int(at[-1]) + 1 - first)
        own = np.arange(*np.searchsorted(at, [first, first + n]))
        places = np.full(n * width, -1)
        places[(at[own] - first) * width + col[own]] = own
        places = pa.array(places, mask=places < 0)
        cells = pa.StructArray.from_arrays([found[f.name].take(places) for f in CELL_TYPE], fields=list(CELL_TYPE))
        yield first, pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width), pa.int32()), cells)


def _batch(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows; a column may be one value for all of them, and is null if not given."""
    arrays = [
        value if isinstance(value := columns.get(f.name), pa.Array) else pa.repeat(pa.scalar(value, f.type), n)
        for f in ARROW_SCHEMA
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=ARROW_SCHEMA)


def decode_file(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the sheet rows of one workbook, or one error row.

    Rows leave only when the file has been read in full, so none of a broken file gets out. Until
    then the cells with values are held, those of a large file on disk.
    """
    filename = unquote(path.rstrip("/").rsplit("/", 1)[-1])
    with io.BytesIO(content) as stream, tempfile.SpooledTemporaryFile(HELD_BYTES) as held:
        try:
            zf = zipfile.ZipFile(stream)
            sheets, date1904 = _sheets(zf)
            known = (_shared_strings(zf), _date_styles(zf), EPOCH_1904 if date1904 else EPOCH_1900)
            sizes = []
            for _, part in sheets:
                width, n = [0], 0
                for n, found in enumerate(_found_cells(_sheet_rows(zf, part, *known), width), 1):
                    pickle.dump(found, held, protocol=5)
                sizes.append((n, width[0]))
        except Exception as exc:  # any undecodable file becomes an error row
            yield _batch(1, path=path, filename=filename, error=f"{type(exc).__name__}: {exc}")
            return
        held.seek(0)
        for sheet_idx, ((name, _), (n_batches, width)) in enumerate(zip(sheets, sizes, strict=True)):
            start = 0
            for _ in range(n_batches):
                found = pickle.load(held)
                for first, cells in _padded_cells(found, start, width):
                    yield _batch(
                        len(cells), path=path, filename=filename, sheet_idx=sheet_idx, sheet_name=name,
                        row_idx=pa.array(np.arange(first, first + len(cells)), pa.int32()), n_cols=width, cells=cells,
                    )
                start = found["row"][-1].as_py() + 1


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield from decode_file(path, contents[i].as_py())


def landed_workbook_files(spark: SparkSession, landing_dir: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbook files under a landing folder (searched recursively): path, content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "content")
    )


def decode_workbooks_from(files: DataFrame) -> DataFrame:
    """Decode a table of (path, content) workbook files into sheet rows with an ``error`` column.

    Decoding takes far longer than moving the packed files, so they are first dealt over all cores,
    however few partitions they are stored in.
    """
    tasks = DECODING_TASKS * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "content").repartition(tasks, "path").mapInArrow(_decode_batches, SHEET_ROWS_DDL)


def decode_workbooks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every .xlsx file under ``landing_dir`` decoded into sheet rows; corrupt files give one error row."""
    return decode_workbooks_from(landed_workbook_files(spark, landing_dir))
