"""Landed workbook bytes: broken files, loading twice, and support payments by postcode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_workbooks import STYLES, _xlsx
from vintager.operators.reshape import last_rows
from vintager.plans import ingest, landing
from vintager.sinks import tables
from vintager.sources import store
from vintager.sources.workbooks import decode_workbooks_from

FILES = "path string, landed_at timestamp, content binary"


def _row(number: int, *values: object) -> str:
    cells = (f'<c t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else "<c/>" if v is None else f"<c><v>{v}</v></c>"
             for v in values)
    return f'<row r="{number}">{"".join(cells)}</row>'


def test_a_file_broken_in_its_last_sheet_gives_no_rows(spark):
    good = "<sheetData>" + _row(1, "a", 1) + '<row r="100001"><c r="ZZ100001" s="1"/></row></sheetData>'
    # Made-up fault: the second sheet's XML stops in the middle.
    files = [("x/broken.xlsx", _xlsx([("A", good), ("B", "<sheetData><row>")], [], STYLES)), ("x/good.xlsx", _xlsx([("A", good)], [], STYLES))]
    rows = decode_workbooks_from(spark.createDataFrame(files, "path string, content binary")).collect()
    assert [(r.path, r.row_idx, r.n_cols) for r in rows if r.error is None] == [("x/good.xlsx", 0, 2)]
    assert [r.path for r in rows if r.error] == ["x/broken.xlsx"]


@pytest.fixture(scope="module")
def payments(spark):
    """Invented payments: a blank row, a row without postcode, copies, small counts, and a footer of two rows."""
    rows = [
        _row(1, "Payments by postcode, processed, 7 June 2020"), _row(2, "Postcode", " April count ", None, "May count"),
        _row(3, "0800", 5, 1, "&lt;5"), _row(5, 2600, None, 1, 7.5), _row(6, None, 3, 1, 3), _row(7, 2600, 4, 1, 4),
        _row(8, 9999, 9, 1, 9), _row(12, "Source: invented"), '<row r="13"><c r="A13" s="1"/></row>',
    ]
    book = _xlsx([("Notes", ""), ("Data", f"<sheetData>{''.join(rows)}</sheetData>")], [], STYLES)
    files = spark.createDataFrame([("l/s/p/d/b/support-payments-data-v2.x.xlsx", book), ("bad.xlsx", b"")], "path string, content binary")
    return landing.support_payments_from(decode_workbooks_from(files))


def test_support_payments(payments):
    got = sorted(tuple(r)[1:] for r in payments.collect())
    day = dt.date(2020, 6, 7)
    assert got == [
        (2, 1, "v2", day, "0800", "April count", 5.0), (2, 3, "v2", day, "0800", "May count", None),
        (4, 1, "v2", day, "2600", "April count", None), (4, 3, "v2", day, "2600", "May count", 7.5),
        (6, 1, "v2", day, "2600", "April count", 4.0), (6, 3, "v2", day, "2600", "May count", 4.0),
    ]


def test_last_rows_do_not_depend_on_the_blocks(spark):
    rows = spark.range(40).select(F.lit("p").alias("path"), F.lit(0).alias("sheet_idx"), F.col("id").cast("int").alias("row_idx"))
    for block in (1, 7, 100):
        assert last_rows(rows, F.col("row_idx") % 3 == 0, 4, "at", block).first()["at"] == 30
    assert last_rows(rows, F.col("row_idx") < 2, 4, "at").first()["at"] == 0


def test_loading_the_same_files_again_changes_nothing(spark, data_dir, tmp_path):
    root, store_dir = str(data_dir / "sf0.001"), str(tmp_path)
    files, ledger = store.workbook_files(spark, root), store.file_ledger(spark, root)
    results = {r.path: r for r in landing.load_landed(spark, files, ledger, store_dir, 1).collect()}
    decoded = decode_workbooks_from(files).persist()
    broken = {r.path for r in decoded.filter("error is not null").collect()}
    assert broken == {path for path, r in results.items() if r.status == "broken"} and len(results) == files.count()

    own = tables.read_log(spark, store_dir, "file_results")
    placed = [r.path for r in own.orderBy("fetch_id").collect()]
    assert placed == [r.path for r in files.orderBy("landed_at", "path").collect()]
    known = landing.landed_ledger(files, decoded, ledger)
    records = {path: 0 for path in results}
    for spec in ingest.FACT_TABLES.values():
        for r in spec.facts(decoded.filter("error is null").drop("error"), known).groupBy("path").count().collect():
            records[r.path] += r["count"]
    assert {path: r.records for path, r in results.items()} == records
    assert {r.status for r in results.values()} >= {"loaded", "broken", "unrouted"}

    def current() -> dict[str, list]:
        return {spec.table: sorted(map(tuple, tables.read_latest(spark, store_dir, spec.table).collect()), key=repr)
                for spec in ingest.FACT_TABLES.values()}

    first = current()
    again = {r.path: r for r in landing.load_landed(spark, files, ledger, store_dir, 2).collect()}
    assert again == results and current() == first
    assert tables.read_log(spark, store_dir, "file_results").filter("run = 2").count() == 0
    reasons = {r.path: r.reason for r in tables.read_log(spark, store_dir, "quarantine").collect()}
    assert all(reasons[path].startswith("cannot be read: ") for path in broken)
