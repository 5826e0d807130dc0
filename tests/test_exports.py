"""Exports of small tables, read back."""

from __future__ import annotations

import datetime as dt

from vintager.sinks import export
from vintager.sources.json_records import scan_json_records


def test_tables_are_written_in_both_formats(spark, tmp_path):
    schema = "k string, n long, v double"
    full = spark.createDataFrame([("b, \"quoted\"", 2, None), ("a", 1, 0.5), ("é", 3, -1.0)], schema)
    tables = {"full": (full, ["k"]), "none": (full.limit(0), ["k"])}
    got = export.export_tables(spark, tables, str(tmp_path), dt.datetime(2026, 1, 2, 3, 4, 5)).collect()
    base = f"{tmp_path}/full_20260102_030405"
    assert {tuple(r) for r in got} == {("full", "csv", f"{base}/csv", 3), ("full", "json", f"{base}/json", 3)}
    assert not (tmp_path / "none_20260102_030405").exists()
    expect = {tuple(r) for r in full.collect()}
    assert {tuple(r) for r in scan_json_records(spark, f"{base}/json", schema).collect()} == expect
    csv = spark.read.schema(schema).option("header", True).option("escape", "\\").csv(f"{base}/csv")
    assert {tuple(r) for r in csv.collect()} == expect


def test_files_take_less_room_than_their_text(spark, tmp_path):
    table = spark.range(5000).selectExpr("id", "'a long title that every row repeats' AS title")
    got = export.export_tables(spark, {"t": (table, ["id"])}, str(tmp_path)).collect()
    assert [r.n_rows for r in got] == [5000, 5000]
    for folder in ("csv", "json"):
        assert sum(f.stat().st_size for f in (tmp_path / "t" / folder).glob("part-*")) < 5000 * 20


def test_malformed_json_gives_nulls(spark, tmp_path):
    # A record deliberately broken for the test.
    (tmp_path / "in.json").write_text('{"k": "a", "n": 1}\n{"k": "b", \n{"k": "c"}\n')
    got = scan_json_records(spark, str(tmp_path / "in.json"), "k string, n long").collect()
    assert [r.n for r in got] == [1, None, None] and (got[0].k, got[2].k) == ("a", "c")


def test_wide_tables_keep_whole_counts_and_rates(spark):
    facts = spark.createDataFrame(
        [
            ("p", 0, 3, 2, "1", "North", "Dec 2023", 16777217.0), ("p", 0, 3, 3, "1", "North", "Mar 2024", 7.5),
            ("p", 1, 3, 2, "1", "North", "Dec 2023", 4.25), ("p", 1, 4, 3, "2", "South", "Mar 2024", None),
        ],
        "path string, sheet_idx int, row_idx int, col_idx int, geo_code string, geo_name string, period string, value double",
    )
    sheets = spark.createDataFrame(
        [("p", 0, "Smoothed unemployment"), ("p", 1, "Smoothed unemployment rate")], "path string, sheet_idx int, sheet_name string"
    )
    wide = export.wide_tables_from(facts, sheets)
    assert wide.columns[4:] == ["Dec 2023", "Mar 2024"]
    assert {tuple(r)[1:] for r in wide.collect()} == {
        ("SALM_Smoothed_unemployment", "1", "North", 16777217.0, None),
        ("SALM_Smoothed_unemployment_rate", "1", "North", 4.25, None),
        ("SALM_Smoothed_unemployment_rate", "2", "South", None, None),
    }
