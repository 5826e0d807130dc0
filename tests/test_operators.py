"""Operators on small tables built here, checked against plain-Python versions of the same rule."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vintager.functions.cells import cell_code, format_period, identifier
from vintager.functions.periods import period_end_date, period_to_month, period_to_quarter
from vintager.functions.urls import has_scheme_and_host, resolve_url, url_filename, url_month, url_version
from vintager.operators.merge import latest_by_key, upsert
from vintager.operators.rank import global_ordinal
from vintager.operators.reshape import carry_forward, fill_down

CELL = "struct<text:string,num:double,ts:timestamp_ntz>"


def _brute_carry(rows, include_current):
    """Per group, the last non-None value at or before (or strictly before) each row."""
    out = {}
    for g in sorted({r[0] for r in rows}):
        last = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            if include_current and r[2] is not None:
                last = r[2]
            out[(g, r[1])] = last
            if not include_current and r[2] is not None:
                last = r[2]
    return out


def test_carry_forward_matches_a_sequential_scan(spark):
    rng = random.Random(7)
    # Group 'hot' has many rows spread over many blocks; 'empty' never has a value.
    rows = [("hot", i, rng.choice([None, None, None, f"v{i}"])) for i in range(500)]
    rows += [("cold", i, None if i % 2 else f"c{i}") for i in range(5)]
    rows += [("empty", i, None) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    for include_current in (True, False):
        got = carry_forward(df, ["g"], ["pos"], "v", "out", block=F.floor(F.col("pos") / 16), include_current=include_current)
        got = {(r.g, r.pos): r.out for r in got.collect()}
        assert got == _brute_carry(rows, include_current)


def test_fill_down_continues_codes_across_blocks(spark):
    rows = [("p", 0, i, "A" if i == 0 else ("B" if i == 40 else None)) for i in range(60)]
    df = spark.createDataFrame(rows, "path string, sheet_idx int, row_idx int, code string")
    got = fill_down(df, ["path", "sheet_idx"], "row_idx", "code", "filled", block_rows=8)
    got = {r.row_idx: r.filled for r in got.collect()}
    assert all(got[i] == ("A" if i < 40 else "B") for i in range(60))


def test_latest_by_key_keeps_the_last_revision_including_nulls(spark):
    rows = [
        ("k1", 1, 0, 10.0),
        ("k1", 2, 0, None),  # a later revision that blanks the value wins
        ("k2", 1, 5, 3.0),
        ("k2", 1, 9, 4.0),  # same file, later cell
        ("k2", 1, 9, 4.0),  # an exact copy
    ]
    df = spark.createDataFrame(rows, "k string, fetch long, cell int, value double")
    got = latest_by_key(df, ["k"], ["fetch", "cell"], ["value", "fetch"], first={"first_fetch": "fetch"})
    assert {r.k: (r.value, r.fetch, r.first_fetch) for r in got.collect()} == {"k1": (None, 2, 1), "k2": (4.0, 1, 1)}


def test_upsert_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([("x", 1, 1.0), ("y", 1, 2.0)], "k string, rev int, value double")
    b = spark.createDataFrame([("x", 2, 5.0), ("z", 2, None)], "k string, rev int, value double")
    forward = upsert(upsert(None, a, ["k"], ["rev"], ["value"]), b, ["k"], ["rev"], ["value"])
    backward = upsert(upsert(None, b, ["k"], ["rev"], ["value"]), a, ["k"], ["rev"], ["value"])
    replayed = upsert(forward, b, ["k"], ["rev"], ["value"])
    expect = {("x", 5.0), ("y", 2.0), ("z", None)}
    for table in (forward, backward, replayed):
        assert {(r.k, r.value) for r in table.collect()} == expect


def test_upsert_keeps_the_first_writer_across_batches(spark):
    early = spark.createDataFrame([("x", 1, 1.0), ("y", 3, 2.0)], "k string, rev int, value double")
    late = spark.createDataFrame([("x", 2, 5.0), ("y", 2, 7.0)], "k string, rev int, value double")
    first = {"first_rev": "rev"}
    for a, b in ((early, late), (late, early)):
        table = upsert(upsert(None, a, ["k"], ["rev"], ["value"], first), b, ["k"], ["rev"], ["value"], first)
        got = {r.k: (r.value, r.first_rev) for r in table.collect()}
        assert got == {"x": (5.0, 1), "y": (2.0, 2)}


def test_global_ordinal_numbers_rows_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "d string, n int, id int").repartition(7)
    got = global_ordinal(df, ["d", "n", "id"], "ordinal").collect()
    expect = {r[2]: i + 1 for i, r in enumerate(sorted(rows))}
    assert {r.id: r.ordinal for r in got} == expect


def test_cell_text_rules(spark):
    cells = [
        ("1111.0", None, 1111.0, None),
        ("101.7", None, 101.7, None),
        ("pad", "  Managers  ", None, None),
        ("dash", "-", None, None),
        ("dots", "..", None, None),
        ("nan", "NaN", None, None),
        ("dot", ".", None, None),
        ("blank", None, None, None),
        ("date", None, None, dt.datetime(2024, 3, 1)),
    ]
    df = spark.createDataFrame(
        [(k, {"text": t, "num": n, "ts": ts}) for k, t, n, ts in cells], f"k string, c {CELL}"
    )
    got = {
        r.k: (r.ident, r.code, r.period)
        for r in df.select(
            "k",
            identifier(F.col("c")).alias("ident"),
            cell_code(F.col("c")).alias("code"),
            format_period(F.col("c")).alias("period"),
        ).collect()
    }
    assert got["1111.0"] == ("1111", "1111", "1111")
    assert got["101.7"] == ("101.7", "101", "101.7")
    assert got["pad"][0] == "Managers"
    assert got["dash"][0] == "" and got["dots"][0] == "" and got["nan"][0] == ""
    assert got["dot"][0] == "."
    assert got["blank"] == ("", "", "")
    assert got["date"][2] == "Mar 2024"


def test_period_codes(spark):
    labels = ["Mar 2024", "June 2024", "Sept 2024", "Dec 2025", "mar 2024", "2024", "Q1 2024", " Sep  2023 ", None]
    df = spark.createDataFrame([(x,) for x in labels], "p string")
    got = df.select(
        "p",
        period_to_month("p").alias("m"),
        period_to_quarter("p").alias("q"),
        period_end_date(period_to_quarter("p")).alias("qd"),
    ).collect()
    by = {r.p: (r.m, r.q, r.qd) for r in got}
    assert by["Mar 2024"] == ("2024-03", "2024-Q1", dt.date(2024, 3, 31))
    assert by["June 2024"][0] == "2024-06" and by["June 2024"][1] == "2024-Q2"
    assert by["Sept 2024"][0] is None and by["Sept 2024"][1] == "2024-Q3"
    assert by["Dec 2025"] == ("2025-12", "2025-Q4", dt.date(2025, 12, 31))
    assert by["mar 2024"] == (None, None, None)
    assert by["2024"][0] is None and by["Q1 2024"][0] is None
    assert by[" Sep  2023 "][0] == "2023-09"
    assert by[None] == (None, None, None)


def test_url_validity_needs_a_scheme_and_a_host(spark):
    # Made-up URLs covering the edge cases of the rule.
    cases = {
        "https://example.org/files/a b.xlsx": True,
        "ftp://host": True,
        "https://": False,
        "http:///no-host.xlsx": False,
        "www.example.org/x.xlsx": False,
        "/root/relative.xlsx": False,
        "mailto:someone@example.org": False,
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.valid for r in df.select("url", has_scheme_and_host(F.col("url")).alias("valid")).collect()}
    assert got == cases


def test_url_parts_and_stamps(spark):
    # Made-up URLs: a query, a fragment, an encoded space, a version suffix and a dated upload folder.
    rows = [
        ("https://example.org/sites/default/files/2025-03/ivi_data-0002.xlsx?v=2#top",
         "https://example.org/labour/page"),
        ("/files/SALM%20Smoothed%20SA2.xlsx", "https://example.org/labour/page"),
        ("https://other.org/plain.csv", "https://example.org/x"),
    ]
    df = spark.createDataFrame(rows, "href string, page string")
    out = df.select(
        resolve_url(F.col("page"), F.col("href")).alias("url"),
    ).select(
        "url",
        url_filename(F.col("url")).alias("name"),
        url_version(F.col("url")).alias("version"),
        url_month(F.col("url")).alias("month"),
    ).collect()
    got = {r.name: (r.url, r.version, r.month) for r in out}
    first = got["ivi_data-0002.xlsx"]
    assert first[0].startswith("https://example.org/sites/") and first[1] == "0002"
    assert first[2] == dt.date(2025, 3, 1)
    assert got["SALM%20Smoothed%20SA2.xlsx"] == ("https://example.org/files/SALM%20Smoothed%20SA2.xlsx", None, None)
    assert got["plain.csv"] == ("https://other.org/plain.csv", None, None)
