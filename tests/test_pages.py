"""Rules for watched pages on hand-written HTML, each expected value stated in full."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from vintager.plans import pages
from vintager.sinks import tables
from vintager.streaming import pages as streaming

URL = "https://stats.example.test/data/vacancies"
AT = dt.datetime(2026, 3, 1)
# Pages made up for the test.
BLOCK = """<html><head><title>Vacancies</title><style>.a {}</style></head><body>
<nav><a href="/home">Home</a></nav>
<div class="main text"><p>Rates  where a < b
 hold<!-- not shown --> firm.</p><noscript>Turn scripts on</noscript><script>var hidden = 1;</script>
<strong> </strong><strong>Released: 11:30am Thursday, 19 December 2024</strong>
<ul><li><a href="/files/b.XLSX">B</a></li><li><a href="https://other.example.test/a.csv">A</a></li>
<li><a href="/files/b.XLSX">B again</a></li><li><a href="files/c.xls">C</a></li><li><a href="/files/d.pdf">D</a></li></ul>
<p>Next release: 16 January 2025</p></div>
<h2>Dates</h2><p>Future release dates</p>
<table><tr><th>Release date</th><th>Reference period</th></tr>
<tr><td>Thursday 16 January 2025</td><td>December 2024</td></tr><tr><td>TBC</td><td>January 2025</td></tr>
<tr><td></td><td>February 2025</td></tr><tr><td>1/4/2025</td></tr></table></body></html>"""
AFTER_HEADING = "<p>Future release dates</p><h3>Other</h3><table><tr><td>a</td><td>b</td></tr><tr><td>c</td><td>d</td></tr></table>"


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(1, URL, AT, 200, BLOCK), (2, URL, AT, 200, AFTER_HEADING), (3, URL, AT, 200, ""), (4, URL, AT, 404, None)]
    fetched = spark.createDataFrame(
        rows, "snapshot_id long, page_url string, fetched_at timestamp, http_status int, html string"
    )
    watched = spark.createDataFrame(
        [(URL, "jsa", "ivi", "div.main", "div.main strong")],
        "page_url string, site string, dataset string, content_selector string, date_selector string",
    )
    return pages.decoded_snapshots(fetched, watched)


def test_parts_of_a_page(decoded):
    got = {r.snapshot_id: r for r in decoded.collect()}
    assert set(got) == {1, 2, 3}
    text = (
        "Rates where a < b holdfirm.Turn scripts onReleased: 11:30am Thursday, 19 December 2024"
        "BAB againCDNext release: 16 January 2025"
    )
    assert got[1].content_hash == hashlib.sha256(text.encode()).hexdigest() and got[1].matched
    assert got[1].download_links == [
        "https://other.example.test/a.csv", "https://stats.example.test/files/b.XLSX", "https://stats.example.test/files/c.xls",
    ]
    assert got[1].release_label == "Released: 11:30am Thursday, 19 December 2024"
    assert got[1].next_release == "Next release: 16 January 2025"
    assert not got[2].matched and got[2].content_hash == hashlib.sha256(b"Future release datesOtherabcd").hexdigest()
    assert (got[3].content_hash, got[3].download_links, got[3].release_label) == (hashlib.sha256(b"").hexdigest(), [], None)


def test_release_calendar_of_a_page(decoded):
    got = [
        (r.snapshot_id, r.row_no, r.data_period, r.release_date, r.release_date_parsed)
        for r in pages.release_calendar_from(decoded).orderBy("row_no").collect()
    ]
    assert got == [
        (1, 1, "December 2024", "Thursday 16 January 2025", dt.date(2025, 1, 16)), (1, 2, "January 2025", "TBC", None),
    ]


def test_fetches_of_one_time_may_arrive_over_batches(spark, tmp_path):
    later = AT + dt.timedelta(days=1)
    fetches = [  # in order of arrival, made up for the test
        [(1, AT, "one"), (5, later, "two")], [(4, later, "one"), (3, later, "three")],
        [(9, later + dt.timedelta(days=1), "two")], [(8, later + dt.timedelta(days=1), "one")],
    ]
    watched = spark.createDataFrame(
        [(URL, "jsa", "ivi", "p", "b")],
        "page_url string, site string, dataset string, content_selector string, date_selector string",
    )

    def snapshots(rows):
        html = [(i, URL, at, 200, f"<p>{t}</p><b>{t}</b><a href='/{t}.csv'></a>") for i, at, t in rows]
        return spark.createDataFrame(html, streaming.SNAPSHOT_SCHEMA)

    for batch, rows in enumerate(fetches):
        for _ in range(2):  # the second time is a replay
            streaming.apply_batch(spark, snapshots(rows), watched, str(tmp_path), batch)
    whole = pages.decoded_snapshots(snapshots(sum(fetches, [])), watched)
    expect = pages.monitor_from(whole)
    got = streaming.emitted(spark, str(tmp_path)).select(*expect.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    state = pages.page_state_from(whole, pages.changes_from(whole))
    got = tables.read_latest(spark, str(tmp_path), "page_state").select(*state.columns)
    assert got.collect() == state.collect()
