"""Dates in free text, headings and their history, on hand-written texts and pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vintager.operators.reshape import number_runs
from vintager.plans import announcements, pages
from vintager.sources.html import decode_page

TEXTS = {
    "Next release: 3 February 2026": (2026, 2, 3),
    "Next release: 15/03/2026, then 1/4/2026": (2026, 3, 15),
    "expected in JUNE 2026 or later": (2026, 6, 1),
    "the next release (12 aug 2026) follows 1 May 2026": (2026, 8, 12),
    "May 2027 at the latest, 2 March 2027 if all goes well": (2027, 5, 1),
    "after 31/02/2026 comes 1 March 2026": (2026, 3, 1),
    "Next release: to be advised": None,
    "Maybe 2026, or version 1/2/20261": None,
    "Next release: Sept 2026": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize(("html", "heading"), [
    ("<div><p>x</p><section><h2> May <b>2025</b> </h2></section><h2>June</h2></div><div><h2>July</h2></div>", "May 2025"),
    ("<div>\n \n  First line \n second</div><div><h2>June</h2></div>", "First line"),
    ("<h2>Outside</h2><div><h2></h2>text</div>", ""),
    ("<div> \n </div>", None),
    ("<p>no block</p><h2>June</h2>", None),
])
def test_heading_of_the_first_matching_block(html, heading):
    assert decode_page(html, "div", None)["heading"] == heading


def snapshots(spark, rows: list[tuple]):
    schema = "snapshot_id long, page_url string, fetched_at timestamp, http_status int, html string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def watched(spark):
    return spark.createDataFrame(
        [("p", "jsa", "ivi", "div", None), ("q", "jsa", "rlmi", "div", None), ("r", "jsa", "salm", "div", None)],
        "page_url string, site string, dataset string, content_selector string, date_selector string",
    )


def test_a_period_that_returns_starts_a_new_run(spark, watched):
    # Two fetches on some days, so that runs go on within a day and over its end.
    shown = ["May", "May", "May", None, "May", "June", "June", "May", "July"]
    at = [dt.datetime(2025, 1, 1) + dt.timedelta(hours=10 * i) for i in range(len(shown))]
    rows = [(i, "p", at[i], 200, f"<div><h2>{text}</h2></div>" if text else "<p>down</p>") for i, text in enumerate(shown)]
    rows += [(50, "p", at[6] + dt.timedelta(hours=1), 404, None), (51, "q", at[0], 200, "<div><h2>May</h2></div>")]
    decoded = pages.decoded_snapshots(snapshots(spark, rows), watched)
    got = sorted(map(tuple, announcements.reference_periods_from(decoded).collect()))
    assert got == [
        ("p", 1, "May", at[0], at[4], 4), ("p", 2, "June", at[5], at[6], 2), ("p", 3, "May", at[7], at[7], 1),
        ("p", 4, "July", at[8], at[8], 1), ("q", 1, "May", at[0], at[0], 1),
    ]


def test_runs_do_not_depend_on_the_blocks(spark):
    values = [1, 1, None, None, 2, 2, 2, 1, None, 1, 1, 1]
    rows = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, i int, v int")
    for size in (1, 2, 5, 100):
        got = number_runs(rows, ["k"], ["i"], "v", "run", F.floor(F.col("i") / size)).orderBy("i").collect()
        assert [r.run for r in got] == [1, 1, 2, 2, 3, 3, 3, 4, 5, 6, 6, 6]


def test_next_release_comes_from_calendars_and_pages(spark, watched):
    day = dt.datetime(2025, 1, 1)
    rows = [
        (1, "p", day, 200, "<p>Next release: 3 March 2025</p>"), (2, "p", day + dt.timedelta(1), 200, "<p>Next release: 9/3/2025</p>"),
        (3, "q", day, 200, "<p>Next release: 1 February 2025</p>"), (4, "r", day, 200, "<p>Next release: soon</p>"),
    ]
    calendar = spark.createDataFrame(
        [("ivi", "May", dt.date(2025, 3, 9)), ("ivi", "April", dt.date(2025, 3, 9)), ("ivi", "March", dt.date(2025, 2, 1)),
         ("salm", "June", None)], "dataset string, data_period string, release_date_parsed date",
    )
    decoded = pages.decoded_snapshots(snapshots(spark, rows), watched)
    found = announcements.upcoming_releases_from(watched, calendar, decoded, dt.date(2025, 2, 1))
    assert sorted(map(tuple, found.collect())) == [
        ("ivi", dt.date(2025, 3, 9), "calendar", "April"), ("rlmi", None, None, None), ("salm", None, None, None),
    ]
