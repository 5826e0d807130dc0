"""Scheduled loads and catalogue rounds against plain replays, on invented calendars and page checks."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from vintager.plans import discovery, pages, schedule
from vintager.sources import store

START, END = dt.date(2025, 1, 1), dt.date(2025, 4, 30)
CALENDAR = "dataset string, site string, data_period string, fetched_at timestamp, snapshot_id long, row_no int, " \
    "release_date_parsed date"


@pytest.fixture(scope="module")
def calendar_rows():
    """Calendars of two datasets on two sites, fetched now and then, whose dates move and sometimes vanish."""
    pick, rows = random.Random(7), []
    for snapshot in range(80):
        at = dt.datetime(2025, 1, 1, 1) + dt.timedelta(hours=pick.randrange(24 * 110))
        dataset, site = pick.choice(["ivi", "rlmi"]), pick.choice(["jsa", "dewr"])
        for row_no in range(pick.randrange(5)):
            date = START + dt.timedelta(days=pick.randrange(110)) if pick.random() < 0.9 else None
            rows.append((dataset, site, f"period {pick.randrange(9)}", at, snapshot, row_no, date))
    return rows


def plain_replay(rows: list[tuple], loadable: dict[str, dt.date]) -> dict[tuple, tuple]:
    stored: dict[tuple, list] = {}
    day = START
    while day <= END:
        for dataset, site, period, at, *_, date in sorted(rows, key=lambda r: r[3:6]):
            if at.date() == day:
                stored.setdefault((dataset, site, period), [None, None])[0] = date
        for dataset, since in loadable.items():
            due = sorted((date, site, period) for (name, site, period), (date, mark) in stored.items()
                         if name == dataset and mark is None and date is not None and date <= day)
            if due and since <= day:
                for (name, _, period), release in stored.items():
                    if (name, period) == (dataset, due[0][2]):
                        release[1] = day
        day += dt.timedelta(days=1)
    return {key: tuple(release) for key, release in stored.items()}


@pytest.mark.parametrize("stops", [[], [dt.date(2025, 1, 20), dt.date(2025, 1, 21), dt.date(2025, 3, 9)]])
def test_runs_equal_a_day_by_day_replay(spark, calendar_rows, tmp_path, stops):
    since = {"ivi": dt.date(2025, 1, 1), "rlmi": dt.date(2025, 2, 14)}
    changes = schedule.calendar_changes_from(spark.createDataFrame(calendar_rows, CALENDAR))
    loadable = spark.createDataFrame(list(since.items()), "dataset string, loadable_since date")
    for run_id, day in enumerate([*stops, END]):
        found = schedule.run_schedule(spark, changes, loadable, str(tmp_path), run_id, day)
    got = {(r.dataset, r.site, r.data_period): (r.release_date_parsed, r.processed_on) for r in found.collect()}
    assert got == plain_replay(calendar_rows, since)
    assert len({mark for _, mark in got.values()}) > 10
    with pytest.raises(ValueError, match="already stored"):
        schedule.run_schedule(spark, changes, loadable, str(tmp_path), 0, END + dt.timedelta(days=1))
    with pytest.raises(ValueError, match="already past"):
        schedule.run_schedule(spark, changes, loadable, str(tmp_path), 99, END)


def test_a_dataset_without_a_file_is_never_handled(spark, calendar_rows, tmp_path):
    changes = schedule.calendar_changes_from(spark.createDataFrame(calendar_rows, CALENDAR))
    none = spark.createDataFrame([], "dataset string, loadable_since date")
    found = schedule.run_schedule(spark, changes, none, str(tmp_path), 1, END)
    assert found.filter("processed_on is not null").count() == 0 < found.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("since", [dt.datetime(2020, 1, 1), dt.datetime(2025, 3, 1), dt.datetime(2026, 1, 1)])
def test_merged_rounds_equal_a_full_fold(spark, data_dir, tmp_path, folder, since):
    root = str(data_dir / folder)
    snapshots, watched = store.page_snapshots(spark, root), store.watched_pages(spark, root)
    cut = since.isoformat(sep=" ")
    earlier = snapshots.filter(f"fetched_at < timestamp'{cut}'")
    discovery.apply_round(spark, earlier, watched, str(tmp_path), 1)
    changes = discovery.apply_round(spark, snapshots.filter(f"fetched_at >= timestamp'{cut}'"), watched, str(tmp_path), 2)
    merged = {r.url: r for r in discovery.tables.read_latest(spark, str(tmp_path), discovery.CATALOGUE).collect()}
    whole = pages.discovered_files(spark, root)
    assert sorted(map(tuple, merged.values()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)

    def status(files: dict, url: str) -> str:
        return "absent" if url not in files else "active" if files[url].removed_at is None else "removed"

    decoded = pages.decoded_snapshots(earlier, watched).filter("watched")
    before = {r.url: r for r in pages.discovered_files_from(decoded).collect()}
    expect = {url: (status(before, url), status(merged, url)) for url in merged}
    got = {r.url: (r.status_before, r.status_after) for r in changes.collect()}
    assert got == {url: pair for url, pair in expect.items() if pair[0] != pair[1]}


def test_a_file_that_comes_and_goes_within_a_round(spark, tmp_path):
    """Two pages; in the second round one drops a file, lists it again and shows another once; the other isn't fetched."""
    def checks(rows: list[tuple]):
        return [(i, page, dt.datetime(2025, 1, day), 200, "".join(f'<a href="/{f}.xlsx">x</a>' for f in files))
                for i, (page, day, files) in enumerate(rows)]

    schema = "snapshot_id long, page_url string, fetched_at timestamp, http_status int, html string"
    watched = spark.createDataFrame(
        [(f"https://{name}.test/", "jsa", "ivi", "div", None) for name in "pq"],
        "page_url string, site string, dataset string, content_selector string, date_selector string",
    )
    first, second = "https://p.test/", "https://q.test/"
    old = spark.createDataFrame(checks([(first, 1, "a"), (second, 1, "b")]), schema)
    new = spark.createDataFrame(checks([(first, 2, ""), (first, 3, "ac"), (first, 4, "a")]), schema)
    assert discovery.apply_round(spark, old, watched, str(tmp_path), 1).count() == 2
    changed = defaultdict(tuple, {r.url: (r.status_before, r.status_after, r.removed_at)
                                  for r in discovery.apply_round(spark, new, watched, str(tmp_path), 2).collect()})
    assert changed == {f"{first}c.xlsx": ("absent", "removed", dt.datetime(2025, 1, 4))}
