"""Page-history queries against a sequential replay in plain Python.

The per-snapshot extractions (hash, links, label, next release, calendar rows) come
from Spark; the replay walks each page's successful fetches in time order, the way a
single-machine monitor would, and the folds computed by the Spark plans (prefix
scans, grouped merges, ordinals) must agree with it exactly.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from vintager.plans import pages
from vintager.sources import store


def _by_id(df, *cols):
    return {r["snapshot_id"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(request, spark, data_dir):
    root = str(data_dir / request.param)
    snaps = {r.snapshot_id: r for r in store.page_snapshots(spark, root).select(
        "snapshot_id", "page_url", "fetched_at", "http_status").collect()}
    watched = {r.page_url: r for r in store.watched_pages(spark, root).collect()}
    hashes = {k: v[0] for k, v in _by_id(pages.page_fingerprint(spark, root), "content_hash").items()}
    links = {k: list(v[0]) for k, v in _by_id(pages.page_download_links(spark, root), "download_links").items()}
    labels = {k: v[0] for k, v in _by_id(pages.page_release_label(spark, root), "release_label").items()}
    nexts = {k: v[0] for k, v in _by_id(pages.page_next_release(spark, root), "next_release").items()}

    def ordered(ids):
        per_page = defaultdict(list)
        for sid in ids:
            per_page[snaps[sid].page_url].append(sid)
        return {p: sorted(v, key=lambda s: (snaps[s].fetched_at, s)) for p, v in per_page.items()}

    return {"root": root, "snaps": snaps, "watched": watched, "hashes": hashes, "links": links, "labels": labels,
            "nexts": nexts, "ordered": ordered}


def test_changes_links_and_labels(spark, replay):
    r = replay
    expect_changes, expect_links, expect_labels = {}, {}, {}
    for seq in r["ordered"](r["hashes"]).values():
        previous = None
        for i, sid in enumerate(seq):
            h = r["hashes"][sid]
            expect_changes[sid] = (previous, previous is None or previous != h)
            previous = h
    for seq in r["ordered"](r["links"]).values():
        before: list[str] = []
        for sid in seq:
            now = r["links"][sid]
            expect_links[sid] = (sorted(set(now) - set(before)), sorted(set(before) - set(now)))
            before = now
    for seq in r["ordered"](r["labels"]).values():
        known = None
        for sid in seq:
            label = r["labels"][sid]
            changed = label is not None and label != known
            expect_labels[sid] = (changed, known if changed else None, label if changed else None)
            if label is not None:
                known = label
    got = _by_id(pages.page_changes(spark, r["root"]), "previous_hash", "changed")
    assert got == expect_changes
    got = {k: (list(a), list(b)) for k, (a, b) in _by_id(pages.link_diffs(spark, r["root"]), "new_links",
                                                        "removed_links").items()}
    assert got == expect_links
    got = _by_id(pages.release_label_diffs(spark, r["root"]), "label_changed", "old_label", "new_label")
    assert got == expect_labels


def test_page_state_and_discovered_files(spark, replay):
    r = replay
    state = {}
    for page, seq in r["ordered"](r["hashes"]).items():
        last = seq[-1]
        changed_at = None
        previous = None
        known = None
        for sid in seq:
            if previous is None or r["hashes"][sid] != previous:
                changed_at = r["snaps"][sid].fetched_at
            previous = r["hashes"][sid]
            if r["labels"].get(sid) is not None:
                known = r["labels"][sid]
        state[page] = (r["watched"][page].site, r["watched"][page].dataset, r["hashes"][last], r["links"][last],
                       r["snaps"][last].fetched_at, changed_at, known, r["nexts"][last])
    got = {row.page_url: (row.site, row.dataset, row.content_hash, list(row.download_links), row.last_checked_at,
                          row.last_changed_at, row.last_updated_label, row.next_release_label)
           for row in pages.page_state(spark, r["root"]).collect()}
    assert got == state

    files: dict[str, dict] = {}
    watched_ids = [sid for sid in r["links"] if r["snaps"][sid].page_url in r["watched"]]
    ordered = r["ordered"](watched_ids)
    for page, seq in ordered.items():
        for i, sid in enumerate(seq):
            at = r["snaps"][sid].fetched_at
            following = r["snaps"][seq[i + 1]].fetched_at if i + 1 < len(seq) else None
            for url in r["links"][sid]:
                f = files.setdefault(url, {"first": at})
                f["first"] = min(f["first"], at)
                if "last_key" not in f or (at, sid) > f["last_key"]:
                    f.update(last_key=(at, sid), page=page, removed=following)
    got = {row.url: (row.page_url, row.first_seen_at, row.last_seen_at, row.removed_at)
           for row in pages.discovered_files(spark, r["root"]).collect()}
    assert got == {u: (f["page"], f["first"], f["last_key"][0], f["removed"]) for u, f in files.items()}


def _released_at(label: str | None):
    """'Released: 11:30am Monday, 2 March 2026' in Sydney local time, as a naive UTC datetime."""
    import re
    from zoneinfo import ZoneInfo

    if label is None:
        return None
    m = re.fullmatch(r"Released: (\d{1,2}):(\d{2})(am|pm) [A-Za-z]+, (\d{1,2}) ([A-Za-z]+) (\d{4})", label)
    if not m:
        return None
    hour, minute, half, day, month, year = m.groups()
    try:
        local = dt.datetime.strptime(f"{day} {month} {year} {hour}:{minute}{half}", "%d %B %Y %I:%M%p")
    except ValueError:
        return None
    aware = local.replace(tzinfo=ZoneInfo("Australia/Sydney"))
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_release_timestamps_and_check_log(spark, replay):
    r = replay
    labelled = {sid: lab for sid, lab in r["labels"].items() if lab is not None}
    got = {x.snapshot_id: (x.release_label, x.released_at)
           for x in pages.release_timestamps(spark, r["root"]).collect()}
    assert got == {sid: (lab, _released_at(lab)) for sid, lab in labelled.items()}
    assert any(v[1] is not None for v in got.values())

    changes = _by_id(pages.page_changes(spark, r["root"]), "content_hash", "changed")
    expect = {}
    for sid, s in r["snaps"].items():
        if s.http_status == 200:
            h, changed = changes.get(sid, (None, None))
            expect[sid] = (s.fetched_at, h, changed, len(r["links"][sid]), None)
        else:
            expect[sid] = (s.fetched_at, None, False, 0, f"HTTP {s.http_status}")
    got = {x.snapshot_id: (x.checked_at, x.content_hash, x.changed, x.download_links_found, x.error)
           for x in pages.page_check_log(spark, r["root"]).collect()}
    assert got == expect
