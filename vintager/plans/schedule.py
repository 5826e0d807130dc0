"""Calendar-driven loading, replayed day by day: which release each daily run handles.

A publisher's calendar changes while releases are worked off one by one, so what a run handles
depends on all runs before it. Each dataset is a queue of its own. Snapshots repeat the same
calendar over and over; only the days on which a release's date changed are kept, and the days
of one dataset are then replayed in one pass.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.functions.dates import utc_day
from vintager.operators.classify import landed
from vintager.plans import pages
from vintager.plans.calendar import CALENDAR_KEY, DEFAULT_AS_OF
from vintager.session import scratch_dir
from vintager.sinks import tables
from vintager.sources import store

STATE = "scheduled_calendar"
COLUMNS = [*CALENDAR_KEY, "release_date_parsed", "processed_on"]


def calendar_changes_from(calendar_rows: DataFrame) -> DataFrame:
    """Days on which a release was first listed or got another date: the key, ``day``, ``release_date_parsed``."""
    daily = (
        calendar_rows.withColumn("day", utc_day(F.col("fetched_at")))
        .groupBy(*CALENDAR_KEY, "day")
        .agg(F.max_by("release_date_parsed", F.struct("fetched_at", "snapshot_id", "row_no")).alias("release_date_parsed"))
    )
    # One row a day for each release.
    by_day = Window.partitionBy(*CALENDAR_KEY).orderBy("day")
    before = F.lag(F.struct("release_date_parsed")).over(by_day)
    changed = before.isNull() | ~before["release_date_parsed"].eqNullSafe(F.col("release_date_parsed"))
    return daily.withColumn("changed", changed).filter("changed").drop("changed")


def loadable_since_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """The first day at whose end each dataset has a downloaded file with decoded rows."""
    files = landed(ledger).select("path", "dataset", "downloaded_at")
    files = files.join(rows.select("path").distinct(), "path", "left_semi")
    return files.groupBy("dataset").agg(F.min(utc_day(F.col("downloaded_at"))).alias("loadable_since"))


def replay_runs(
    changes: DataFrame, loadable: DataFrame, stored: DataFrame | None, first_day: dt.date | None, last_day: dt.date
) -> DataFrame:
    """The calendar after one run on each day from ``first_day`` (the first change, if None) to ``last_day``.

    A run takes over the day's changes, then handles the first unprocessed release of each
    dataset that is due: its period is marked with the day on every site. It handles none
    while the dataset has no file to load. Marks in ``stored``, the calendar of the runs before, stay.
    """
    changes = changes.filter(F.col("day") <= F.lit(last_day))
    if first_day is not None:
        changes = changes.filter(F.col("day") >= F.lit(first_day))
    events = changes.withColumn("processed_on", F.lit(None).cast("date"))
    if stored is not None:
        events = events.unionByName(stored.select(*COLUMNS).withColumn("day", F.lit(None).cast("date")))
    events = events.join(loadable, "dataset", "left")

    def replay(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        dataset, since = rows[0]["dataset"], rows[0]["loadable_since"]
        releases = {(r["site"], r["data_period"]): [r["release_date_parsed"], r["processed_on"]]
                    for r in rows if r["day"] is None}
        coming = sorted((r for r in rows if r["day"] is not None), key=lambda r: r["day"], reverse=True)
        day = first_day or coming[-1]["day"]
        while day <= last_day:
            while coming and coming[-1]["day"] <= day:
                change = coming.pop()
                releases.setdefault((change["site"], change["data_period"]), [None, None])[0] = change["release_date_parsed"]
            due = [(date, *key) for key, (date, mark) in releases.items() if mark is None and date and date <= day]
            if due and since and since <= day:
                period = min(due)[2]
                for key, release in releases.items():
                    if key[1] == period:
                        release[1] = day
            day += dt.timedelta(days=1)
        found = [dict(zip(COLUMNS, (dataset, site, period, *state), strict=True)) for (site, period), state in releases.items()]
        return pa.Table.from_pylist(found, schema=pa.schema(
            [(name, pa.string()) for name in CALENDAR_KEY] + [(name, pa.date32()) for name in COLUMNS[3:]]
        ))

    return events.groupBy("dataset").applyInArrow(
        replay, "dataset string, site string, data_period string, release_date_parsed date, processed_on date"
    )


def run_schedule(
    spark: SparkSession, changes: DataFrame, loadable: DataFrame, store_dir: str, run_id: int, last_day: dt.date
) -> DataFrame:
    """Catch up from the day after the last stored run to ``last_day``, and store the calendar with its marks.

    A run id that the store has seen is refused, as is a day that earlier runs have passed.
    """
    if tables.has_version(spark, store_dir, STATE, run_id):
        raise ValueError(f"run {run_id} is already stored in {store_dir}")
    stored, first_day = tables.read_latest(spark, store_dir, STATE), None
    if stored is not None:
        first_day = tables.read_log(spark, store_dir, "scheduled_days").agg(F.max("last_day")).first()[0] + dt.timedelta(days=1)
        if last_day < first_day:
            raise ValueError(f"the stored calendar is already past {last_day}")
    path = tables.write_version(replay_runs(changes, loadable, stored, first_day, last_day), store_dir, STATE, run_id)
    tables.append_log(spark.range(1).select(F.lit(last_day).alias("last_day")), store_dir, "scheduled_days", run_id)
    return spark.read.parquet(path)


def scheduled_release_runs(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """When daily runs up to ``as_of`` handled each announced release."""
    decoded = pages.decoded_snapshots(store.page_snapshots(spark, root), store.watched_pages(spark, root))
    changes = calendar_changes_from(pages.release_calendar_from(decoded))
    loadable = loadable_since_from(store.sheet_rows(spark, root), store.file_ledger(spark, root))
    return run_schedule(spark, changes, loadable, scratch_dir(spark, "schedule"), 1, as_of).select(*COLUMNS)
