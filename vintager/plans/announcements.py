"""What watched pages announce: the next expected release, and the reference period they present."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions.dates import first_date, utc_day
from vintager.operators.reshape import number_runs
from vintager.plans import pages
from vintager.plans.calendar import DEFAULT_AS_OF
from vintager.sinks import tables
from vintager.sources import store


def upcoming_releases_from(watched: DataFrame, calendar: DataFrame, decoded: DataFrame, as_of: dt.date) -> DataFrame:
    """The earliest release of each dataset expected after ``as_of``; a calendar's date goes before a page's equal one."""
    listed = calendar.select(
        "dataset", F.col("release_date_parsed").alias("next_release"), F.lit("calendar").alias("source"), "data_period"
    )
    last = decoded.groupBy("page_url").agg(
        F.max_by(F.struct("dataset", "next_release"), F.struct(*pages.SNAPSHOT_ORDER)).alias("last")
    )
    announced = last.select(
        "last.dataset", first_date(F.col("last.next_release")).alias("next_release"), F.lit("page").alias("source"),
        F.lit(None).cast("string").alias("data_period"),
    )
    coming = listed.unionByName(announced).filter(F.col("next_release") > F.lit(as_of))
    first = coming.groupBy("dataset").agg(F.min(F.struct("next_release", "source", "data_period")).alias("first"))
    return watched.select("dataset").distinct().join(first, "dataset", "left").select("dataset", "first.*")


def reference_periods_from(decoded: DataFrame) -> DataFrame:
    """One row for each unbroken run of fetches in which a page's block had the same heading."""
    seen = decoded.filter(F.col("heading").isNotNull()).select(
        "page_url", "fetched_at", "snapshot_id", F.col("heading").alias("reference_text")
    )
    runs = number_runs(
        seen, ["page_url"], pages.SNAPSHOT_ORDER, "reference_text", "run_no", F.unix_date(utc_day(F.col("fetched_at")))
    )
    return runs.groupBy("page_url", F.col("run_no").cast("int").alias("run_no"), "reference_text").agg(
        F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_fetches"),
    )


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    """Decoded snapshots of watched pages, written so that each page is decoded once."""
    decoded = pages.decoded_snapshots(store.page_snapshots(spark, root), store.watched_pages(spark, root))
    return tables.written(decoded.filter("watched"), "announcements")


def upcoming_releases(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """When each dataset is next expected, from release calendars and from announcements in page text."""
    decoded = _decoded(spark, root)
    calendar = pages.publication_calendar_from(pages.release_calendar_from(decoded))
    return upcoming_releases_from(store.watched_pages(spark, root), calendar, decoded, as_of)


def reference_period_history(spark: SparkSession, root: str) -> DataFrame:
    """Which reference period each watched page presented, from when to when."""
    return reference_periods_from(_decoded(spark, root))
