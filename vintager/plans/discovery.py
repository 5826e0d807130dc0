"""The catalogue of files discovered on watched pages, kept up to date by merging new page checks.

A round of checks is folded by itself and merged into the stored catalogue, so the history of
snapshots is never read again: a file seen in the round takes the round's last sighting, and a
file that its page no longer lists is removed at that page's first check of the round.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.plans import pages
from vintager.session import scratch_dir
from vintager.sinks import tables
from vintager.sources import store

CATALOGUE = "discovered_files"
DEFAULT_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def merge_round(catalogue: DataFrame | None, decoded: DataFrame) -> DataFrame:
    """The catalogue after a round of decoded snapshots, all of them later than those it was built from."""
    seen = pages.discovered_files_from(decoded)
    if catalogue is None:
        return seen
    checks = decoded.groupBy("page_url").agg(F.min("fetched_at").alias("checked_at"))
    unseen = (
        catalogue.join(seen.select("url"), "url", "left_anti")
        .join(checks, "page_url", "left")
        .withColumn("removed_at", F.coalesce("removed_at", "checked_at"))
    )
    known = catalogue.select("url", F.col("first_seen_at").alias("known_since"), F.col("parser_key").alias("known_key"))
    seen = seen.join(known, "url", "left").withColumns(
        {"first_seen_at": F.coalesce("known_since", "first_seen_at"), "parser_key": F.coalesce("known_key", "parser_key")}
    )
    return unseen.select(*catalogue.columns).unionByName(seen.select(*catalogue.columns))


def file_status(url: Column, removed_at: Column) -> Column:
    """'absent' (no row), 'active' or 'removed'."""
    return F.when(url.isNull(), "absent").when(removed_at.isNull(), "active").otherwise("removed")


def file_changes_from(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Files whose status differs between two states of the catalogue. Files never leave it."""
    old = after.limit(0) if before is None else before
    old = old.select("url", F.struct(F.col("url"), F.col("removed_at")).alias("old"))
    both = after.join(old, "url", "left").select(
        "url", file_status(F.col("old.url"), F.col("old.removed_at")).alias("status_before"),
        file_status(F.col("url"), F.col("removed_at")).alias("status_after"), "first_seen_at", "last_seen_at", "removed_at",
    )
    return both.filter("status_before <> status_after")


def apply_round(spark: SparkSession, snapshots: DataFrame, watched: DataFrame, store_dir: str, run_id: int) -> DataFrame:
    """Merge a round of new snapshots into the stored catalogue; returns the files that it changed."""
    if tables.has_version(spark, store_dir, CATALOGUE, run_id):
        raise ValueError(f"run {run_id} is already stored in {store_dir}")
    decoded = pages.decoded_snapshots(snapshots, watched).filter("watched")
    decoded = tables.written(decoded.select("snapshot_id", *pages.SIGHTING_COLUMNS), "round")
    before = tables.read_latest(spark, store_dir, CATALOGUE)
    path = tables.write_version(merge_round(before, decoded), store_dir, CATALOGUE, run_id)
    return file_changes_from(before, spark.read.parquet(path))


def discovered_file_changes(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Files that appeared, disappeared or returned on watched pages in the checks from ``since`` on."""
    snapshots, watched = store.page_snapshots(spark, root), store.watched_pages(spark, root)
    store_dir, new = scratch_dir(spark, "discovery"), F.col("fetched_at") >= F.lit(since)
    apply_round(spark, snapshots.filter(~new), watched, store_dir, 1)
    return apply_round(spark, snapshots.filter(new), watched, store_dir, 2)
