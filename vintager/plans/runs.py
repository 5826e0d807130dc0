"""Scraper runs: fold start and finish events into one row per run, and list recent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.sources import store


def record_runs_from(events: DataFrame) -> DataFrame:
    """One row per run. Repeated deliveries of an event count once; the latest finish wins."""
    events = events.dropDuplicates(["event_id"])
    at = F.struct("at", "event_id")
    start = F.min_by(F.struct("at", "mode", "notes"), F.when(F.col("kind") == "start", at)).alias("s")
    finish = F.max_by(
        F.struct("at", "status", "files_downloaded", "records_loaded", "notes"),
        F.when(F.col("kind") == "finish", at),
    ).alias("f")
    runs = events.groupBy("run_id").agg(start, finish)
    return runs.select(
        "run_id",
        F.col("s.at").alias("started_at"),
        F.col("f.at").alias("completed_at"),
        F.col("s.mode").alias("mode"),
        F.coalesce(F.col("f.status"), F.lit("running")).alias("status"),
        F.col("f.files_downloaded").alias("files_downloaded"),
        F.col("f.records_loaded").alias("records_loaded"),
        F.when(F.col("f").isNotNull() & F.col("f.notes").isNotNull(), F.col("f.notes"))
        .otherwise(F.col("s.notes"))
        .alias("notes"),
    )


def recent_runs_from(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently started runs, newest first (ties: larger run id first)."""
    top = runs.filter(F.col("started_at").isNotNull()).orderBy(F.desc("started_at"), F.desc("run_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("started_at"), F.desc("run_id")))
    return top.select(rank.alias("rank"), "run_id", "started_at", "status")


def record_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per scraper run folded from its start and finish events."""
    return record_runs_from(store.run_events(spark, root))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently started runs, newest first."""
    return recent_runs_from(record_runs_from(store.run_events(spark, root)))
