"""Structured Streaming page monitor: change reports for page snapshots as they arrive.

State is a versioned table named by batch id. For each page it holds the fetches at the
newest fetch time, and one row that sums up all earlier ones. Each micro-batch decodes its
snapshots, puts the state in front of them, applies the same change rules as the batch
monitor, and writes the report rows, the new state and the page-state table. Fetches of one
time may thus arrive over several batches in any order: their report rows are written anew,
and readers take the last ones. A replayed batch finds its state written and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintager.operators.merge import latest_by_key
from vintager.plans import pages as P
from vintager.sinks import tables

SNAPSHOT_SCHEMA = "snapshot_id long, page_url string, fetched_at timestamp, http_status int, html string"
STATE = "page_stream_state"
REPORT = "page_change_report"


def _summed_up(rows: DataFrame) -> DataFrame:
    """One row for each page, shaped like a snapshot: its last fetch, known label and last change."""
    order = F.struct(*P.SNAPSHOT_ORDER)
    last = ["snapshot_id", "fetched_at", "site", "dataset", "watched", "content_hash", "download_links", "next_release"]
    changed_at = F.when(F.col("changed") & ~F.col("earlier"), F.col("fetched_at"))
    pages = rows.groupBy("page_url").agg(
        F.max_by(F.struct(*last), order).alias("last"),
        F.max_by("release_label", F.when(F.col("release_label").isNotNull(), order)).alias("release_label"),
        F.greatest(F.max(changed_at), F.max("last_changed_at")).alias("last_changed_at"),
    )
    return pages.select("page_url", "last.*", "release_label", "last_changed_at", F.lit(True).alias("earlier"))


def apply_batch(spark: SparkSession, snapshots: DataFrame, watched: DataFrame, store_dir: str, batch_id: int) -> None:
    if tables.has_version(spark, store_dir, STATE, batch_id):
        return
    combined = P.decoded_snapshots(snapshots, watched).filter(F.col("watched")).select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset", "watched", "content_hash", "download_links",
        "release_label", "next_release", F.lit(False).alias("earlier"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
    )
    state = tables.read_latest(spark, store_dir, STATE)
    if state is not None:
        combined = combined.unionByName(state)
    combined = combined.persist()
    fetches = combined.filter(~F.col("earlier")).select("snapshot_id")
    report = P.monitor_from(combined).join(fetches, "snapshot_id", "left_semi")
    tables.write_version(report, store_dir, REPORT, batch_id)

    rows = combined.join(P.changes_from(combined).select("snapshot_id", "changed"), "snapshot_id")
    tables.write_version(page_state(_summed_up(rows)), store_dir, "page_state", batch_id)
    newest = combined.groupBy("page_url").agg(F.max("fetched_at").alias("newest"))
    rows = rows.join(newest, "page_url")
    open_rows = rows.filter(F.col("fetched_at") == F.col("newest")).select(*combined.columns)
    closed = _summed_up(rows.filter(F.col("fetched_at") < F.col("newest")))
    tables.write_version(open_rows.unionByName(closed), store_dir, STATE, batch_id)
    combined.unpersist()


def page_state(pages: DataFrame) -> DataFrame:
    """The page-state table out of one row for each page."""
    return pages.select(
        "page_url", "site", "dataset", "content_hash", "download_links", F.col("fetched_at").alias("last_checked_at"),
        "last_changed_at", F.col("release_label").alias("last_updated_label"),
        F.col("next_release").alias("next_release_label"),
    )


def start_stream_page_changes(
    spark: SparkSession, snapshot_dir: str, watched: DataFrame, store_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Process every snapshot file landed so far (``availableNow``) and stop."""
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        snapshot_dir
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, watched, store_dir, batch_id)

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def emitted(spark: SparkSession, store_dir: str) -> DataFrame:
    """The last report row of every fetch, across all batch versions."""
    report = spark.read.parquet(f"{store_dir}/{REPORT}")
    values = [c for c in report.columns if c not in ("snapshot_id", "version")]
    return latest_by_key(report, ["snapshot_id"], ["version"], values)
