"""Watched publisher pages: fingerprints, links, labels, calendars and their change history.

Each successful snapshot is decoded once on executors (see ``sources.html``); the
rules below are Spark expressions over the decoded arrays. Histories per page
(previous hash, previous links, last known label, next fetch) use the blocked
prefix scan of ``operators.reshape.carry_forward``, with a page's fetch days as
blocks, so a page fetched far more often than others is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.functions.classify import parser_key
from vintager.functions.dates import parse_release_date, parse_release_timestamp
from vintager.functions.urls import resolve_url, url_filename
from vintager.operators.merge import latest_by_key
from vintager.operators.reshape import carry_forward
from vintager.session import scratch_dir
from vintager.sinks import tables
from vintager.sources import store
from vintager.sources.html import page_parts

DOWNLOAD_EXTENSIONS = r"\.(xlsx|xls|csv)$"
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def _empty_links() -> Column:
    return F.array().cast("array<string>")


def fingerprint_text(blocks: Column, page_text: Column) -> Column:
    """Matched blocks joined by spaces (whole page text when none match), whitespace collapsed."""
    text = F.when(F.size(blocks) > 0, F.array_join(blocks, " ")).otherwise(F.coalesce(page_text, F.lit("")))
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | $", "")


def download_links(hrefs: Column, page_url: Column) -> Column:
    """Spreadsheet hrefs resolved against the page, distinct and sorted."""
    wanted = F.filter(hrefs, lambda h: F.lower(h).rlike(DOWNLOAD_EXTENSIONS))
    return F.array_sort(F.array_distinct(F.transform(wanted, lambda h: resolve_url(page_url, h))))


def release_label(date_selector: Column, date_texts: Column) -> Column:
    """First selected text of 1-199 characters; NULL without a date selector."""
    first = F.try_element_at(F.filter(date_texts, lambda t: (F.length(t) >= 1) & (F.length(t) < 200)), F.lit(1))
    return F.when(F.coalesce(date_selector, F.lit("")) != "", first)


def next_release(next_texts: Column) -> Column:
    return F.try_element_at(F.filter(next_texts, lambda t: F.length(t) < 300), F.lit(1))


def decoded_snapshots(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Successful snapshots with their page's attributes and every per-page rule applied."""
    ok = snapshots.filter(F.col("http_status") == 200).select("snapshot_id", "page_url", "fetched_at", "html")
    watched = pages.select(
        "page_url", "site", "dataset", "content_selector", "date_selector", F.lit(True).alias("watched")
    )
    joined = ok.join(watched, "page_url", "left")
    parts = joined.withColumn("p", page_parts(F.col("html"), F.col("content_selector"), F.col("date_selector")))
    return parts.select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset",
        F.coalesce(F.col("watched"), F.lit(False)).alias("watched"),
        F.sha2(fingerprint_text(F.col("p.blocks"), F.col("p.page_text")), 256).alias("content_hash"),
        (F.size("p.blocks") > 0).alias("matched"),
        F.col("p.heading").alias("heading"),
        download_links(F.col("p.hrefs"), F.col("page_url")).alias("download_links"),
        release_label(F.col("date_selector"), F.col("p.date_texts")).alias("release_label"),
        next_release(F.col("p.next_texts")).alias("next_release"),
        F.col("p.tables").alias("tables"),
        F.col("p.error").alias("decode_error"),
    )


def _day(ts: str) -> Column:
    return F.unix_date(F.to_date(F.col(ts)))


def previous_in_page(df: DataFrame, value: str, out: str, non_null_only: bool = False) -> DataFrame:
    """``out``: ``value`` of the preceding successful snapshot of the same page
    (with ``non_null_only``, of the latest earlier snapshot where it is not NULL)."""
    src = value
    if not non_null_only:
        # Wrap so that a NULL value still counts as "the previous snapshot's value".
        df = df.withColumn("_wrapped", F.struct(F.col(value).alias("v")))
        src = "_wrapped"
    scanned = carry_forward(df, ["page_url"], SNAPSHOT_ORDER, src, out, block=_day("fetched_at"), include_current=False)
    if not non_null_only:
        scanned = scanned.withColumn(out, F.col(f"{out}.v")).drop("_wrapped")
    return scanned


def next_in_page(df: DataFrame, value: str, out: str) -> DataFrame:
    """``out``: ``value`` of the following successful snapshot of the same page."""
    df = df.withColumns(
        {
            "_rev_t": -F.unix_micros(F.col("fetched_at")),
            "_rev_id": -F.col("snapshot_id"),
            "_wrapped": F.struct(F.col(value).alias("v")),
        }
    )
    scanned = carry_forward(
        df, ["page_url"], ["_rev_t", "_rev_id"], "_wrapped", out, block=-_day("fetched_at"), include_current=False
    )
    return scanned.withColumn(out, F.col(f"{out}.v")).drop("_rev_t", "_rev_id", "_wrapped")


def changes_from(decoded: DataFrame) -> DataFrame:
    d = decoded.filter(F.col("watched")).select("snapshot_id", "page_url", "fetched_at", "content_hash")
    d = previous_in_page(d, "content_hash", "previous_hash")
    changed = F.col("previous_hash").isNull() | (F.col("previous_hash") != F.col("content_hash"))
    return d.select("snapshot_id", "page_url", "fetched_at", "content_hash", "previous_hash", changed.alias("changed"))


def link_diffs_from(decoded: DataFrame) -> DataFrame:
    d = decoded.select("snapshot_id", "page_url", "fetched_at", "download_links")
    d = previous_in_page(d, "download_links", "previous_links")
    prev = F.coalesce(F.col("previous_links"), _empty_links())
    return d.select(
        "snapshot_id",
        "page_url",
        F.array_sort(F.array_except(F.col("download_links"), prev)).alias("new_links"),
        F.array_sort(F.array_except(prev, F.col("download_links"))).alias("removed_links"),
    )


def label_diffs_from(decoded: DataFrame) -> DataFrame:
    d = decoded.filter(F.col("watched")).select("snapshot_id", "page_url", "fetched_at", "release_label")
    d = previous_in_page(d, "release_label", "known_label", non_null_only=True)
    label, known = F.col("release_label"), F.col("known_label")
    changed = label.isNotNull() & (known.isNull() | (label != known))
    return d.select(
        "snapshot_id",
        "page_url",
        changed.alias("label_changed"),
        F.when(changed, known).alias("old_label"),
        F.when(changed, label).alias("new_label"),
    )


def page_state_from(decoded: DataFrame, changes: DataFrame) -> DataFrame:
    d = decoded.filter(F.col("watched")).join(changes.select("snapshot_id", "changed"), "snapshot_id")
    order = F.struct(*SNAPSHOT_ORDER)
    state = d.groupBy("page_url").agg(
        F.max_by(
            F.struct("site", "dataset", "content_hash", "download_links", "fetched_at", "next_release"), order
        ).alias("last"),
        F.max(F.when(F.col("changed"), F.col("fetched_at"))).alias("last_changed_at"),
        F.max_by("release_label", F.when(F.col("release_label").isNotNull(), order)).alias("last_updated_label"),
    )
    return state.select(
        "page_url",
        F.col("last.site").alias("site"),
        F.col("last.dataset").alias("dataset"),
        F.col("last.content_hash").alias("content_hash"),
        F.col("last.download_links").alias("download_links"),
        F.col("last.fetched_at").alias("last_checked_at"),
        "last_changed_at",
        "last_updated_label",
        F.col("last.next_release").alias("next_release_label"),
    )


SIGHTING_COLUMNS = ["page_url", "fetched_at", "site", "dataset", "download_links"]


def discovered_files_from(decoded: DataFrame) -> DataFrame:
    """One row per link ever listed, with first and last sighting and soft removal."""
    snaps = decoded.select("snapshot_id", *SIGHTING_COLUMNS)
    snaps = next_in_page(snaps, "fetched_at", "next_fetched_at")
    sightings = snaps.select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset", "next_fetched_at",
        F.explode("download_links").alias("url"),
    )
    order = F.struct(*SNAPSHOT_ORDER)
    files = sightings.groupBy("url").agg(
        F.max_by(F.struct("page_url", "site", "dataset", "next_fetched_at"), order).alias("last"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    name = url_filename(F.col("url"))
    return files.select(
        "url",
        F.col("last.page_url").alias("page_url"),
        F.col("last.site").alias("site"),
        F.col("last.dataset").alias("dataset"),
        name.alias("filename"),
        parser_key(name).alias("parser_key"),
        "first_seen_at",
        "last_seen_at",
        # The next fetch of the page that last listed the link no longer lists it.
        F.col("last.next_fetched_at").alias("removed_at"),
    )


def check_log_from(snapshots: DataFrame, decoded: DataFrame, changes: DataFrame) -> DataFrame:
    ok = decoded.select("snapshot_id", F.size("download_links").alias("n_links")).join(
        changes.select("snapshot_id", "content_hash", "changed"), "snapshot_id", "left"
    )
    log = snapshots.select("snapshot_id", "page_url", "fetched_at", "http_status").join(ok, "snapshot_id", "left")
    success = F.col("http_status") == 200
    return log.select(
        "snapshot_id",
        "page_url",
        F.col("fetched_at").alias("checked_at"),
        F.when(success, F.col("content_hash")).alias("content_hash"),
        F.when(success, F.coalesce(F.col("changed"), F.lit(False))).otherwise(F.lit(False)).alias("changed"),
        F.when(success, F.coalesce(F.col("n_links"), F.lit(0))).otherwise(F.lit(0)).alias("download_links_found"),
        F.when(~success, F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))).alias("error"),
    )


def release_calendar_from(decoded: DataFrame) -> DataFrame:
    """Future release dates from the tables that follow a 'future release dates' line."""
    tables = decoded.filter(F.col("watched")).select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset", F.posexplode("tables").alias("t_idx", "rows")
    )
    tables = tables.filter(F.size("rows") >= 2)
    headers = F.transform(F.get(F.col("rows"), 0), lambda h: F.lower(h))
    idx = F.sequence(F.lit(0), F.size(headers) - 1)

    def is_period(i: Column) -> Column:
        return F.get(headers, i).rlike("data|period|reference|month")

    def is_date(i: Column) -> Column:
        return ~is_period(i) & F.get(headers, i).rlike("release|date|publish")

    period_idx = F.array_max(F.filter(idx, is_period))
    date_idx = F.array_max(F.filter(idx, is_date))
    both_missing = period_idx.isNull() & date_idx.isNull() & (F.size(headers) >= 2)
    tables = tables.withColumns(
        {
            "p_idx": F.when(both_missing, F.lit(0)).otherwise(period_idx),
            "d_idx": F.when(both_missing, F.lit(1)).otherwise(date_idx),
        }
    ).filter(F.col("p_idx").isNotNull() & F.col("d_idx").isNotNull())
    body = tables.select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset", "t_idx", "p_idx", "d_idx",
        F.posexplode(F.slice("rows", 2, F.size("rows"))).alias("r_idx", "cells"),
    ).filter(F.size("cells") > F.greatest("p_idx", "d_idx"))
    rows = body.select(
        "snapshot_id", "page_url", "fetched_at", "site", "dataset", "t_idx", "r_idx",
        F.get(F.col("cells"), F.col("p_idx")).alias("data_period"),
        F.get(F.col("cells"), F.col("d_idx")).alias("release_date"),
    ).filter((F.col("data_period") != "") & (F.col("release_date") != ""))
    # Number the rows of a snapshot: one page's tables, so the window is small.
    row_no = F.row_number().over(Window.partitionBy("snapshot_id").orderBy("t_idx", "r_idx"))
    return rows.select(
        "snapshot_id", "page_url", "site", "dataset", row_no.alias("row_no"), "data_period", "release_date",
        parse_release_date(F.col("release_date")).alias("release_date_parsed"), "fetched_at",
    )


def publication_calendar_from(calendar_rows: DataFrame) -> DataFrame:
    """Calendar state after applying every extraction in fetch order; last row wins per key."""
    return latest_by_key(
        calendar_rows.withColumnRenamed("page_url", "source_url").withColumnRenamed("fetched_at", "scraped_at"),
        ["dataset", "site", "data_period"],
        ["scraped_at", "snapshot_id", "row_no"],
        ["release_date", "release_date_parsed", "source_url", "scraped_at"],
    )


# Jobs over a store directory.


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return decoded_snapshots(store.page_snapshots(spark, root), store.watched_pages(spark, root))


def _written(decoded: DataFrame) -> DataFrame:
    """Decoded snapshots written to the shared scratch folder and read back.

    Histories read their input several times; this way each page is decoded once.
    """
    path = f"{scratch_dir(decoded.sparkSession, 'pages')}/decoded"
    decoded.write.parquet(path)
    return decoded.sparkSession.read.schema(decoded.schema).parquet(path)


def page_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Content hash of each fetched page's watched block."""
    d = _decoded(spark, root).filter(F.col("watched"))
    return d.select("snapshot_id", "page_url", "content_hash", "matched")


def page_download_links(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet links of each fetched page, resolved, distinct and sorted."""
    d = _decoded(spark, root)
    return d.select("snapshot_id", "page_url", "download_links", F.size("download_links").alias("n_links"))


def page_release_label(spark: SparkSession, root: str) -> DataFrame:
    d = _decoded(spark, root).filter(F.col("watched"))
    return d.select("snapshot_id", "page_url", "release_label")


def page_next_release(spark: SparkSession, root: str) -> DataFrame:
    d = _decoded(spark, root)
    return d.select("snapshot_id", "page_url", "next_release")


def page_release_calendar(spark: SparkSession, root: str) -> DataFrame:
    return release_calendar_from(_decoded(spark, root)).drop("fetched_at")


def page_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes_from(_written(_decoded(spark, root)))


def link_diffs(spark: SparkSession, root: str) -> DataFrame:
    return link_diffs_from(_written(_decoded(spark, root)))


def release_label_diffs(spark: SparkSession, root: str) -> DataFrame:
    return label_diffs_from(_written(_decoded(spark, root)))


def page_state(spark: SparkSession, root: str) -> DataFrame:
    d = _written(_decoded(spark, root))
    return page_state_from(d, changes_from(d))


def discovered_files(spark: SparkSession, root: str) -> DataFrame:
    return discovered_files_from(_written(_decoded(spark, root)).filter(F.col("watched")))


def page_check_log(spark: SparkSession, root: str) -> DataFrame:
    d = _written(_decoded(spark, root))
    return check_log_from(store.page_snapshots(spark, root), d, changes_from(d))


def publication_calendar(spark: SparkSession, root: str) -> DataFrame:
    return publication_calendar_from(release_calendar_from(_written(_decoded(spark, root))))


def release_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Release labels of the form 'Released: 11:30am Weekday, D Month YYYY' as UTC instants."""
    d = _decoded(spark, root).filter(F.col("watched") & F.col("release_label").isNotNull())
    return d.select("snapshot_id", "release_label", parse_release_timestamp(F.col("release_label")).alias("released_at"))


# The monitoring job: diffs for every successful fetch, then the page state, the check
# log and the discovered-files catalogue written to a versioned store.

MONITOR_COLUMNS = [
    "snapshot_id", "page_url", "changed", "new_links", "removed_links", "label_changed", "old_label", "new_label",
]


def monitor_from(decoded: DataFrame) -> DataFrame:
    """Per successful fetch of a watched page: content change, link diff and label change."""
    watched = decoded.filter(F.col("watched"))
    changes = changes_from(watched).select("snapshot_id", "page_url", "changed")
    links = link_diffs_from(watched).select("snapshot_id", "new_links", "removed_links")
    labels = label_diffs_from(watched).select("snapshot_id", "label_changed", "old_label", "new_label")
    return changes.join(links, "snapshot_id").join(labels, "snapshot_id").select(*MONITOR_COLUMNS)


def run_monitor(spark: SparkSession, snapshots: DataFrame, watched: DataFrame, store_dir: str, run_id: int) -> DataFrame:
    decoded = _written(decoded_snapshots(snapshots, watched))
    changes = changes_from(decoded)
    tables.write_version(page_state_from(decoded, changes), store_dir, "page_state", run_id)
    tables.append_log(check_log_from(snapshots, decoded, changes), store_dir, "page_check_log", run_id)
    tables.write_version(discovered_files_from(decoded.filter(F.col("watched"))), store_dir, "discovered_files", run_id)
    path = tables.write_version(monitor_from(decoded), store_dir, "page_changes_report", run_id)
    return spark.read.parquet(path)


def monitor_pages(spark: SparkSession, root: str) -> DataFrame:
    """Check every fetched page: report changes and write state, check log and discovered files."""
    return run_monitor(
        spark, store.page_snapshots(spark, root), store.watched_pages(spark, root), scratch_dir(spark, "monitor"), 1
    )
