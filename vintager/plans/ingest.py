"""Loading landed workbooks end to end, and loading only datasets with a due release.

``ingest`` routes every landed file by its ledger dataset (falling back to the
filename's parser key), normalises all files of all datasets in one pass per
dataset, merges the facts into new versions of the six current tables, refreshes
the occupation dimension and the notes, logs loaded files, quarantines files that
could not be routed or decoded, and records the run's start and finish. Every
merge carries the revision order, so replaying files changes no table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions.classify import parser_key
from vintager.functions.dates import utc_midnight
from vintager.functions.periods import month_start
from vintager.operators.classify import landed
from vintager.operators.merge import CELL_ORDER, FILE_ORDER, latest_by_key, upsert
from vintager.operators.reshape import unpivot
from vintager.operators.series import revising_figures
from vintager.plans import calendar, ivi, lft, notes, pages, projections, rlmi, salm, tnv, warehouse
from vintager.session import at_once, scratch_dir
from vintager.sinks import tables
from vintager.sources import store

DEFAULT_AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
RESULT_COLUMNS = ["fetch_id", "path", "dataset", "routed", "records", "status"]
NOTE_FILE_COLUMNS = [
    "path", "fetch_id", "downloaded_at", "dataset", "file_type", "source_type", "note_text", "note_tables", "content_hash",
]


@dataclass(frozen=True)
class FactTable:
    """How one dataset's facts are produced and merged into its current table."""

    table: str
    facts: Callable[[DataFrame, DataFrame], DataFrame]
    key: list[str]
    values: list[str]
    order: list[str]
    first: tuple[tuple[str, str], ...] = ()
    # Gives the facts as series, with the figures of a row side by side, where sheets have them so.
    series: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def written(self, rows: DataFrame, ledger: DataFrame) -> DataFrame:
        """The facts, or series if there are any, computed once."""
        return tables.written((self.series or self.facts)(rows, ledger), self.table)


def _union(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


FACT_TABLES = {
    "ivi": FactTable(
        "ivi_latest", ivi.ivi_fact_rows, ivi.KEY, ivi.LATEST_VALUES, FILE_ORDER + CELL_ORDER,
        first=(("first_fetch_id", "fetch_id"),), series=ivi.ivi_series,
    ),
    "salm": FactTable(
        "salm_latest",
        lambda r, l: _union(salm.smoothed_fact_rows(r, l), salm.unsmoothed_fact_rows(r, l)),
        salm.KEY, salm.LATEST_VALUES, FILE_ORDER + CELL_ORDER, series=salm.salm_series,
    ),
    "projections": FactTable(
        "projections_latest", projections.projection_fact_rows, projections.KEY, projections.LATEST_VALUES,
        FILE_ORDER + CELL_ORDER,
    ),
    "total_vacancies": FactTable(
        "tnv_latest",
        lambda r, l: _union(tnv.region_fact_rows(r, l), tnv.occupation_fact_rows(r, l)),
        tnv.KEY, tnv.LATEST_VALUES, FILE_ORDER + CELL_ORDER,
    ),
    "rlmi": FactTable(
        "rlmi_latest",
        lambda r, l: _union(rlmi.snapshot_fact_rows(r, l), rlmi.history_fact_rows(r, l)),
        rlmi.KEY, rlmi.LATEST_VALUES, [*FILE_ORDER, "role_order", "row_idx", "col_idx"],
    ),
    "labour_force_trending": FactTable(
        "lft_latest", lft.lft_fact_rows, lft.KEY, lft.LATEST_VALUES, [*FILE_ORDER, "row_idx", "col_idx"]
    ),
}


def load_dataset(ledger_dataset: F.Column) -> F.Column:
    """The fact dataset a ledger dataset loads into (both SALM variants load into salm)."""
    return F.when(ledger_dataset.startswith("salm"), F.lit("salm")).otherwise(ledger_dataset)


def file_results_from(rows: DataFrame, ledger: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """One row per landed file: dataset, whether it was routed, its fact count and status."""
    fault = F.col("error") if "error" in ledger.columns else F.lit(None).cast("string")
    files = landed(ledger).select(
        "fetch_id", "path", "filename", load_dataset(F.col("dataset")).alias("dataset"), fault.alias("error")
    )
    decoded = rows.select("path").distinct().withColumn("has_rows", F.lit(True))
    counts = _union(*[f.select("path") for f in facts.values()]).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_facts")
    )
    out = files.join(decoded, "path", "left").join(counts, "path", "left")
    known = F.col("dataset").isin(*FACT_TABLES)
    routed = (known & F.coalesce(F.col("has_rows"), F.lit(False))) | (
        ~known & (parser_key(F.col("filename")) != "")
    )
    records = F.when(routed, F.coalesce(F.col("n_facts"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    out = out.select("fetch_id", "path", "dataset", routed.alias("routed"), records.alias("records"),
                     F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"), "error")
    status = (
        F.when(F.col("records") > 0, F.lit("loaded"))
        .when(F.col("routed"), F.lit("empty"))
        .otherwise(F.lit("unrouted"))
    )
    return out.withColumn("status", status)


def ingest_workbooks_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    facts = {name: spec.facts(rows, ledger) for name, spec in FACT_TABLES.items()}
    return file_results_from(rows, ledger, facts).select(*RESULT_COLUMNS)


def merge_facts(spark: SparkSession, store_dir: str, facts: dict[str, DataFrame], version: int) -> None:
    """Write the next version of each current table, with the facts or series of its dataset merged in."""

    def merge(name: str) -> None:
        spec = FACT_TABLES[name]
        current = tables.read_latest(spark, store_dir, spec.table)
        batch = revising_figures(facts[name], spec.key).withColumn("last_fetch_id", F.col("fetch_id"))
        merged = upsert(current, batch, spec.key, spec.order, [*spec.values, "last_fetch_id"], dict(spec.first))
        if current is not None:
            merged = merged.select(*current.columns)
        tables.write_version(merged, store_dir, spec.table, version)

    at_once(merge, FACT_TABLES)


def ingest(
    spark: SparkSession,
    rows: DataFrame,
    ledger: DataFrame,
    store_dir: str,
    run_id: int,
    as_of: dt.datetime = DEFAULT_AS_OF,
    datasets: list[str] | None = None,
) -> DataFrame:
    """Load landed files into the versioned store; returns the per-file results as written."""
    if datasets is not None:
        # A release may be announced for one variant or for the dataset that both load into.
        own = F.col("dataset")
        ledger = ledger.filter(own.isin(datasets) | load_dataset(own).isin(datasets))
    stamp = F.lit(as_of).cast("timestamp")
    events = spark.createDataFrame(
        [(run_id, "start", as_of, "load", "running", None, None, "mode=load")],
        "run_id long, kind string, at timestamp, mode string, status string, files_downloaded int, "
        "records_loaded long, notes string",
    )
    tables.append_log(events, store_dir, "run_events/start", run_id)

    facts = dict(zip(FACT_TABLES, at_once(lambda spec: spec.written(rows, ledger), FACT_TABLES.values()), strict=True))
    long = {name: unpivot(f, "figures") if "figures" in f.columns else f for name, f in facts.items()}
    results = file_results_from(rows, ledger, long)
    results_path = tables.append_log(results.withColumn("run_id", F.lit(run_id).cast("long")), store_dir,
                                     "file_results", run_id)
    results = spark.read.parquet(results_path)

    def refresh_occupations() -> None:
        # All figures of a row have its title, so rows are compared, not figures.
        current = tables.read_latest(spark, store_dir, "occupation_dimension")
        titles = warehouse.occupation_titles(facts["ivi"].filter(F.size("figures") > 0), current)
        tables.write_version(warehouse.occupation_levels(titles), store_dir, "occupation_dimension", run_id)

    def log_notes() -> None:
        loaded = results.filter(F.col("records") > 0).select("path")
        batch_notes = notes.dataset_notes_from(rows, ledger).join(loaded, "path", "left_semi")
        tables.append_log(batch_notes.select(*NOTE_FILE_COLUMNS), store_dir, "note_files", run_id)

    at_once(lambda step: step(), [lambda: merge_facts(spark, store_dir, facts, run_id), refresh_occupations, log_notes])
    log = results.filter(F.col("status") == "loaded").select(
        F.lit(run_id).cast("long").alias("scrape_run_id"), "fetch_id", "path", "dataset",
        F.col("records").alias("records_loaded"), stamp.alias("loaded_at"),
        F.lit(False).alias("skipped"), F.lit(None).cast("string").alias("error"),
    )
    quarantine = results.filter(~F.col("routed") | (F.col("records") == 0)).select(
        F.lit(run_id).cast("long").alias("scrape_run_id"), "fetch_id", "path", "dataset",
        F.when(F.col("error").isNotNull(), F.concat(F.lit("cannot be read: "), F.col("error")))
        .when(~F.col("routed") & F.col("has_rows"), F.lit("no loader for dataset or filename"))
        .when(~F.col("routed"), F.lit("not decoded: no rows"))
        .otherwise(F.lit("no facts in file")).alias("reason"),
        stamp.alias("quarantined_at"),
    )
    at_once(lambda step: step(), [
        lambda: tables.write_version(table_summary(spark, store_dir), store_dir, "table_summary", run_id),
        lambda: tables.write_version(current_notes(spark, store_dir), store_dir, "dataset_notes", run_id),
        lambda: tables.append_log(log, store_dir, "file_log", run_id),
        lambda: tables.append_log(quarantine, store_dir, "quarantine", run_id),
    ])

    totals = results.agg(F.count("path").alias("files"), F.sum("records").alias("records")).collect()[0]
    finish = spark.createDataFrame(
        [(run_id, "finish", as_of, None, "completed", int(totals["files"] or 0), int(totals["records"] or 0), None)],
        events.schema,
    )
    tables.append_log(finish, store_dir, "run_events/finish", run_id)
    return results.select(*RESULT_COLUMNS)


def not_loaded(spark: SparkSession, files: DataFrame, store_dir: str) -> DataFrame:
    """Rows of ``files`` whose ``path`` no earlier load into the store has taken in."""
    if tables.latest_version(spark, store_dir, "dataset_notes") is None:
        return files
    return files.join(tables.read_log(spark, store_dir, "file_results").select("path"), "path", "left_anti")


def table_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Of each current table: its rows, and the latest month (its first day) that has a figure or a rating.

    Loads store this, so that questions about coverage need not scan the tables.
    """
    parts = []
    for name, spec in FACT_TABLES.items():
        rows = tables.read_latest(spark, store_dir, spec.table)
        has_value = F.col("value").isNotNull()
        if "rating_value" in rows.columns:
            has_value |= F.col("rating_value").isNotNull()
        period = F.col("period") if "period" in rows.columns else F.lit(None).cast("string")
        parts.append(rows.agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n"), F.max(F.when(has_value, month_start(period))).alias("latest_month")
        ))
    return _union(*parts)


def current_notes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Notes by (dataset, file type, source type) with text and tables, from all files ever loaded.

    They follow the order of the downloads, so loading an old file last changes nothing.
    """
    files = tables.read_log(spark, store_dir, "note_files")
    last = latest_by_key(files, ["path"], ["run"], [c for c in NOTE_FILE_COLUMNS if c != "path"])
    return notes.list_notes_from(last, content=("note_text", "note_tables"))


def ingest_due(
    spark: SparkSession,
    root: str,
    store_dir: str,
    as_of: dt.date = calendar.DEFAULT_AS_OF,
    run_id: int = 0,
) -> DataFrame:
    """Refresh the calendar, load the new files of datasets with a due release, and mark those releases.

    Marks of earlier runs on the same store are carried over, so each run takes the next due
    release. A run id that the store has seen is refused, since its results would be skipped.
    """
    if tables.has_version(spark, store_dir, "publication_calendar_marked", run_id):
        raise ValueError(f"run {run_id} has already loaded due releases into {store_dir}")
    earlier = tables.read_latest(spark, store_dir, "publication_calendar_marked")
    cal = calendar.with_earlier_marks(pages.publication_calendar(spark, root), earlier)
    cal_path = tables.write_version(cal, store_dir, "publication_calendar", run_id)
    cal = spark.read.parquet(cal_path)
    first = calendar.first_due_from(calendar.unprocessed_due(cal, as_of))
    due = [r["dataset"] for r in first.select("dataset").distinct().collect()]
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    at = dt.datetime.combine(as_of, dt.time(), tzinfo=dt.timezone.utc)
    if due:
        ingest(spark, rows, not_loaded(spark, landed(ledger), store_dir), store_dir, run_id, at, datasets=due)
    loaded = calendar.loaded_datasets(ledger, rows, as_of)
    marked = calendar.mark_processed_from(cal, first, loaded, as_of, run_id)
    path = tables.write_version(marked, store_dir, "publication_calendar_marked", run_id)
    return spark.read.parquet(path)


def covered_releases_from(due: DataFrame, summary: DataFrame) -> DataFrame:
    """Whether the current table of each due release already has figures for its period, or for a later one.

    Projections cover years, not months, so their releases never count as covered.
    """
    latest = summary.filter("dataset <> 'projections'").select(
        F.col("dataset").alias("loads_into"), F.col("latest_month").alias("latest_loaded")
    )
    found = due.withColumn("loads_into", load_dataset(F.col("dataset"))).join(latest, "loads_into", "left")
    covered = F.coalesce(month_start(F.col("data_period")) <= F.col("latest_loaded"), F.lit(False))
    return found.select(*calendar.CALENDAR_KEY, "release_date_parsed", "latest_loaded", covered.alias("covered"))


def close_covered(
    spark: SparkSession, cal: DataFrame, store_dir: str, run_id: int, as_of: dt.date = calendar.DEFAULT_AS_OF
) -> DataFrame:
    """Mark every due release that the store's tables cover as processed, and store the marked calendar.

    ``cal`` is a publication calendar without marks.
    """
    summary = tables.read_latest(spark, store_dir, "table_summary")
    found = tables.written(covered_releases_from(calendar.unprocessed_due(cal, as_of), summary), "covered")
    marks = found.filter("covered").select(
        *calendar.CALENDAR_KEY, utc_midnight(F.lit(as_of)).alias("processed_at"), F.lit(run_id).cast("long").alias("scrape_run_id")
    )
    tables.write_version(cal.join(marks, calendar.CALENDAR_KEY, "left"), store_dir, "publication_calendar_covered", run_id)
    return found


# Jobs over a store directory.


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into a fresh versioned store; one result row per landed file."""
    out = scratch_dir(spark, "ingest")
    return ingest(spark, store.sheet_rows(spark, root), store.file_ledger(spark, root), out, run_id=1)


def ingest_due_releases(spark: SparkSession, root: str) -> DataFrame:
    """The release calendar after loading due datasets and marking their first due release."""
    return ingest_due(spark, root, scratch_dir(spark, "due"))


def close_covered_releases(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file, then close all due releases whose period the tables cover."""
    out = scratch_dir(spark, "covered")
    ingest(spark, store.sheet_rows(spark, root), store.file_ledger(spark, root), out, run_id=1)
    return close_covered(spark, pages.publication_calendar(spark, root), out, run_id=1)
