"""Workbooks as they land, from their bytes: loading them into the current tables, and support payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions.cells import cell, cell_code, cell_number, cell_text_or_empty, has_non_blank
from vintager.functions.dates import banner_date
from vintager.operators.classify import landed
from vintager.operators.rank import global_ordinal
from vintager.operators.reshape import SHEET_KEY, header_cells, last_rows, unpivot_values
from vintager.plans.ingest import FACT_TABLES, ingest, load_dataset, not_loaded
from vintager.session import scratch_dir
from vintager.sinks import tables
from vintager.sources import store
from vintager.sources.workbooks import decode_workbooks_from

RESULT_COLUMNS = ["path", "dataset", "records", "status"]


def landed_ledger(files: DataFrame, decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for landed files: they follow all downloads in ``ledger``, in order of landing and path.

    ``dataset`` is the third part of the path, and ``error`` says why a file cannot be read.
    """
    last = ledger.agg(F.coalesce(F.max("fetch_id"), F.lit(0)).alias("id"), F.max("downloaded_at").alias("at")).first()
    parts = F.split("path", "/")
    ordered = global_ordinal(files.select("path", "landed_at"), ["landed_at", "path"], "place")
    faults = decoded.filter("error is not null").select("path", "error")
    return ordered.join(faults, "path", "left").select(
        (F.lit(last["id"]) + F.col("place")).alias("fetch_id"), "path", F.get(parts, F.lit(2)).alias("dataset"),
        F.element_at(parts, -1).alias("filename"),
        (F.lit(last["at"]) if last["at"] else F.col("landed_at")).alias("downloaded_at"), "error",
    )


def load_landed(spark: SparkSession, files: DataFrame, ledger: DataFrame, store_dir: str, run_id: int) -> DataFrame:
    """Merge the facts of landed workbook files into the store's current tables; one result row for each file.

    ``files`` has ``path``, ``landed_at`` and ``content``. Files that an earlier load has taken in
    are not decoded again. A file that cannot be read in full gives no rows and is quarantined
    with the reason, as are files of datasets without a loader. ``ledger`` lists the downloads that came before.
    """
    new = not_loaded(spark, files, store_dir)
    decoded = tables.written(decode_workbooks_from(new), "decoded")
    if tables.latest_version(spark, store_dir, "dataset_notes"):
        known = tables.read_log(spark, store_dir, "file_results").agg(F.max("fetch_id").alias("fetch_id"))
        ledger = ledger.select("fetch_id", "downloaded_at").unionByName(known, allowMissingColumns=True)
    own = tables.written(landed_ledger(new, decoded, ledger), "landed_ledger")
    ingest(spark, decoded.filter("error is null").drop("error"), own, store_dir, run_id)
    results = tables.read_log(spark, store_dir, "file_results").join(files.select("path"), "path", "left_semi")
    status = (
        F.when(F.col("error").isNotNull(), "broken")
        .when(~F.col("dataset").isin(*FACT_TABLES), "unrouted")
        .when(F.col("records") == 0, "empty")
        .otherwise("loaded")
    )
    return results.withColumn("status", status).select(*RESULT_COLUMNS)


def support_payments_from(decoded: DataFrame) -> DataFrame:
    """Support payments by postcode and month, from sheets named Data with two closing rows.

    The first row's text ends in the date of the data, and the second holds the column names.
    """
    rows = decoded.filter((F.col("sheet_name") == "Data") & F.col("error").isNull())
    name = F.element_at(F.split("path", "/"), -1)
    banners = header_cells(rows, 0, "banner").select(*SHEET_KEY, banner_date(cell("banner", 0)["text"]).alias("data_date"))
    names = header_cells(rows, 1, "names").select(*SHEET_KEY, "names")
    footers = last_rows(rows, has_non_blank("cells"), 2, "footer_row")
    body = (
        rows.filter("row_idx > 1")
        .join(footers, SHEET_KEY).filter("row_idx < footer_row")
        .join(names, SHEET_KEY).join(banners, SHEET_KEY, "left")
        .withColumn("postcode", cell_code(cell("cells", 0))).filter("postcode <> ''")
    )
    places = F.sequence(F.lit(1), F.greatest(F.size("names") - 1, F.lit(1)))
    columns = F.transform(places, lambda i: F.struct(
        i.alias("col_idx"), cell_text_or_empty(F.get("names", i)).alias("period")
    ))
    found = unpivot_values(
        body.withColumn("columns", F.filter(columns, lambda c: c["period"] != "")), "columns",
        ["path", "row_idx", F.substring_index(F.substring_index(name, "-", -1), ".", 1).alias("version"), "data_date", "postcode"],
        value=cell_number,
    )
    return found.select(
        "path", "row_idx", "col_idx", "version", "data_date", "postcode", F.col("period").alias("measure"), "value"
    )


# Jobs over a store directory.


def load_landed_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Load every download, then the workbook files that landed since; one row for each of those files."""
    out, ledger = scratch_dir(spark, "landing"), store.file_ledger(spark, root)
    ingest(spark, store.sheet_rows(spark, root), ledger, out, run_id=1)
    return load_landed(spark, store.workbook_files(spark, root), ledger, out, run_id=2)


def support_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments by postcode, month and published version."""
    name = F.element_at(F.split("path", "/"), -1)
    files = store.workbook_files(spark, root).filter(name.startswith("support-payments-data"))
    return support_payments_from(tables.written(decode_workbooks_from(files), "payments"))
