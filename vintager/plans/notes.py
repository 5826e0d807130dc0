"""Notes and contents sheets: prose and embedded tables, one row per file, with a content hash.

A table is a run of at least three consecutive rows that each have two or more
non-blank cells; its first row is the header. Every other non-blank cell is prose,
kept in row then column order. The hash covers the prose and the tables (as JSON),
so equal content gives equal hashes in any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.functions import classify as C
from vintager.functions.cells import cell_text, strip
from vintager.operators.classify import sheets_of
from vintager.operators.reshape import SHEET_KEY, carry_forward
from vintager.plans.common import body_rows, rows_of_sheets
from vintager.sources import store

# Which sheet holds a dataset's notes, and how the source is described.
NOTES_SHEETS = {
    "ivi": ("notes", "excel_notes_sheet"),
    "total_vacancies": ("notes", "excel_notes_sheet"),
    "rlmi": ("contents", "excel_contents_sheet"),
    "labour_force_trending": ("contents", "excel_contents_sheet"),
}
MIN_TABLE_ROWS = 3
MIN_TABLE_CELLS = 2
NOTE_COLUMNS = ["path", "dataset", "file_type", "source_type", "note_text", "n_tables", "content_hash"]


def notes_sheets(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    sheets = sheets_of(rows, ledger, list(NOTES_SHEETS))
    name = F.lower(strip(F.col("sheet_name")))
    wanted = None
    for dataset, (sheet, _) in NOTES_SHEETS.items():
        cond = (F.col("dataset") == dataset) & (name == sheet)
        wanted = cond if wanted is None else wanted | cond
    picked = sheets.filter(wanted).groupBy("path").agg(
        F.min_by(F.struct("sheet_idx", "dataset", "ledger_filename", "fetch_id", "downloaded_at"), "sheet_idx").alias(
            "s"
        )
    )
    source_type = F.when(F.col("dataset").isin("rlmi", "labour_force_trending"), "excel_contents_sheet").otherwise(
        "excel_notes_sheet"
    )
    file_type = (
        F.when(F.col("dataset") == "ivi", C.ivi_file_type(F.col("ledger_filename")))
        .when(F.col("dataset") == "labour_force_trending", C.lft_file_type(F.col("ledger_filename")))
        .otherwise(F.lit(""))
    )
    return picked.select("path", "s.*").select(
        *SHEET_KEY, "dataset", "fetch_id", "downloaded_at", file_type.alias("file_type"),
        source_type.alias("source_type"),
    )


def dataset_notes_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    # Most rows are figures on other sheets; their cells are left out before any shuffle.
    rows = rows_of_sheets(rows, F.lower(strip(F.col("sheet_name"))).isin(*sorted({sheet for sheet, _ in NOTES_SHEETS.values()})))
    sheets = notes_sheets(rows, ledger)
    lines = body_rows(rows).join(sheets.select("path", "sheet_idx"), ["path", "sheet_idx"], "left_semi")
    lines = lines.select(
        "path", "row_idx", F.transform("cells", lambda c: F.coalesce(cell_text(c), F.lit(""))).alias("texts")
    ).withColumn("filled", F.size(F.filter("texts", lambda t: t != "")))
    # Gaps and islands over the dense rows of one notes sheet (a sheet of prose, so small).
    dense = lines.filter(F.col("filled") >= MIN_TABLE_CELLS)
    island = F.col("row_idx") - F.row_number().over(Window.partitionBy("path").orderBy("row_idx"))
    dense = dense.withColumn("island", island)
    per_island = Window.partitionBy("path", "island")
    dense = dense.withColumns(
        {"run": F.count(F.lit(1)).over(per_island), "table_start": F.min("row_idx").over(per_island)}
    )
    table_rows = dense.filter(F.col("run") >= MIN_TABLE_ROWS).select("path", "row_idx", "table_start", "texts")
    prose_rows = lines.join(table_rows.select("path", "row_idx"), ["path", "row_idx"], "left_anti")

    prose_cells = prose_rows.select("path", "row_idx", F.posexplode("texts").alias("col_idx", "t")).filter(
        F.col("t") != ""
    )
    prose = prose_cells.groupBy("path").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("row_idx", "col_idx", "t"))), lambda x: x["t"]), "\n"
        ).alias("note_text")
    )

    tables = table_rows.groupBy("path", "table_start").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "texts"))).alias("r")
    )
    header = F.get(F.col("r"), 0)["texts"]
    tables = tables.select(
        "path",
        "table_start",
        F.struct(
            F.lit("").alias("title"),
            F.transform(header, lambda h, i: F.when(h == "", F.concat(F.lit("col_"), i.cast("string"))).otherwise(h))
            .alias("headers"),
            F.transform(F.slice("r", 2, F.size("r")), lambda x: x["texts"]).alias("rows"),
        ).alias("table"),
    )
    per_file = tables.groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("table_start", "table"))), lambda x: x["table"]).alias(
            "note_tables"
        )
    )
    empty_tables = F.array().cast("array<struct<title:string,headers:array<string>,rows:array<array<string>>>>")
    notes = (
        sheets.join(prose, "path", "left")
        .join(per_file, "path", "left")
        .withColumns(
            {
                "note_text": F.coalesce("note_text", F.lit("")),
                "note_tables": F.coalesce("note_tables", empty_tables),
            }
        )
        .filter((F.col("note_text") != "") | (F.size("note_tables") > 0))
    )
    content = F.concat(F.col("note_text"), F.lit("\n"), F.to_json("note_tables"))
    return notes.withColumns(
        {"n_tables": F.size("note_tables").cast("int"), "content_hash": F.sha2(content, 256)}
    )


def list_notes_from(notes: DataFrame, content: tuple[str, ...] = ()) -> DataFrame:
    """Current notes per (dataset, file type, source type): latest file's content, with
    created_at of the first file and updated_at of the last content change.

    ``content`` names further columns of ``notes`` to take from the latest file."""
    group = ["dataset", "file_type", "source_type"]
    scanned = carry_forward(
        notes.select(*group, "path", "content_hash", "fetch_id", "downloaded_at", *content),
        group,
        ["downloaded_at", "fetch_id"],
        "content_hash",
        "previous_hash",
        block=F.unix_date(F.to_date("downloaded_at")),
        include_current=False,
    )
    changed = F.col("previous_hash").isNull() | (F.col("previous_hash") != F.col("content_hash"))
    order = F.struct("downloaded_at", "fetch_id")
    out = scanned.groupBy(*group).agg(
        F.max_by(F.struct(F.col("path").alias("source_ref"), "content_hash", *content), order).alias("last"),
        F.min("downloaded_at").alias("created_at"),
        F.max(F.when(changed, F.col("downloaded_at"))).alias("updated_at"),
    )
    return out.select(
        *group, "last.source_ref", "last.content_hash", "created_at", "updated_at", *(f"last.{c}" for c in content)
    )


def note_tables_from(notes: DataFrame) -> DataFrame:
    """The body cells of the tables in the current notes; tables and body rows are numbered from 1.

    Only the last file of a dataset, file type and source type counts, even if it holds no table.
    """
    group = ["dataset", "file_type", "source_type"]
    tables = list_notes_from(notes, ("note_tables",)).select(*group, F.posexplode("note_tables").alias("table_no", "t"))
    lines = tables.select(*group, "table_no", "t.headers", F.posexplode("t.rows").alias("row_no", "texts"))
    cells = lines.select(*group, "table_no", "row_no", "headers", F.posexplode("texts").alias("col_no", "value"))
    return cells.select(
        *group, (F.col("table_no") + 1).alias("table_no"), (F.col("row_no") + 1).alias("row_no"), "col_no",
        F.get("headers", "col_no").alias("header"), "value",
    )


def dataset_notes(spark: SparkSession, root: str) -> DataFrame:
    """Prose and tables of every notes or contents sheet, one row per file."""
    return dataset_notes_from(store.sheet_rows(spark, root), store.file_ledger(spark, root)).select(*NOTE_COLUMNS)


def list_notes(spark: SparkSession, root: str) -> DataFrame:
    """Current dataset notes in order, one row per dataset, file type and source type."""
    notes = list_notes_from(dataset_notes_from(store.sheet_rows(spark, root), store.file_ledger(spark, root)))
    return notes.orderBy("dataset", "file_type", "source_type")


def note_tables(spark: SparkSession, root: str) -> DataFrame:
    """The tables embedded in the current notes of each dataset, one row per body cell."""
    return note_tables_from(dataset_notes_from(store.sheet_rows(spark, root), store.file_ledger(spark, root)))
