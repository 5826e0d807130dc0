"""Internet Vacancy Index: workbook rows to long monthly facts, and the current table.

Every data sheet has its header in row 0: identifier headers, then one date per
month. The column layout depends on the file family (see ``LAYOUTS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions import classify as C
from vintager.functions.cells import cell, identifier
from vintager.operators.merge import CELL_ORDER, FILE_ORDER, latest_by_key
from vintager.operators.reshape import SHEET_KEY, figures, period_columns, unpivot
from vintager.operators.series import outer_figures
from vintager.plans.common import body_rows, dataset_files, headed_sheets, rows_of, with_sheets
from vintager.sources import store

# Column positions per file family: code, title, area, skill level, first period.
# None means the family has no such column (its value is '').
LAYOUTS = {
    "anzsco4_state": (0, 1, 2, None, 3),
    "anzsco2_state": (1, 2, 3, None, 4),
    "skill_level_state": (None, 1, 2, 3, 4),
    "skill_level_remoteness": (None, 1, 2, 3, 4),
    "skill_level_gccsa": (None, 1, 2, 3, 4),
    "skill_level_region": (None, 1, 2, 3, 4),
    "anzsco4_remoteness": (1, 2, 3, None, 4),
    "anzsco2_gccsa": (5, 6, 2, None, 7),
    "anzsco2_region": (3, 4, 2, None, 5),
}

FACT_COLUMNS = [
    "path", "sheet_idx", "row_idx", "col_idx", "file_type", "index_type", "anzsco_code",
    "anzsco_title", "geo_area", "geo_type", "skill_level", "period", "value",
]
KEY = ["anzsco_code", "geo_area", "skill_level", "period", "index_type", "file_type"]
# What a row of a sheet is about; it has the figures of many periods.
SERIES = [k for k in KEY if k != "period"]
LATEST_VALUES = ["anzsco_title", "geo_type", "value"]


def _position(file_type, slot: int):
    expr = None
    for name, layout in LAYOUTS.items():
        pos = layout[slot]
        value = F.lit(pos).cast("int") if pos is not None else F.lit(None).cast("int")
        expr = F.when(file_type == name, value) if expr is None else expr.when(file_type == name, value)
    return expr


def ivi_sheets(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Data sheets of vacancy-index files with their layout and period columns."""
    sheets = headed_sheets(rows, dataset_files(ledger, ["ivi"]), 0)
    file_type = C.ivi_file_type(F.col("filename"))
    sheets = sheets.select(
        *SHEET_KEY,
        "fetch_id",
        "downloaded_at",
        file_type.alias("file_type"),
        C.ivi_geo_type(file_type).alias("geo_type"),
        C.ivi_index_type(F.col("sheet_name")).alias("index_type"),
        "header_cells",
    ).filter((F.col("file_type") != "") & (F.col("index_type") != ""))
    ft = F.col("file_type")
    return sheets.select(
        *SHEET_KEY, "fetch_id", "downloaded_at", "file_type", "geo_type", "index_type",
        _position(ft, 0).alias("code_pos"),
        _position(ft, 1).alias("title_pos"),
        _position(ft, 2).alias("area_pos"),
        _position(ft, 3).alias("skill_pos"),
        period_columns(F.col("header_cells"), _position(ft, 4)).alias("period_cols"),
    )


def ivi_series(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each sheet row with its figures side by side (``figures``) and the revision-order columns."""
    rows = rows_of(rows, ledger, ["ivi"])
    sheets = ivi_sheets(rows, ledger)
    body = body_rows(rows, after_row=0)
    joined = with_sheets(body, sheets)

    def ident(pos_col: str):
        # A NULL position reads a NULL cell, which is the empty identifier.
        return identifier(cell("cells", F.col(pos_col)))

    series = joined.select(
        *SHEET_KEY, "row_idx", "cells", "fetch_id", "downloaded_at", "file_type", "index_type", "geo_type",
        "period_cols",
        ident("code_pos").alias("anzsco_code"),
        ident("title_pos").alias("anzsco_title"),
        ident("area_pos").alias("geo_area"),
        ident("skill_pos").alias("skill_level"),
    )
    required = F.when(F.col("file_type").startswith("skill_level"), F.col("anzsco_title")).otherwise(
        F.col("anzsco_code")
    )
    return series.filter(required != "").select(
        *SHEET_KEY, "row_idx", "fetch_id", "downloaded_at", "file_type", "index_type",
        "anzsco_code", "anzsco_title", "geo_area", "geo_type", "skill_level", figures("period_cols").alias("figures"),
    )


def ivi_fact_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Long vacancy facts with the revision-order columns (fetch_id, downloaded_at)."""
    return unpivot(ivi_series(rows, ledger), "figures")


def ivi_facts_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    return ivi_fact_rows(rows, ledger).select(*FACT_COLUMNS)


def ivi_latest_from(rows: DataFrame, ledger: DataFrame, keep_order: bool = False) -> DataFrame:
    """The current table: per key, the last revision in ledger then cell order."""
    facts = outer_figures(ivi_series(rows, ledger), SERIES)
    return latest_by_key(
        facts,
        KEY,
        FILE_ORDER + CELL_ORDER,
        LATEST_VALUES + ["fetch_id"],
        first={"first_fetch_id": "fetch_id"},
        keep_order=keep_order,
    ).select(
        *KEY, *LATEST_VALUES, "first_fetch_id", F.col("fetch_id").alias("last_fetch_id"),
        *(["_revision"] if keep_order else []),
    )


def ivi_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every vacancy-index data sheet as long observations, one per series and month."""
    return ivi_facts_from(store.sheet_rows(spark, root), store.file_ledger(spark, root))


def ivi_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current vacancy-index table after applying every release in order."""
    return ivi_latest_from(store.sheet_rows(spark, root), store.file_ledger(spark, root))
