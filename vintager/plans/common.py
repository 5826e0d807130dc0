"""Shared steps of the workbook plans: the sheets of a dataset with their headers and rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintager.operators.classify import landed
from vintager.operators.reshape import SHEET_KEY, header_cells

LEDGER_COLS = ["path", "fetch_id", "dataset", "filename", "downloaded_at"]


def dataset_files(ledger: DataFrame, datasets: list[str]) -> DataFrame:
    """Landed files of some datasets, with the ledger columns the plans need."""
    return landed(ledger).filter(F.col("dataset").isin(*datasets)).select(*LEDGER_COLS)


def rows_of(rows: DataFrame, ledger: DataFrame, datasets: list[str]) -> DataFrame:
    """Sheet rows of some datasets' files alone, so that later joins do not shuffle the others' cells."""
    return rows.join(dataset_files(ledger, datasets).select("path"), "path", "left_semi")


def rows_of_sheets(rows: DataFrame, wanted: Column) -> DataFrame:
    """Rows of the sheets whose ``sheet_name`` meets ``wanted``; a row without one goes with its header row, so it stays.

    The filter reaches the scan: the cells of other sheets are not shuffled.
    """
    return rows.filter(F.col("sheet_name").isNull() | wanted)


def headed_sheets(rows: DataFrame, files: DataFrame, header_row: int) -> DataFrame:
    """Sheets of ``files`` with the cells of their header row as ``header_cells``."""
    return header_cells(rows, header_row).join(files, "path")


def body_rows(rows: DataFrame, after_row: int = -1) -> DataFrame:
    """Rows below ``after_row`` with the columns that facts are read from; the filter reaches the scan.

    Callers join the result with their sheets, which narrows it to them. ``sheet_rows`` holds
    no row twice, so nothing is shuffled to look for copies.
    """
    return rows.filter(F.col("row_idx") > after_row).select("path", "sheet_idx", "row_idx", "n_cols", "cells")


def with_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Rows of ``sheets``, each with the columns of its sheet.

    A task hashes its few sheets and reads the rows past them. Sorting rows with all their cells
    instead would spill once there are many.
    """
    return rows.join(sheets.hint("shuffle_hash"), SHEET_KEY)
