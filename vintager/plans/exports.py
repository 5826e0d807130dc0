"""Export jobs: current fact tables to CSV and JSON Lines, and legacy wide SALM tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vintager.operators.classify import sheet_index
from vintager.plans import salm
from vintager.session import scratch_dir
from vintager.sinks import export, tables
from vintager.sources import store

EXPORT_AT = dt.datetime(2026, 6, 30, 0, 0, 0)


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the six current tables as CSV and JSON Lines; rows per written output, read back."""
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    return export.export_tables(spark, export.current_tables(rows, ledger), scratch_dir(spark, "export"), EXPORT_AT)


def wide_tables(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed small-area sheets as wide tables (a column per period), also written per sheet type."""
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    series = tables.written(salm.smoothed_series(rows, ledger), "smoothed_series")
    wide = export.wide_tables_from(series, sheet_index(rows))
    out = scratch_dir(spark, "wide")
    export.write_wide_tables(wide, out)
    return spark.read.parquet(out)
