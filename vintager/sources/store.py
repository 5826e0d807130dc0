"""Reading the input tables of a store directory.

A store is a folder of Parquet tables named ``<table>.parquet``. The landed
tables are:

  sheet_rows      one row per decoded spreadsheet row (path, sheet_idx, row_idx, cells)
  file_ledger     one row per download attempt (fetch_id, path, dataset, file_hash, ...)
  run_events      scraper run start / finish events
  watched_pages   publisher pages under watch, with their CSS selectors
  page_snapshots  one row per fetch of a watched page, with its HTML
  seed_files      the configured file catalogue
  warehouse_obs   the existing conformed observation table
  workbook_files  the bytes of newly landed workbooks (path, landed_at, content)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_ledger")


def run_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_events")


def watched_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watched_pages")


def page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_snapshots")


def seed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_files")


def warehouse_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouse_obs")


def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbook_files")
