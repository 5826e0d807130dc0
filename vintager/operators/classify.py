"""Classification of landed files and their sheets (projections over small tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.functions import classify as C
from vintager.functions.cells import strip


def landed(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("path").isNotNull())


def route_files(ledger: DataFrame) -> DataFrame:
    """Parser key of every landed file, from its filename."""
    return landed(ledger).select("path", "filename", "dataset", C.parser_key(F.col("filename")).alias("parser_key"))


def classify_ivi_files(ledger: DataFrame) -> DataFrame:
    files = landed(ledger).filter(F.col("dataset") == "ivi")
    file_type = C.ivi_file_type(F.col("filename"))
    return files.select("path", "filename", file_type.alias("file_type")).withColumn(
        "geo_type", C.ivi_geo_type(F.col("file_type"))
    )


def classify_lft_files(ledger: DataFrame) -> DataFrame:
    files = landed(ledger).filter(F.col("dataset") == "labour_force_trending")
    return files.select("path", "filename", C.lft_file_type(F.col("filename")).alias("file_type")).withColumn(
        "geo_type", C.lft_geo_type(F.col("file_type"))
    )


def sheet_index(rows: DataFrame) -> DataFrame:
    """One row per sheet: (path, sheet_idx, sheet_name). Reads three narrow columns only."""
    return rows.select("path", "sheet_idx", "sheet_name").dropDuplicates(["path", "sheet_idx"])


def sheets_of(rows: DataFrame, ledger: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """Sheets of landed files with the file's ledger attributes, optionally for some datasets."""
    files = landed(ledger).select(
        "path", "fetch_id", "dataset", F.col("filename").alias("ledger_filename"), "downloaded_at"
    )
    if datasets:
        files = files.filter(F.col("dataset").isin(*datasets))
    return sheet_index(rows).join(files, "path")


def classify_ivi_sheets(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    sheets = sheets_of(rows, ledger, ["ivi"])
    return sheets.select(
        "path", "sheet_idx", "sheet_name", C.ivi_index_type(F.col("sheet_name")).alias("index_type")
    ).withColumn("is_data", F.col("index_type") != "")


def classify_salm_sheets(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    files = landed(ledger).filter(F.col("dataset").startswith("salm")).select("path")
    sheets = sheet_index(rows).join(files, "path")
    name = F.col("sheet_name")
    return sheets.select(
        "path",
        "sheet_idx",
        "sheet_name",
        C.salm_measure(name).alias("measure"),
        C.salm_geo_type(name).alias("geo_type"),
        C.salm_smoothed(name).alias("smoothed"),
    )


def select_sheet_roles(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Which sheet of each ratings, new-vacancies and trending workbook plays which role.

    Per (path, role) the lowest matching sheet_idx wins. The ratings snapshot is the
    lowest sheet that is neither the history sheet nor a contents sheet.
    """
    sheets = sheets_of(rows, ledger, ["rlmi", "total_vacancies", "labour_force_trending"]).select(
        "path", "dataset", "sheet_idx", "sheet_name"
    )
    n = F.lower(strip(F.col("sheet_name")))
    ds = F.col("dataset")
    role = (
        F.when((ds == "rlmi") & (n.contains("historical") | n.contains("timeseries")), "history")
        .when((ds == "rlmi") & (n == "contents"), "notes")
        .when((ds == "total_vacancies") & (n == "region"), "region")
        .when((ds == "total_vacancies") & (n == "occupation"), "occupation")
        .when((ds == "total_vacancies") & (n == "notes"), "notes")
        .when((ds == "labour_force_trending") & (n == "table_2"), "data")
        .when((ds == "labour_force_trending") & (n == "contents"), "notes")
    )
    tagged = sheets.withColumn("role", role)
    pick = F.min(F.struct("sheet_idx", "sheet_name"))
    named = (
        tagged.filter(F.col("role").isNotNull())
        .groupBy("path", "role")
        .agg(pick.alias("s"))
    )
    history = named.filter(F.col("role") == "history").select("path", F.col("s.sheet_idx").alias("history_idx"))
    snapshot = (
        tagged.filter((F.col("dataset") == "rlmi") & (n != "contents"))
        .join(history, "path", "left")
        .filter(F.col("history_idx").isNull() | (F.col("sheet_idx") != F.col("history_idx")))
        .groupBy("path")
        .agg(pick.alias("s"))
        .withColumn("role", F.lit("snapshot"))
    )
    return named.unionByName(snapshot).select(
        "path", "role", F.col("s.sheet_idx").alias("sheet_idx"), F.col("s.sheet_name").alias("sheet_name")
    )
