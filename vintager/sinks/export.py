"""Exports: current fact tables as CSV and JSON Lines, and legacy wide small-area tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions.periods import period_sort_date
from vintager.operators.reshape import unpivot

EXPORT_SCHEMA = "dataset string, format string, path string, n_rows long"


def stamp_of(at: dt.datetime | None) -> str:
    return at.strftime("%Y%m%d_%H%M%S") if at else ""


def export_tables(
    spark: SparkSession,
    current: dict[str, tuple[DataFrame, list[str]]],
    out_dir: str,
    at: dt.datetime | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write each non-empty table, ordered by its key, as CSV with a header and as JSON Lines.

    Output folders are ``<dataset>[_YYYYMMDD_HHMMSS]/csv`` and ``.../json``; an empty
    table writes nothing. Files are packed with ``compression``, as plain text takes many
    times the room of the tables; "none" leaves them plain. Returns what was written, counted by reading it back.
    """
    stamp = stamp_of(at)
    written = []
    for dataset, (df, key) in current.items():
        # Computed once for the emptiness check and both formats.
        table = df.persist()
        if table.isEmpty():
            table.unpersist()
            continue
        base = f"{out_dir}/{dataset}_{stamp}" if stamp else f"{out_dir}/{dataset}"
        ordered = table.orderBy(*key)
        ordered.write.mode("overwrite").csv(f"{base}/csv", header=True, compression=compression)
        ordered.write.mode("overwrite").json(f"{base}/json", compression=compression)
        table.unpersist()
        written.append((dataset, base))
    counts = [spark.createDataFrame([], EXPORT_SCHEMA)]
    for dataset, base in written:
        csv_rows = spark.read.option("header", True).csv(f"{base}/csv").agg(F.count(F.lit(1)).alias("n_rows"))
        json_rows = spark.read.json(f"{base}/json").agg(F.count(F.lit(1)).alias("n_rows"))
        for fmt, c in (("csv", csv_rows), ("json", json_rows)):
            counts.append(c.select(F.lit(dataset).alias("dataset"), F.lit(fmt).alias("format"),
                                   F.lit(f"{base}/{fmt}").alias("path"), F.col("n_rows").cast("long")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def current_tables(rows: DataFrame, ledger: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The six current fact tables with their keys, by dataset name."""
    from vintager.plans import ivi, lft, projections, rlmi, salm, tnv

    return {
        "salm": (salm.salm_latest_from(rows, ledger), salm.KEY),
        "ivi": (ivi.ivi_latest_from(rows, ledger), ivi.KEY),
        "projections": (projections.projections_latest_from(rows, ledger), projections.KEY),
        "total_vacancies": (tnv.tnv_latest_from(rows, ledger), tnv.KEY),
        "rlmi": (rlmi.rlmi_latest_from(rows, ledger), rlmi.KEY),
        "labour_force_trending": (lft.lft_latest_from(rows, ledger), lft.KEY),
    }


def wide_tables_from(facts: DataFrame, sheet_names: DataFrame) -> DataFrame:
    """Small-area facts pivoted back to one column per period, one row per sheet and area.

    ``Dataset_type`` is 'SALM_' plus the sheet name with spaces as underscores. Rate
    sheets keep fractional values; count sheets keep whole numbers (NULL when not), which
    double precision holds exactly. Period columns are in time order; listing the distinct
    periods first is a pass over the facts of its own. Facts may come as series: these are
    shuffled with their figures side by side and pivoted where they are.
    """
    named, periods = facts.join(sheet_names, ["path", "sheet_idx"]), facts
    if "figures" in facts.columns:
        named = unpivot(named.repartition("path", "geo_code", "geo_name"), "figures")
        periods = unpivot(facts, "figures", [])
    named = named.withColumn(
        "Dataset_type", F.concat(F.lit("SALM_"), F.regexp_replace(F.col("sheet_name"), r"\s+", "_"))
    )
    is_rate = F.lower(F.col("sheet_name")).contains("rate")
    whole = F.when(F.col("value") == F.floor("value"), F.col("value"))
    named = named.withColumn("cell_value", F.when(is_rate, F.col("value")).otherwise(whole).cast("double"))
    periods = (
        periods.select("period").distinct().withColumn("d", period_sort_date(F.col("period"))).orderBy("d", "period")
    )
    period_list = [r["period"] for r in periods.collect()]
    return (
        named.groupBy("path", "Dataset_type", "geo_code", "geo_name")
        .pivot("period", period_list)
        .agg(F.max_by("cell_value", F.struct("row_idx", "col_idx")))
    )


def write_wide_tables(wide: DataFrame, out_dir: str) -> None:
    """One folder per sheet type (``Dataset_type=...``), replaced on every write."""
    wide.write.mode("overwrite").partitionBy("Dataset_type").parquet(out_dir)

