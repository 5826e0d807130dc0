"""A store of versioned Parquet tables.

Each write of a keyed table goes to a new version folder
``<store>/<table>/version=<n>``; a small manifest table records which versions
exist, so readers pick the newest without listing folders. A version is never
overwritten in place, so a failed or repeated job leaves earlier versions intact,
and writing the same version number again (a replayed batch) is skipped.
Append-only logs go to ``<store>/<log>/`` with one sub-folder per writing run.
"""

from __future__ import annotations

import datetime as dt
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.session import scratch_dir

MANIFEST = "_versions"
MANIFEST_SCHEMA = "table string, version long, path string, written_at timestamp"
# Tables may be written side by side, but two appends to one folder would clear each other's unfinished files.
_APPENDING = Lock()


def read_manifest(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/{MANIFEST}")
    except AnalysisException:
        return None


def record_versions(spark: SparkSession, store: str, entries: list[tuple[str, int, str | None]]) -> None:
    """Add written versions, as (table, version, path), to the manifest."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(*entry, now) for entry in entries], MANIFEST_SCHEMA).coalesce(1)
    with _APPENDING:
        rows.write.mode("append").parquet(f"{store}/{MANIFEST}")


def latest_version(spark: SparkSession, store: str, table: str) -> tuple[int, str] | None:
    """(version, path) of the newest version of ``table``, or None when there is none."""
    manifest = read_manifest(spark, store)
    if manifest is None:
        return None
    newest = manifest.filter(F.col("table") == table).orderBy(F.desc("version")).limit(1).collect()
    return (newest[0]["version"], newest[0]["path"]) if newest else None


def read_latest(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    found = latest_version(spark, store, table)
    return spark.read.parquet(found[1]) if found else None


def has_version(spark: SparkSession, store: str, table: str, version: int) -> bool:
    manifest = read_manifest(spark, store)
    if manifest is None:
        return False
    return manifest.filter((F.col("table") == table) & (F.col("version") == version)).limit(1).count() > 0


def write_version(
    df: DataFrame, store: str, table: str, version: int, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as version ``version`` of ``table`` and record it; returns the path."""
    spark = df.sparkSession
    path = f"{store}/{table}/version={version}"
    if has_version(spark, store, table, version):
        return path
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record_versions(spark, store, [(table, int(version), path)])
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the checkpoint folder and read it back.

    Jobs that use a table several times compute it once this way, and a lost executor costs
    no more than reading it again.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_log(df: DataFrame, store: str, log: str, run: int) -> str:
    """Append rows to a log table under a per-run folder (re-running a run replaces only its own rows)."""
    path = f"{store}/{log}/run={run}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_log(spark: SparkSession, store: str, log: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{log}")
