"""Taking a faulty load out of the current tables again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.operators.classify import landed
from vintager.operators.merge import FIRST_REVISION, REVISION, upsert
from vintager.operators.series import revising_figures
from vintager.plans.ingest import FACT_TABLES, merge_facts, table_summary
from vintager.session import scratch_dir
from vintager.sinks import tables
from vintager.sources import store


def withdraw(spark: SparkSession, store_dir: str, facts: dict[str, DataFrame], fetches: DataFrame, version: int) -> DataFrame:
    """Write the current tables without the files of ``fetches`` (column ``fetch_id``).

    ``facts`` holds the facts or series of all files by dataset. Only keys that a withdrawn file was the
    first or the last to write are merged again, from the other files' facts; all others keep their
    rows. Returns, per dataset, how many keys vanished, how many went back to an earlier file's row,
    and how many remain. Withdrawing the same files twice changes nothing more, and merging their
    facts again restores the tables.
    """
    gone = fetches.select("fetch_id").distinct()
    counts = []
    for name, spec in FACT_TABLES.items():
        current = tables.read_latest(spark, store_dir, spec.table)
        marked = current
        for mark, revision in (("last_gone", REVISION), ("first_gone", FIRST_REVISION)):
            own = gone.select(F.col("fetch_id").alias(mark))
            marked = marked.join(own, F.col(revision)["fetch_id"] == F.col(mark), "left")
        touched = F.col("last_gone").isNotNull() | F.col("first_gone").isNotNull()
        keys = marked.filter(touched).select(*(F.col(k).alias(f"touched_{k}") for k in spec.key))
        same_key = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in spec.key))
        others = revising_figures(facts[name].join(gone, "fetch_id", "left_anti"), spec.key).join(keys, same_key, "left_semi")
        again = upsert(
            None, others.withColumn("last_fetch_id", F.col("fetch_id")), spec.key, spec.order,
            [*spec.values, "last_fetch_id"], dict(spec.first),
        )
        after = marked.filter(~touched).select(*current.columns).unionByName(again.select(*current.columns))
        after = spark.read.parquet(tables.write_version(after, store_dir, spec.table, version))
        n_before, n_replaced = marked.agg(F.count(F.lit(1)), F.count("last_gone")).first()
        removed = n_before - (n_rows := after.count())
        counts.append((name, removed, n_replaced - removed, n_rows))
    tables.write_version(table_summary(spark, store_dir), store_dir, "table_summary", version)
    return spark.createDataFrame(counts, "dataset string, n_removed long, n_restored long, n_rows long")


def last_run(rows: DataFrame, ledger: DataFrame) -> int | None:
    """The run that fetched the newest file with decoded rows."""
    decoded = landed(ledger).join(rows.select("path"), "path", "left_semi")
    return decoded.agg(F.max_by("scrape_run_id", F.struct("downloaded_at", "fetch_id"))).first()[0]


def withdraw_load(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Load every landed file, then withdraw those of one run: by default the one that fetched the newest file."""
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    out = scratch_dir(spark, "withdrawal")
    facts = {name: spec.written(rows, ledger) for name, spec in FACT_TABLES.items()}
    merge_facts(spark, out, facts, 1)
    run = last_run(rows, ledger) if run_id is None else run_id
    return withdraw(spark, out, facts, landed(ledger).filter(F.col("scrape_run_id") == F.lit(run)), 2)
