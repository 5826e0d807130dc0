"""Withdrawing a load against current tables that never saw its files."""

from __future__ import annotations

from pyspark.sql import functions as F

from vintager.operators.classify import landed
from vintager.plans import withdrawal
from vintager.plans.ingest import FACT_TABLES, merge_facts
from vintager.sinks import tables
from vintager.sources import store


def _current(spark, store_dir):
    return {
        name: {tuple(r[k] for k in spec.key): r for r in tables.read_latest(spark, store_dir, spec.table).collect()}
        for name, spec in FACT_TABLES.items()
    }


def test_tables_are_as_if_the_run_had_never_been_loaded(spark, data_dir, tmp_path):
    rows, ledger = (read(spark, str(data_dir / "odd")) for read in (store.sheet_rows, store.file_ledger))
    run = withdrawal.last_run(rows, ledger)
    fetches = landed(ledger).filter(F.col("scrape_run_id") == run).select("fetch_id")
    gone = {r.fetch_id for r in fetches.collect()}
    facts = {name: tables.written(spec.facts(rows, ledger), spec.table) for name, spec in FACT_TABLES.items()}
    kept = {name: own.filter(~F.col("fetch_id").isin(gone)) for name, own in facts.items()}
    back = {name: own.filter(F.col("fetch_id").isin(gone)) for name, own in facts.items()}
    with_run, without = str(tmp_path / "all"), str(tmp_path / "others")
    merge_facts(spark, with_run, facts, 1)
    merge_facts(spark, without, kept, 1)
    before, expected = _current(spark, with_run), _current(spark, without)

    counts = {r.dataset: tuple(r)[1:] for r in withdrawal.withdraw(spark, with_run, facts, fetches, 2).collect()}
    assert _current(spark, with_run) == expected
    assert counts == {
        name: (
            len(before[name].keys() - own.keys()),
            sum(before[name][key].last_fetch_id in gone for key in own),
            len(own),
        )
        for name, own in expected.items()
    }
    assert any(removed or restored for removed, restored, _ in counts.values())

    again = withdrawal.withdraw(spark, with_run, facts, fetches, 3).collect()
    assert {r.dataset: tuple(r)[1:] for r in again} == {name: (0, 0, len(own)) for name, own in expected.items()}
    merge_facts(spark, with_run, back, 4)
    assert _current(spark, with_run) == before
