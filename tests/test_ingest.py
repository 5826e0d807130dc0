"""The end-to-end load: per-file results against counts taken from the individual fact queries."""

from __future__ import annotations

import datetime as dt
import tempfile

from vintager.plans import  ingest, ivi, notes, warehouse
from vintager.sinks import tables
from vintager.sources import store

FACT_QUERIES = [
    ivi.ivi_facts,
    
]
SIX = {"ivi", "salm", "projections", "total_vacancies", "rlmi", "labour_force_trending"}


def test_replaying_every_file_changes_no_current_table(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    store_dir = tempfile.mkdtemp(prefix="replay-store-")
    ingest.ingest(spark, rows, ledger, store_dir, run_id=1)
    first = {s.table: sorted(map(tuple, tables.read_latest(spark, store_dir, s.table).collect()), key=repr)
             for s in ingest.FACT_TABLES.values()}
    ingest.ingest(spark, rows, ledger, store_dir, run_id=2)
    for spec in ingest.FACT_TABLES.values():
        version, _ = tables.latest_version(spark, store_dir, spec.table)
        assert version == 2
        again = sorted(map(tuple, tables.read_latest(spark, store_dir, spec.table).collect()), key=repr)
        assert again == first[spec.table], spec.table


def test_files_may_be_loaded_newest_first(spark, data_dir, tmp_path):
    root, store_dir = str(data_dir / "sf0.001"), str(tmp_path)
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root).filter("dataset = 'ivi'")
    middle = ledger.filter("path IS NOT NULL").selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fetch_id)").first()[0]
    ingest.ingest(spark, rows, ledger.filter(f"fetch_id > {middle}"), store_dir, run_id=1)
    ingest.ingest(spark, rows, ledger.filter(f"fetch_id <= {middle}"), store_dir, run_id=2)

    titles = warehouse.occupation_dimension(spark, root)
    got = tables.read_latest(spark, store_dir, "occupation_dimension").select(*titles.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, titles.collect()))

    files = notes.dataset_notes_from(rows, ledger).join(ivi.ivi_facts(spark, root).select("path"), "path", "left_semi")
    current = notes.list_notes_from(files)
    stored = tables.read_latest(spark, store_dir, "dataset_notes")
    assert sorted(map(tuple, stored.select(*current.columns).collect())) == sorted(map(tuple, current.collect()))
    contents = {(r.path, r.note_text, str(r.note_tables)) for r in files.collect()}
    assert contents and {(r.source_ref, r.note_text, str(r.note_tables)) for r in stored.collect()} <= contents


def test_occupations_are_titled_by_rows_not_by_single_figures(spark, data_dir, monkeypatch):
    root, store_dir, seen = str(data_dir / "sf0.001"), tempfile.mkdtemp(prefix="titles-store-"), []
    titles = warehouse.occupation_titles
    monkeypatch.setattr(warehouse, "occupation_titles", lambda facts, current=None: seen.append(facts) or titles(facts, current))
    ingest.ingest(spark, store.sheet_rows(spark, root), store.file_ledger(spark, root), store_dir, run_id=1)
    assert "figures" in seen[0].columns
    stored = tables.read_latest(spark, store_dir, "occupation_dimension").drop("title_order")
    assert sorted(stored.collect()) == sorted(warehouse.occupation_dimension(spark, root).collect())
