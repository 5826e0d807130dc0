"""Notes extraction against a plain-Python split of each notes sheet into prose and tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vintager.functions.cells import cell_text
from vintager.plans import notes
from vintager.sources import store


def _split(rows: dict[int, list[str]]) -> tuple[str, list[tuple[list[str], list[list[str]]]]]:
    """Prose text and tables (header, body rows) of one sheet given row -> cell texts."""
    dense = sorted(i for i, t in rows.items() if sum(1 for x in t if x) >= 2)
    runs, run = [], []
    for i in dense:
        if run and i != run[-1] + 1:
            runs.append(run)
            run = []
        run.append(i)
    if run:
        runs.append(run)
    tables = [r for r in runs if len(r) >= 3]
    in_table = {i for r in tables for i in r}
    prose = [x for i in sorted(rows) if i not in in_table for x in rows[i] if x]
    out = []
    for r in tables:
        header = [h if h else f"col_{j}" for j, h in enumerate(rows[r[0]])]
        out.append((header, [rows[i] for i in r[1:]]))
    return "\n".join(prose), out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notes_split_matches_plain_python(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows, ledger = store.sheet_rows(spark, root), store.file_ledger(spark, root)
    sheets = notes.notes_sheets(rows, ledger).select("path", "sheet_idx")
    cells = (
        rows.join(sheets, ["path", "sheet_idx"], "left_semi")
        .dropDuplicates(["path", "sheet_idx", "row_idx"])
        .select("path", "row_idx", F.transform("cells", lambda c: F.coalesce(cell_text(c), F.lit(""))).alias("t"))
        .collect()
    )
    by_path: dict[str, dict[int, list[str]]] = {}
    for r in cells:
        by_path.setdefault(r.path, {})[r.row_idx] = list(r.t)
    expect = {}
    for path, sheet in by_path.items():
        text, tables = _split(sheet)
        if text or tables:
            expect[path] = (text, len(tables))

    got_rows = notes.dataset_notes(spark, root).collect()
    assert {r.path: (r.note_text, r.n_tables) for r in got_rows} == expect
    assert all(len(r.content_hash) == 64 and int(r.content_hash, 16) >= 0 for r in got_rows)

    # The tables of the last file of each kind, cell by cell.
    last: dict[tuple, tuple] = {}
    for r in notes.dataset_notes_from(rows, ledger).collect():
        kind = (r.dataset, r.file_type, r.source_type)
        last[kind] = max(last.get(kind, ()), (r.downloaded_at, r.fetch_id, r.path))
    cells = sorted(
        (*kind, i, j, k, header[k], value)
        for kind, (*_, path) in last.items()
        for i, (header, body) in enumerate(_split(by_path[path])[1], 1)
        for j, line in enumerate(body, 1)
        for k, value in enumerate(line)
    )
    assert sorted(map(tuple, notes.note_tables(spark, root).collect())) == cells
    # Equal content gives equal hashes, whichever file it came from.
    by_content: dict[tuple, set[str]] = {}
    for r in got_rows:
        by_content.setdefault((r.note_text, repr(_split(by_path[r.path])[1])), set()).add(r.content_hash)
    assert all(len(h) == 1 for h in by_content.values())
