"""Keyed merges: last write wins in an explicit revision order.

Revisions are applied as one grouped aggregation, never row by row: per key, the
non-key columns of the row with the greatest revision order are kept, NULLs
included. ``max_by`` aggregates partially on the map side, so a hot key costs one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which landed files revise a table: the ledger's download time, then the
# fetch id, then the cell position within the file.
FILE_ORDER = ["downloaded_at", "fetch_id"]
CELL_ORDER = ["sheet_idx", "row_idx", "col_idx"]


REVISION = "_revision"


def latest_by_key(
    rows: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
    first: dict[str, str] | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """One row per key with ``values`` from the row last in ``order``.

    ``first`` maps output names to columns taken from the row first in ``order``
    (for example the fetch that first wrote a key). With ``keep_order`` the winning
    row's order is kept as the struct column ``_revision``, so the result can be
    merged again (see ``upsert``) or used to break later ties.
    """
    order_col = F.struct(*[F.col(c) for c in order]) if REVISION not in rows.columns else F.col(REVISION)
    kept = list(dict.fromkeys(values))
    winner = F.struct(*[F.col(c) for c in kept], order_col.alias(REVISION))
    aggs = [F.max_by(winner, order_col).alias("_last")]
    for name, col in (first or {}).items():
        aggs.append(F.min_by(F.col(col), order_col).alias(name))
    merged = rows.groupBy(*key).agg(*aggs)
    extra = [F.col(f"_last.{REVISION}").alias(REVISION)] if keep_order else []
    return merged.select(*key, *[F.col(f"_last.{c}").alias(c) for c in kept], *(first or {}).keys(), *extra)


FIRST_REVISION = "_first_revision"


def upsert(
    current: DataFrame | None,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
    first: dict[str, str] | None = None,
) -> DataFrame:
    """Next version of a keyed table: new keys inserted, matched keys replaced, none deleted.

    The current table carries each row's revision (``_revision``); the batch's rows
    get theirs from ``order``. Applying a batch twice, or batches out of release
    order, therefore gives the same table. ``first`` maps output names to batch
    columns kept from the earliest revision that wrote the key (for example the
    first file that wrote it); their revision is kept as ``_first_revision``.
    """
    first = first or {}
    cols = [*key, *dict.fromkeys(values)]
    rev = F.struct(*[F.col(c) for c in order])
    union = batch.select(
        *cols, rev.alias(REVISION), *[F.col(c).alias(n) for n, c in first.items()], rev.alias(FIRST_REVISION)
    )
    if current is not None:
        union = current.select(*cols, REVISION, *first, FIRST_REVISION).unionByName(union)
    last = F.max_by(F.struct(*[F.col(c) for c in cols if c not in key], F.col(REVISION)), F.col(REVISION))
    earliest = F.min_by(F.struct(*[F.col(n) for n in first], F.col(FIRST_REVISION)), F.col(FIRST_REVISION))
    merged = union.groupBy(*key).agg(last.alias("_last"), earliest.alias("_first"))
    return merged.select(
        *key,
        *[F.col(f"_last.{c}").alias(c) for c in cols if c not in key],
        *[F.col(f"_first.{n}").alias(n) for n in first],
        F.col(f"_last.{REVISION}").alias(REVISION),
        F.col(f"_first.{FIRST_REVISION}").alias(FIRST_REVISION),
    )


def insert_if_absent(current: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows win; batch rows are added only for keys not present yet."""
    return current.unionByName(batch.join(current.select(*key), key, "left_anti"))
