"""Series that many releases publish again and again: which of their figures a merge has to see.

A series row has its figures of all periods side by side, in the column ``figures``. Most of
them only repeat what the releases before and after say. So rows are shuffled whole, which takes
far less than a row for each figure, and figures that change nothing are left out before the rest
is unpivoted. All rows of a series then lie in one task: grouping by series and period needs no
further shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.operators.merge import FILE_ORDER

# Executors receive this module's code with the functions that use it, so the package
# need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURE = ["col_idx", "period", "value"]
VERSION = {"period": "string", "version_no": "int", "value": "double", "valid_from": "long", "valid_to": "long"}
VERSIONS_PER_ROW = 20_000
# Order in which the rows of a series revise each other.
ROW_ORDER = [*FILE_ORDER, "sheet_idx", "row_idx"]


def _unpivot_kept(rows: DataFrame, kept: Callable[[Column, Column], Column], drop: list[str]) -> DataFrame:
    figures = F.filter(F.arrays_zip(*FIGURE), kept)
    return rows.select(*[c for c in rows.columns if c not in (*FIGURE, *drop)], F.inline(figures))


def _side_by_side(series: DataFrame) -> DataFrame:
    """Figures as three plain arrays, which take less room than an array of structs."""
    return series.select(
        *[c for c in series.columns if c != "figures"], *[F.col("figures")[part].alias(part) for part in FIGURE]
    )


def outer_figures(series: DataFrame, key: list[str]) -> DataFrame:
    """Figures of ``series``, one a row, among them the first and the last of every key and period.

    A figure is left out if the rows before and after it have one for the same period in the
    same place: it is then neither the first nor the last.
    """
    along = Window.partitionBy(*key).orderBy(*ROW_ORDER)
    rows = _side_by_side(series).withColumns(
        {"_before": F.lag("period").over(along), "_after": F.lead("period").over(along)}
    )

    def outer(f: Column, i: Column) -> Column:
        return ~(F.get("_before", i).eqNullSafe(f["period"]) & F.get("_after", i).eqNullSafe(f["period"]))

    return _unpivot_kept(rows, outer, ["_before", "_after"])


def revising_figures(facts: DataFrame, key: list[str]) -> DataFrame:
    """What a merge by ``key`` has to see of ``facts``: all of them, or of series their outer figures."""
    return outer_figures(facts, [k for k in key if k != "period"]) if "figures" in facts.columns else facts


def changed_figures(series: DataFrame, key: list[str]) -> DataFrame:
    """Figures of ``series``, one a row, without those that only repeat the row before them.

    A figure is left out if the row before has the same one for the same period in the same
    place. Rows that name a period twice keep all their figures, as do the rows after them.
    """
    along = Window.partitionBy(*key).orderBy(*ROW_ORDER)
    rows = _side_by_side(series).withColumn("_once", F.size(F.array_distinct("period")) == F.size("period"))
    before = F.lag(F.when(F.col("_once"), F.struct("period", "value"))).over(along)
    rows = rows.withColumn("_before", F.when(F.col("_once"), before))

    def changed(f: Column, i: Column) -> Column:
        same_period = F.get("_before.period", i).eqNullSafe(f["period"])
        return ~(same_period & F.get("_before.value", i).eqNullSafe(f["value"]))

    return _unpivot_kept(rows, changed, ["_before", "_once"])


def _versions(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of equal figures of each series, whose rows come together and in order.

    Only the current figures of one series are held. ``valid_from`` and ``valid_to`` are microseconds.
    """
    types = pa.struct([("period", pa.string()), ("version_no", pa.int32()), ("value", pa.float64()), ("valid_from", pa.int64()), ("valid_to", pa.int64())])
    series, file, published, current, ended = None, None, {}, {}, []

    def take_over() -> None:
        """Let the figures that the last file published revise the current ones."""
        for period, value in published.items():
            if (before := current.get(period)) is None:
                current[period] = (1, value, file[0])
            elif before[1] != value:
                ended.append((period, *before, file[0]))
                current[period] = (before[0] + 1, value, file[0])
        published.clear()

    def flushed() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*ended, strict=True), types, strict=True)]
        versions = pa.ListArray.from_arrays(pa.array([0, len(ended)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(types)))
        ended.clear()
        return pa.RecordBatch.from_arrays([*(pa.array([k], pa.string()) for k in series), versions], [*key, "versions"])

    for batch in batches:
        names = zip(*(batch[k].to_pylist() for k in key), strict=True)
        files = zip(batch["at"].to_pylist(), batch["fetch_id"].to_pylist(), strict=True)
        for own, of, periods, values in zip(names, files, batch["period"], batch["value"], strict=True):
            if own != series or of != file:
                take_over()
                if own != series:
                    ended += [(period, *last, None) for period, last in current.items()]
                    current.clear()
                if ended and (own != series or len(ended) >= VERSIONS_PER_ROW):
                    yield flushed()
                series, file = own, of
            published.update(zip(periods.as_py(), values.as_py(), strict=True))
    take_over()
    ended += [(period, *last, None) for period, last in current.items()]
    if ended:
        yield flushed()


def figure_versions(series: DataFrame, key: list[str]) -> DataFrame:
    """Every figure that ``series`` ever gave for a key and period, numbered, with the time span in which it was current.

    Rows are sorted whole and their figures followed from file to file, so the many single
    figures are neither shuffled nor sorted. ``key`` has texts only.
    """
    rows = series.select(
        *key, *ROW_ORDER, F.unix_micros("downloaded_at").alias("at"), *[F.col("figures")[part].alias(part) for part in FIGURE[1:]]
    )
    rows = rows.repartition(*key).sortWithinPartitions(*key, *ROW_ORDER).select(*key, "at", "fetch_id", "period", "value")
    fields = ", ".join(f"{name}: {kind}" for name, kind in VERSION.items())
    schema = ", ".join([*(f"{k} string" for k in key), f"versions array<struct<{fields}>>"])
    found = rows.mapInArrow(lambda batches: _versions(batches, key), schema).select(*key, F.inline("versions"))
    return found.withColumns({c: F.timestamp_micros(c) for c in ("valid_from", "valid_to")})
