"""Reshaping presentation-style sheets: header rows, unpivoting, cut-offs and fill-down.

Sheets are never collected into one task. Per-sheet facts (header cells, the row
where footnotes start) are small tables built with partial aggregation and joined
back on (path, sheet_idx); adaptive execution broadcasts them when they are small
and splits skewed sheets when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.functions.cells import cell_number, format_period

SHEET_KEY = ["path", "sheet_idx"]
ROW_KEY = ["path", "sheet_idx", "row_idx"]


def header_cells(rows: DataFrame, row_idx: int, name: str = "header_cells") -> DataFrame:
    """The cells of a fixed header row of every sheet: (path, sheet_idx, sheet_name, <name>).

    The row filter reaches the Parquet scan, so only header rows are read.
    """
    return (
        rows.filter(F.col("row_idx") == row_idx)
        .select("path", "sheet_idx", "sheet_name", F.col("cells").alias(name))
        .dropDuplicates(SHEET_KEY)
    )


def cells_at_rows(rows: DataFrame, sheets: DataFrame, row_col: str, name: str) -> DataFrame:
    """Attach to each sheet the cells of the row numbered by its ``row_col`` column."""
    picked = rows.select("path", "sheet_idx", F.col("row_idx").alias(row_col), F.col("cells").alias(name))
    picked = picked.join(sheets.select(*SHEET_KEY, row_col), [*SHEET_KEY, row_col], "left_semi")
    return sheets.join(picked.dropDuplicates([*SHEET_KEY, row_col]), [*SHEET_KEY, row_col], "left")


def first_row_where(rows: DataFrame, cond: Column, name: str) -> DataFrame:
    """Per sheet, the lowest row number satisfying ``cond``: (path, sheet_idx, <name>).

    A grouped min with map-side partial aggregation: each task reduces its rows to
    one value per sheet before the shuffle, whatever the size of a sheet.
    """
    return rows.filter(cond).groupBy(*SHEET_KEY).agg(F.min("row_idx").alias(name))


def last_rows(rows: DataFrame, cond: Column, n: int, name: str, block_rows: int = 4096) -> DataFrame:
    """Per sheet, the number of the ``n``-th row from its end that satisfies ``cond``: (path, sheet_idx, <name>).

    The last rows of each block are found first, then those of the sheet among them, so no
    sheet is sorted or gathered whole. A sheet with fewer such rows gives its first one.
    """
    last = F.slice(F.sort_array(F.flatten(F.collect_list("_last")), asc=False), 1, n)
    found = rows.filter(cond).select(*SHEET_KEY, F.floor(F.col("row_idx") / block_rows).alias("_block"), F.array("row_idx").alias("_last"))
    blocks = found.groupBy(*SHEET_KEY, "_block").agg(last.alias("_last"))
    return blocks.groupBy(*SHEET_KEY).agg(last.alias("_last")).select(*SHEET_KEY, F.element_at("_last", -1).alias(name))


def period_columns(header: Column, first_col: Column | int, fmt=format_period) -> Column:
    """array<struct<col_idx, period>> of the non-blank header cells from ``first_col`` on."""
    first = first_col if isinstance(first_col, Column) else F.lit(first_col)
    last = F.size(header) - 1
    idx = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    cols = F.transform(idx, lambda i: F.struct(i.alias("col_idx"), fmt(F.get(header, i)).alias("period")))
    return F.filter(cols, lambda c: c["period"] != F.lit(""))


def unpivot(df: DataFrame, columns: str, keep: list[str | Column] | None = None) -> DataFrame:
    """One output row per element of the array-of-structs column ``columns``, with all other columns or those of ``keep``."""
    keep = [c for c in df.columns if c != columns] if keep is None else keep
    return df.select(*keep, F.inline(F.col(columns)))


def figures(columns: str, cells: str = "cells", value=cell_number) -> Column:
    """array<struct<col_idx, period, value>>: the period columns ``columns`` with the values of a row's cells."""
    return F.transform(
        F.col(columns),
        lambda p: F.struct(
            p["col_idx"].alias("col_idx"), p["period"].alias("period"),
            value(F.get(F.col(cells), p["col_idx"])).alias("value"),
        ),
    )


def unpivot_values(
    df: DataFrame, columns: str, keep: list[str | Column], cells: str = "cells", value=cell_number
) -> DataFrame:
    """Unpivot period columns into (col_idx, period, value) rows.

    ``columns`` is array<struct<col_idx, period>>; each element gets the ``value`` of
    the cell at its col_idx before the array is exploded, so the exploded rows never
    carry the whole cell array (a row of a hundred cells would otherwise be copied
    into each of its hundred output rows).
    """
    kept = [k for k in keep if not (isinstance(k, str) and k in (cells, columns))]
    return df.select(*kept, F.inline(figures(columns, cells, value)))


def carry_forward(
    df: DataFrame,
    partition: list[str],
    order: list[str],
    value: str,
    out: str,
    block: Column,
    include_current: bool = True,
) -> DataFrame:
    """Give each row the last non-NULL ``value`` at or before it (strictly before
    when ``include_current`` is false) in ``order`` within ``partition``.

    A two-level prefix scan that never puts a whole partition in one task. ``block``
    must not decrease along ``order`` (for example ``floor(row_idx / 16384)`` or the
    day of a timestamp). Each block's last non-NULL value comes from a grouped
    ``max_by``; a window over the table of blocks (one row per block) carries it into
    later blocks; a window bounded by one block finishes the scan inside it.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    df = df.withColumn("_block", block)
    blocks = df.select(*partition, "_block").distinct()
    summary = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*partition, "_block")
        .agg(F.max_by(F.col(value), order_key).alias("_block_last"))
    )
    earlier = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        blocks.join(summary, [*partition, "_block"], "left")
        .withColumn("_carry", F.last("_block_last", ignorenulls=True).over(earlier))
        .select(*partition, "_block", "_carry")
    )
    upto = 0 if include_current else -1
    within = (
        Window.partitionBy(*partition, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    )
    filled = df.join(carry, [*partition, "_block"], "left").withColumn(
        out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry"))
    )
    return filled.drop("_block", "_carry")


def fill_down(df: DataFrame, partition: list[str], order: str, value: str, out: str, block_rows: int = 16384):
    """Blank cells inherit the nearest non-NULL value above them (by row number)."""
    block = F.floor(F.col(order) / F.lit(block_rows)).cast("long")
    return carry_forward(df, partition, [order], value, out, block)


def number_runs(df: DataFrame, partition: list[str], order: list[str], value: str, out: str, block: Column) -> DataFrame:
    """Number the unbroken runs of equal ``value`` within ``partition`` from 1, in ``order``.

    Works in blocks, as ``carry_forward`` does: the value before each row tells where a run
    starts, starts are counted by block, and each block adds the counts of those before it.
    """
    df = df.withColumn("_value", F.struct(F.col(value)))
    df = carry_forward(df, partition, order, "_value", "_before", block, include_current=False)
    starts = F.when(F.col("_before").eqNullSafe(F.col("_value")), 0).otherwise(1)
    df = df.withColumns({"_start": starts, "_block": block})
    earlier = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*partition, "_block").agg(F.sum("_start").alias("_starts"))
    offsets = offsets.select(*partition, "_block", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*partition, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = df.join(offsets, [*partition, "_block"]).withColumn(out, F.col("_offset") + F.sum("_start").over(within))
    return counted.drop("_value", "_before", "_start", "_block", "_offset")
