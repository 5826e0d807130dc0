"""Column expressions over spreadsheet cells.

A cell is ``struct<text string, num double, ts timestamp_ntz>``: a text cell sets
``text``, a numeric cell ``num``, a date cell ``ts``; a blank cell has all three
NULL. Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware strip: Spark's trim() only removes ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Placeholders publishers print in place of an identifier.
MISSING_IDENTIFIERS = ("", "-", "..")


def strip(s: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and no-break spaces."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def cell(cells: Column | str, idx: int | Column) -> Column:
    """The cell at a 0-based position; NULL past the end of the row."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    index = idx if isinstance(idx, Column) else F.lit(idx)
    return F.get(cells, index)


def number_text(num: Column) -> Column:
    """A number as text: whole numbers without '.0' (1111.0 -> '1111')."""
    whole = (num == F.floor(num)) & (F.abs(num) < F.lit(1e15))
    return F.when(F.isnan(num), F.lit(None).cast("string")).when(
        whole, num.cast("long").cast("string")
    ).otherwise(num.cast("string"))


def integer_text(num: Column) -> Column:
    """The integer part of a number as text (101.7 -> '101')."""
    return F.when(~F.isnan(num) & (F.abs(num) < F.lit(1e18)), num.cast("long").cast("string"))


def cell_text(c: Column) -> Column:
    """Stripped text of a cell; numbers print without '.0'; NULL for a blank cell."""
    return F.coalesce(
        strip(c["text"]),
        number_text(c["num"]),
        F.date_format(c["ts"], "yyyy-MM-dd HH:mm:ss"),
    )


def cell_code(c: Column) -> Column:
    """Text of a code cell: numbers truncate to their integer part; '' when blank."""
    return F.coalesce(strip(c["text"]), integer_text(c["num"]), F.date_format(c["ts"], "yyyy-MM-dd"), F.lit(""))


def cell_text_or_empty(c: Column) -> Column:
    return F.coalesce(cell_text(c), F.lit(""))


def cell_number(c: Column) -> Column:
    """The numeric value of a cell, NULL for text, dates, blanks and NaN."""
    num = c["num"]
    return F.when(~F.isnan(num), num)


def cell_int(c: Column) -> Column:
    """Integer part of a numeric cell, NULL otherwise."""
    num = cell_number(c)
    return F.when(F.abs(num) < F.lit(2.0**31), num.cast("int"))


def is_blank(c: Column) -> Column:
    """True for a cell with no value, or with text that is only whitespace."""
    return F.coalesce(cell_text(c), F.lit("")) == F.lit("")


def non_blank_count(cells: Column | str) -> Column:
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.size(F.filter(cells, lambda c: ~is_blank(c)))


def has_non_blank(cells: Column | str) -> Column:
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.exists(cells, lambda c: ~is_blank(c))


def identifier(c: Column, missing: tuple[str, ...] = MISSING_IDENTIFIERS) -> Column:
    """An identifier cell as text: stripped, '' for blanks, placeholders and 'nan'.

    '.' is deliberately not a placeholder for identifiers: it is a valid code.
    """
    # One regular expression over one reference to the cell text: the text
    # expression is large, and repeating it per test bloats generated code.
    alternatives = "|".join(re.escape(m) for m in missing if m) + "|(?i:nan)"
    return F.coalesce(F.regexp_replace(cell_text(c), f"^(?:{alternatives})$", ""), F.lit(""))


def format_period(c: Column) -> Column:
    """A period header: a date becomes 'Mon YYYY', any other value its stripped text."""
    return F.coalesce(F.date_format(c["ts"], "MMM yyyy"), cell_text(c), F.lit(""))


def strip_footnote_marker(s: Column) -> Column:
    """Remove trailing footnote digits from a label, then strip ('Total 1' -> 'Total')."""
    return strip(F.regexp_replace(s, r"[0-9]+$", ""))
