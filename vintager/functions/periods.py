"""Period labels: 'Mon YYYY' parsing, quarter and month codes, period end dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintager.functions.cells import strip

# English month abbreviations and their numbers, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Full English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Months that close a quarter, and the quarter they close.
QUARTER_END_MONTHS = {"Mar": 1, "Jun": 2, "Sep": 3, "Dec": 4}


def _month_map(names: list[str]) -> Column:
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def _tokens(period: Column) -> tuple[Column, Column, Column]:
    """Month word, year text and whether the label is exactly two tokens."""
    parts = F.split(strip(period), r"(?U)\s+")
    two = F.size(parts) == 2
    return F.get(parts, 0), F.get(parts, 1), two


def period_to_quarter(period: Column) -> Column:
    """'Sep 2025' -> '2025-Q3'; NULL unless the month (case-sensitive prefix) ends a quarter."""
    word, year, two = _tokens(period)
    prefix = F.substring(word, 1, 3)
    quarter = F.try_element_at(
        F.create_map(*[x for k, v in QUARTER_END_MONTHS.items() for x in (F.lit(k), F.lit(v))]), prefix
    )
    ok = two & year.rlike(r"^[0-9]+$") & quarter.isNotNull()
    return F.when(ok, F.concat(year, F.lit("-Q"), quarter.cast("string")))


def period_to_month(period: Column) -> Column:
    """'Jun 2024' or 'June 2024' -> '2024-06'; NULL for anything else ('Sept 2024' included)."""
    word, year, two = _tokens(period)
    month = F.coalesce(F.try_element_at(_month_map(MONTHS), word), F.try_element_at(_month_map(MONTH_NAMES), word))
    ok = two & year.rlike(r"^[0-9]+$") & month.isNotNull()
    return F.when(ok, F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0")))


def period_end_date(period: Column) -> Column:
    """Last day of a 'YYYY-Qn' quarter or 'YYYY-MM' month; a bare 'YYYY' is 30 June."""
    quarter = F.regexp_extract(period, r"^([0-9]{4})-Q([1-4])$", 0) != F.lit("")
    month = F.regexp_extract(period, r"^([0-9]{4})-(0[1-9]|1[0-2])$", 0) != F.lit("")
    year = F.regexp_extract(period, r"^([0-9]{4})$", 0) != F.lit("")
    y = F.substring(period, 1, 4).cast("int")
    q_month = F.regexp_extract(period, r"Q([1-4])$", 1).cast("int") * 3
    m = F.regexp_extract(period, r"-([0-9]{2})$", 1).cast("int")
    return (
        F.when(quarter, F.last_day(F.make_date(y, q_month, F.lit(1))))
        .when(month, F.last_day(F.make_date(y, m, F.lit(1))))
        .when(year, F.make_date(y, F.lit(6), F.lit(30)))
    )


def period_sort_date(period: Column) -> Column:
    """First day of a 'Mon YYYY' label, for ordering periods by time rather than text."""
    code = period_to_month(period)
    return F.when(code.isNotNull(), F.to_date(F.concat(code, F.lit("-01"))))


def month_start(text: Column) -> Column:
    """First day of a month written as name and year, in full or three letters and any case; NULL for other texts."""
    plain = F.regexp_replace(strip(text), r"(?U)\s+", " ")
    day = F.when(plain.rlike(r"^[A-Za-z]+ [0-9]{4}$"), F.concat(F.lit("1 "), plain))
    return F.coalesce(F.try_to_date(day, "d MMMM yyyy"), F.try_to_date(day, "d MMM yyyy"))
