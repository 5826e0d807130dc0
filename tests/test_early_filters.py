"""Queries about some series leave the cells of other sheets unread, on invented sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintager.plans import notes, ratios, warehouse

CELLS = "array<struct<text:string,num:double,ts:timestamp_ntz>>"
PATH = "landing/internet_vacancies_anzsco2_occupations_states.xlsx"


def _cells(*values):
    return [(v, None, None) if isinstance(v, str) else (None, v, None) for v in values]


@pytest.fixture
def tables(spark):
    """One made-up workbook whose trend sheet cannot be read: its cells raise an error."""
    sheet = [_cells("Level", "Code", "Title", "State", "Mar 2024"), _cells(1.0, "1", "Managers", "NSW", 5.0)]
    rows = [
        (PATH, PATH[8:], at, name, i, 5, cells)
        for at, name in enumerate(["Seasonally Adjusted", "Trend"]) for i, cells in enumerate(sheet)
    ]
    rows = spark.createDataFrame(
        rows, f"path string, filename string, sheet_idx int, sheet_name string, row_idx int, n_cols int, cells {CELLS}"
    ).withColumn("cells", F.when(F.col("sheet_name") == "Trend", F.raise_error(F.lit("read"))).otherwise(F.col("cells")))
    ledger = spark.createDataFrame(
        [(PATH, 1, "ivi", PATH[8:], dt.datetime(2024, 4, 1))],
        "path string, fetch_id long, dataset string, filename string, downloaded_at timestamp",
    )
    return rows, ledger


def test_observations_come_from_their_sheets_alone(tables):
    (row,) = warehouse.conform_ivi_from(*tables).collect()
    assert (row.geo_code, row.period, float(row.value)) == ("NSW", "2024-03", 5.0)


def test_ratios_compare_tables_of_their_sheets_alone(tables):
    (row,) = ratios.compared_tables(*tables)[0].collect()
    assert (row.anzsco_code, row.geo_area, row.period, row.value) == ("1", "NSW", "Mar 2024", 5.0)


def test_areas_are_named_without_a_current_table(spark, tables, capsys):
    warehouse.geography_dimension_from(spark, *tables).explain()
    assert "lag(" not in capsys.readouterr().out


def test_notes_are_looked_for_in_their_sheets_alone(tables, capsys):
    notes.dataset_notes_from(*tables).explain()
    read = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line and "cells" in line]
    assert read and all("IN (contents,notes)" in line for line in read)
