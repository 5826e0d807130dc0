"""Merging only the figures that matter gives what merging all of them gives, on invented series."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vintager.operators.merge import CELL_ORDER, FILE_ORDER, latest_by_key
from vintager.operators.reshape import unpivot
from vintager.operators.series import changed_figures, figure_versions, outer_figures
from vintager.plans import ivi, revisions

SCHEMA = (
    "anzsco_code string, geo_area string, skill_level string, index_type string, file_type string, anzsco_title string, "
    "geo_type string, fetch_id long, downloaded_at timestamp, sheet_idx int, row_idx int, "
    "figures array<struct<col_idx:int,period:string,value:double>>"
)


def _series(spark, releases, seed=5):
    """Four series; releases may drop, add, move, repeat or revise periods, and may hold a series twice."""
    rng, rows = random.Random(seed), []
    for fetch in range(releases):
        for row in range(6):
            months = [f"m{i}" for i in range(rng.choice([0, 0, 0, 1]), 4 + fetch // 3 + rng.choice([0, 0, 1]))]
            months += rng.choice([[], [], [], ["m2"]])
            cells = [(i, m, rng.choice([1.0, 1.0, 1.0, 2.0, None])) for i, m in enumerate(months)]
            rows.append((str(row % 4), "NSW", "", "", "", f"t{fetch}", "state", fetch, None, 0, row, cells))
    at = F.timestamp_seconds(F.floor(F.col("fetch_id") / 2) * 86_400)
    return spark.createDataFrame(rows, SCHEMA).withColumn("downloaded_at", at)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_outer_figures_merge_to_the_same_table(spark):
    series = _series(spark, 20)
    tables = [
        latest_by_key(f, ivi.KEY, FILE_ORDER + CELL_ORDER, [*ivi.LATEST_VALUES, "fetch_id"], {"first": "fetch_id"}, keep_order=True)
        for f in (unpivot(series, "figures"), outer_figures(series, ivi.SERIES))
    ]
    assert _rows(tables[0]) == _rows(tables[1])


def test_changed_figures_give_the_same_history(spark):
    series = _series(spark, 20)
    every, changed = unpivot(series, "figures"), changed_figures(series, ivi.SERIES)
    for history in (revisions.ivi_vintages_from, revisions.ivi_revisions_from):
        assert _rows(history(every)) == _rows(history(changed))


def test_releases_that_repeat_a_series_add_no_figures(spark):
    rows = [("1", "NSW", "", "", "", "t", "state", i, None, 0, 0, [(c, f"m{c}", 1.0) for c in range(50)]) for i in range(30)]
    series = spark.createDataFrame(rows, SCHEMA)
    assert outer_figures(series, ivi.SERIES).count() == 100  # of the first and the last release
    assert changed_figures(series, ivi.SERIES).count() == 50


def test_versions_of_series_are_those_of_their_single_figures(spark, capsys):
    series = _series(spark, 20)
    every, versions = unpivot(series, "figures"), figure_versions(series, ivi.SERIES)
    history = revisions.ivi_vintages_from(every)
    assert _rows(versions.select(*history.columns)) == _rows(history)
    assert _rows(revisions.revisions_of(versions)) == _rows(revisions.ivi_revisions_from(every))
    assert figure_versions(series.limit(0), ivi.SERIES).count() == 0
    capsys.readouterr()
    versions.explain()
    plan = capsys.readouterr().out
    # Rows of series are sorted, once; their single figures are not.
    assert plan.count("Sort [") == 1 and "Window" not in plan and plan.index("Generate") < plan.index("Sort [")
