"""Ordinals over many partitions, due loads that advance, and the warehouse upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintager.operators.rank import global_ordinal
from vintager.plans import ingest, warehouse
from vintager.sinks import tables


def test_ordinals_lose_no_row_over_many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("n"), F.repeat(F.lit("wide "), 20).alias("text"))
        got = global_ordinal(rows, ["n"], "ordinal").toPandas().sort_values("ordinal")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got["ordinal"].tolist() == list(range(1, 200_001))
    assert got["n"].is_monotonic_increasing


def test_upsert_replaces_keeps_and_repeats(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def observations(*rows):
        given = [dict(source_dataset=s, topic="t", metric="m", geo_type="g", geo_code=c, period="2025", value=v) for s, c, v in rows]
        df = spark.createDataFrame(given)
        for name in set(warehouse.OBSERVATION_COLUMNS) - set(df.columns):
            df = df.withColumn(name, F.lit(None).cast("string"))
        return df

    current = observations(("jsa_labour", "1", 1.0), ("abs_cpi", "1", 5.0)).withColumn("loaded_at", F.lit(at))
    new = observations(("jsa_labour", "1", 2.0), ("jsa_labour", "2", 3.0))
    merged = warehouse.mirror_observations_from(current, new, at)
    again = warehouse.mirror_observations_from(merged, new, at)
    want = {("jsa_labour", "1", 2.0), ("jsa_labour", "2", 3.0), ("abs_cpi", "1", 5.0)}
    for result in (merged, again):
        assert {(r.source_dataset, r.geo_code, r.value) for r in result.collect()} == want


def test_older_extracts_are_brought_to_the_current_schema(spark):
    old = spark.createDataFrame([("1", "lga", "NSW", None), ("2", "sa2", None, "x")], "code string, geo_level string, state string, skill_level string")
    got = warehouse.align_fact_schema(old, "ivi")
    assert got.columns == ["code", "geo_type", "geo_area", "skill_level", "file_type", "index_type"]
    assert [tuple(r) for r in got.orderBy("code").collect()] == [("1", "lga", "NSW", "", "", ""), ("2", "sa2", None, "x", "", "")]
    assert warehouse.align_fact_schema(got, "ivi").columns == got.columns


def test_missing_file_types_follow_from_the_other_columns(spark):
    rows = [  # file type, skill level, code, index type, and the file type wanted
        ("kept", "1", "", "trend", "kept"), (None, "1", "", "three_month_average", "skill_level_state"),
        ("", "", "1111", "three_month_average", "anzsco4_state"), ("", "", "11", "trend", "anzsco2_state"),
        (None, "", "", "trend", ""), ("", "1", "11", "trend", "anzsco2_state"),
    ]
    facts = spark.createDataFrame(rows, "file_type string, skill_level string, anzsco_code string, index_type string, wanted string")
    assert all(r.file_type == r.wanted for r in warehouse.backfill_file_type_from(facts).collect())
