"""Dimensions, table maintenance and conformance into warehouse observations.

The four conformers turn current fact tables into rows of one observation table
(source_dataset 'jsa_labour', topic 'labour'); constant lookups are map literals,
so they need no join. When several facts map to one observation key, the one from
the latest revision wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.functions import classify as C
from vintager.functions.lookups import (
    AREA_LOOKUP,
    FACT_TABLES,
    MAJOR_OCCUPATION_METRICS,
    PROJECTION_METRICS,
    RLMI_METRICS,
    SALM_METRICS,
    STATE_SEED,
    lookup,
)
from vintager.functions.periods import period_end_date, period_to_month, period_to_quarter
from vintager.operators.merge import insert_if_absent
from vintager.operators.series import ROW_ORDER
from vintager.plans import ivi, lft, projections, rlmi, salm, tnv
from vintager.plans.common import rows_of_sheets
from vintager.sources import store

SOURCE_DATASET = "jsa_labour"
TOPIC = "labour"
OBSERVATION_KEY = ["source_dataset", "topic", "metric", "geo_type", "geo_code", "period"]
OBSERVATION_COLUMNS = [*OBSERVATION_KEY, "geo_name", "period_date", "value", "unit"]
VALUE_TYPE = "decimal(38,12)"


def to_decimal(value: Column) -> Column:
    """A number as decimal(38,12); NULL for NaN, infinities and overflow."""
    return F.when(~F.isnan(value), value.try_cast(VALUE_TYPE))


# Dimensions.


def occupation_titles(facts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The title of each non-empty occupation code in the latest file that holds it.

    ``title_order`` says where the title stands, the latest file first, then its first row.
    Titles of a ``current`` dimension take part, so files may be loaded in any order.
    """
    order = F.struct(
        (-F.unix_micros("downloaded_at")).alias("t"), (-F.col("fetch_id")).alias("f"), "sheet_idx", "row_idx"
    )
    titles = facts.filter(F.col("anzsco_code") != "").select("anzsco_code", "anzsco_title", order.alias("title_order"))
    if current is not None:
        titles = titles.unionByName(current.select(*titles.columns))
    return titles.groupBy("anzsco_code").agg(
        F.min_by("anzsco_title", "title_order").alias("anzsco_title"), F.min("title_order").alias("title_order")
    )


def occupation_levels(titles: DataFrame) -> DataFrame:
    """The occupation dimension: titles with the level and parent that each code implies."""
    code = F.col("anzsco_code")
    digits = code.rlike(r"^[0-9]+$")
    return titles.select(
        "anzsco_code",
        "anzsco_title",
        F.when(digits, F.length(code)).otherwise(F.lit(0)).cast("int").alias("anzsco_level"),
        F.when(digits, F.expr("substring(anzsco_code, 1, length(anzsco_code) - 1)")).otherwise(F.lit("")).alias(
            "parent_code"
        ),
        F.lit("").alias("skill_level"),
        "title_order",
    )


def geography_dimension_from(spark: SparkSession, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """The eight seeded state codes, then small-area codes; seeded rows are never replaced."""
    seeds = spark.createDataFrame(
        [(code, "state", abbr, abbr, "") for code, abbr in STATE_SEED],
        "geo_code string, geo_type string, geo_name string, state string, parent_geo_code string",
    )
    # The last row that has figures names an area, whatever they are: no current table is needed for that.
    areas = salm.salm_series(rows, ledger).groupBy("geo_code", "geo_type").agg(F.max_by("geo_name", F.struct(*ROW_ORDER)).alias("geo_name")).select(
        "geo_code", "geo_type", "geo_name", F.lit("").alias("state"), F.lit("").alias("parent_geo_code")
    )
    return insert_if_absent(seeds, areas, ["geo_code", "geo_type"])


# Table maintenance.


def dataset_counts_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Row count of each current fact table (0 when empty)."""
    tables = {
        "salm": salm.salm_latest_from(rows, ledger),
        "ivi": ivi.ivi_latest_from(rows, ledger),
        "projections": projections.projections_latest_from(rows, ledger),
        "total_vacancies": tnv.tnv_latest_from(rows, ledger),
        "rlmi": rlmi.rlmi_latest_from(rows, ledger),
        "labour_force_trending": lft.lft_latest_from(rows, ledger),
    }
    counts = None
    for name in FACT_TABLES:
        c = tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("dataset"), "n")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def backfill_file_type_from(facts: DataFrame) -> DataFrame:
    """Fill missing vacancy file types by the effective migration rule; others stay."""
    ft = F.col("file_type")
    missing = ft.isNull() | (ft == "")
    rule = (
        F.when((F.col("skill_level") != "") & (F.col("anzsco_code") == ""), F.lit("skill_level_state"))
        .when(F.col("index_type") == "three_month_average", F.lit("anzsco4_state"))
        .when(F.col("anzsco_code") != "", F.lit("anzsco2_state"))
        .otherwise(F.lit(""))
    )
    return facts.withColumn("file_type", F.when(missing, rule).otherwise(ft))


# Renamed columns of older extracts: old name -> current name.
RENAMED_COLUMNS = {"geo_level": "geo_type", "state": "geo_area"}
# Type columns added later, defaulted to '' in older extracts, per table.
TYPE_COLUMNS = {
    "ivi": ["file_type", "index_type", "skill_level"],
    "projections": ["dimension_type", "geo_type"],
    "total_vacancies": ["dimension_type", "geo_type", "parent_geo"],
    "salm": ["geo_type"],
    "rlmi": ["geo_type", "data_source"],
    "labour_force_trending": ["file_type", "geo_type"],
}


def align_fact_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring an older fact extract to the current schema: renames, then '' defaults."""
    renames = {old: new for old, new in RENAMED_COLUMNS.items() if old in df.columns and new not in df.columns}
    out = df.withColumnsRenamed(renames) if renames else df
    defaults = {c: F.lit("") for c in TYPE_COLUMNS.get(table, []) if c not in out.columns}
    out = out.withColumns(defaults) if defaults else out
    for c in TYPE_COLUMNS.get(table, []):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return out


# Conformance.


def _observations(df: DataFrame, metric: Column, unit: Column, geo_type: Column, geo_code: Column,
                  geo_name: Column, period: Column, value: Column, priority: Column | None = None) -> DataFrame:
    """Observation rows, with the revision order (led by ``priority``) kept for key collisions."""
    first = (priority if priority is not None else F.lit(0)).alias("priority")
    # The period is parsed once into its own column and the end date is derived from
    # that column: inlining the parse into every use would repeat it many times in
    # one generated method.
    obs = df.select(
        F.lit(SOURCE_DATASET).alias("source_dataset"),
        F.lit(TOPIC).alias("topic"),
        metric.alias("metric"),
        geo_type.alias("geo_type"),
        geo_code.alias("geo_code"),
        period.alias("period"),
        geo_name.alias("geo_name"),
        to_decimal(value).alias("value"),
        unit.alias("unit"),
        F.struct(first, F.col("_revision")).alias("_order"),
        *([F.col("file_type").alias("_tie")] if "file_type" in df.columns else [F.lit("").alias("_tie")]),
    ).filter(F.col("period").isNotNull() & F.col("metric").isNotNull())
    return obs.withColumn("period_date", period_end_date(F.col("period")))


def _one_per_key(obs: DataFrame) -> DataFrame:
    """Of rows sharing an observation key, keep the latest revision (ties: smaller file type)."""
    pick = F.row_number().over(Window.partitionBy(*OBSERVATION_KEY).orderBy(F.desc("_order"), F.asc("_tie")))
    return obs.withColumn("_n", pick).filter(F.col("_n") == 1).select(*OBSERVATION_COLUMNS)


def conform_salm_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    # Sheets of other series revise none of these, so their cells are left out before any shuffle.
    rows = rows_of_sheets(rows, C.salm_geo_type(F.col("sheet_name")) == "lga")
    ledger = ledger.filter(F.col("dataset") == "salm_smoothed")
    facts = salm.salm_latest_from(rows, ledger, keep_order=True).filter(
        F.col("smoothed") & (F.col("geo_type") == "lga") & F.col("value").isNotNull()
    )
    metric = lookup({k: v[0] for k, v in SALM_METRICS.items()}, F.col("measure"))
    unit = lookup({k: v[1] for k, v in SALM_METRICS.items()}, F.col("measure"))
    obs = _observations(facts, metric, unit, F.lit("lga"), F.col("geo_code"), F.col("geo_name"),
                        period_to_quarter(F.col("period")), F.col("value"))
    return _one_per_key(obs)


def conform_ivi_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    # As above, sheets of other indexes are left out early.
    rows = rows_of_sheets(rows, C.ivi_index_type(F.col("sheet_name")) == "seasonally_adjusted")
    facts = ivi.ivi_latest_from(rows, ledger, keep_order=True).filter(
        (F.col("index_type") == "seasonally_adjusted")
        & F.col("value").isNotNull()
        & F.col("anzsco_code").isin(*MAJOR_OCCUPATION_METRICS)
        & F.col("geo_area").isin(*AREA_LOOKUP)
    )
    area = F.col("geo_area")
    obs = _observations(
        facts,
        lookup(MAJOR_OCCUPATION_METRICS, F.col("anzsco_code")),
        F.lit("vacancies"),
        lookup({k: v[1] for k, v in AREA_LOOKUP.items()}, area),
        lookup({k: v[0] for k, v in AREA_LOOKUP.items()}, area),
        lookup({k: v[2] for k, v in AREA_LOOKUP.items()}, area),
        period_to_month(F.col("period")),
        F.col("value"),
    )
    return _one_per_key(obs)


def conform_projections_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """State employment projections by projection year; the latest base year wins a key."""
    facts = projections.projections_latest_from(rows, ledger, keep_order=True).filter(
        (F.col("dimension_type") == "state_territory")
        & F.col("value").isNotNull()
        & F.col("measure").isin(*PROJECTION_METRICS)
        & F.col("geo_area").isin(*AREA_LOOKUP)
    )
    area = F.col("geo_area")
    obs = _observations(
        facts,
        lookup({k: v[0] for k, v in PROJECTION_METRICS.items()}, F.col("measure")),
        lookup({k: v[1] for k, v in PROJECTION_METRICS.items()}, F.col("measure")),
        lookup({k: v[1] for k, v in AREA_LOOKUP.items()}, area),
        lookup({k: v[0] for k, v in AREA_LOOKUP.items()}, area),
        lookup({k: v[2] for k, v in AREA_LOOKUP.items()}, area),
        F.col("projection_year").cast("string"),
        F.col("value"),
        priority=F.col("base_year"),
    )
    return _one_per_key(obs)


def conform_rlmi_from(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    facts = rlmi.rlmi_latest_from(rows, ledger, keep_order=True).filter(F.col("measure").isin(*RLMI_METRICS))
    value = F.coalesce(F.col("value"), F.col("rating_value").cast("double"))
    facts = facts.withColumn("_value", value).filter(F.col("_value").isNotNull())
    obs = _observations(
        facts,
        lookup({k: v[0] for k, v in RLMI_METRICS.items()}, F.col("measure")),
        lookup({k: v[1] for k, v in RLMI_METRICS.items()}, F.col("measure")),
        F.lit("sa4"),
        F.col("sa4_code"),
        F.col("sa4_name"),
        period_to_month(F.col("period")),
        F.col("_value"),
    )
    return _one_per_key(obs)


def mirror_observations_from(current: DataFrame, conformed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Next warehouse table: conformed rows upserted on the observation key, other rows kept."""
    missing = [c for c in OBSERVATION_KEY if c not in current.columns]
    if missing:
        raise ValueError(f"warehouse table lacks key columns {missing}; refusing to upsert")
    batch = conformed.select(*OBSERVATION_COLUMNS).withColumn("loaded_at", F.lit(as_of).cast("timestamp"))
    both = current.select(*batch.columns, F.lit(0).alias("_new")).unionByName(batch.withColumn("_new", F.lit(1)))
    rest = [c for c in batch.columns if c not in OBSERVATION_KEY]
    # One grouped pick, so the conformed rows are computed once.
    newest = both.groupBy(*OBSERVATION_KEY).agg(F.max_by(F.struct(*rest), "_new").alias("row"))
    return newest.select(*OBSERVATION_KEY, "row.*").select(*batch.columns)


def conformed_observations(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    return (
        conform_salm_from(rows, ledger)
        .unionByName(conform_ivi_from(rows, ledger))
        .unionByName(conform_projections_from(rows, ledger))
        .unionByName(conform_rlmi_from(rows, ledger))
    )


# Jobs over a store directory.

MIRROR_AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, root: str):
    return store.sheet_rows(spark, root), store.file_ledger(spark, root)


def occupation_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per occupation code: title from the latest file holding it, level and parent from the code."""
    return occupation_levels(occupation_titles(ivi.ivi_fact_rows(*_inputs(spark, root)))).drop("title_order")


def geography_dimension(spark: SparkSession, root: str) -> DataFrame:
    return geography_dimension_from(spark, *_inputs(spark, root))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset_counts_from(*_inputs(spark, root))


def conform_salm(spark: SparkSession, root: str) -> DataFrame:
    return conform_salm_from(*_inputs(spark, root))


def conform_ivi(spark: SparkSession, root: str) -> DataFrame:
    return conform_ivi_from(*_inputs(spark, root))


def conform_projections(spark: SparkSession, root: str) -> DataFrame:
    return conform_projections_from(*_inputs(spark, root))


def conform_rlmi(spark: SparkSession, root: str) -> DataFrame:
    return conform_rlmi_from(*_inputs(spark, root))


def mirror_observations(spark: SparkSession, root: str, as_of: dt.datetime = MIRROR_AS_OF) -> DataFrame:
    """The warehouse table after upserting this store's conformed labour observations."""
    return mirror_observations_from(store.warehouse_obs(spark, root), conformed_observations(*_inputs(spark, root)),
                                    as_of)
