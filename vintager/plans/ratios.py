"""Advertised vacancies against the labour force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.functions import classify as C
from vintager.functions.lookups import AREA_LOOKUP, lookup
from vintager.plans import ivi, lft
from vintager.plans.common import rows_of_sheets
from vintager.sources import store

AREA_CODES = {area: code for area, (code, _, _) in AREA_LOOKUP.items()}
STATE_CODES = {name: code for code, kind, name in AREA_LOOKUP.values() if kind == "state"}
SERIES = ["anzsco_code", "geo_code", "period"]


def vacancy_ratios_from(vacancies: DataFrame, trends: DataFrame) -> DataFrame:
    """Vacancies, labour force and their ratio wherever both current tables have a figure.

    ``vacancies`` and ``trends`` are the current vacancy-index and labour-force tables. The index is
    monthly and the labour force quarterly, so one month of each quarter remains. Where the index
    gives Australia under both of its codes, AUST counts.
    """
    advertised = (
        vacancies.filter("file_type = 'anzsco2_state' AND index_type = 'seasonally_adjusted' AND value IS NOT NULL")
        .select("anzsco_code", lookup(AREA_CODES, F.col("geo_area")).alias("geo_code"), "period", "geo_area", "value")
        .filter("geo_code IS NOT NULL").groupBy(*SERIES)
        .agg(F.max_by("value", F.col("geo_area") == "AUST").alias("vacancies"))
    )
    area = F.when(F.col("file_type") == "national_occupation", "AUS").otherwise(lookup(STATE_CODES, F.col("geo_area")))
    employed = (
        trends.filter("file_type IN ('national_occupation', 'state_occupation') AND value IS NOT NULL")
        .select(F.col("code").alias("anzsco_code"), area.alias("geo_code"), "period", F.col("value").alias("labour_force"))
    )
    ratio = F.when(F.col("labour_force") != 0, F.col("vacancies") / F.col("labour_force"))
    return advertised.join(employed, SERIES).select(*SERIES, "vacancies", "labour_force", ratio.alias("ratio"))


def compared_tables(rows: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current vacancy-index and labour-force tables, with the series that are compared.

    Files and sheets of other series revise none of these, so they are left out before any shuffle.
    """
    name = F.col("filename")
    indexed = rows_of_sheets(rows, C.ivi_index_type(F.col("sheet_name")) == "seasonally_adjusted")
    vacancies = ivi.ivi_latest_from(indexed, ledger.filter(C.ivi_file_type(name) == "anzsco2_state"))
    trends = lft.lft_latest_from(rows, ledger.filter(C.lft_file_type(name).isin("national_occupation", "state_occupation")))
    return vacancies, trends


def vacancy_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Advertised vacancies against the labour force by occupation, state and quarter."""
    return vacancy_ratios_from(*compared_tables(store.sheet_rows(spark, root), store.file_ledger(spark, root)))
