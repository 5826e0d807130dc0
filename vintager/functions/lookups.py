"""Fixed lookup values of the published datasets, and helpers to use them as columns.

Small, constant tables are applied as map literals, so they need no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RLMI rating scale: label -> rating number, best (1) to worst (5).
RATING_SCALE = {"Strong": 1, "Above average": 2, "Average": 3, "Below average": 4, "Poor": 5}

# RLMI snapshot indicators, in sheet column order (columns 3 to 12).
RLMI_INDICATORS = [
    "working_age_employment_rate",
    "unemployment_rate",
    "prop_jobseeker_income_support",
    "prop_jobseeker_2plus_years",
    "job_vacancy_rate",
    "job_matching_efficiency_rate",
    "underemployment_rate",
    "vacancy_fill_rate",
    "annual_median_income_growth_rate",
    "skill_underutilisation_rate",
]

# Area codes used by the vacancy index -> (geo_code, geo_type, geo_name).
AREA_LOOKUP = {
    "AUST": ("AUS", "australia", "Australia"),
    "AUS": ("AUS", "australia", "Australia"),
    "NSW": ("NSW", "state", "New South Wales"),
    "VIC": ("VIC", "state", "Victoria"),
    "QLD": ("QLD", "state", "Queensland"),
    "SA": ("SA", "state", "South Australia"),
    "WA": ("WA", "state", "Western Australia"),
    "TAS": ("TAS", "state", "Tasmania"),
    "NT": ("NT", "state", "Northern Territory"),
    "ACT": ("ACT", "state", "Australian Capital Territory"),
}

# Major occupation groups (one-digit ANZSCO codes 1-8) -> warehouse metric.
MAJOR_OCCUPATION_METRICS = {
    "1": "labour_vac_managers",
    "2": "labour_vac_professionals",
    "3": "labour_vac_technicians_trades",
    "4": "labour_vac_community_personal",
    "5": "labour_vac_clerical_admin",
    "6": "labour_vac_sales",
    "7": "labour_vac_machinery_drivers",
    "8": "labour_vac_labourers",
}

# Small-area measures -> (warehouse metric, unit).
SALM_METRICS = {
    "unemployment_rate": ("labour_salm_unemployment_rate", "percent"),
    "unemployed_persons": ("labour_salm_unemployed_persons", "persons"),
    "labour_force": ("labour_salm_labour_force", "persons"),
}

# Projection measures -> (warehouse metric, unit).
PROJECTION_METRICS = {
    "employment_level": ("labour_proj_employment_level", "persons_thousands"),
    "growth_rate_5yr": ("labour_proj_growth_rate_5yr", "percent"),
    "growth_rate_10yr": ("labour_proj_growth_rate_10yr", "percent"),
    "employment_share": ("labour_proj_employment_share", "share"),
}

# Regional indicator measures -> (warehouse metric, unit).
RLMI_METRICS = {
    "unemployment_rate": ("labour_rlmi_unemployment_rate", "percent"),
    "underemployment_rate": ("labour_rlmi_underemployment_rate", "percent"),
    "job_vacancy_rate": ("labour_rlmi_job_vacancy_rate", "percent"),
    "skill_underutilisation_rate": ("labour_rlmi_skill_underutil", "percent"),
    "working_age_employment_rate": ("labour_rlmi_wae_rate", "percent"),
    "overall_rating": ("labour_rlmi_overall_rating", "rating"),
}

# Seeded geography rows: state codes 1-8 and their abbreviations.
STATE_SEED = [
    ("1", "NSW"), ("2", "VIC"), ("3", "QLD"), ("4", "SA"),
    ("5", "WA"), ("6", "TAS"), ("7", "NT"), ("8", "ACT"),
]

# Publisher short names by site.
PUBLISHERS = {"jsa": "JSA", "dewr": "DEWR"}

# Parser key by filename prefix; the first matching prefix wins.
PARSER_PREFIXES = [
    ("employment_projections", "projections"),
    ("internet_vacancies", "ivi"),
    ("salm", "salm"),
    ("tnv_data", "total_vacancies"),
    ("labour_market_ratings", "rlmi"),
    ("national_industry_trend", "labour_force_trending"),
    ("national_occupation_trend", "labour_force_trending"),
    ("state_industry_trend", "labour_force_trending"),
    ("state_occupation_trend", "labour_force_trending"),
]

# The six fact datasets, with their current-table names.
FACT_TABLES = {
    "salm": "salm_latest",
    "ivi": "ivi_latest",
    "projections": "projections_latest",
    "total_vacancies": "tnv_latest",
    "rlmi": "rlmi_latest",
    "labour_force_trending": "lft_latest",
}


def map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column) -> Column:
    """Value for ``key`` in a constant mapping, NULL when absent."""
    return F.try_element_at(map_literal(mapping), key)


def rating_number(label: Column) -> Column:
    """'Strong' -> 1 ... 'Poor' -> 5 (case-sensitive); NULL for any other text."""
    return lookup(RATING_SCALE, label)


def rating_label(number: Column) -> Column:
    """1 -> 'Strong' ... 5 -> 'Poor'; '' for any other number."""
    by_number = {v: k for k, v in RATING_SCALE.items()}
    return F.coalesce(lookup(by_number, number), F.lit(""))
