"""Classification of files and sheets by name, as column expressions.

Matching is on lower-cased text and the first rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintager.functions.cells import strip
from vintager.functions.lookups import PARSER_PREFIXES


def _first(rules: list[tuple[Column, object]], default: object = "") -> Column:
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def decoded_name(filename: Column) -> Column:
    """Filename percent-decoded ('+' kept), spaces turned into '_', lower-cased."""
    decoded = F.coalesce(F.try_url_decode(F.replace(filename, F.lit("+"), F.lit("%2B"))), filename)
    return F.lower(F.replace(decoded, F.lit(" "), F.lit("_")))


def parser_key(filename: Column) -> Column:
    """The loader a filename is admitted to, by its first matching prefix; '' when none."""
    name = decoded_name(filename)
    return _first([(name.startswith(prefix), key) for prefix, key in PARSER_PREFIXES])


def ivi_file_type(filename: Column) -> Column:
    """Vacancy-index file family from the filename; '' when unknown."""
    n = F.lower(filename)
    has = n.contains
    rules = [
        (has("anzsco4") & has("remoteness"), "anzsco4_remoteness"),
        (has("anzsco4"), "anzsco4_state"),
        (has("skill_level") & has("remoteness"), "skill_level_remoteness"),
        (has("skill_level") & has("gccsa"), "skill_level_gccsa"),
        (has("skill_level") & has("region"), "skill_level_region"),
        (has("skill_level"), "skill_level_state"),
        (has("anzsco2") & has("gccsa"), "anzsco2_gccsa"),
        (has("anzsco2") & has("region"), "anzsco2_region"),
        (has("anzsco2"), "anzsco2_state"),
    ]
    return _first(rules)


def ivi_geo_type(file_type: Column) -> Column:
    """Geography of a vacancy-index file family."""
    return _first(
        [
            (file_type.isin("anzsco4_state", "anzsco2_state", "skill_level_state"), "state"),
            (file_type.isin("anzsco4_remoteness", "skill_level_remoteness"), "remoteness"),
            (file_type.isin("anzsco2_gccsa", "skill_level_gccsa"), "gccsa"),
            (file_type == "skill_level_region", "region"),
            (file_type == "anzsco2_region", "ivi_region"),
        ]
    )


# Names of the vacancy-index sheets whose index type is the name itself.
IVI_SHEET_NAMES = [
    "seasonally adjusted", "seasonally adjusted index", "trend", "trend index", "averaged", "indexed",
    "jsa remoteness", "jsa northern australia",
]


def ivi_index_type(sheet_name: Column) -> Column:
    """Index type of a vacancy-index sheet; '' for notes, concordance and unknown sheets."""
    name = F.lower(strip(sheet_name))
    average = F.replace(name, F.lit(" "), F.lit("")).contains("4digit3monthaverage")
    own_name = F.replace(name, F.lit(" "), F.lit("_"))
    return F.when(name.isin(IVI_SHEET_NAMES), own_name).when(average, F.lit("three_month_average")).otherwise(F.lit(""))


def salm_geo_type(name: Column) -> Column:
    n = F.lower(name)
    return _first([(n.contains("sa2"), "sa2"), (n.contains("lga"), "lga")])


def salm_measure(name: Column) -> Column:
    """Measure of a small-area sheet from its name; '' when not recognised.

    Unemployment alone means persons if it stands after the geography, as in 'SA2 unemployment'.
    """
    words = F.split(F.lower(name), "[^a-z0-9_]+")
    phrase = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    area = F.greatest(F.array_position(words, "sa2"), F.array_position(words, "lga")).cast("int")
    later = F.slice(words, F.greatest(area, F.lit(1)), F.size(words))
    jobless = F.array(F.lit("unemployment"), F.lit("unemployed"))
    persons = phrase.contains(" unemployed person") | ((area > 0) & F.arrays_overlap(later, jobless))
    return (
        F.when(phrase.contains("unemployment rate"), F.lit("unemployment_rate"))
        .when(phrase.contains("labour force"), F.lit("labour_force"))
        .when(persons, F.lit("unemployed_persons"))
        .otherwise(F.lit(""))
    )


def salm_smoothed(name: Column) -> Column:
    return ~F.lower(name).contains("unsmoothed")


def salm_item_measure(item: Column) -> Column:
    """Measure of an unsmoothed data item; '' for items that are not loaded."""
    n = F.lower(item)
    return _first(
        [
            (n.contains("unemployment rate"), "unemployment_rate"),
            (n.contains("unemployment (persons)"), "unemployed_persons"),
            (n.contains("labour force (persons)"), "labour_force"),
        ]
    )


def lft_file_type(filename: Column) -> Column:
    n = F.lower(filename)
    kinds = ["national_industry", "national_occupation", "state_industry", "state_occupation"]
    return _first([(n.contains(k), k) for k in kinds])


def lft_geo_type(file_type: Column) -> Column:
    return _first([(file_type.startswith("national_"), "national"), (file_type.startswith("state_"), "state")])


def projection_table(sheet_name: Column) -> Column:
    """'table_1' ... 'table_6' for projection sheets (trimmed, spaces as '_'); '' otherwise."""
    n = F.lower(F.replace(strip(sheet_name), F.lit(" "), F.lit("_")))
    return _first([(n.startswith(f"table_{i}"), f"table_{i}") for i in range(1, 7)])
