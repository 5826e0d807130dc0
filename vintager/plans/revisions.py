"""How published vacancy figures changed from release to release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintager.operators.merge import CELL_ORDER, FILE_ORDER
from vintager.operators.series import figure_versions
from vintager.plans import ivi
from vintager.sources import store


def published_figures_from(facts: DataFrame) -> DataFrame:
    """The one figure that each file gives for a series and month: that of its last row."""
    return facts.groupBy(*ivi.KEY, *FILE_ORDER).agg(F.max_by("value", F.struct(*CELL_ORDER)).alias("value"))


def _summed_up(months: DataFrame) -> DataFrame:
    return months.groupBy(*ivi.SERIES).agg(
        F.count(F.lit(1)).alias("n_periods"), F.count_if("revised").alias("n_revised"), F.max("revision").alias("max_revision")
    )


def ivi_revisions_from(facts: DataFrame) -> DataFrame:
    """Per series, how many months have a figure, how many were revised, and the largest revision.

    A month's versions are summed up by their first, last, least and greatest figure, which tasks
    combine before the shuffle.
    """
    figures = published_figures_from(facts).filter(F.col("value").isNotNull())
    order = F.struct(*FILE_ORDER)
    months = figures.groupBy(*ivi.KEY).agg(
        (F.min("value") != F.max("value")).alias("revised"),
        F.abs(F.max_by("value", order) - F.min_by("value", order)).alias("revision"),
    )
    return _summed_up(months)


def ivi_vintages_from(facts: DataFrame) -> DataFrame:
    """Every figure a series and month ever had, numbered, with the time span in which it was current."""
    # A key has one row for each release that holds it.
    history = Window.partitionBy(*ivi.KEY).orderBy(*FILE_ORDER)
    before = F.lag(F.struct("value")).over(history)
    figures = published_figures_from(facts).withColumn("same", before.isNotNull() & before["value"].eqNullSafe(F.col("value")))
    changes = figures.filter(~F.col("same"))
    return changes.select(
        *ivi.KEY, F.row_number().over(history).alias("version_no"), "value", F.col("downloaded_at").alias("valid_from"),
        F.lead("downloaded_at").over(history).alias("valid_to"),
    )


def revisions_of(versions: DataFrame) -> DataFrame:
    """Per series, how many months have a figure, how many were revised, and the largest revision.

    ``versions`` has every figure that was ever current, so its months are summed up where they are
    before anything is shuffled.
    """
    months = versions.filter("value is not null").groupBy(*ivi.KEY).agg(
        (F.min("value") != F.max("value")).alias("revised"),
        F.abs(F.max_by("value", "version_no") - F.min_by("value", "version_no")).alias("revision"),
    )
    return _summed_up(months)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return figure_versions(ivi.ivi_series(store.sheet_rows(spark, root), store.file_ledger(spark, root)), ivi.SERIES)


def ivi_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far published vacancy figures were revised by later releases, per series."""
    return revisions_of(_versions(spark, root))


def ivi_vintages(spark: SparkSession, root: str) -> DataFrame:
    """The vacancy index as it was known at any time."""
    return _versions(spark, root).select(*ivi.KEY, "version_no", "value", "valid_from", "valid_to")
