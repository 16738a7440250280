"""Data-quality reports and the quarantine split as named queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import quality
from cinelake.operators.catalogue import repair_catalogue
from cinelake.session import new_run_dir
from cinelake.sinks.tables import read_table, replace_table
from cinelake.sources.tables import read_events, read_movies


def unknown_movie_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose movie id has no catalogue row, per movie id."""
    return quality.unknown_movie_events(read_events(spark, folder), read_movies(spark, folder))


def movies_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids that no event refers to."""
    return quality.movies_without_events(read_events(spark, folder), read_movies(spark, folder))


def catalogue_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids stored more than once."""
    return quality.catalogue_duplicate_ids(read_movies(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """History rows repeated with all five fields equal."""
    return quality.duplicate_event_report(read_events(spark, folder))


def event_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each quality check."""
    return quality.event_quality_profile(read_events(spark, folder), read_movies(spark, folder))


def split_quarantine(classified: DataFrame, warehouse: str) -> None:
    """Write valid rows to ``valid_events`` and rejected rows, with reasons, to ``quarantined_events``."""
    replace_table(classified.filter(F.col("reason").isNull()).drop("reason"), warehouse, "valid_events")
    replace_table(classified.filter(F.col("reason").isNotNull()), warehouse, "quarantined_events")


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history into valid and quarantined tables; every row with its reason (NULL if valid)."""
    warehouse = new_run_dir(spark, "quarantine")
    split_quarantine(quality.classify_events(read_events(spark, folder), read_movies(spark, folder)), warehouse)
    valid = read_table(spark, warehouse, "valid_events").withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(read_table(spark, warehouse, "quarantined_events"))


def repaired_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with one row per movie id and one spelling per language."""
    return repair_catalogue(read_movies(spark, folder))
