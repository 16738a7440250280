"""Parquet tables in a folder, read with only the columns a job declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.schemas import EVENT_SCHEMA, FEED_RECORD_SCHEMA, MOVIE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a parquet table and give it ``schema``'s column order and types.

    The explicit select keeps column pruning: Catalyst narrows the scan to the
    columns a downstream plan uses.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event history table ``movie_events``."""
    return read_typed(spark, table_path(folder, "movie_events"), EVENT_SCHEMA)


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie catalogue table ``movies``."""
    return read_typed(spark, table_path(folder, "movies"), MOVIE_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message feed table ``event_feed``."""
    return read_typed(spark, table_path(folder, "event_feed"), FEED_RECORD_SCHEMA)


def read_stored_user_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-user average table as earlier runs left it."""
    from cinelake.schemas import USER_AVERAGES_TABLE_SCHEMA

    return read_typed(spark, table_path(folder, "stored_user_averages"), USER_AVERAGES_TABLE_SCHEMA)
