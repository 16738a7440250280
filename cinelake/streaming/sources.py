"""Streaming sources of feed records and events.

Every source yields the feed's record columns ``record_partition,
record_offset, broker_ts, value``, so the same decoding and queries run on a
live topic or on landed record files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.records import decode_fields, with_decode_metrics
from cinelake.schemas import EVENT_SCHEMA, FEED_RECORD_SCHEMA


def kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``, optionally rate-limited.

    ``fail_on_data_loss=False`` continues past offsets the broker no longer
    has. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def record_file_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed records landed as parquet files in ``folder`` (files matching ``pattern``)."""
    reader = spark.readStream.schema(FEED_RECORD_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def event_file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """History events landed as parquet files in ``folder``, read as a stream."""
    stream = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", pattern).parquet(folder)
    return stream.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def decoded_stream(records: DataFrame) -> DataFrame:
    """Record keys, broker time and the five decoded event fields of each record."""
    decoded = records.select("record_partition", "record_offset", "broker_ts", *decode_fields(F.col("value")))
    return with_decode_metrics(decoded, "feed_stream_decode")


def keyed(events: DataFrame) -> DataFrame:
    """Events with a user and a movie."""
    return events.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def timed(events: DataFrame) -> DataFrame:
    """Events with a user, a movie and an event time (the rows event-time state accepts)."""
    return keyed(events).filter(F.col("timestamp").isNotNull())
