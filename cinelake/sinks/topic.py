"""Publishing events to the message topic as keyless comma-separated UTF-8 records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.records import encode_value


def history_records(events: DataFrame) -> DataFrame:
    """One record per event: NULL key and the encoded value."""
    value = encode_value(
        F.col("user_id"), F.col("movie_id"), F.col("event_type"), F.col("event_payload"), F.col("timestamp")
    )
    return events.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write ``key, value`` records to ``topic`` (needs the Spark Kafka connector)."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def land_records(records: DataFrame, folder: str) -> None:
    """Append ``key, value`` records to a parquet folder that a record file stream can replay."""
    records.write.mode("append").parquet(folder)
