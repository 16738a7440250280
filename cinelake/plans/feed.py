"""Batch reports over the raw message feed as named queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import feed as ops
from cinelake.session import new_run_dir
from cinelake.sinks.tables import read_table, replace_table
from cinelake.sources.tables import read_events, read_feed


def decode_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed record's five typed event fields."""
    return ops.decode_feed(read_feed(spark, folder))


def feed_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return ops.feed_offset_gaps(read_feed(spark, folder))


def feed_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition record counts, offset range, missing offsets and event-time lag."""
    return ops.feed_partition_lag(read_feed(spark, folder))


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """The feed without producer retries: first record of each distinct value."""
    return ops.first_record_per_value(read_feed(spark, folder))


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Side table of feed events at or behind the 20-second watermark of the records before them."""
    warehouse = new_run_dir(spark, "late-events")
    replace_table(ops.late_feed_events(read_feed(spark, folder)), warehouse, "late_events")
    return read_table(spark, warehouse, "late_events")


def feed_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events that the event history does not hold, evidence of appends still missing or lost."""
    return ops.feed_events_missing_from_history(read_feed(spark, folder), read_events(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that cannot be used (no value, or user, movie or time undecodable) and why."""
    return ops.feed_quarantine(read_feed(spark, folder))
