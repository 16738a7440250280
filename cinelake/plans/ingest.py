"""Loading history text files: whole-folder reads, appends, and exactly-once incremental ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.feed import decode_feed
from cinelake.schemas import EVENT_SCHEMA
from cinelake.sinks.text import append_history_csv
from cinelake.sources.text import history_csv_stream, read_history_csv
from cinelake.streaming.runner import read_files, start_to_files


def append_feed_to_history(feed: DataFrame, history_folder: str) -> None:
    """Append every decoded feed record with a value to the history folder as new text files."""
    decoded = decode_feed(feed.filter(F.col("value").isNotNull()), keep=())
    append_history_csv(decoded, history_folder)


def start_history_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Load files landing in ``landing`` into the event table at ``table``, each file exactly once.

    The file source's checkpoint records which files were read and the
    table's commit log records which batches were written, so a stopped
    ingest resumes without loss or repeats.
    """
    stream = history_csv_stream(spark, landing, max_files_per_trigger)
    return start_to_files(stream, table, checkpoint, processing_time=processing_time)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of an ingested event table."""
    return read_files(spark, table, EVENT_SCHEMA)


__all__ = ["append_feed_to_history", "read_event_table", "read_history_csv", "start_history_ingest"]
