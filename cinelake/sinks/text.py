"""Writing events as comma-separated history text.

A NULL field (and an empty string) is written as an empty field; payloads in
shortest decimal form (80, 7.5); times as ``yyyy-MM-dd HH:mm:ss`` in UTC;
blanks inside fields are kept. Appends add new files and never rewrite
existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.records import format_payload, format_utc_time

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def history_text(events: DataFrame) -> DataFrame:
    """The five history columns rendered as text."""
    return events.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("movie_id").cast("string").alias("movie_id"),
        F.col("event_type"),
        format_payload(F.col("event_payload")).alias("event_payload"),
        format_utc_time(F.col("timestamp")).alias("timestamp"),
    )


def append_history_csv(events: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Append ``events`` to a history folder as new text files."""
    writer = history_text(events).write.mode("append").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(folder)
