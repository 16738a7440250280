"""The comma-separated event history.

Files have a header line and the five columns ``user_id, movie_id,
event_type, event_payload, timestamp``; the declared schema binds them by
position and is never inferred. A field that does not parse becomes NULL and
its row is kept (permissive mode); blanks inside fields are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cinelake.functions.records import TIME_FORMAT
from cinelake.schemas import EVENT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "mode": "PERMISSIVE",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read history text files (a file, folder or glob) with the declared schema; times are UTC."""
    return spark.read.schema(EVENT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def history_csv_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New history files landing in ``landing``, read as a stream, each file once.

    The source remembers every file path it has read in its checkpoint; the
    long ``maxFileAge`` keeps that memory from being aged out, so a file that
    is touched or copied back under the same name is not read again.
    """
    reader: DataStreamReader = spark.readStream.schema(EVENT_SCHEMA).options(**CSV_OPTIONS).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing)
