"""Starting streaming queries with durable checkpoints, and reading their sinks.

Each query keeps its own checkpoint (offsets, state, commits) in the shared
folder, so a restarted query resumes where it stopped and a lost executor
only repeats uncommitted work. The parquet file sink records committed files
in its ``_spark_metadata`` log, so a replayed micro-batch never shows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query appending to a parquet folder.

    With ``processing_time`` the query runs on that trigger until stopped;
    without it, it processes everything available (including the trailing
    batch that emits groups the watermark has passed) and stops.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler(batch, batch_id)``."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def run_to_files(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available into a parquet folder and return when done."""
    await_all([start_to_files(df, path, checkpoint, output_mode)])


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Committed rows of a parquet sink folder."""
    return spark.read.schema(schema).parquet(path)


def await_any(queries: list[StreamingQuery]) -> None:
    """Block until any of ``queries`` ends, then stop the others (the job ends with its first query).

    Other queries of the session, running or ended, make no difference.
    """
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    await_all(queries)
