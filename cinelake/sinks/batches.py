"""Streaming results in tables that can only append, each micro-batch counted once.

A micro-batch whose write fails is written again, whole, and a store that only
appends then holds some of its rows twice. So every row carries the batch it
belongs to and the attempt that wrote it, and an attempt is entered in a table of
finished batches once all its rows are stored. Readers take the rows of one
finished attempt for each batch. Nothing is ever deleted or replaced, so folders
and relational tables work alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.sinks.jdbc import write_jdbc
from cinelake.sinks.tables import append_rows, new_version, read_all_rows

FINISHED = "finished_batches"
_FINISHED_SCHEMA = "table_name string, query string, batch long, attempt string"
_MARKS = "query string, batch long, attempt string"


@dataclass
class Store:
    """Named tables: ``append(rows, table)`` adds rows, ``read(table, schema)`` gives all of them."""

    append: Callable[[DataFrame, str], None]
    read: Callable[[str, StructType], DataFrame]


def folder_store(spark: SparkSession, warehouse: str) -> Store:
    """Parquet tables under ``warehouse``. Each write has a folder of its own, so queries may write to one table at once."""
    return Store(
        lambda rows, table: append_rows(rows, warehouse, table),
        lambda table, schema: read_all_rows(spark, warehouse, table, schema),
    )


def jdbc_store(spark: SparkSession, url: str, properties: dict[str, str]) -> Store:
    """Tables of the database at ``url``, which must exist with the columns ``query, batch, attempt`` besides their own."""
    return Store(
        lambda rows, table: write_jdbc(rows, url, table, properties),
        lambda table, schema: spark.read.jdbc(url, table, properties=properties).select(schema.names),
    )


def once_per_batch(store: Store, table: str, query: str, tries: int = 3) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that adds each micro-batch to ``table``, however often it is repeated.

    A write that fails is tried again, ``tries`` times in all, before the query ends with its error.
    The batch is computed once for all of them.

    ``query`` tells the batches of one query from those of others; its checkpoint
    folder serves well, since a query that starts anew there counts batches from 0.
    """

    def attempt_write(batch: DataFrame, batch_id: int) -> None:
        attempt = new_version()
        marks = {"query": F.lit(query), "batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
        store.append(batch.withColumns(marks), table)
        store.append(batch.sparkSession.createDataFrame([(table, query, batch_id, attempt)], _FINISHED_SCHEMA), FINISHED)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for left in reversed(range(tries)):
                try:
                    return attempt_write(batch, batch_id)
                except Exception:
                    if not left:
                        raise
        finally:
            batch.unpersist()

    return write


def read_once(store: Store, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` with every batch counted once; attempts that never finished don't show.

    ``schema`` may name the columns ``query, batch, attempt`` too.
    """
    finished = store.read(FINISHED, StructType.fromDDL(_FINISHED_SCHEMA)).where(F.col("table_name") == table)
    # The earliest finished attempt stays the one that counts when its batch is repeated.
    kept = finished.groupBy("query", "batch").agg(F.min("attempt").alias("attempt"))
    marked = StructType(schema.fields + [mark for mark in StructType.fromDDL(_MARKS).fields if mark.name not in schema.names])
    return store.read(table, marked).join(kept, ["query", "batch", "attempt"], "left_semi").select(schema.names)
