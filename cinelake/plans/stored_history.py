"""The stored event history as it lives from day to day: it grows by the feed's events, and users can be erased.

The history is a table of the warehouse that each run adds a version to. After
every change the batch job runs over the whole of it. A run that stops midway
can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.clean import clean_events
from cinelake.operators.feed import decode_feed
from cinelake.operators.joins import sized_broadcast
from cinelake.plans.batch_job import BATCH_TABLES, run_batch_job
from cinelake.schemas import EVENT_SCHEMA
from cinelake.session import new_run_dir
from cinelake.sinks.tables import append_rows, read_all_rows, read_table, remove_superseded, rewrite_rows
from cinelake.sources.tables import read_events, read_feed, read_movies

HISTORY_TABLE = "movie_events"


def stored_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """All events of the stored history."""
    return read_all_rows(spark, warehouse, HISTORY_TABLE, EVENT_SCHEMA)


def without_empty_types(events: DataFrame) -> DataFrame:
    """``events`` with an empty event type as NULL, which text history cannot tell apart."""
    return events.withColumn("event_type", F.nullif("event_type", F.lit("")))


def new_feed_events(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct event of ``feed`` that equals no row of ``history`` in all five fields, NULLs being equal.

    Only the part of the history in the feed's own time span is read for it, and
    the match runs on all five fields, so one popular movie makes no large group.
    """
    decoded = decode_feed(feed.where(F.col("value").isNotNull()), keep=())
    typed = decoded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])
    found = without_empty_types(typed).distinct()
    micros = F.unix_micros("timestamp")
    first, last = (F.timestamp_micros(F.lit(x).cast("long")) for x in found.agg(F.min(micros), F.max(micros)).first())
    in_span = F.col("timestamp").isNull() | F.col("timestamp").between(first, last)
    known = history.where(in_span).select(*[F.col(name).alias(f"known_{name}") for name in EVENT_SCHEMA.names])
    equal = [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in EVENT_SCHEMA.names]
    return found.join(known, equal, "left_anti")


def refresh_history(spark: SparkSession, warehouse: str, feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the feed's new events to the stored history, each once, and run the batch job over all of it.

    Returns the row count of each batch table. Running it again with the same
    feed adds nothing and leaves the same tables.
    """
    append_rows(new_feed_events(feed, stored_history(spark, warehouse)), warehouse, HISTORY_TABLE)
    return run_batch_job(spark, stored_history(spark, warehouse), movies, warehouse)


def erase_users(spark: SparkSession, warehouse: str, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase the users of ``users`` (``user_id``) from the stored history and from all that was computed from it.

    The history is rewritten without them, keeping rows that have no user, and the
    batch job runs over what is left, so type means and movie averages are as if
    they had never existed. Returns ``table_name, rows_before, rows_after``, and the
    folders of earlier runs that still hold their events: those must be deleted by
    whoever runs the jobs. Older content written by this process is gone already.
    Copies that jobs keep in ``spark.checkpoint.dir`` go with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    tables = (HISTORY_TABLE, *BATCH_TABLES)

    def sizes() -> dict[str, int]:
        stored = {name: read_table(spark, warehouse, name) for name in BATCH_TABLES} | {HISTORY_TABLE: stored_history(spark, warehouse)}
        return {name: stored[name].count() for name in tables}

    before = sizes()
    erased = sized_broadcast(users.select("user_id").distinct())
    rewrite_rows(stored_history(spark, warehouse).join(erased, "user_id", "left_anti").select(EVENT_SCHEMA.names), warehouse, HISTORY_TABLE)
    run_batch_job(spark, stored_history(spark, warehouse), movies, warehouse)
    left = [path for name in tables for path in remove_superseded(spark, warehouse, name, grows=name == HISTORY_TABLE)]
    after = sizes()
    report = [(name, before[name], after[name]) for name in tables]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long"), left


def nightly_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history, add the feed's events to it, and return every movie's averages over the longer history."""
    warehouse = new_run_dir(spark, "nightly")
    append_rows(without_empty_types(read_events(spark, folder)), warehouse, HISTORY_TABLE)
    refresh_history(spark, warehouse, read_feed(spark, folder), read_movies(spark, folder))
    clean = clean_events(stored_history(spark, warehouse))
    return clean.groupBy("movie_id", "event_type").agg(F.count("*").alias("events"), F.avg("event_payload").alias("avg_payload"))


def erase_requested_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history with its batch results, then erase user 1 and every hundredth; row counts before and after."""
    warehouse = new_run_dir(spark, "erase")
    events, movies = read_events(spark, folder), read_movies(spark, folder)
    append_rows(events, warehouse, HISTORY_TABLE)
    run_batch_job(spark, events, movies, warehouse)
    return erase_users(spark, warehouse, events.where("user_id = 1 or user_id % 100 = 0"), movies)[0]
