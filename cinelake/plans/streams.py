"""Streaming queries over the feed (and a history replay) as named queries over a table folder.

Each query streams the folder's ``event_feed`` records (or ``movie_events``
rows) through Structured Streaming until nothing more is available, with
its sink and checkpoint in a fresh folder under the shared checkpoint
folder, and returns the sink's committed rows. On a live topic the same
transformations run from :func:`cinelake.streaming.sources.kafka_feed_stream`
on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.enrich import enrich_movie_averages
from cinelake.plans.stream_job import STREAM_TABLES, read_stream_table, run_stream_job, snapshot
from cinelake.session import new_run_dir
from cinelake.sinks.tables import read_table, replace_table
from cinelake.sources.paths import is_folder, move_folder, partition_folders
from cinelake.sources.tables import read_events, read_movies
from cinelake.streaming import queries as sq
from cinelake.streaming.runner import await_all, read_files, run_to_files, start_each_batch, start_to_files
from cinelake.streaming.sources import decoded_stream, event_file_stream, record_file_stream, timed

FEED_TABLE = "event_feed.parquet"
# Rows of a replayed history that arrive together, and the files they are read from side by side.
REPLAY_ROWS = 8_000_000
SLICE_PARTS = 16


def _files_of(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table, which is one file or a folder of part files."""
    path = f"{folder}/{table}"
    return (path, "*.parquet") if is_folder(spark, path) else (folder, table)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's feed records as a stream, all in one trigger."""
    return record_file_stream(spark, *_files_of(spark, folder, FEED_TABLE))


def _run(spark: SparkSession, label: str, stream: DataFrame) -> DataFrame:
    run = new_run_dir(spark, label)
    run_to_files(stream, f"{run}/out", f"{run}/_checkpoint")
    return read_files(spark, f"{run}/out", stream.schema)


def _feed_events(spark: SparkSession, folder: str) -> DataFrame:
    return timed(decoded_stream(feed_records(spark, folder)))


def stream_user_second_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised per-second mean payload per user and event type."""
    return _run(spark, "user-seconds", sq.second_averages(_feed_events(spark, folder), "user_id"))


def stream_movie_second_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised per-second mean payload per movie and event type."""
    return _run(spark, "movie-seconds", sq.second_averages(_feed_events(spark, folder), "movie_id"))


def stream_movie_second_averages_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Finalised per-second movie averages with title, score and year."""
    averages = sq.second_averages(_feed_events(spark, folder), "movie_id")
    movies = snapshot(read_movies(spark, folder))
    return _run(spark, "movie-seconds-enriched", enrich_movie_averages(averages, movies, keep=("timestamp",)))


def stream_tumbling_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute rows and mean payload per movie and event type."""
    return _run(spark, "tumbling", sq.tumbling_movie_counts(_feed_events(spark, folder)))


def stream_sliding_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute moving rating average per movie, every minute."""
    return _run(spark, "sliding", sq.sliding_movie_ratings(_feed_events(spark, folder)))


def stream_hot_movie_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which a movie is watched over ten times as often as in the hour before."""
    watches = _feed_events(spark, folder)
    return _run(spark, "hot-movies", sq.hot_movie_alerts(watches, factor=10))


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing sessions per user from the feed."""
    return _run(spark, "sessions", sq.user_sessions(_feed_events(spark, folder)))


def stream_watch_then_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings joined to the same user's watches of the movie in the hour before."""
    return _run(spark, "watch-rate", sq.watch_then_rate(_feed_events(spark, folder)))


def stream_running_type_means(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the running count and mean payload per event type."""
    run = new_run_dir(spark, "type-means")
    means = sq.running_type_means(decoded_stream(feed_records(spark, folder)))

    replace_table(spark.createDataFrame([], means.schema), run, "type_means")

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, run, "type_means")

    await_all([start_each_batch(means, publish, f"{run}/_checkpoint", output_mode="complete")])
    return read_table(spark, run, "type_means")


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current rating of each movie by each user, from all ratings however late."""
    run = new_run_dir(spark, "latest-ratings")
    updates = sq.latest_rating_updates(_feed_events(spark, folder))
    spark.createDataFrame([], updates.schema).write.parquet(f"{run}/updates")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{run}/updates")

    await_all([start_each_batch(updates, append, f"{run}/_checkpoint", output_mode="update")])
    return sq.current_ratings(spark.read.schema(updates.schema).parquet(f"{run}/updates"))


def replay_in_time_order(events: DataFrame, run: str, slice_rows: int = REPLAY_ROWS) -> DataFrame:
    """Per-second user averages of stored ``events``, streamed in order of event time; work files go to the new folder ``run``.

    The history arrives in slices of about ``slice_rows`` rows, each only after all
    rows with earlier times: none comes too late, and the state holds the seconds of
    one slice, however long the history is.
    """
    spark = events.sparkSession
    waiting, landing = f"{run}/waiting", f"{run}/landing"
    events = timed(events)
    parts = SLICE_PARTS * max(1, round(events.count() / slice_rows))
    # Rows of one time share a part.
    by_time = events.repartitionByRange(parts, "timestamp").withColumn("slice", F.floor(F.spark_partition_id() / SLICE_PARTS))
    by_time.write.partitionBy("slice").parquet(waiting)
    slices = partition_folders(spark, waiting)
    if not slices:
        return sq.second_averages(events, "user_id")
    move_folder(spark, f"{waiting}/{slices[0]}", landing)
    averages = sq.second_averages(event_file_stream(spark, f"{landing}/*"), "user_id")
    query = start_to_files(averages, f"{run}/out", f"{run}/_checkpoint", processing_time="0 seconds")
    try:
        query.processAllAvailable()
        for name in slices[1:]:
            move_folder(spark, f"{waiting}/{name}", landing)
            query.processAllAvailable()
    finally:
        query.stop()
    return read_files(spark, f"{run}/out", averages.schema)


def history_stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The history replayed as a stream through the per-second user averages."""
    return replay_in_time_order(read_events(spark, folder), new_run_dir(spark, "history-replay"))


def topic_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every feed record from the earliest one, one source file per trigger at most."""
    records = record_file_stream(spark, *_files_of(spark, folder, FEED_TABLE), max_files_per_trigger=1)
    return _run(spark, "feed-ingest", records)


def _stream_table(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def build(spark: SparkSession, folder: str) -> DataFrame:
        warehouse = new_run_dir(spark, name)
        run_stream_job(spark, feed_records(spark, folder), read_movies(spark, folder), warehouse, (name,))
        return read_stream_table(spark, warehouse, name)

    build.__name__ = name
    build.__doc__ = f"Table {name} as the streaming job leaves it."
    return build


stream_enriched_events_table = _stream_table("alljoined_stream")
stream_user_averages_table = _stream_table("usergrouped_stream")
stream_movie_averages_table = _stream_table("moviegrouped_stream")


def stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole streaming job over the feed; row count of each table."""
    warehouse = new_run_dir(spark, "stream-job")
    return run_stream_job(spark, feed_records(spark, folder), read_movies(spark, folder), warehouse, tuple(STREAM_TABLES))
