"""Tables stored as several files, half-finished writes and the numbers that once tripped queries."""

import os

import pytest
from pyspark.sql import functions as F

from cinelake.functions.records import format_payload, parse_int
from cinelake.operators.ratings import score_vs_rating_correlation
from cinelake.plans import streams
from cinelake.session import new_run_dir
from cinelake.sinks.tables import read_table, replace_table
from tests.conftest import spark_rows

FEED_JOBS = [
    "stream_user_second_averages",
    "stream_movie_second_averages_enriched",
    "stream_user_sessions",
    "stream_running_type_means",
    "stream_latest_ratings",
    "stream_enriched_events_table",
    "topic_feed_ingest",
    "history_stream_replay",
]


@pytest.fixture(scope="module")
def parts(spark, small):
    folder = new_run_dir(spark, "parts")
    for name in os.listdir(small):
        if name.split(".")[0] in ("event_feed", "movie_events", "movies"):
            spark.read.parquet(f"{small}/{name}").repartition(4).write.parquet(f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job", FEED_JOBS)
def test_part_files_give_the_rows_of_one_file(spark, small, parts, job):
    run = getattr(streams, job)
    assert spark_rows(run(spark, parts)) == spark_rows(run(spark, small))


@pytest.mark.parametrize("job", ["stream_running_type_means", "stream_latest_ratings", "stream_user_sessions"])
def test_a_feed_without_records_gives_no_rows(spark, parts, job):
    folder = new_run_dir(spark, "quiet")
    spark.read.parquet(f"{parts}/event_feed.parquet").limit(0).write.parquet(f"{folder}/event_feed.parquet")
    assert getattr(streams, job)(spark, folder).count() == 0


def test_a_half_written_version_is_not_the_table(spark):
    warehouse = new_run_dir(spark, "halves")
    replace_table(spark.range(100), warehouse, "numbers")
    late = f"{warehouse}/numbers/version=99999999999999999999-late"
    spark.range(25).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(late)
    assert read_table(spark, warehouse, "numbers").count() == 100


@pytest.mark.parametrize("scores, ratings", [((7.1, 7.1, 7.1), (3, 4, 5)), ((6.0, 7.0, 8.0), (4, 4, 4))])
def test_correlation_is_null_without_variance(spark, scores, ratings):
    events = spark.createDataFrame([(1, i, "rate", float(r)) for i, r in enumerate(ratings)], "user_id int, movie_id int, event_type string, event_payload float")
    events = events.withColumn("timestamp", F.timestamp_seconds(F.lit(1_709_300_000))).repartition(3)
    movies = spark.createDataFrame([(i, s, "en") for i, s in enumerate(scores)], "id int, score float, language string").repartition(3)
    assert [tuple(r) for r in score_vs_rating_correlation(events, movies).collect()] == [("en", 3, None)]


def test_payloads_are_written_in_full(spark):
    rows = spark.createDataFrame([(80.0,), (7.5,), (1e7,), (5e-4,), (None,)], "payload float")
    written = [r[0] for r in rows.select(format_payload(F.col("payload"))).collect()]
    assert written == ["80", "7.5", "10000000", "0.0005", None]
    assert rows.where("payload = 1e7").select(parse_int(format_payload(F.col("payload")))).first()[0] == 10_000_000
