"""Streaming queries against brute-force pandas answers over the decoded feed."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.plans import streams
from cinelake.schemas import EVENT_SCHEMA, FEED_RECORD_SCHEMA
from cinelake.session import new_run_dir
from cinelake.sinks.batches import Store, folder_store, once_per_batch, read_once
from cinelake.sources.tables import read_events
from tests.conftest import rows_of, spark_rows
from tests.feed_rules import decoded_feed

DELAY = datetime.timedelta(seconds=20)


def _timed(folder):
    d = decoded_feed(folder)
    return d[d.user_id.notna() & d.movie_id.notna() & d.timestamp.notna()].copy()


def _mean(series):
    s = series.dropna()
    return float(s.mean()) if len(s) else None


def _second_averages(rows, key):
    w = rows.timestamp.max() - DELAY
    out = []
    for (k, t, ts), g in rows.groupby([key, "event_type", "timestamp"], dropna=False):
        if ts <= w:
            out.append((k, t, ts, _mean(g.event_payload)))
    return rows_of(pd.DataFrame(out, columns=range(4)))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_user_second_averages(spark, folder):
    got = spark_rows(streams.stream_user_second_averages(spark, folder))
    assert got == _second_averages(_timed(folder), "user_id")


def test_movie_second_averages(spark, folder):
    got = spark_rows(streams.stream_movie_second_averages(spark, folder))
    assert got == _second_averages(_timed(folder), "movie_id")


def test_tumbling_counts(spark, folder):
    rows = _timed(folder)
    w = rows.timestamp.max() - DELAY
    rows["start"] = rows.timestamp.dt.floor("min")
    out = []
    for (m, t, s), g in rows.groupby(["movie_id", "event_type", "start"], dropna=False):
        end = s + datetime.timedelta(minutes=1)
        if end <= w:
            out.append((m, t, s, end, len(g), _mean(g.event_payload)))
    assert spark_rows(streams.stream_tumbling_movie_counts(spark, folder)) == rows_of(pd.DataFrame(out))


def test_sliding_ratings(spark, folder):
    rows = _timed(folder)
    rows = rows[rows.event_type == "rate"]
    assert spark_rows(streams.stream_sliding_movie_ratings(spark, folder)) == _sliding_ratings(rows)


def _sliding_ratings(rows):
    """Windows of the ratings ``rows``; their own latest time sets the watermark."""
    w = rows.timestamp.max() - DELAY
    expanded = []
    for m, ts, p in zip(rows.movie_id, rows.timestamp, rows.event_payload):
        base = ts.floor("min")
        for k in range(10):
            expanded.append((m, base - datetime.timedelta(minutes=k), p))
    e = pd.DataFrame(expanded, columns=["m", "s", "p"])
    out = []
    for (m, s), g in e.groupby(["m", "s"]):
        end = s + datetime.timedelta(minutes=10)
        if end <= w:
            out.append((m, s, end, int(g.p.notna().sum()), _mean(g.p)))
    return rows_of(pd.DataFrame(out))


def test_watches_after_the_last_rating_close_no_window(spark, folder):
    """Made-up records: an hour of watches follows the last rating, whose own window must stay open."""
    at = lambda minute: datetime.datetime(2024, 3, 28, 12, minute)
    rows = [(1, "rate", at(0)), (1, "rate", at(12)), (2, "watch", at(59))]
    values = [f"7,{movie},{kind},5,{time:%Y-%m-%d %H:%M:%S}".encode() for movie, kind, time in rows]
    records = [(0, i, time, value) for i, ((_, _, time), value) in enumerate(zip(rows, values))]
    run = new_run_dir(spark, "late-watches")
    spark.createDataFrame(records, FEED_RECORD_SCHEMA).coalesce(1).write.parquet(f"{run}/event_feed.parquet")
    want = _sliding_ratings(pd.DataFrame([(m, t, 5) for m, kind, t in rows if kind == "rate"], columns=["movie_id", "timestamp", "event_payload"]))
    assert spark_rows(streams.stream_sliding_movie_ratings(spark, run)) == want


def test_hot_movies(spark, folder):
    rows = _timed(folder)
    rows = rows[rows.event_type == "watch"]
    w, minute = rows.timestamp.max() - DELAY, datetime.timedelta(minutes=1)
    counts = rows.groupby(["movie_id", rows.timestamp.dt.floor("min")]).size().to_dict()
    out, equal = [], 0
    for (movie, start), n in counts.items():
        before = sum(counts.get((movie, start - k * minute), 0) for k in range(1, 61))
        equal += 60 * n == 10 * before
        if start + minute <= w and 60 * n > 10 * before:
            out.append((movie, start, n, before / 60))
    assert equal, "some minute must be exactly as busy as the limit"
    assert spark_rows(streams.stream_hot_movie_alerts(spark, folder)) == rows_of(pd.DataFrame(out))


def test_store_counts_each_batch_once(spark):
    """Torn, repeated and parallel writes of batches, as a store that only appends keeps them."""
    schema = StructType.fromDDL("n long")
    store = folder_store(spark, new_run_dir(spark, "store"))
    fails = [True, True]

    def append(rows, table):
        store.append(rows.limit(2) if fails else rows, table)
        if fails:
            fails.pop()
            raise ConnectionError("made-up failure")

    assert read_once(store, "numbers", schema).count() == 0
    batch = spark.createDataFrame([(1,), (1,), (2,)], schema)
    once_per_batch(Store(append, store.read), "numbers", "first")(batch, 0)
    for query, batch_id in (("first", 0), ("first", 1), ("second", 0), ("second", 0)):
        once_per_batch(store, "numbers", query)(batch, batch_id)
    once_per_batch(store, "others", "first")(batch, 0)
    counts = read_once(store, "numbers", StructType.fromDDL("n long, query string, batch long")).groupBy("query", "batch").count()
    assert sorted(tuple(r) for r in counts.collect()) == [("first", 0, 3), ("first", 1, 3), ("second", 0, 3)]
    fails += [True] * 3
    with pytest.raises(ConnectionError):
        once_per_batch(Store(append, store.read), "numbers", "first")(batch, 9)
    assert read_once(store, "numbers", schema).count() == 9


def test_a_batch_written_again_is_computed_once(spark):
    store, computed = folder_store(spark, new_run_dir(spark, "store")), spark.sparkContext.accumulator(0)
    fails = [True, True]

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def append(rows, table):
        store.append(rows, table)
        if fails:
            fails.pop()
            raise ConnectionError("made-up failure")

    once_per_batch(Store(append, store.read), "numbers", "first")(spark.range(40).mapInArrow(count, "id long"), 0)
    assert read_once(store, "numbers", StructType.fromDDL("id long")).count() == 40
    assert computed.value == 40


def test_user_sessions(spark, folder):
    rows = _timed(folder)
    w = rows.timestamp.max() - DELAY
    gap = datetime.timedelta(minutes=30)
    out = []
    for u, g in rows.groupby("user_id"):
        times = sorted(g.timestamp)
        start, last, n = times[0], times[0], 0
        for t in times:
            if t - last >= gap:
                if last + gap <= w:
                    out.append((u, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        if last + gap <= w:
            out.append((u, start, last + gap, n))
    assert spark_rows(streams.stream_user_sessions(spark, folder)) == rows_of(pd.DataFrame(out))


def test_running_type_means(spark, folder):
    d = decoded_feed(folder)
    out = [(t, len(g), _mean(g.event_payload)) for t, g in d.groupby("event_type", dropna=False)]
    assert spark_rows(streams.stream_running_type_means(spark, folder)) == rows_of(pd.DataFrame(out))


def test_latest_ratings(spark, folder):
    rows = _timed(folder)
    rows = rows[(rows.event_type == "rate") & rows.event_payload.notna()]
    rows = rows.sort_values(["timestamp", "broker_ts", "record_partition", "record_offset"])
    last = rows.groupby(["user_id", "movie_id"]).tail(1)
    expected = pd.DataFrame({"u": last.user_id, "m": last.movie_id, "r": last.event_payload, "t": last.timestamp})
    assert spark_rows(streams.stream_latest_ratings(spark, folder)) == rows_of(expected)


def test_watch_then_rate(spark, folder):
    rows = _timed(folder)
    watches = rows[rows.event_type == "watch"]
    rates = rows[rows.event_type == "rate"]
    pairs = watches.merge(rates, on=["user_id", "movie_id"], suffixes=("_w", "_r"))
    pairs = pairs[(pairs.timestamp_r >= pairs.timestamp_w) & (pairs.timestamp_r <= pairs.timestamp_w + datetime.timedelta(hours=1))]
    expected = pairs[["user_id", "movie_id", "timestamp_w", "event_payload_w", "timestamp_r", "event_payload_r"]]
    assert spark_rows(streams.stream_watch_then_rate(spark, folder)) == rows_of(expected)


def test_history_replay(spark, folder):
    e = pd.read_parquet(f"{folder}/movie_events.parquet")
    e = e[e.user_id.notna() & e.movie_id.notna() & e.timestamp.notna()].copy()
    e["timestamp"] = e.timestamp.dt.tz_convert("UTC").dt.tz_localize(None)
    assert spark_rows(streams.history_stream_replay(spark, folder)) == _second_averages(e, "user_id")


def test_a_history_replayed_in_slices_keeps_every_second(spark, folder):
    events = read_events(spark, folder)
    run = new_run_dir(spark, "replay-slices")
    found = streams.replay_in_time_order(events.orderBy(F.desc("timestamp")), run, slice_rows=events.count() // 5)
    assert spark_rows(found) == spark_rows(streams.history_stream_replay(spark, folder))
    triggers = spark.read.text(f"{run}/_checkpoint/offsets").select(F.input_file_name()).distinct().count()
    assert triggers >= 5


def test_a_history_without_timed_events_replays_to_no_rows(spark):
    events = spark.createDataFrame([(1, 2, "rate", 5.0, None)], EVENT_SCHEMA)
    assert streams.replay_in_time_order(events, new_run_dir(spark, "replay-none")).count() == 0


def test_stream_tables_and_job(spark, folder):
    users = spark_rows(streams.stream_user_averages_table(spark, folder))
    expected_users = [(u, t, None if a is None else round(a), ts) for u, t, ts, a in _second_averages(_timed(folder), "user_id")]
    # Python's round() is half-to-even, like the stored integer.
    assert users == rows_of(pd.DataFrame(expected_users))
    enriched = streams.stream_enriched_events_table(spark, folder)
    d = decoded_feed(folder)
    keyed = d[d.user_id.notna() & d.movie_id.notna()]
    movies = pd.read_parquet(f"{folder}/movies.parquet")
    assert enriched.count() == len(keyed.merge(movies, left_on="movie_id", right_on="id"))
    counts = {r.table_name: r.row_count for r in streams.stream_job(spark, folder).collect()}
    assert counts["usergrouped_stream"] == len(users)
    assert counts["alljoined_stream"] == enriched.count()
    assert counts["moviegrouped_stream"] == streams.stream_movie_averages_table(spark, folder).count()


def test_stream_retry_dedupe_keeps_one_record_per_value(spark, folder):
    from cinelake.session import new_run_dir
    from cinelake.streaming.queries import drop_retries
    from cinelake.streaming.runner import read_files, run_to_files

    run = new_run_dir(spark, "retries")
    stream = drop_retries(streams.feed_records(spark, folder))
    run_to_files(stream, f"{run}/out", f"{run}/ck")
    got = read_files(spark, f"{run}/out", stream.schema).toPandas()
    raw = pd.read_parquet(f"{folder}/event_feed.parquet")
    assert got.value.map(bytes).is_unique
    assert set(got.value.map(bytes)) == set(raw.value.dropna().map(bytes))


def test_watch_then_rate_bucket_edges(spark):
    from cinelake.streaming.queries import watch_then_rate

    # Made-up watches and ratings straddling hour buckets and the one-hour limit.
    base = datetime.datetime(2024, 1, 1)

    def sec(seconds):
        return base + datetime.timedelta(seconds=seconds)

    rows = [
        (1, 7, "watch", 50, sec(3599)), (1, 7, "rate", 8, sec(7199)), (1, 7, "rate", 9, sec(7200)),
        (1, 7, "watch", 60, sec(0)), (1, 7, "rate", 5, sec(3600)), (1, 7, "rate", 4, sec(0)),
        (2, 7, "watch", 10, sec(100)), (2, 7, "watch", 10, sec(100)), (2, 7, "rate", 3, sec(3700)),
    ]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, event_type string, event_payload int, timestamp timestamp")
    got = sorted(tuple(r) for r in watch_then_rate(df).collect())
    want = sorted(
        (w[0], w[1], w[4], w[3], r[4], r[3])
        for w in rows if w[2] == "watch"
        for r in rows if r[2] == "rate" and r[:2] == w[:2] and w[4] <= r[4] <= w[4] + datetime.timedelta(hours=1)
    )
    assert got == want
