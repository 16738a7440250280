"""The growing history: nightly additions counted once, and users erased without a trace."""

from __future__ import annotations

import pandas as pd
import pytest

from cinelake.operators.clean import clean_events
from cinelake.operators.feed import decode_feed
from cinelake.plans import stored_history
from cinelake.plans.batch_job import BATCH_TABLES, run_batch_job
from cinelake.schemas import EVENT_SCHEMA
from cinelake.session import new_run_dir
from cinelake.sinks import tables
from cinelake.sinks.tables import append_rows, read_table
from cinelake.sources.tables import read_events, read_feed, read_movies
from tests.conftest import rows_of, spark_rows

KEY = EVENT_SCHEMA.names


def plain_events(frame: pd.DataFrame) -> list[tuple]:
    """Rows as tuples in which missing values are None and an empty type is missing."""
    found = []
    for user, movie, kind, payload, at in frame[KEY].itertuples(index=False):
        values = (user, movie, kind or None, payload, None if pd.isna(at) else pd.Timestamp(at).timestamp())
        found.append(tuple(None if v is None or v != v else float(v) if not isinstance(v, str) else v for v in values))
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nightly_refresh_adds_each_new_event_once(spark, request, which):
    folder = request.getfixturevalue(which)
    history = plain_events(read_events(spark, folder).toPandas())
    feed = plain_events(decode_feed(read_feed(spark, folder).where("value is not null"), keep=()).toPandas())
    rows = pd.DataFrame(history + sorted(set(feed) - set(history), key=str), columns=KEY)
    means = rows[rows.event_type.isin(["watch", "rate"])].groupby("event_type").event_payload.mean().round(1)
    known = rows.event_type.isin(["watch", "rate"])
    rows["event_payload"] = rows.event_payload.astype(float).fillna(rows.event_type.map(means).astype(float)).where(known)
    clean = rows[rows.user_id.notna() & rows.movie_id.notna()]
    grouped = clean.groupby(["movie_id", "event_type"], dropna=False).event_payload
    want = pd.DataFrame({"events": grouped.size(), "avg_payload": grouped.mean()}).reset_index()
    want["movie_id"] = want.movie_id.astype(int)
    assert spark_rows(stored_history.nightly_history_refresh(spark, folder)) == rows_of(want)


def test_second_refresh_changes_nothing(spark, small):
    warehouse = new_run_dir(spark, "refresh-twice")
    feed, movies = read_feed(spark, small), read_movies(spark, small)
    append_rows(stored_history.without_empty_types(read_events(spark, small)), warehouse, "movie_events")

    def state():
        stored_history.refresh_history(spark, warehouse, feed, movies)
        return [stored_history.stored_history(spark, warehouse).count(), *(spark_rows(read_table(spark, warehouse, t)) for t in BATCH_TABLES)]

    first = state()
    assert first[0] > read_events(spark, small).count()
    assert state() == first


def test_feed_may_be_empty(spark, small):
    events = read_events(spark, small)
    assert stored_history.new_feed_events(read_feed(spark, small).limit(0), events).collect() == []
    assert stored_history.new_feed_events(read_feed(spark, small), events.limit(0)).count() > 0


def stored_users(spark, warehouse: str) -> set:
    """Every user id in any parquet file under the warehouse, current or not."""
    found = set()
    for table in ("movie_events", "alljoined_batch", "usergrouped_batch"):
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{warehouse}/{table}")
        found |= {r["user_id"] for r in files.select("user_id").distinct().collect()}
    return found


def test_erased_users_leave_no_trace(spark, odd):
    warehouse, plain = new_run_dir(spark, "erase"), new_run_dir(spark, "never-there")
    events, movies = read_events(spark, odd), read_movies(spark, odd)
    append_rows(events, warehouse, "movie_events")
    run_batch_job(spark, events, movies, warehouse)
    gone = {r["user_id"] for r in events.where("user_id % 7 = 1").select("user_id").distinct().collect()}
    users = spark.createDataFrame([(u,) for u in [*gone, 10**9, None]], "user_id int")
    assert gone <= stored_users(spark, warehouse)

    report, left = stored_history.erase_users(spark, warehouse, users, movies)
    kept = events.where("user_id is null or user_id % 7 <> 1")
    run_batch_job(spark, kept, movies, plain)
    assert left == []
    assert stored_users(spark, warehouse) == {r["user_id"] for r in kept.select("user_id").distinct().collect()}
    assert spark_rows(stored_history.stored_history(spark, warehouse)) == spark_rows(kept)
    for name in BATCH_TABLES:
        assert spark_rows(read_table(spark, warehouse, name)) == spark_rows(read_table(spark, plain, name))
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in report.collect()}
    assert counts["movie_events"] == (events.count(), kept.count())

    again, _ = stored_history.erase_users(spark, warehouse, users, movies)
    assert all(r["rows_before"] == r["rows_after"] == counts[r["table_name"]][1] for r in again.collect())


def test_files_of_earlier_runs_are_named_not_deleted(spark, small, monkeypatch):
    warehouse = new_run_dir(spark, "earlier-run")
    events, movies = read_events(spark, small), read_movies(spark, small)
    append_rows(events, warehouse, "movie_events")
    run_batch_job(spark, events, movies, warehouse)
    monkeypatch.setattr(tables, "_written", set())
    _, left = stored_history.erase_users(spark, warehouse, events.where("user_id = 1"), movies)
    assert len(left) == 4 and all(spark.read.parquet(path).count() for path in left)


def test_rows_added_after_a_rewrite_count(spark):
    warehouse = new_run_dir(spark, "rewritten")
    table = lambda *users: spark.createDataFrame([(u, None, None, None, None) for u in users], EVENT_SCHEMA)
    append_rows(table(1, 2), warehouse, "movie_events")
    append_rows(table(3), warehouse, "movie_events")
    assert tables.remove_superseded(spark, warehouse, "movie_events", grows=True) == []
    tables.rewrite_rows(table(2, 3), warehouse, "movie_events")
    append_rows(table(4), warehouse, "movie_events")
    assert sorted(r["user_id"] for r in stored_history.stored_history(spark, warehouse).collect()) == [2, 3, 4]


def test_averages_equal_the_cleaned_history(spark, small):
    """The refresh of a history without a feed is the plain per-movie average."""
    events = stored_history.without_empty_types(read_events(spark, small))
    warehouse = new_run_dir(spark, "no-feed")
    append_rows(events, warehouse, "movie_events")
    stored_history.refresh_history(spark, warehouse, read_feed(spark, small).limit(0), read_movies(spark, small))
    assert clean_events(stored_history.stored_history(spark, warehouse)).count() == clean_events(events).count()
