"""Quality reports and feed operators against SQL statements of their results and a plain-Python decoder."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest

from cinelake.plans import feed, quality, result_sql
from tests.conftest import assert_same_rows, duck, rows_of
from tests.feed_rules import py_decode

SQL_CASES = {
    "unknown_movie_events": quality.unknown_movie_events,
    "movies_without_events": quality.movies_without_events,
    "catalogue_duplicate_ids": quality.catalogue_duplicate_ids,
    "duplicate_event_report": quality.duplicate_event_report,
    "event_quality_profile": quality.event_quality_profile,
    "quarantine_bad_events": quality.quarantine_bad_events,
    "feed_offset_gaps": feed.feed_offset_gaps,
    "stream_dedupe_records": feed.stream_dedupe_records,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(SQL_CASES[name](spark, folder), duck(folder, result_sql(name)))


def _feed(folder):
    return pd.read_parquet(f"{folder}/event_feed.parquet")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _feed(folder)
    expected = pd.DataFrame(
        [(p, o, *py_decode(v)) for p, o, v in zip(raw.record_partition, raw.record_offset, raw.value)],
        columns=["record_partition", "record_offset", "user_id", "movie_id", "event_type", "event_payload", "timestamp"],
    )
    got = feed.decode_feed_records(spark, folder).toPandas()
    a, b = rows_of(got), rows_of(expected)
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    # Replacement of invalid bytes may differ in the number of U+FFFD characters; keys and numbers may not.
    assert all(x[:2] == y[:2] and x[3:] == y[3:] and "�" in (x[2] or "") for x, y in mismatches), mismatches[:3]


def test_decode_malformed_records(spark):
    # Made-up records covering each malformation the decoder must survive.
    lines = [
        b"1,2,rate,7,2024-01-01 00:00:01",
        b",,watch,,2024-01-01 00:00:01",
        b"x,2,rate,7,2024-01-01 00:00:01",
        b"1,2",
        b"1,2,,7,2024-01-01 00:00:01",
        b"1,2,rate,7,2024-01-01 00:00:01,extra",
        b"1,2,rate,7.5,2024-01-01 00:00:01",
        b"1,2,rate,7,never",
        b" 3 ,4, watch , 8 ,2024-01-01 00:00:01\r",
        b"1,2,rate,7,2024-02-30 00:00:01",
        b"1,2,rate,7,2024-01-01T00:00:01",
        b"99999999999,2,rate,7,2024-01-01 00:00:01",
        b"\xff\xfe,2,rate,7,2024-01-01 00:00:01",
        None,
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(lines)], "record_partition int, record_offset long, value binary")
    from cinelake.operators.feed import decode_feed

    got = {r.record_offset: tuple(r)[2:] for r in decode_feed(df).collect()}
    for i, v in enumerate(lines):
        assert got[i] == py_decode(v), (v, got[i])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_partition_lag_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _feed(folder)
    raw["ts"] = [py_decode(v)[4] for v in raw.value]
    broker = raw.broker_ts.dt.tz_convert("UTC").dt.tz_localize(None)
    raw["lag"] = (broker - pd.to_datetime(raw.ts)).dt.total_seconds()
    got = {r.record_partition: r for r in feed.feed_partition_lag(spark, folder).collect()}
    for p, g in raw.groupby("record_partition"):
        r = got[p]
        assert r.records == len(g)
        assert (r.min_offset, r.max_offset) == (g.record_offset.min(), g.record_offset.max())
        assert r.missing_offsets == g.record_offset.max() - g.record_offset.min() + 1 - len(g)
        assert abs(r.max_lag_seconds - g.lag.max()) < 1e-6
        assert r.late_records == int((g.lag > 20).sum())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_events_match_sequential_scan(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _feed(folder).sort_values(["broker_ts", "record_partition", "record_offset"])
    latest, expected = None, []
    for p, o, v in zip(raw.record_partition, raw.record_offset, raw.value):
        user, movie, etype, _, ts = py_decode(v)
        if user is None or movie is None or ts is None:
            continue
        if latest is not None and ts <= latest - datetime.timedelta(seconds=20):
            expected.append((p, o, user, movie, etype, ts, latest - datetime.timedelta(seconds=20)))
        latest = ts if latest is None else max(latest, ts)
    got = rows_of(feed.stream_late_events(spark, folder).toPandas())
    assert got == rows_of(pd.DataFrame(expected, columns=range(7)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reconciliation_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _feed(folder)
    history = pd.read_parquet(f"{folder}/movie_events.parquet").astype(object)
    keys = set()
    for u, m, t, p, ts in history.itertuples(index=False):
        when = None if ts is None or ts is pd.NaT else ts.tz_convert("UTC").tz_localize(None).to_pydatetime()
        pay = None if p is None or pd.isna(p) else float(p)
        keys.add((None if pd.isna(u) else int(u), None if pd.isna(m) else int(m), t, pay, when))
    expected = []
    for p, o, v in zip(raw.record_partition, raw.record_offset, raw.value):
        u, m, t, pay, ts = py_decode(v)
        if u is None or m is None or ts is None:
            continue
        if (u, m, t, None if pay is None else float(pay), ts) not in keys:
            expected.append((p, o, u, m, t, pay, ts))
    got = rows_of(feed.feed_history_reconciliation(spark, folder).toPandas())
    assert got == rows_of(pd.DataFrame(expected, columns=range(7)))


def test_prefix_max_before_small_blocks(spark):
    from cinelake.operators.sequences import prefix_max_before

    # Made-up summary rows spread over several blocks, out of order.
    rows = [(7, 3.0), (0, 5.0), (3, 1.0), (1, None), (12, 9.0), (8, 2.0), (5, 6.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.p for r in prefix_max_before(df, "k", "v", "p", block=4).collect()}
    best, want = None, {}
    for k, v in sorted(rows):
        want[k] = best
        best = v if best is None else (best if v is None else max(best, v))
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_quarantine_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _feed(folder)
    expected = []
    for p, o, b, v in zip(raw.record_partition, raw.record_offset, raw.broker_ts, raw.value):
        u, m, _, _, ts = py_decode(v)
        reason = ("null_value" if v is None else "bad_user_id" if u is None else "bad_movie_id" if m is None
                  else "bad_timestamp" if ts is None else None)
        if reason:
            expected.append((p, o, b.tz_convert("UTC").tz_localize(None).to_pydatetime(), reason))
    got = rows_of(feed.feed_quarantine(spark, folder).toPandas())
    assert got == rows_of(pd.DataFrame(expected, columns=range(4)))
