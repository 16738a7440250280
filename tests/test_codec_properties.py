"""Encoding events as message values and decoding them back is exact (property-based)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.functions.records import decode_fields, encode_value

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
# Event types without commas (a comma would split the field); blanks, tabs and odd case included.
TYPES = st.text(alphabet=st.sampled_from(list("watchrRATE lik\t-é")), max_size=8)
TIMES = st.datetimes(min_value=datetime.datetime(1971, 1, 1), max_value=datetime.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
EVENTS = st.tuples(
    st.none() | INT32, st.none() | INT32, st.none() | TYPES, st.none() | st.integers(-1000, 1000), st.none() | TIMES
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENTS, min_size=1, max_size=20))
def test_encode_then_decode_returns_the_fields(spark, rows):
    utc = [tuple(v.replace(tzinfo=datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r) for r in rows]
    df = spark.createDataFrame(
        utc, "user_id int, movie_id int, event_type string, event_payload int, timestamp timestamp"
    )
    value = encode_value(*[F.col(c) for c in df.columns])
    back = df.select(value.alias("value")).select(*decode_fields(F.col("value")))
    got = [
        (r.user_id, r.movie_id, r.event_type, r.event_payload, r.timestamp)
        for r in back.select(
            "user_id", "movie_id", "event_type", "event_payload", F.unix_seconds("timestamp").alias("timestamp")
        ).collect()
    ]
    want = [
        (u, m, "" if t is None else t, p, None if ts is None else int(ts.replace(tzinfo=datetime.timezone.utc).timestamp()))
        for u, m, t, p, ts in rows
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


SECONDS = st.integers(min_value=0, max_value=4 * 86400)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=1, max_size=40, unique=True), st.integers(1, 7))
def test_offset_gaps_across_small_chunks(spark, offsets, chunk):
    from cinelake.operators.feed import feed_offset_gaps

    df = spark.createDataFrame(offsets, "record_partition int, record_offset long")
    got = sorted(tuple(r) for r in feed_offset_gaps(df, chunk=chunk).collect())
    want = []
    for p in {p for p, _ in offsets}:
        present = sorted(o for q, o in offsets if q == p)
        want += [(p, a + 1, b - 1, b - a - 1) for a, b in zip(present, present[1:]) if b - a > 1]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 300), st.integers(0, 400)), min_size=1, max_size=40),
    st.integers(1, 30),
    st.integers(1, 4),
)
def test_late_events_across_small_slices(spark, records, chunk_seconds, block):
    from cinelake.operators.feed import late_feed_events

    base = datetime.datetime(2024, 3, 27, tzinfo=datetime.timezone.utc)
    rows, order = [], []
    for i, (partition, broker, event) in enumerate(records):
        when = base + datetime.timedelta(seconds=event)
        # Made-up feed records whose values decode to complete events.
        value = f"1,2,rate,5,{when.strftime('%Y-%m-%d %H:%M:%S')}".encode()
        rows.append((partition, i, base + datetime.timedelta(seconds=broker), value))
        order.append((broker, partition, i, event))
    df = spark.createDataFrame(rows, "record_partition int, record_offset long, broker_ts timestamp, value binary")
    got = sorted(
        (r.record_partition, r.record_offset, int(r.w))
        for r in late_feed_events(df, chunk_seconds=chunk_seconds, summary_block=block).select(
            "record_partition", "record_offset", F.unix_seconds("watermark").alias("w")
        ).collect()
    )
    want, latest = [], None
    for _, partition, offset, event in sorted(order):
        if latest is not None and event <= latest - 20:
            want.append((partition, offset, int(base.timestamp()) + latest - 20))
        latest = event if latest is None else max(latest, event)
    assert got == sorted(want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.none() | st.integers(-400, 400).map(lambda k: k / 4), min_size=1, max_size=30))
def test_stored_integers_round_half_to_even(spark, values):
    from cinelake.schemas import round_to_int

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(round_to_int(F.col("v"))).collect()]
    assert got == [None if v is None else round(v) for v in values]
