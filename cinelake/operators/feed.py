"""Operators over the raw message feed: decoding, offsets, lag, retries and lateness.

Topic partitions are few and large, so nothing here orders a whole partition
in one task: ordered steps work in chunks of offsets or of broker time and
carry boundary values through one-row-per-chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.records import decode_fields, with_decode_metrics
from cinelake.operators.sequences import prefix_max_before, previous_in_order

# Offsets per ordering chunk when scanning a partition for gaps.
OFFSET_CHUNK = 1 << 20
FEED_KEYS = ["record_partition", "record_offset"]
FEED_ORDER = ["broker_ts", "record_partition", "record_offset"]


def decode_feed(feed: DataFrame, keep: tuple[str, ...] = ("record_partition", "record_offset")) -> DataFrame:
    """Every record's five typed event fields (``keep`` columns first); never fails."""
    return with_decode_metrics(feed.select(*keep, *decode_fields(F.col("value"))))


def feed_offset_gaps(feed: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range."""
    offsets = feed.select(*FEED_KEYS).distinct().withColumn("_chunk", F.floor(F.col("record_offset") / F.lit(chunk)))
    chained = previous_in_order(offsets, ["record_partition"], "_chunk", "record_offset", "_prev")
    gaps = chained.filter(F.col("record_offset") - F.col("_prev") > 1)
    return gaps.select(
        "record_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("record_offset") - 1).alias("gap_end"),
        (F.col("record_offset") - F.col("_prev") - 1).alias("missing"),
    )


def lag_seconds(broker_ts: F.Column, event_ts: F.Column) -> F.Column:
    """Broker time minus event time in (fractional) seconds."""
    return (F.unix_micros(broker_ts) - F.unix_micros(event_ts)) / F.lit(1_000_000.0)


def feed_partition_lag(feed: DataFrame, late_after_seconds: float = 20.0) -> DataFrame:
    """Per partition: records, offset range, missing offsets, largest lag and late records."""
    decoded = feed.select(
        "record_partition", "record_offset", "broker_ts", decode_fields(F.col("value"))[4]
    )
    lag = lag_seconds(F.col("broker_ts"), F.col("timestamp"))
    return decoded.groupBy("record_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        (F.max("record_offset") - F.min("record_offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(lag > F.lit(late_after_seconds), 1)).alias("late_records"),
    )


def first_record_per_value(feed: DataFrame) -> DataFrame:
    """Drop producer retries: the earliest record, in feed order, of each distinct value."""
    first = F.min(F.struct(*[F.col(c) for c in FEED_ORDER]))
    return (
        feed.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first.alias("_first"))
        .select("_first.record_partition", "_first.record_offset", "_first.broker_ts", "value")
    )


def late_feed_events(
    feed: DataFrame, delay_seconds: int = 20, chunk_seconds: int = 60, summary_block: int = 1024
) -> DataFrame:
    """Decoded events at or behind the watermark of the records before them in feed order.

    The watermark of a record is the latest event time among strictly
    earlier records (ordered by broker time, partition, offset) minus
    ``delay_seconds``. Records are ordered within ``chunk_seconds`` slices of
    broker time; the latest event time of earlier slices comes from a
    one-row-per-slice summary whose running maximum is itself taken in blocks.
    """
    rows = decode_feed(feed, keep=("record_partition", "record_offset", "broker_ts")).filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    rows = rows.withColumn("_slice", F.floor(F.unix_micros("broker_ts") / F.lit(chunk_seconds * 1_000_000)))
    in_slice = Window.partitionBy("_slice").orderBy(*FEED_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("_slice").agg(F.max("timestamp").alias("_slice_max"))
    carry = prefix_max_before(slices, "_slice", "_slice_max", "_carry", summary_block).select("_slice", "_carry")
    seen = rows.withColumn("_in_slice", F.max("timestamp").over(in_slice)).join(carry, "_slice", "left")
    latest = F.greatest("_in_slice", "_carry")
    watermark = latest - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (
        seen.withColumn("watermark", watermark)
        .filter(F.col("timestamp") <= F.col("watermark"))
        .select("record_partition", "record_offset", "user_id", "movie_id", "event_type", "timestamp", "watermark")
    )


def feed_events_missing_from_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Decoded feed events (user, movie and time present) with no equal row in the history.

    Rows are equal when user, movie, exact type, payload and time all match,
    NULL matching NULL. A sort-merge anti join on all five fields: the keys
    spread well even when one movie or user is hot.
    """
    decoded = decode_feed(feed).filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    known = history.select(
        F.col("user_id").alias("h_user"),
        F.col("movie_id").alias("h_movie"),
        F.col("event_type").alias("h_type"),
        F.col("event_payload").cast("float").alias("h_payload"),
        F.col("timestamp").alias("h_ts"),
    )
    cond = (
        (F.col("user_id") == F.col("h_user"))
        & (F.col("movie_id") == F.col("h_movie"))
        & F.col("event_type").eqNullSafe(F.col("h_type"))
        & F.col("event_payload").cast("float").eqNullSafe(F.col("h_payload"))
        & (F.col("timestamp") == F.col("h_ts"))
    )
    return decoded.join(known, cond, "left_anti")


# Feed record problems in the order they are tested; a record gets the first that applies.
FEED_PROBLEMS = ("null_value", "bad_user_id", "bad_movie_id", "bad_timestamp")


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed records the streaming job cannot use, with the first problem each has.

    A record is unusable when its value is NULL or its user id, movie id or
    time does not decode; the payload and type may be missing without that.
    """
    decoded = decode_feed(feed, keep=("record_partition", "record_offset", "broker_ts", "value"))
    problem = (
        F.when(F.col("value").isNull(), FEED_PROBLEMS[0])
        .when(F.col("user_id").isNull(), FEED_PROBLEMS[1])
        .when(F.col("movie_id").isNull(), FEED_PROBLEMS[2])
        .when(F.col("timestamp").isNull(), FEED_PROBLEMS[3])
    )
    return (
        decoded.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("record_partition", "record_offset", "broker_ts", "problem")
    )
