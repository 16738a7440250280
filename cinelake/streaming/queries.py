"""Streaming transformations over decoded events.

Event-time aggregates use a watermark (default 20 seconds behind the latest
event time) and append output: each group is emitted once, when the
watermark passes it, and its state is then dropped. Running aggregates
without a watermark emit updates and keep state per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.checks import RATE, WATCH

DEFAULT_DELAY = "20 seconds"


def second_averages(events: DataFrame, key: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Mean payload per ``key``, exact event type and exact second, emitted once finalised."""
    return (
        events.withWatermark("timestamp", delay)
        .groupBy(key, "event_type", "timestamp")
        .agg(F.avg("event_payload").alias("avg_payload"))
        .select(key, "event_type", "timestamp", "avg_payload")
    )


def tumbling_movie_counts(events: DataFrame, width: str = "1 minute", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Rows and mean payload per movie, event type and tumbling window."""
    return (
        events.withWatermark("timestamp", delay)
        .groupBy("movie_id", "event_type", F.window("timestamp", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.avg("event_payload").alias("avg_payload"))
        .select(
            "movie_id",
            "event_type",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "avg_payload",
        )
    )


def sliding_movie_ratings(
    events: DataFrame, length: str = "10 minutes", slide: str = "1 minute", delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Moving rating count and mean per movie over sliding windows (a row lies in length/slide windows)."""
    return (
        events.filter(F.col("event_type") == F.lit(RATE))
        .withWatermark("timestamp", delay)
        .groupBy("movie_id", F.window("timestamp", length, slide).alias("w"))
        .agg(F.count("event_payload").alias("ratings"), F.avg("event_payload").alias("avg_rating"))
        .select(
            "movie_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "ratings",
            "avg_rating",
        )
    )


def hot_movie_alerts(events: DataFrame, factor: int = 10, hour_minutes: int = 60, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Minutes in which a movie is watched more than ``factor`` times as often as on average in the hour before.

    Two chained windows: watches are counted by minute first, and only those
    counts, one row a minute however popular the movie, enter the sliding window
    of the minute and its ``hour_minutes`` minutes before. Minutes without
    watches count as 0 in the mean and raise no alert themselves.
    """
    minutes = (
        events.filter(F.col("event_type") == F.lit(WATCH))
        .withWatermark("timestamp", delay)
        .groupBy("movie_id", F.window("timestamp", "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("movie_id", F.window_time("minute").alias("at"), "n")
    )
    last = F.unix_seconds("w.end") - F.unix_seconds("at") <= 60
    span = F.window("at", f"{hour_minutes + 1} minutes", "1 minute").alias("w")
    spans = minutes.select("movie_id", "n", "at", span)
    counts = spans.groupBy("movie_id", "w").agg(
        F.sum(F.when(last, F.col("n"))).alias("watches"), F.coalesce(F.sum(F.when(~last, F.col("n"))), F.lit(0)).alias("before")
    )
    # Whole numbers on both sides: equality is exact and raises no alert.
    hot = counts.filter(F.col("watches") * hour_minutes > F.col("before") * factor)
    start = F.timestamp_seconds(F.unix_seconds("w.end") - 60)
    return hot.select("movie_id", start.alias("window_start"), "watches", (F.col("before") / hour_minutes).alias("trailing_mean"))


def user_sessions(events: DataFrame, gap: str = "30 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Sessions per user: rows less than ``gap`` apart share one; ends at last row plus ``gap``."""
    return (
        events.withWatermark("timestamp", delay)
        .groupBy("user_id", F.session_window("timestamp", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "user_id",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "events",
        )
    )


def running_type_means(events: DataFrame) -> DataFrame:
    """Row count and mean payload per exact event type over everything seen (no watermark)."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"), F.avg("event_payload").alias("mean_payload")
    )


def latest_rating_updates(events: DataFrame) -> DataFrame:
    """Per (user, movie), the rating with the latest event time, then latest feed position.

    The state is a maximum, so update output is monotone: reading all emitted
    updates and keeping the maximum per key gives the current state, even if
    an update is delivered twice.
    """
    rates = events.filter((F.col("event_type") == F.lit(RATE)) & F.col("event_payload").isNotNull())
    latest = F.max(
        F.struct("timestamp", "broker_ts", "record_partition", "record_offset", "event_payload")
    )
    return rates.groupBy("user_id", "movie_id").agg(latest.alias("latest"))


def current_ratings(updates: DataFrame) -> DataFrame:
    """Collapse emitted updates to the current rating per (user, movie)."""
    return (
        updates.groupBy("user_id", "movie_id")
        .agg(F.max("latest").alias("latest"))
        .select(
            "user_id",
            "movie_id",
            F.col("latest.event_payload").alias("rating"),
            F.col("latest.timestamp").alias("rated_at"),
        )
    )


def watch_then_rate(events: DataFrame, within_seconds: int = 3600, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each rating paired with the same user's watches of that movie in the ``within_seconds`` before it.

    A stream-stream inner join; both sides carry the watermark, so join state
    is dropped once no later row can still match it. The equi-join key adds a
    time bucket of ``within_seconds``: a rating joins in its own bucket, and
    each watch is offered to its own bucket and the next, which covers every
    rating up to ``within_seconds`` later exactly once. A single busy user
    and movie is thereby split by time instead of landing in one task.
    """

    def bucket_of(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / F.lit(within_seconds))

    watches = (
        events.filter(F.col("event_type") == F.lit(WATCH))
        .select(
            F.col("user_id").alias("w_user"),
            F.col("movie_id").alias("w_movie"),
            F.col("timestamp").alias("watch_ts"),
            F.col("event_payload").alias("watch_payload"),
        )
        .withColumn("w_bucket", F.explode(F.array(bucket_of(F.col("watch_ts")), bucket_of(F.col("watch_ts")) + 1)))
        .withWatermark("watch_ts", delay)
    )
    rates = (
        events.filter(F.col("event_type") == F.lit(RATE))
        .select(
            "user_id",
            "movie_id",
            F.col("timestamp").alias("rate_ts"),
            F.col("event_payload").alias("rating"),
        )
        .withColumn("r_bucket", bucket_of(F.col("rate_ts")))
        .withWatermark("rate_ts", delay)
    )
    cond = (
        (F.col("w_user") == F.col("user_id"))
        & (F.col("w_movie") == F.col("movie_id"))
        & (F.col("w_bucket") == F.col("r_bucket"))
        & (F.col("rate_ts") >= F.col("watch_ts"))
        & (F.col("rate_ts") <= F.col("watch_ts") + F.expr(f"INTERVAL {int(within_seconds)} SECONDS"))
    )
    return watches.join(rates, cond, "inner").select(
        "user_id", "movie_id", "watch_ts", "watch_payload", "rate_ts", "rating"
    )


def drop_retries(records: DataFrame, retry_window: str = "1 minute") -> DataFrame:
    """Drop producer retries from a live record stream: one record per distinct value.

    Retries repeat a value within seconds, so each value is remembered for
    ``retry_window`` of broker time and then forgotten, keeping state bounded.
    Within one micro-batch the surviving copy is whichever Spark meets first;
    the batch form (:func:`cinelake.operators.feed.first_record_per_value`)
    keeps the earliest in feed order.
    """
    return (
        records.filter(F.col("value").isNotNull())
        .withWatermark("broker_ts", retry_window)
        .dropDuplicatesWithinWatermark(["value"])
    )
