"""What viewers watch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.checks import WATCH
from cinelake.operators.sequences import previous_second, with_chunk
from cinelake.session import reliable_checkpoint


def next_movies(events: DataFrame, most: int = 10) -> DataFrame:
    """``movie_id, rank, next_movie_id, transitions, share``: the ``most`` movies most often watched after each movie.

    A viewer's watches in one second form a set; every movie of the next later
    second with a watch follows every other movie of the one before. Only the
    seconds are put in order, in chunks of a day, and the sets are joined back to
    them, so a viewer with a very long history is never in one task. ``share`` is
    taken of all transitions from the movie. Repeated watches of one movie in one
    second count once.
    """
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull()
    watches = events.where(known & (F.col("event_type") == F.lit(WATCH))).select("user_id", "movie_id", "timestamp").distinct()
    watches = reliable_checkpoint(watches)
    seconds = with_chunk(watches.select("user_id", "timestamp").distinct())
    steps = previous_second(seconds).where("_prev_sec is not null")
    steps = reliable_checkpoint(steps.select("user_id", F.timestamp_seconds("_prev_sec").alias("before"), "timestamp"))
    earlier = watches.select("user_id", "movie_id", F.col("timestamp").alias("before"))
    later = watches.select("user_id", F.col("movie_id").alias("next_movie_id"), "timestamp")
    pairs = steps.join(earlier, ["user_id", "before"]).join(later, ["user_id", "timestamp"]).where("movie_id <> next_movie_id")
    counts = pairs.groupBy("movie_id", "next_movie_id").agg(F.count("*").alias("transitions"))
    from_movie = Window.partitionBy("movie_id")
    rank = F.row_number().over(from_movie.orderBy(F.desc("transitions"), "next_movie_id"))
    share = F.col("transitions") / F.sum("transitions").over(from_movie)
    ranked = counts.select("movie_id", rank.alias("rank"), "next_movie_id", "transitions", share.alias("share"))
    return ranked.where(F.col("rank") <= most)
