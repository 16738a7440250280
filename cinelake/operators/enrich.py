"""Per-user and per-movie averages and catalogue enrichment.

Averages aggregate before any join: the catalogue is joined to at most one
row per movie and event type, never to raw events, when only movie-level
results are needed. Grouping is by movie id, so titles shared by several ids
stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, sized_broadcast


def enrich_events(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Each event with its movie's name, year and score (inner join on id; ``movie_id`` dropped).

    Unknown movies drop out; an id stored twice in the catalogue doubles its events.
    """
    dim = sized_broadcast(
        movies.select(
            F.col("id").alias("_movie_key"),
            F.col("name").alias("movie_name"),
            F.col("year").alias("movie_year"),
            F.col("score").alias("movie_score"),
        ),
        broadcast_max_rows,
    )
    joined = events.join(dim, events["movie_id"] == dim["_movie_key"], "inner")
    return joined.select(
        "user_id", "movie_name", "movie_year", "movie_score", "event_type", "event_payload", "timestamp"
    )


def user_averages(events: DataFrame, value: str = "event_payload") -> DataFrame:
    """Mean non-NULL payload per user and exact event type (NULL when the group has none)."""
    return events.groupBy("user_id", "event_type").agg(F.avg(value).alias("avg_payload"))


def movie_averages(events: DataFrame, value: str = "event_payload") -> DataFrame:
    """Mean non-NULL payload per movie id and exact event type."""
    return events.groupBy("movie_id", "event_type").agg(F.avg(value).alias("avg_payload"))


def user_and_movie_averages(events: DataFrame, value: str = "event_payload") -> DataFrame:
    """:func:`user_averages` and :func:`movie_averages` from one pass over ``events``.

    Rows of the first have ``of_user`` true and no ``movie_id``, those of the second the reverse.
    """
    grouped = events.groupingSets([["user_id", "event_type"], ["movie_id", "event_type"]], "user_id", "movie_id", "event_type")
    averages = grouped.agg(F.avg(value).alias("avg_payload"), (F.grouping("movie_id") == 1).alias("of_user"))
    return averages.select("user_id", "movie_id", "event_type", "avg_payload", "of_user")


def enrich_movie_averages(
    averages: DataFrame,
    movies: DataFrame,
    keep: tuple[str, ...] = (),
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join per-movie averages to the catalogue: name, event_type, avg_payload, score, year, then ``keep``."""
    dim = sized_broadcast(
        movies.select(F.col("id").alias("_movie_key"), "name", "score", "year"), broadcast_max_rows
    )
    joined = averages.join(dim, averages["movie_id"] == dim["_movie_key"], "inner")
    return joined.select("name", "event_type", "avg_payload", "score", "year", *keep)
