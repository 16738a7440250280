"""Data-quality reports over the history and the catalogue.

Checks that need the catalogue compare against its distinct ids, a set that
is small and, behind a size probe, broadcast. Everything else is a single
aggregation whose partial stage combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.checks import KNOWN_TYPES, payload_in_range
from cinelake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, sized_broadcast
from cinelake.schemas import EVENT_COLUMNS

# Quality checks in report order.
QUALITY_CHECKS = (
    "null_user_id",
    "null_movie_id",
    "null_event_type",
    "null_payload",
    "null_timestamp",
    "unknown_event_type",
    "payload_out_of_range",
    "unknown_movie",
    "repeated_row",
)

# Quarantine reasons in the order they are tested; a row gets the first that fails.
QUARANTINE_REASONS = (
    "null_user_id",
    "null_movie_id",
    "unknown_event_type",
    "null_timestamp",
    "payload_out_of_range",
    "unknown_movie",
)


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalogue ids as ``_known_id``."""
    return movies.select(F.col("id").alias("_known_id")).filter(F.col("_known_id").isNotNull()).distinct()


def with_known_movie(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add boolean ``_known_movie``: the row's movie id is in the catalogue."""
    ids = sized_broadcast(catalogue_ids(movies), broadcast_max_rows)
    joined = events.join(ids, events["movie_id"] == ids["_known_id"], "left")
    return joined.withColumn("_known_movie", F.col("_known_id").isNotNull()).drop("_known_id")


def unknown_movie_events(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per movie id absent from the catalogue: rows, distinct users, first and last time."""
    per_movie = (
        events.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    ids = sized_broadcast(catalogue_ids(movies), broadcast_max_rows)
    return per_movie.join(ids, per_movie["movie_id"] == ids["_known_id"], "left_anti")


def movies_without_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue ids no event refers to, with the number of catalogue rows under each."""
    referenced = events.select(F.col("movie_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    stored = movies.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("title_count"))
    return stored.join(referenced, "id", "left_anti")


def catalogue_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Ids stored more than once: stored rows, distinct full rows, and whether copies conflict."""
    stored = movies.groupBy("id").agg(F.count(F.lit(1)).alias("stored_rows"))
    distinct = movies.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (
        stored.filter(F.col("stored_rows") > 1)
        .join(distinct, stored["id"].eqNullSafe(distinct["id"]))
        .select(stored["id"], "stored_rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"))
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of copies."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _out_of_range() -> F.Column:
    known = F.col("event_type").isin(*KNOWN_TYPES)
    return F.coalesce(
        F.col("event_payload").isNotNull() & known & ~payload_in_range(F.col("event_type"), F.col("event_payload")),
        F.lit(False),
    )


def event_quality_profile(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows failing each check, one row per check in :data:`QUALITY_CHECKS` order.

    Rows are first grouped by their full content (repeats collapse map-side
    into counts); every check is a function of the content, so each check
    sums group counts, and ``repeated_row`` sums counts beyond the first.
    """
    groups = with_known_movie(
        events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")), movies, broadcast_max_rows
    )
    conditions = {
        "null_user_id": F.col("user_id").isNull(),
        "null_movie_id": F.col("movie_id").isNull(),
        "null_event_type": F.col("event_type").isNull(),
        "null_payload": F.col("event_payload").isNull(),
        "null_timestamp": F.col("timestamp").isNull(),
        "unknown_event_type": F.col("event_type").isNotNull() & ~F.col("event_type").isin(*KNOWN_TYPES),
        "payload_out_of_range": _out_of_range(),
        "unknown_movie": F.col("movie_id").isNotNull() & ~F.col("_known_movie"),
    }
    sums = [
        F.coalesce(F.sum(F.when(conditions[name], F.col("_copies"))), F.lit(0)).cast("long").alias(name)
        for name in QUALITY_CHECKS[:-1]
    ]
    sums.append(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    totals = groups.agg(*sums)
    stack = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    return totals.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, failing)"))


def quarantine_reason(known_movie: F.Column) -> F.Column:
    """The first failing check of a row, NULL when the row is valid."""
    return (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("movie_id").isNull(), "null_movie_id")
        .when(~F.coalesce(F.col("event_type").isin(*KNOWN_TYPES), F.lit(False)), "unknown_event_type")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(
            F.col("event_payload").isNotNull() & ~payload_in_range(F.col("event_type"), F.col("event_payload")),
            "payload_out_of_range",
        )
        .when(~known_movie, "unknown_movie")
    )


def classify_events(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Every event with ``reason``: its first failing check, NULL if it passes all."""
    flagged = with_known_movie(events, movies, broadcast_max_rows)
    return flagged.select(*EVENT_COLUMNS, quarantine_reason(F.col("_known_movie")).alias("reason"))
