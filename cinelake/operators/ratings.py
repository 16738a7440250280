"""Rating and watch statistics, catalogue breakdowns, sketches and sampling.

A usable rating has a user, movie and time, type exactly 'rate' and a whole
payload in 1..10; a usable watch the same with 'watch' and 1..100. Catalogue
breakdowns aggregate events per movie first and join the catalogue to those
per-movie rows, so the join never sees raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.checks import KNOWN_TYPES, is_valid_rating, is_valid_watch
from cinelake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, sized_broadcast
from cinelake.session import reliable_checkpoint


def valid_ratings(events: DataFrame) -> DataFrame:
    """Usable ratings with ``rating`` as a double."""
    return events.filter(is_valid_rating()).withColumn("rating", F.col("event_payload").cast("double"))


def valid_watches(events: DataFrame) -> DataFrame:
    """Usable watches with ``watched`` (percent) as a double."""
    return events.filter(is_valid_watch()).withColumn("watched", F.col("event_payload").cast("double"))


def rating_matrix(events: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: latest time wins, then the higher rating."""
    latest = F.max(F.struct(F.col("timestamp"), F.col("rating")))
    return (
        valid_ratings(events)
        .groupBy("user_id", "movie_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("ratings"))
        .select(
            "user_id",
            "movie_id",
            F.col("_latest.rating").alias("rating"),
            F.col("_latest.timestamp").alias("rated_at"),
            "ratings",
        )
    )


def rating_histogram(events: DataFrame) -> DataFrame:
    """Per movie, counts of ratings 1..10 as columns r1..r10 (zero, never NULL)."""
    ratings = valid_ratings(events)
    return ratings.groupBy("movie_id").agg(
        *[F.count(F.when(F.col("rating") == F.lit(float(k)), 1)).alias(f"r{k}") for k in range(1, 11)]
    )


def movie_rating_stats(events: DataFrame) -> DataFrame:
    """Per movie: rating count, mean, sample standard deviation, minimum and maximum."""
    return valid_ratings(events).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def movie_mean_ratings(events: DataFrame) -> DataFrame:
    """Per movie: rating count, rating sum and mean."""
    return valid_ratings(events).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )


def normalized_user_ratings(events: DataFrame) -> DataFrame:
    """Each usable rating with its user's mean rating and the difference.

    The user means are an aggregate joined back on user id (not a window over
    the user). They are written out first: adaptive execution splits a heavy
    user's part of a join only if no side is an aggregate on its key.
    """
    ratings = valid_ratings(events)
    means = reliable_checkpoint(ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean")))
    return ratings.join(means, "user_id").select(
        "user_id",
        "movie_id",
        "timestamp",
        "rating",
        "user_mean",
        (F.col("rating") - F.col("user_mean")).alias("centered"),
    )


def movie_rank_within_year(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Dense rank of catalogue movies within their release year by mean rating (highest first)."""
    means = movie_mean_ratings(events)
    pairs = sized_broadcast(
        movies.filter(F.col("year").isNotNull()).select(F.col("id").alias("movie_id"), "year").distinct(),
        broadcast_max_rows,
    )
    ranked = F.dense_rank().over(Window.partitionBy("year").orderBy(F.desc("avg_rating")))
    return means.join(pairs, "movie_id").select(
        "year", "movie_id", "avg_rating", "ratings", ranked.cast("int").alias("rank")
    )


def score_vs_rating_correlation(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per catalogue language: number of (score, mean rating) points and their Pearson correlation."""
    means = movie_mean_ratings(events).select("movie_id", "avg_rating")
    points = sized_broadcast(
        movies.filter(F.col("score").isNotNull()).select(
            F.col("id").alias("movie_id"), F.col("score").cast("double").alias("score"), "language"
        ),
        broadcast_max_rows,
    )
    grouped = means.join(points, "movie_id").groupBy("language").agg(
        F.count(F.lit(1)).alias("movies"),
        F.covar_pop("score", "avg_rating").alias("_both"),
        (F.stddev_pop("score") * F.stddev_pop("avg_rating")).alias("_apart"),
        ((F.min("score") < F.max("score")) & (F.min("avg_rating") < F.max("avg_rating"))).alias("_varied"),
    )
    # Equal values can leave a tiny variance behind when parts are merged, so they are told by their range.
    correlation = F.when(F.col("_varied"), F.try_divide("_both", "_apart"))
    return grouped.select("language", "movies", correlation.alias("correlation"))


def year_language_cube(
    events: DataFrame, movies: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Mean rating by release year and language with every subtotal (cube).

    ``grouping_level`` is 0 for no rolled-up column, 1 for language rolled
    up, 2 for year rolled up and 3 for both.
    """
    per_movie = movie_mean_ratings(events).select("movie_id", "ratings", "rating_sum")
    dim = sized_broadcast(movies.select(F.col("id").alias("movie_id"), "year", "language"), broadcast_max_rows)
    return (
        per_movie.join(dim, "movie_id")
        .cube("year", "language")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("ratings").alias("ratings"),
            (F.sum("rating_sum") / F.sum("ratings")).alias("avg_rating"),
        )
        .select("year", "language", "grouping_level", "ratings", "avg_rating")
    )


def rollup_type_averages(clean: DataFrame, types: tuple[str, ...] = KNOWN_TYPES) -> DataFrame:
    """Mean cleaned payload and rows per (movie, type), per type and overall."""
    rows = clean.filter(F.col("event_type").isin(*types))
    level = (
        F.when(F.col("_gid") == 0, "movie_type").when(F.col("_gid") == 1, "type").otherwise("total")
    )
    return (
        rows.rollup("event_type", "movie_id")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("events"),
            F.avg("event_payload").alias("avg_payload"),
        )
        .select(level.alias("level"), "movie_id", "event_type", "events", "avg_payload")
    )


def approx_watch_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: usable watch count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most ``1 / accuracy`` of the group's size, and each answer is
    one of the group's values.
    """
    q = F.percentile_approx("watched", [0.5, 0.9], accuracy)
    return (
        valid_watches(events)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("watches"), q.alias("_q"))
        .select("movie_id", "watches", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_hitter_movies(
    events: DataFrame,
    report_share: float = 0.015,
    max_items_tracked: int = 10000,
    candidates: int = 200,
) -> DataFrame:
    """Movies holding about ``report_share`` or more of rows with a movie, in one pass.

    A frequent-items sketch with ``max_items_tracked`` counters (error about
    3.5 / max_items_tracked of the row count) is built per task and merged;
    memory is fixed whatever the number of movies. ``candidates`` must exceed
    ``1 / report_share`` so that no qualifying movie can fall outside the
    sketch's top list.
    """
    if candidates * report_share <= 1:
        raise ValueError("candidates must exceed 1 / report_share")
    rows = events.filter(F.col("movie_id").isNotNull())
    sketch = rows.agg(
        F.expr(f"approx_top_k(movie_id, {candidates}, {max_items_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (
        sketch.select(F.explode("_top").alias("_item"), "_n")
        .select(F.col("_item.item").cast("int").alias("movie_id"), F.col("_item.count").cast("long").alias("approx_events"), "_n")
        .filter(F.col("approx_events") >= F.lit(report_share) * F.col("_n"))
        .select("movie_id", "approx_events")
    )


def event_sample(events: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return events.sample(withReplacement=False, fraction=fraction, seed=seed)


# Completion thresholds (percent watched) reported by the watch funnel.
FUNNEL_STEPS = (25, 50, 75, 90)


def watch_completion_funnel(events: DataFrame, steps: tuple[int, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per movie: usable watches and the share reaching each completion threshold."""
    watches = valid_watches(events)
    return watches.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("watches"),
        *[F.avg(F.when(F.col("watched") >= F.lit(float(s)), 1.0).otherwise(0.0)).alias(f"reached_{s}") for s in steps],
    )


def user_rating_drift(events: DataFrame) -> DataFrame:
    """Per user with ratings at two or more distinct times: mean rating before and after the midpoint.

    The midpoint lies halfway between the user's first and last usable rating
    time; ``drift`` is the later mean minus the earlier one. The user's time
    span is an aggregate joined back on user id, so a heavy user's ratings
    stay spread over many tasks.
    """
    ratings = valid_ratings(events).withColumn("_sec", F.unix_micros("timestamp"))
    spans = (
        ratings.groupBy("user_id")
        .agg(F.min("_sec").alias("_first"), F.max("_sec").alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .withColumn("_mid", (F.col("_first") + F.col("_last")) / 2)
    )
    early = F.col("_sec") < F.col("_mid")
    return (
        ratings.join(reliable_checkpoint(spans), "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count(F.when(early, 1)).alias("early_ratings"),
            F.avg(F.when(early, F.col("rating"))).alias("early_mean"),
            F.count(F.when(~early, 1)).alias("late_ratings"),
            F.avg(F.when(~early, F.col("rating"))).alias("late_mean"),
        )
        .withColumn("drift", F.col("late_mean") - F.col("early_mean"))
    )
