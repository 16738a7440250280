"""Activity, rating and catalogue analytics as named queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import activity, ratings
from cinelake.operators.clean import clean_events
from cinelake.operators.next_movies import next_movies
from cinelake.operators.sql import sql_over
from cinelake.sources.tables import read_events, read_movies


def daily_movie_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, distinct users and mean payload per movie and event type."""
    return activity.daily_movie_activity(read_events(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per UTC day."""
    return activity.daily_active_users(read_events(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity profile."""
    return activity.user_activity_summary(read_events(spark, folder))


def top_watched_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most-watched movies with titles."""
    return activity.top_watched_movies(read_events(spark, folder), read_movies(spark, folder))


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Hundred most active users and their share of activity."""
    return activity.top_active_users(read_events(spark, folder))


def distinct_users_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per movie and event type."""
    return activity.distinct_users_per_movie(read_events(spark, folder))


def approx_distinct_users_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct users per movie and event type."""
    return activity.approx_distinct_users_per_movie(read_events(spark, folder))


def weekly_movie_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows per movie and the change from the week before."""
    return activity.weekly_movie_trend(read_events(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily retention of first-seen cohorts."""
    return activity.retention_cohorts(read_events(spark, folder))


def user_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between a user's consecutive active seconds."""
    return activity.user_event_gaps(read_events(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing sessions split by 30 minutes of inactivity."""
    return activity.user_sessions(read_events(spark, folder))


def language_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Average watch percentage and rating per catalogue language."""
    return activity.language_engagement(clean_events(read_events(spark, folder)), read_movies(spark, folder))


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of each movie."""
    return ratings.rating_matrix(read_events(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie counts of each rating value."""
    return ratings.rating_histogram(read_events(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie rating count, mean, standard deviation and range."""
    return ratings.movie_rating_stats(read_events(spark, folder))


def normalized_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings centred on each user's own mean."""
    return ratings.normalized_user_ratings(read_events(spark, folder))


def movie_rank_within_year(spark: SparkSession, folder: str) -> DataFrame:
    """Movies ranked within release year by mean rating."""
    return ratings.movie_rank_within_year(read_events(spark, folder), read_movies(spark, folder))


def score_vs_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of critic score and user rating per language."""
    return ratings.score_vs_rating_correlation(read_events(spark, folder), read_movies(spark, folder))


def year_language_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating by year and language with all subtotals."""
    return ratings.year_language_cube(read_events(spark, folder), read_movies(spark, folder))


def rollup_type_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned payload per movie and type with type subtotals and a grand total."""
    return ratings.rollup_type_averages(clean_events(read_events(spark, folder)))


def approx_watch_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile watch percentage per movie."""
    return ratings.approx_watch_quantiles(read_events(spark, folder))


def approx_heavy_hitter_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Most-viewed movies from a one-pass frequent-items sketch."""
    return ratings.approx_heavy_hitter_movies(read_events(spark, folder))


def event_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One-percent Bernoulli sample of the history."""
    return ratings.event_sample(read_events(spark, folder))


def watch_completion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each movie's watches reaching 25, 50, 75 and 90 percent."""
    return ratings.watch_completion_funnel(read_events(spark, folder))


def user_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each user's mean rating between the first and second half of their rating span."""
    return ratings.user_rating_drift(read_events(spark, folder))


def next_movie_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies most often watched next after each movie."""
    return next_movies(read_events(spark, folder), most=10)


# Activity by hour of the day for one event type, which the caller names.
HOURLY_ACTIVITY = """
SELECT hour(timestamp) AS hour, count(*) AS events, avg(event_payload) AS mean_payload
FROM {events}
WHERE event_type = :event_type
GROUP BY hour(timestamp)
"""


def sql_over_events(spark: SparkSession, folder: str, statement: str = HOURLY_ACTIVITY, event_type: str = "watch") -> DataFrame:
    """A user's own SQL statement over the history, with its value passed apart from the text; here activity by UTC hour."""
    return sql_over(spark, statement, {"event_type": event_type}, events=read_events(spark, folder))
