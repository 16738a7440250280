"""Analytics queries against the SQL statements of their results on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from cinelake.plans import analytics, result_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    "daily_movie_activity",
    "daily_active_users",
    "user_activity_summary",
    "top_watched_movies",
    "top_active_users",
    "distinct_users_per_movie",
    "weekly_movie_trend",
    "retention_cohorts",
    "user_event_gaps",
    "user_sessions",
    "language_engagement",
    "rating_matrix",
    "rating_histogram",
    "movie_rating_stats",
    "normalized_user_ratings",
    "movie_rank_within_year",
    "score_vs_rating_correlation",
    "year_language_cube",
    "rollup_type_averages",
    "watch_completion_funnel",
    "user_rating_drift",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_result_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(analytics, name)(spark, folder), duck(folder, result_sql(name)))


def _shuffles(result):
    return result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_gaps_shuffle_the_history_once(spark, small):
    # Twice for the rows, which adaptive execution reuses, and once for the summary of days.
    assert _shuffles(analytics.user_event_gaps(spark, small)) <= 3


def test_sessions_shuffle_the_history_once(spark, small):
    # As for gaps, and twice for the sessions with their distinct movies.
    assert _shuffles(analytics.user_sessions(spark, small)) <= 5
