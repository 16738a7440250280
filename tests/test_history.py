"""Cleaning and averaging queries against the SQL statements of their results, on the smallest and the odd tables."""

from __future__ import annotations

import pytest
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sql_form_of_imputation_matches(spark, request, which):
    from cinelake.operators.clean import impute_payloads
    from cinelake.operators.sql import impute_payloads_sql
    from cinelake.sources.tables import read_events

    folder = request.getfixturevalue(which)
    events = read_events(spark, folder)
    assert_same_rows(impute_payloads_sql(spark, events), impute_payloads(events).toPandas())


def test_stored_integers_round_half_even(spark):
    from cinelake.schemas import USER_AVERAGES_TABLE_SCHEMA, conform_to_schema

    df = spark.createDataFrame([(1, "rate", 6.5), (2, "rate", 7.5), (3, "watch", None), (4, "watch", 73.43)],
                               "user_id int, event_type string, avg_payload double")
    got = [r.avg_payload for r in conform_to_schema(df, USER_AVERAGES_TABLE_SCHEMA).orderBy("user_id").collect()]
    assert got == [6, 8, None, 73]


def test_batch_golden_fixture(spark):
    from cinelake.plans.batch_job import batch_results
    from cinelake.operators.clean import event_type_means

    # Made-up catalogue and events exercising repeats, NULL keys, NULL payloads and an unknown movie.
    movies = spark.createDataFrame(
        [(1, "Alpha", 1999, 7.1, "English"), (2, "Beta", 2005, 6.4, "Spanish"), (3, "Beta", 2008, 8.0, "English")],
        "id int, name string, year int, score float, language string",
    )
    rows = [
        (1, 1, "watch", 80.0, "2024-01-01 00:00:00"), (1, 1, "watch", 80.0, "2024-01-01 00:00:05"),
        (1, 2, "watch", None, "2024-01-01 00:00:06"), (None, 1, "watch", 21.0, "2024-01-01 00:00:07"),
        (2, 1, "rate", 6.0, "2024-01-01 00:00:08"), (2, 2, "rate", 7.0, "2024-01-01 00:00:09"),
        (3, None, "rate", 1.0, "2024-01-01 00:00:10"), (3, 3, "rate", None, "2024-01-01 00:00:11"),
        (4, 99, "rate", 7.0, "2024-01-01 00:00:12"),
    ]
    events = spark.createDataFrame(rows, "user_id int, movie_id int, event_type string, event_payload float, ts string")
    events = events.selectExpr("user_id", "movie_id", "event_type", "event_payload", "to_timestamp(ts) AS timestamp")
    means = {r.event_type: r.mean_payload for r in event_type_means(events).collect()}
    assert means == {"watch": 60.3, "rate": 5.2}
    results = batch_results(events, movies, checkpoint_means=False)
    users = {(r.user_id, r.event_type): round(r.avg_payload, 6) for r in results["usergrouped_batch"].collect()}
    assert users == {(1, "watch"): 73.433333, (2, "rate"): 6.5, (3, "rate"): 5.2, (4, "rate"): 7.0}
    assert results["alljoined_batch"].count() == 6
    got = sorted((r.name, r.event_type, round(r.avg_payload, 6), r.year) for r in results["moviegrouped_batch"].collect())
    assert got == [("Alpha", "rate", 6.0, 1999), ("Alpha", "watch", 80.0, 1999), ("Beta", "rate", 5.2, 2008),
                   ("Beta", "rate", 7.0, 2005), ("Beta", "watch", 60.3, 2005)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_enrichment_without_broadcast_gives_the_same_rows(spark, request, which):
    from cinelake.operators.clean import clean_events
    from cinelake.operators.enrich import enrich_events, enrich_movie_averages, movie_averages
    from cinelake.operators.joins import fits_broadcast
    from cinelake.sources.tables import read_events, read_movies

    folder = request.getfixturevalue(which)
    events, movies = clean_events(read_events(spark, folder)), read_movies(spark, folder)
    assert not fits_broadcast(movies, 1)
    assert_same_rows(enrich_events(events, movies, broadcast_max_rows=1), enrich_events(events, movies).toPandas())
    assert_same_rows(
        enrich_movie_averages(movie_averages(events), movies, broadcast_max_rows=1),
        enrich_movie_averages(movie_averages(events), movies).toPandas(),
    )
