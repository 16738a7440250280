"""What is watched next, who returns, the repaired catalogue, and SQL with values passed in."""

from __future__ import annotations

import datetime

import pytest

from cinelake.operators.catalogue import repair_catalogue
from cinelake.operators.next_movies import next_movies
from cinelake.operators.returning import return_probabilities
from cinelake.plans import analytics, quality, result_sql
from cinelake.schemas import EVENT_SCHEMA, MOVIE_SCHEMA
from cinelake.sources.tables import read_events, read_movies
from tests.conftest import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", ["next_movie_watched", "sql_over_events"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(analytics, name)(spark, folder), duck(folder, result_sql(name)))


def watch(user, movie, second, kind="watch"):
    return (user, movie, kind, 1.0, datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second))


def test_sets_of_movies_follow_each_other(spark):
    day = 86_400
    rows = [watch(1, 5, 0), watch(1, 5, 0), watch(1, 6, 0), watch(1, 7, 1, "rate"), watch(1, 5, 3 * day), watch(1, 8, 3 * day), watch(2, 5, 1)]
    found = next_movies(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {(r["movie_id"], r["rank"], r["next_movie_id"], r["transitions"], r["share"]) for r in found} == {(5, 1, 8, 1, 1.0), (6, 1, 5, 1, 0.5), (6, 2, 8, 1, 0.5)}


def quality_of(rows, field) -> float:
    """Share of pairs of a returning and a lost user in which the first has the higher figure, ties counting half."""
    back, lost = ([r[field] for r in rows if r["returned"] is side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in back for b in lost) / (len(back) * len(lost))


def test_later_events_change_no_probability(spark, small):
    events, cutoff = read_events(spark, small), "2024-03-21 00:00:00"
    before = events.where("timestamp < timestamp '2024-03-21 00:00:00'")
    whole, cut = ({r["user_id"]: r["probability"] for r in return_probabilities(e, cutoff).collect()} for e in (events, before))
    assert whole.keys() == cut.keys() and all(whole[u] == pytest.approx(cut[u], abs=1e-9) for u in whole)


def test_return_model_without_anything_to_learn(spark):
    rows = [watch(1, 5, 0), watch(2, 5, 60), watch(2, 5, 90)]
    found = {r["user_id"]: r["probability"] for r in return_probabilities(spark.createDataFrame(rows, EVENT_SCHEMA), "2024-03-21 00:00:00").collect()}
    assert 0 < found[1] < found[2] < 1
    assert return_probabilities(spark.createDataFrame([], EVENT_SCHEMA), "2024-03-21 00:00:00").collect() == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_repaired_catalogue(spark, request, which):
    folder = request.getfixturevalue(which)
    movies, repaired = read_movies(spark, folder), quality.repaired_catalogue(spark, folder)
    stored, fold = movies.collect(), lambda text: None if text is None else text.strip().lower()
    rows = repaired.collect()
    assert sorted(r["id"] for r in rows) == sorted({r["id"] for r in stored})
    for r in rows:
        own = [(s["name"] and s["name"].strip(), s["year"], s["score"], fold(s["language"])) for s in stored if s["id"] == r["id"]]
        assert (r["name"], r["year"], r["score"], fold(r["language"])) in own
    assert len({r["language"] for r in rows}) == len({fold(r["language"]) for r in rows})
    assert spark_rows(repair_catalogue(repaired)) == spark_rows(repaired)
    assert spark_rows(repair_catalogue(movies.orderBy("name", "score").repartition(5))) == spark_rows(repaired)


def test_repair_chooses_whole_rows_and_one_spelling(spark):
    rows = [(1, " A\t", None, 2.0, "English "), (1, "B", 2000, 1.0, None), (2, "c  d", 1999, None, " ENGLISH"), (3, None, None, None, "")]
    found = repair_catalogue(spark.createDataFrame(rows, MOVIE_SCHEMA)).orderBy("id").collect()
    assert [tuple(r)[:2] for r in found] == [(1, "A"), (2, "c  d"), (3, None)]
    assert [r["language"] for r in found] == ["ENGLISH", "ENGLISH", ""]


def test_values_never_change_the_statement(spark, small):
    assert analytics.sql_over_events(spark, small, event_type="x' OR 'a' = 'a").collect() == []
    quoted = spark.createDataFrame([(1, 1, "it's", 2.0, None)], EVENT_SCHEMA)
    found = analytics.sql_over(spark, analytics.HOURLY_ACTIVITY, {"event_type": "it's"}, events=quoted).collect()
    assert [tuple(r) for r in found] == [(None, 1, 2.0)]
