"""Sketches and sampling checked against exact brute-force answers computed with DuckDB."""

from __future__ import annotations

import math

import pytest

from cinelake.plans import analytics
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.movie_id, r.event_type): r.approx_users for r in analytics.approx_distinct_users_per_movie(spark, folder).collect()}
    exact = duck(folder, "SELECT movie_id, event_type, count(DISTINCT user_id) AS n FROM movie_events "
                 "WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL")
    want = {(r.movie_id, None if r.event_type is None else r.event_type): r.n for r in exact.astype(object).itertuples()}
    want = {(k[0], None if isinstance(k[1], float) else k[1]): v for k, v in want.items()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_watch_quantiles_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    watches = duck(folder, "SELECT movie_id, CAST(event_payload AS DOUBLE) AS v FROM movie_events "
                   "WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND \"timestamp\" IS NOT NULL "
                   "AND event_type = 'watch' AND event_payload = floor(event_payload) AND event_payload BETWEEN 1 AND 100")
    by_movie = watches.groupby("movie_id")["v"].apply(lambda s: sorted(s)).to_dict()
    got = analytics.approx_watch_quantiles(spark, folder).collect()
    assert {r.movie_id for r in got} == set(by_movie)
    for r in got:
        values = by_movie[r.movie_id]
        n = len(values)
        assert r.watches == n
        for q, answer in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r, q)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = duck(folder, "SELECT movie_id, count(*) AS c FROM movie_events WHERE movie_id IS NOT NULL GROUP BY movie_id")
    exact = dict(zip(counts.movie_id, counts.c))
    n = sum(exact.values())
    got = {r.movie_id: r.approx_events for r in analytics.approx_heavy_hitter_movies(spark, folder).collect()}
    for movie, c in exact.items():
        if c >= 0.02 * n:
            assert movie in got
        if c < 0.01 * n:
            assert movie not in got
    for movie, est in got.items():
        assert abs(est - exact[movie]) <= 0.001 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_sample_size_and_containment(spark, request, which):
    folder = request.getfixturevalue(which)
    sample = analytics.event_sample(spark, folder)
    again = analytics.event_sample(spark, folder)
    full = duck(folder, "SELECT event_type, count(*) AS c FROM movie_events GROUP BY ALL").astype(object)
    n_by_type = {t: c for t, c in zip(full.event_type, full.c)}
    rows = sample.collect()
    n = sum(n_by_type.values())
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    for t in ("watch", "rate"):
        k = sum(1 for r in rows if r.event_type == t)
        assert abs(k - 0.01 * n_by_type[t]) <= 4 * math.sqrt(0.0099 * n_by_type[t]) + 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert sample.exceptAll(spark.read.parquet(f"{folder}/movie_events.parquet").select(*sample.columns)).count() == 0


def test_heavy_hitters_with_a_movie_holding_a_third_of_rows(spark):
    from cinelake.operators.ratings import approx_heavy_hitter_movies

    # Made-up events: movie 1 holds a third of all rows, a long tail shares the rest.
    rows = [(1,)] * 3000 + [(2 + i % 700,) for i in range(6000)]
    df = spark.createDataFrame(rows, "movie_id int")
    got = {r.movie_id: r.approx_events for r in approx_heavy_hitter_movies(df).collect()}
    n = len(rows)
    assert set(got) == {1}
    assert abs(got[1] - 3000) <= 0.001 * n
