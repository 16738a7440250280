"""Catalogue refresh and parallel reads, topic records, date folders and table counts."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from cinelake.operators.catalogue import by_id_buckets, by_id_ranges, range_index
from cinelake.session import new_run_dir
from tests.conftest import rows_of


def _movies(folder):
    return rows_of(pd.read_parquet(f"{folder}/movies.parquet"))


def test_buckets_do_not_share_partitions(spark):
    ids = spark.range(64).withColumnRenamed("id", "key")
    assert [len(p) for p in by_id_buckets(ids, 8, "key").rdd.glom().collect()] == [8] * 8
    assert [len(p) for p in by_id_ranges(ids, 0, 64, 8, "key").rdd.glom().collect()] == [8] * 8


def test_range_index_follows_strides(spark):
    df = spark.createDataFrame([(-5,), (0,), (1,), (2,), (3,), (4,), (100,), (None,)], "id int")
    got = [r[0] for r in df.select(range_index(df["id"], 0, 4, 4)).collect()]
    assert got == [0, 0, 1, 2, 3, 3, 3, 0]


def test_bucket_predicates_cover_every_key_once():
    import re

    from cinelake.sources.jdbc import bucket_predicates

    def sql_mod(a, n):
        # Remainder with the sign of the dividend, as relational MOD does.
        return int(math.copysign(abs(a) % n, a)) if a else 0

    for n in (1, 3, 4):
        preds = bucket_predicates("id", n)
        for key in [-9, -4, -1, 0, 1, 2, 5, 8, 13, None]:
            hits = 0
            for p in preds:
                if key is None:
                    hits += "IS NULL" in p
                    continue
                allowed = [int(x) for x in re.findall(r"-?\d+", p.split(" IN ")[1])] if " IN " in p else [0]
                hits += sql_mod(key, n) in allowed
            assert hits == 1, (n, key, preds)


def test_batch_job_replaces_with_empty_history(spark, small):
    from cinelake.plans.batch_job import run_batch_job
    from cinelake.sources.tables import read_events, read_movies

    warehouse = new_run_dir(spark, "empty-history")
    events, movies = read_events(spark, small), read_movies(spark, small)
    full = {r.table_name: r.row_count for r in run_batch_job(spark, events, movies, warehouse).collect()}
    assert all(n > 0 for n in full.values())
    empty = {r.table_name: r.row_count for r in run_batch_job(spark, events.limit(0), movies, warehouse).collect()}
    assert empty == {"alljoined_batch": 0, "usergrouped_batch": 0, "moviegrouped_batch": 0}


def test_command_line_runner_writes_a_result(spark, small, capsys):
    from cinelake.__main__ import main
    from cinelake.session import RECOMMENDED_CONF

    before = {key: spark.conf.get(key, None) for key in [*RECOMMENDED_CONF, "spark.sql.shuffle.partitions"]}
    try:
        main(["daily_active_users", small])
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 200
    finally:
        for key, value in before.items():
            if spark.conf.get(key, None) == value or not spark.conf.isModifiable(key):
                continue
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    out = capsys.readouterr().out.strip().splitlines()[-1]
    days = spark.read.parquet(f"{small}/movie_events.parquet").where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    assert spark.read.parquet(out).count() == days.selectExpr("to_date(timestamp) AS d").distinct().count()
