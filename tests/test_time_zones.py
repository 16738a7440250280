"""Dates, weeks, decoded times and text round trips do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.plans import analytics, feed
from cinelake.session import new_run_dir
from cinelake.sinks.text import append_history_csv
from cinelake.sources.tables import read_events
from cinelake.sources.text import read_history_csv


def _summaries(spark, folder):
    daily = sorted(tuple(r) for r in analytics.daily_active_users(spark, folder).collect())
    weekly = sorted(tuple(r) for r in analytics.weekly_movie_trend(spark, folder).collect())
    decoded = feed.decode_feed_records(spark, folder).agg(
        F.sum(F.unix_seconds("timestamp")), F.count("timestamp")
    ).first()
    text = new_run_dir(spark, "tz-text")
    append_history_csv(read_events(spark, folder), text)
    back = read_history_csv(spark, text).agg(F.sum(F.unix_seconds("timestamp")), F.count("timestamp")).first()
    return daily, weekly, tuple(decoded), tuple(back)


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_results_do_not_depend_on_session_zone(spark, small, zone):
    utc = _summaries(spark, small)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _summaries(spark, small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
