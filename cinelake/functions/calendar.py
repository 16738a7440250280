"""Calendar expressions that do not depend on the session time zone.

Dates and weeks are always UTC: they are derived from epoch seconds, so a
job gives the same partitions whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def week_start_monday(date: Column) -> Column:
    """The Monday on or before ``date`` (weeks start Monday 00:00 UTC)."""
    return F.date_sub(date, ((F.dayofweek(date) + F.lit(5)) % F.lit(7)).cast("int"))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 UTC, as an integer."""
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("long")
