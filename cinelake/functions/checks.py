"""Validity predicates on event columns.

The vocabulary is exact: only ``watch`` (payload = percent watched, 1..100)
and ``rate`` (payload = rating, 1..10) are known types; other case or blanks
make a different, unknown type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known event types and the inclusive payload range of each.
WATCH = "watch"
RATE = "rate"
KNOWN_TYPES = (WATCH, RATE)
PAYLOAD_RANGE = {WATCH: (1, 100), RATE: (1, 10)}


def is_known_type(event_type: Column) -> Column:
    """True for exactly 'watch' or 'rate'; NULL-safe (NULL gives False)."""
    return F.coalesce(event_type.isin(*KNOWN_TYPES), F.lit(False))


def is_whole_in(payload: Column, low: int, high: int) -> Column:
    """True when ``payload`` is a whole number within ``[low, high]``; NULL gives False."""
    return F.coalesce(
        (payload == F.floor(payload)) & (payload >= F.lit(low)) & (payload <= F.lit(high)),
        F.lit(False),
    )


def payload_in_range(event_type: Column, payload: Column) -> Column:
    """Payload is a whole number in its known type's range (False for unknown types or NULLs)."""
    cond = F.lit(False)
    for name, (low, high) in PAYLOAD_RANGE.items():
        cond = F.when(event_type == F.lit(name), is_whole_in(payload, low, high)).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def is_valid_rating() -> Column:
    """A usable rating: user, movie and time present, type exactly 'rate', payload whole in 1..10."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("event_type") == F.lit(RATE))
        & is_whole_in(F.col("event_payload"), *PAYLOAD_RANGE[RATE])
    )


def is_valid_watch() -> Column:
    """A usable watch: user, movie and time present, type exactly 'watch', payload whole in 1..100."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("event_type") == F.lit(WATCH))
        & is_whole_in(F.col("event_payload"), *PAYLOAD_RANGE[WATCH])
    )
