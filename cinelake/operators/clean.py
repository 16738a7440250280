"""Cleaning the event history: duplicates, type means, imputation and key filtering.

The batch job's order matters and is kept: type means are taken over every
raw row (repeats and rows without keys included), missing payloads are
filled from them, and only then are rows without a user or movie dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.checks import KNOWN_TYPES

DEDUPE_KEYS = ["user_id", "movie_id", "event_type", "event_payload"]


def drop_null_keys(events: DataFrame, keys: Sequence[str] = ("user_id", "movie_id")) -> DataFrame:
    """Keep rows whose ``keys`` are all non-NULL; nothing else is removed.

    Written as ``IS NOT NULL`` filters so they reach the parquet scan as pushed filters.
    """
    cond = None
    for key in keys:
        cond = F.col(key).isNotNull() if cond is None else cond & F.col(key).isNotNull()
    return events.filter(cond)


def dedupe_events(events: DataFrame, keys: Sequence[str] = DEDUPE_KEYS, ts: str = "timestamp") -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal), keeping the earliest non-NULL time.

    Written as an aggregation rather than ``dropDuplicates`` so the surviving
    timestamp is deterministic; the partial aggregate combines map-side, so a
    hot key is collapsed before the shuffle.
    """
    cols = [c for c in events.columns if c not in keys and c != ts]
    aggs = [F.min(ts).alias(ts)] + [F.first(c, ignorenulls=True).alias(c) for c in cols]
    return events.groupBy(*keys).agg(*aggs).select(*events.columns)


def event_type_means(
    events: DataFrame,
    value: str = "event_payload",
    key: str = "event_type",
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Mean of non-NULL ``value`` per ``key`` over all rows given, rounded half-even to one decimal.

    ``types`` restricts the groups (and so bounds the result's size); the
    default keeps every distinct key, NULL included.
    """
    df = events.select(key, value)
    if types is not None:
        df = df.filter(F.col(key).isin(*types))
    return df.groupBy(key).agg(F.bround(F.avg(value), 1).alias("mean_payload"))


def impute_payloads(
    events: DataFrame,
    means: DataFrame | None = None,
    known_types: Sequence[str] = KNOWN_TYPES,
    value: str = "event_payload",
    key: str = "event_type",
) -> DataFrame:
    """Fill a NULL payload of a known type with that type's mean; other types get NULL.

    ``means`` defaults to :func:`event_type_means` over ``events`` restricted
    to ``known_types``, so it has at most ``len(known_types)`` rows and the
    broadcast below is bounded by construction. The plan stays lazy: no mean
    is collected to the driver. Payload becomes a double.
    """
    if means is None:
        means = event_type_means(events, value, key, types=known_types)
    means = means.filter(F.col(key).isin(*known_types)).select(
        F.col(key).alias("_mean_type"), F.col("mean_payload").alias("_mean")
    )
    joined = events.join(F.broadcast(means), F.col(key) == F.col("_mean_type"), "left")
    filled = F.when(
        F.col(key).isin(*known_types), F.coalesce(F.col(value).cast("double"), F.col("_mean"))
    ).cast("double")
    return joined.select(*[filled.alias(c) if c == value else F.col(c) for c in events.columns])


def clean_events(events: DataFrame, dedupe: bool = False) -> DataFrame:
    """The batch job's cleaned history.

    Optionally collapse repeats first (the batch job's intended but disabled
    step), then impute from type means over all rows, then drop rows without
    a user or movie.
    """
    if dedupe:
        events = dedupe_events(events)
    return drop_null_keys(impute_payloads(events))
