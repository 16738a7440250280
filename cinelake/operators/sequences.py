"""Ordered per-user computations that stay parallel for heavy users.

A window partitioned by user alone would put all of one user's history into
one task, and one user can hold a large share of all events. These operators
order rows within (user, UTC day) chunks instead, which bounds every window
partition by the seconds in a day, and carry the few values that cross a day
boundary through a per-(user, day) summary of one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.calendar import SECONDS_PER_DAY

_SEC = "_sec"
_DAY = "_day"


def with_chunk(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add epoch seconds and the UTC day number of ``ts``."""
    return df.withColumn(_SEC, F.unix_seconds(F.col(ts))).withColumn(
        _DAY, F.floor(F.col(_SEC) / F.lit(SECONDS_PER_DAY))
    )


def by_chunk(df: DataFrame, key: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """:func:`with_chunk` with the rows of each (key, day) brought together.

    Groupings and windows within a chunk, whatever other columns they have, then need no further shuffle.
    """
    return with_chunk(df, ts).repartition(key, _DAY)


def previous_second(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``_prev_sec``: the key's latest strictly earlier second (NULL for its first).

    ``df`` must carry the columns of :func:`with_chunk`. Rows sharing a second
    get the same previous second.
    """
    in_day = Window.partitionBy(key, _DAY).orderBy(_SEC).rangeBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(key, _DAY).agg(F.max(_SEC).alias("_day_last"))
    before = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(key, _DAY, F.max("_day_last").over(before).alias("_carry_prev"))
    out = df.withColumn("_prev_in_day", F.max(_SEC).over(in_day)).join(carry, [key, _DAY], "left")
    return out.withColumn("_prev_sec", F.coalesce("_prev_in_day", "_carry_prev")).drop(
        "_prev_in_day", "_carry_prev"
    )


def previous_in_order(df: DataFrame, keys: list[str], chunk: str, order: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``order`` value strictly below the row's, within ``keys``.

    Rows are ordered within (``keys``, ``chunk``) windows; values from earlier
    chunks arrive through a one-row-per-chunk summary. ``chunk`` must be
    non-decreasing in ``order``.
    """
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*keys, chunk).agg(F.max(order).alias("_chunk_last"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*keys, chunk, F.max("_chunk_last").over(before).alias("_carry"))
    with_prev = df.withColumn("_in_chunk", F.max(order).over(in_chunk)).join(carry, [*keys, chunk], "left")
    return with_prev.withColumn(out, F.coalesce("_in_chunk", "_carry")).drop("_in_chunk", "_carry")


def prefix_max_before(summary: DataFrame, order: str, value: str, out: str, block: int = 1024) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows with a smaller ``order`` (NULL for the first).

    For summaries ordered along one global axis (such as time slices). Rows
    are ordered within blocks of ``block`` consecutive ``order`` values; only
    one row per block takes part in the global step, so no single task ever
    orders more than the number of blocks.
    """
    keyed = summary.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("_block", F.max("_block_max").over(earlier).alias("_before_block"))
    return (
        keyed.withColumn("_in_block", F.max(value).over(within))
        .join(carry, "_block", "left")
        .withColumn(out, F.greatest("_in_block", "_before_block"))
        .drop("_block", "_in_block", "_before_block")
    )


def sessionize(df: DataFrame, gap_seconds: int, key: str = "user_id") -> DataFrame:
    """Add ``_session_start`` (epoch seconds) to rows carrying :func:`with_chunk` columns, in one carry pass.

    Within each (key, day) chunk a row opens a session when the previous
    second in the chunk is ``gap_seconds`` or more before it. Whether a
    chunk's first second opens one, and which session is still open when a
    chunk begins, follow from a single one-row-per-chunk summary (first and
    last second, last in-chunk opening) scanned in day order per key.
    """
    in_chunk_before = Window.partitionBy(key, _DAY).orderBy(_SEC).rangeBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_prev", F.max(_SEC).over(in_chunk_before))
    local = local.withColumn(
        "_local_open",
        F.when(F.col("_local_prev").isNotNull() & (F.col(_SEC) - F.col("_local_prev") >= F.lit(gap_seconds)), F.col(_SEC)),
    )
    days = local.groupBy(key, _DAY).agg(
        F.min(_SEC).alias("_first"), F.max(_SEC).alias("_last"), F.max("_local_open").alias("_last_local_open")
    )
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prev_last", F.max("_last").over(earlier))
    first_opens = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= F.lit(gap_seconds))
    days = days.withColumn("_first_open", F.when(first_opens, F.col("_first"))).withColumn(
        "_day_open", F.coalesce("_last_local_open", "_first_open")
    )
    days = days.withColumn("_carry_open", F.max("_day_open").over(earlier)).select(
        key, _DAY, "_first_open", "_carry_open"
    )
    joined = local.join(days, [key, _DAY], "left")
    opens_here = F.coalesce("_local_open", F.when(F.col("_local_prev").isNull(), F.col("_first_open")))
    upto = Window.partitionBy(key, _DAY).orderBy(_SEC).rangeBetween(Window.unboundedPreceding, 0)
    started = joined.withColumn("_session_start", F.coalesce(F.max(opens_here).over(upto), F.col("_carry_open")))
    return started.drop("_local_prev", "_local_open", "_first_open", "_carry_open")
