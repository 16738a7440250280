"""Dimension joins with a checked broadcast.

The catalogue is small but not fixed: it grows with the deployment. A side is
broadcast only after a bounded probe proves it has at most ``max_rows`` rows
(the probe reads at most ``max_rows + 1`` rows, however big the side is).
Beyond that bound the join is left to Catalyst: a sort-merge join whose
skewed partitions (one movie holds about a tenth of all events) adaptive
execution splits at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import reliable_checkpoint

# Catalogue rows are about 100 bytes; 200k rows stay well under a broadcast's memory budget.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (probe stops after ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` written out.

    A side read from the checkpoint folder is no aggregate any more, without
    which adaptive execution could not split a skewed join with it. ``max_rows=None`` skips the probe and never hints (for sides whose size is
    unknown and not worth probing, such as streams).
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if fits_broadcast(df, max_rows) else reliable_checkpoint(df)
