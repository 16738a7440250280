"""Date-partitioned result folders where a rerun replaces only the dates it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.calendar import utc_date


def write_by_date(df: DataFrame, folder: str, ts: str = "timestamp", date_col: str = "event_date") -> None:
    """Write ``df`` under ``folder/<date_col>=<UTC date of ts>``, replacing only those partitions.

    Rows without a time land in the partition whose date is NULL. Dynamic
    partition overwrite leaves partitions this write has no rows for untouched.
    Rows are dealt out by date first, and adaptive execution cuts and merges the
    parts by size: a busy day is written by many tasks, and a date's number of
    files follows its size.
    """
    (
        df.withColumn(date_col, utc_date(F.col(ts)))
        .hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(folder)
    )


def partition_row_counts(spark: SparkSession, folder: str, date_col: str = "event_date") -> DataFrame:
    """Rows stored in each date partition of ``folder``."""
    return spark.read.parquet(folder).groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"))
