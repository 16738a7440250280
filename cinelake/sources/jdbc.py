"""Reading the catalogue from a relational table over JDBC, in parallel.

Two ways to split the read into ``n`` parallel queries: by ranges of a
numeric column (bounds set the stride only and never filter), or by the key
modulo ``n`` (no range knowledge needed; NULL keys go to bucket 0 and
negative keys to the bucket of their absolute remainder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    properties: dict[str, str],
) -> DataFrame:
    """``n`` parallel range queries on ``column`` (rows outside the bounds go to the end ranges)."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=n, properties=properties)


def bucket_predicates(key: str, n: int) -> list[str]:
    """One WHERE clause per bucket ``key mod n``; together they cover every row exactly once."""
    preds = []
    for b in range(n):
        cond = f"MOD({key}, {n}) IN ({b}, {-b})" if b else f"(MOD({key}, {n}) = 0 OR {key} IS NULL)"
        preds.append(cond)
    return preds


def read_jdbc_buckets(
    spark: SparkSession, url: str, table: str, key: str, n: int, properties: dict[str, str]
) -> DataFrame:
    """``n`` parallel queries, one per bucket of ``key`` modulo ``n``."""
    return spark.read.jdbc(url, table, predicates=bucket_predicates(key, n), properties=properties)
