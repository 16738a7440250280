"""The catalogue: repairing it to one row per id, and spreading it over partitions as a bucketed or ranged read would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.records import BLANKS
from cinelake.operators.joins import sized_broadcast
from cinelake.session import reliable_checkpoint


def by_id_buckets(movies: DataFrame, n: int, key: str = "id") -> DataFrame:
    """``movies`` in ``n`` partitions by ``key`` modulo ``n`` (NULL keys in bucket 0); rows unchanged."""
    bucket = F.coalesce(F.abs(F.col(key) % F.lit(n)), F.lit(0))
    return movies.repartitionById(n, bucket.cast("int"))


def range_index(key: F.Column, lower: int, upper: int, n: int) -> F.Column:
    """The range a key falls in when ``[lower, upper)`` is cut into ``n`` strides.

    Keys below ``lower`` (and NULL) go to the first range, keys at or above the
    last stride's start to the last; the bounds never filter.
    """
    stride = max((upper - lower) // n, 1)
    idx = F.floor((key - F.lit(lower)) / F.lit(stride))
    return F.coalesce(F.least(F.greatest(idx, F.lit(0)), F.lit(n - 1)), F.lit(0))


def by_id_ranges(movies: DataFrame, lower: int, upper: int, n: int, key: str = "id") -> DataFrame:
    """``movies`` in ``n`` partitions by id range; rows unchanged."""
    return movies.repartitionById(n, range_index(F.col(key), lower, upper, n).cast("int"))


def repair_catalogue(movies: DataFrame) -> DataFrame:
    """One row for each ``id`` of ``movies``, with each language spelt one way.

    Of rows that share an id the one with the fewest NULLs stays, then the first in
    the order of its values, whatever order they are stored in. Names lose white
    space at both ends. Languages that differ only in case or in white space at the
    ends all take the spelling among them that comes first. Repairing the result
    again changes nothing.
    """
    fields = ["name", "year", "score", "language"]
    gaps = sum((F.col(f).isNull().cast("int") for f in fields), F.lit(0))
    chosen = movies.groupBy("id").agg(F.min(F.struct(gaps.alias("gaps"), *fields)).alias("row")).select("id", "row.*")
    trimmed = {name: F.btrim(F.col(name), F.lit(BLANKS)) for name in ("name", "language")}
    rows = reliable_checkpoint(chosen.withColumns(trimmed).withColumn("folded", F.lower("language")))
    spelling = rows.where("folded is not null").groupBy("folded").agg(F.min("language").alias("spelling"))
    return rows.join(sized_broadcast(spelling), "folded", "left").select("id", "name", "year", "score", F.col("spelling").alias("language"))
