"""Schemas of the inputs and the stored result tables, declared once.

``conform_to_schema`` gives a result its stored shape: stored column order,
doubles narrowed to integers (rounded half to even, as a relational ``INT``
column stores them), and absent columns filled with NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_COLUMNS = ["user_id", "movie_id", "event_type", "event_payload", "timestamp"]

# The history as its text files declare it: columns bind by position.
EVENT_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("movie_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("event_payload", FloatType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Feed events: the same fields decoded from a message value; payloads are integers.
FEED_EVENT_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("movie_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("event_payload", IntegerType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Raw records of the message topic.
FEED_RECORD_SCHEMA = StructType(
    [
        StructField("record_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

MOVIE_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("year", IntegerType()),
        StructField("score", FloatType()),
        StructField("language", StringType()),
    ]
)

ENRICHED_TABLE_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("movie_name", StringType()),
        StructField("movie_year", IntegerType()),
        StructField("movie_score", FloatType()),
        StructField("event_type", StringType()),
        StructField("event_payload", IntegerType()),
        StructField("timestamp", TimestampType()),
    ]
)

USER_AVERAGES_TABLE_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("avg_payload", IntegerType()),
    ]
)

MOVIE_AVERAGES_TABLE_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("event_type", StringType()),
        StructField("avg_payload", IntegerType()),
        StructField("score", FloatType()),
        StructField("year", IntegerType()),
    ]
)

STREAM_USER_AVERAGES_TABLE_SCHEMA = StructType(
    USER_AVERAGES_TABLE_SCHEMA.fields + [StructField("timestamp", TimestampType())]
)
STREAM_MOVIE_AVERAGES_TABLE_SCHEMA = StructType(
    MOVIE_AVERAGES_TABLE_SCHEMA.fields + [StructField("timestamp", TimestampType())]
)

# Stored result tables by name.
RESULT_TABLES = {
    "alljoined_batch": ENRICHED_TABLE_SCHEMA,
    "usergrouped_batch": USER_AVERAGES_TABLE_SCHEMA,
    "moviegrouped_batch": MOVIE_AVERAGES_TABLE_SCHEMA,
    "alljoined_stream": ENRICHED_TABLE_SCHEMA,
    "usergrouped_stream": STREAM_USER_AVERAGES_TABLE_SCHEMA,
    "moviegrouped_stream": STREAM_MOVIE_AVERAGES_TABLE_SCHEMA,
}


def round_to_int(col: Column) -> Column:
    """Nearest integer, ties to even (6.5 -> 6, 7.5 -> 8); NULL stays NULL."""
    return F.bround(col.cast(DoubleType()), 0).try_cast(IntegerType())


def _narrow(col: Column, source: DataType, target: DataType) -> Column:
    if isinstance(target, (IntegerType, LongType)) and isinstance(source, (DoubleType, FloatType)):
        return F.bround(col.cast(DoubleType()), 0).try_cast(target)
    return col.cast(target)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, narrowing types; absent columns become NULL."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_narrow(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
