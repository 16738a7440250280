"""Running a SQL statement over DataFrames bound by name.

``spark.sql`` substitutes each ``{name}`` in the statement with the given
DataFrame, so no session-wide temporary view is created or left behind.
Values are passed as named parameters (``:name``), never spliced into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Missing payloads filled from type means, in SQL: the statement form of impute_payloads.
IMPUTE_PAYLOADS_SQL = """
SELECT e.user_id, e.movie_id, e.event_type,
       CASE WHEN e.event_type IN ('watch', 'rate')
            THEN coalesce(CAST(e.event_payload AS DOUBLE), m.mean_payload) END AS event_payload,
       e.timestamp
FROM {events} e
LEFT JOIN (
    SELECT event_type, bround(avg(event_payload), 1) AS mean_payload
    FROM {events}
    WHERE event_type IN ('watch', 'rate')
    GROUP BY event_type
) m ON e.event_type = m.event_type
"""


def sql_over(spark: SparkSession, statement: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``statement`` with ``{name}`` bound to ``frames[name]`` and ``:param`` to ``args``."""
    return spark.sql(statement, args=args, **frames)


def impute_payloads_sql(spark: SparkSession, events: DataFrame) -> DataFrame:
    """impute_payloads expressed as one SQL statement over ``events``."""
    return sql_over(spark, IMPUTE_PAYLOADS_SQL, events=events)
