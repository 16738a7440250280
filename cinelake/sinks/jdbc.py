"""Writing results to relational tables over JDBC.

Appends match columns by name; table columns absent from the result stay
NULL. Results should be given their stored shape first
(:func:`cinelake.schemas.conform_to_schema`), because a database may round
or truncate doubles written into integer columns. A retried append is stored
twice; :mod:`cinelake.sinks.batches` keeps streaming results free of that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write ``df`` to ``table`` (``mode`` append, or overwrite to replace the content)."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
