"""The batch job: clean the history, enrich it with the catalogue, store three tables.

Type means are taken over every raw row before rows without keys are
dropped. The means (at most one row per known type) are computed once and
checkpointed to the shared folder, so the three table writes reuse them
without recomputing or holding them on the driver. The cleaned history is
not cached: at full scale a cache would be a second copy of the history,
while re-reading the two or three needed parquet columns is cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.checks import KNOWN_TYPES
from cinelake.operators.clean import dedupe_events, drop_null_keys, event_type_means, impute_payloads
from cinelake.operators.enrich import (
    enrich_events,
    enrich_movie_averages,
    movie_averages,
    user_and_movie_averages,
    user_averages,
)
from cinelake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS
from cinelake.schemas import (
    ENRICHED_TABLE_SCHEMA,
    MOVIE_AVERAGES_TABLE_SCHEMA,
    USER_AVERAGES_TABLE_SCHEMA,
    conform_to_schema,
)
from cinelake.session import reliable_checkpoint
from cinelake.sinks.jdbc import write_jdbc
from cinelake.sinks.tables import append_rows, read_all_rows, read_table, replace_table

BATCH_TABLES = ("alljoined_batch", "usergrouped_batch", "moviegrouped_batch")


def batch_results(
    events: DataFrame,
    movies: DataFrame,
    dedupe: bool = False,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
    checkpoint_means: bool = True,
    store_averages: bool = False,
) -> dict[str, DataFrame]:
    """The three batch results in their stored shapes, keyed by table name.

    ``store_averages`` computes the user and movie averages at once, in one pass
    over the history, and keeps them in the checkpoint folder; it pays off when both are used.
    """
    if dedupe:
        events = dedupe_events(events)
    means = event_type_means(events, types=KNOWN_TYPES)
    if checkpoint_means:
        means = reliable_checkpoint(means)
    clean = drop_null_keys(impute_payloads(events, means))
    enriched = enrich_events(clean, movies, broadcast_max_rows)
    if store_averages:
        both = reliable_checkpoint(user_and_movie_averages(clean))
        users = both.where("of_user").select("user_id", "event_type", "avg_payload")
        by_movie = both.where("not of_user").select("movie_id", "event_type", "avg_payload")
    else:
        users, by_movie = user_averages(clean), movie_averages(clean)
    movies_avg = enrich_movie_averages(by_movie, movies, broadcast_max_rows=broadcast_max_rows)
    return {
        "alljoined_batch": enriched,
        "usergrouped_batch": users,
        "moviegrouped_batch": movies_avg,
    }


_TABLE_SCHEMAS = {
    "alljoined_batch": ENRICHED_TABLE_SCHEMA,
    "usergrouped_batch": USER_AVERAGES_TABLE_SCHEMA,
    "moviegrouped_batch": MOVIE_AVERAGES_TABLE_SCHEMA,
}


def run_batch_job(
    spark: SparkSession,
    events: DataFrame,
    movies: DataFrame,
    warehouse: str,
    dedupe: bool = False,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Write the three tables (replacing earlier content); return ``table_name, row_count``."""
    results = batch_results(events, movies, dedupe, broadcast_max_rows, store_averages=True)
    for name in BATCH_TABLES:
        replace_table(results[name], warehouse, name, _TABLE_SCHEMAS[name])
    return table_row_counts(spark, warehouse, BATCH_TABLES)


def append_batch_job(
    spark: SparkSession,
    events: DataFrame,
    movies: DataFrame,
    append: Callable[[DataFrame, str], None],
    read: Callable[[str], DataFrame],
) -> DataFrame:
    """Append the three results to their tables, whatever stores them, and report what each gained.

    ``append(rows, table)`` adds rows in the table's stored shape and ``read(table)``
    gives its present content. Earlier rows stay, so a second run adds the same
    rows again. Returns ``table_name, rows_before, rows_added, rows_after,
    null_payloads``, the last being the table's rows without a payload after the run.
    """
    results = batch_results(events, movies, store_averages=True)
    report = []
    for name in BATCH_TABLES:
        payload = "event_payload" if name == "alljoined_batch" else "avg_payload"
        before = read(name).count()
        append(conform_to_schema(results[name], _TABLE_SCHEMAS[name]), name)
        after, empty = read(name).agg(F.count("*"), F.count_if(F.col(payload).isNull())).first()
        report.append((name, before, after - before, after, empty))
    return spark.createDataFrame(
        report, "table_name string, rows_before long, rows_added long, rows_after long, null_payloads long"
    )


def append_batch_job_to_folders(spark: SparkSession, events: DataFrame, movies: DataFrame, warehouse: str) -> DataFrame:
    """:func:`append_batch_job` with parquet tables under ``warehouse``."""
    return append_batch_job(
        spark,
        events,
        movies,
        lambda rows, name: append_rows(rows, warehouse, name),
        lambda name: read_all_rows(spark, warehouse, name, _TABLE_SCHEMAS[name]),
    )


def append_batch_job_to_jdbc(
    spark: SparkSession, events: DataFrame, movies: DataFrame, url: str, properties: dict[str, str]
) -> DataFrame:
    """:func:`append_batch_job` with the tables of the database at ``url``, which must exist."""
    return append_batch_job(
        spark,
        events,
        movies,
        lambda rows, name: write_jdbc(rows, url, name, properties),
        lambda name: spark.read.jdbc(url, name, properties=properties),
    )


def table_row_counts(spark: SparkSession, warehouse: str, names: tuple[str, ...]) -> DataFrame:
    """Row count of each stored table, one row per table; a missing table raises."""
    parts = [
        read_table(spark, warehouse, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
