"""Whole jobs and named queries, each a function of ``(spark, folder)``.

``folder`` holds the input tables as parquet (``movie_events``, ``movies``,
``event_feed``, ``stored_user_averages``). Queries that write tables or keep
streaming state do so in a fresh folder under the session's shared
checkpoint folder. Where a query's result can be stated in SQL, the
statement lives in ``cinelake/plans/sql/<query>.sql``; tests compare the
query with it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns."""
    return resources.files("cinelake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Names of all queries that have an SQL statement of their result."""
    folder = resources.files("cinelake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
