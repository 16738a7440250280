"""cinelake: Spark-native batch and streaming analytics for movie behaviour events.

The library is a set of ``DataFrame -> DataFrame`` operators over two kinds of
input: an event history (``user_id, movie_id, event_type, event_payload,
timestamp``) and a message feed whose records carry the same five fields as
comma-separated UTF-8 text. Operators never collect rows to the driver; I/O
lives in :mod:`cinelake.sources` and :mod:`cinelake.sinks`, whole jobs in
:mod:`cinelake.plans`, and streaming queries in :mod:`cinelake.streaming`.
"""

from cinelake.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MOVIE_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA", "MOVIE_SCHEMA"]
