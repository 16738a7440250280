"""Text codecs between events and message values.

A message value is the five event fields joined by commas, as UTF-8, with an
empty field for NULL and no quoting. Decoding never fails: invalid bytes are
replaced, and a field that does not parse becomes NULL (with ANSI mode on).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blanks trimmed around numeric and time fields: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
_INTEGER = r"^[+-]?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _trimmed(field: Column) -> Column:
    return F.btrim(field, F.lit(BLANKS))


def parse_int(field: Column) -> Column:
    """An optional sign and digits (blanks around allowed) within int range, else NULL."""
    text = _trimmed(field)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_utc_time(field: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` (blanks around allowed) as a valid UTC time, else NULL.

    The instant is built as epoch seconds from the parsed date and the clock
    fields, so it does not depend on the session time zone; impossible dates
    (Feb 30) and clock values (hour 24, second 60) give NULL.
    """
    text = _trimmed(field)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hour, minute, second = (F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18))
    valid = text.rlike(_TIME) & day.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    seconds = F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    return F.when(valid, F.timestamp_seconds(seconds))


def decoded_text(value: Column) -> Column:
    """The value as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_fields(value: Column) -> list[Column]:
    """The five typed event columns of a binary message value, by position."""
    parts = F.split(decoded_text(value), ",", -1)
    return [
        parse_int(F.get(parts, 0)).alias("user_id"),
        parse_int(F.get(parts, 1)).alias("movie_id"),
        F.get(parts, 2).alias("event_type"),
        parse_int(F.get(parts, 3)).alias("event_payload"),
        parse_utc_time(F.get(parts, 4)).alias("timestamp"),
    ]


def format_payload(payload: Column) -> Column:
    """Shortest decimal text of a payload, without exponent or trailing ``.0`` (80, 7.5, 10000000, 0.0005)."""
    text = payload.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(F.contains(text, F.lit("E")), F.coalesce(plain, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def format_utc_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(of_day / 3600)), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), two(F.pmod(of_day, F.lit(60)))
    )
    return F.when(ts.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock))


def encode_value(
    user_id: Column, movie_id: Column, event_type: Column, payload: Column, ts: Column
) -> Column:
    """The UTF-8 message value of one event; only NULL fields are blanked."""
    fields = [
        user_id.cast("string"),
        movie_id.cast("string"),
        event_type,
        format_payload(payload),
        format_utc_time(ts),
    ]
    return F.encode(F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]), "UTF-8")


def with_decode_metrics(decoded: DataFrame, label: str = "feed_decode") -> DataFrame:
    """Attach per-run decode metrics (records, and how many user ids, movie ids, payloads and times parsed).

    The metrics surface through Spark's observation API (query listeners, or
    ``observedMetrics`` in streaming progress). The observation point also
    keeps Catalyst from pushing filters on decoded fields below the decoding,
    where every condition would split and parse the text again.
    """
    return decoded.observe(
        f"{label}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("records"),
        F.count("user_id").alias("user_ids"),
        F.count("movie_id").alias("movie_ids"),
        F.count("event_payload").alias("payloads"),
        F.count("timestamp").alias("times"),
    )
