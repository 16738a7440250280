"""Plain-Python statement of the feed decoding rules, used to check decoding."""

from __future__ import annotations

import datetime
import re

import pandas as pd

_WS = " \t\n\x0b\f\r"
_INT = re.compile(r"[+-]?[0-9]+")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _int(field):
    if field is None:
        return None
    text = field.strip(_WS)
    if not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _time(field):
    if field is None:
        return None
    text = field.strip(_WS)
    if not _TIME.fullmatch(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_decode(value):
    """Plain-Python statement of the decoding rules, one record at a time."""
    if value is None:
        return (None,) * 5
    parts = bytes(value).decode("utf-8", errors="replace").split(",")
    parts += [None] * (5 - len(parts))
    return (_int(parts[0]), _int(parts[1]), parts[2], _int(parts[3]), _time(parts[4]))



def decoded_feed(folder: str) -> pd.DataFrame:
    """Every feed record with its decoded fields, in feed order."""
    raw = pd.read_parquet(f"{folder}/event_feed.parquet")
    raw = raw.sort_values(["broker_ts", "record_partition", "record_offset"]).reset_index(drop=True)
    fields = [py_decode(v) for v in raw.value]
    out = pd.DataFrame(fields, columns=["user_id", "movie_id", "event_type", "event_payload", "timestamp"])
    out.insert(0, "broker_ts", raw.broker_ts.dt.tz_convert("UTC").dt.tz_localize(None))
    out.insert(0, "record_offset", raw.record_offset)
    out.insert(0, "record_partition", raw.record_partition)
    return out
