"""Derive cookieless visitor ids from keyed hashes of request attributes and a rotating salt."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    lower,
    lpad,
    timestamp_seconds,
    trunc,
)

from hitloom.functions.ids import keyed_uuid, sha512
from hitloom.functions.text import null_if_empty
from hitloom.functions.times import (
    local_date,
    sanitize_epoch_seconds,
    to_local_time,
    week_start,
)
from hitloom.operators.ingest.hits import SOURCE_FIELDS, payload

SaltRotation = Literal["day", "week", "month"]

_PERIOD_STARTS = {
    "day": lambda day: day,
    "week": week_start,
    "month": lambda day: trunc(day, "month"),
}


def with_session(
    hits: DataFrame, secret: str, rotation: SaltRotation = "month"
) -> DataFrame:
    """Add ``website_id``, ``created_at`` and ``session_id`` to hits with ``ip`` and ``agent``.

    Visitors identified by the site keep a permanent id. Anonymous visitors get a new id in each
    UTC ``rotation`` period, so they cannot be tracked across periods.
    """
    if rotation not in _PERIOD_STARTS:
        raise ValueError(
            f"Unknown rotation {rotation!r}; choose one of {tuple(_PERIOD_STARTS)}."
        )
    client_timestamp = timestamp_seconds(sanitize_epoch_seconds(payload("timestamp")))
    timestamped_hits = hits.withColumns(
        {
            "website_id": lower(source_id()),
            "created_at": coalesce(client_timestamp, "received_at"),
        }
    )
    salt = _salt(_PERIOD_STARTS[rotation](local_date("created_at")), lit(0))
    visitor_key = coalesce(
        null_if_empty(payload("id")), concat_ws("", "ip", "agent", salt)
    )
    return timestamped_hits.withColumn(
        "session_id", keyed_uuid(secret, "website_id", visitor_key)
    )


def with_hourly_visit(hits: DataFrame, secret: str) -> DataFrame:
    """Add ``visit_id`` for hits without a token, using one id per session and UTC clock hour."""
    salt = _salt(local_date("created_at"), F.hour(to_local_time("created_at")))
    return hits.withColumn("visit_id", keyed_uuid(secret, "session_id", salt))


def source_id() -> Column:
    """Return the raw website, pixel or link id from the hit's payload."""
    return coalesce(*[null_if_empty(payload(name)) for name in SOURCE_FIELDS])


def _salt(day: Column, hour: Column) -> Column:
    """Return the SHA-512 hash of the given UTC day and hour, formatted as an HTTP date."""
    padded_hour = lpad(hour.cast("string"), 2, "0")
    return sha512(
        concat(date_format(day, "EEE, dd MMM yyyy "), padded_hour, lit(":00:00 GMT"))
    )
