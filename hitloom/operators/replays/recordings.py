"""Shared recording definitions and helpers for processing events in stored order."""

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    greatest,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from hitloom.functions.json_values import as_integer, member, text_of
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.ranking import deduplicate

RECORDING_KEYS = ("website_id", "visit_id")
STORED_ORDER = ("chunk_index", "created_at", "replay_id", "event_index")

# Type of an event that contains one fragment of a large event's JSON payload.
FRAGMENT_TYPE = "event-fragment"
# Estimated event cost, measured in plain rows sorted: a fixed weight plus payload size in rows.
_EVENT_WEIGHT = 5.0
_ROW_BYTES = 200


class ReplayEventType(IntEnum):
    """The ``type`` of a recorded event."""

    SNAPSHOT = 2
    CHANGE = 3
    META = 4
    CUSTOM = 5


def for_each_recording(
    chunks: DataFrame, transform: Callable[[DataFrame, ScanStrategy], DataFrame]
) -> DataFrame:
    """Deduplicate and explode chunks into ``event`` text and position, then apply ``transform``."""

    def explode_chunks(subset: DataFrame) -> DataFrame:
        elements = posexplode("events").alias("event_index", "event")
        distinct_chunks = deduplicate(subset, *RECORDING_KEYS, "replay_id")
        return distinct_chunks.select(*RECORDING_KEYS, *STORED_ORDER[:-1], elements)

    size_bytes = octet_length(array_join("events", ""))
    weight = greatest(size("events") * _EVENT_WEIGHT + size_bytes / _ROW_BYTES, lit(1))
    recordings = SkewAwareGroups(chunks, RECORDING_KEYS, weight)
    return recordings.apply(
        chunks, lambda subset, strategy: transform(explode_chunks(subset), strategy)
    )


def parse_fragment(event: Column) -> Column:
    """Return a struct of a fragment's ``id``, ``index``, ``total`` and ``value``; null if invalid."""
    fields = {
        "id": text_of(member(event, "data.id")),
        "index": as_integer(member(event, "data.index")),
        "total": as_integer(member(event, "data.total")),
        "value": text_of(member(event, "data.value")),
    }
    is_valid = (
        (text_of(member(event, "type")) == FRAGMENT_TYPE)
        & fields["id"].isNotNull()
        & fields["value"].isNotNull()
        & (fields["index"] >= 0)
        & (fields["index"] < fields["total"])
    )
    return when(
        is_valid, struct(*[value.alias(name) for name, value in fields.items()])
    )
