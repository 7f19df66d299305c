"""Pivot properties into parallel arrays, with one row per event or visitor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    element_at,
    sort_array,
    struct,
    when,
)

from hitloom.functions.text import or_empty
from hitloom.functions.times import format_iso8601
from hitloom.model import EVENT_KEY, SESSION_KEY, SITE_KEY, DataType
from hitloom.operators.properties.conditions import has_type
from hitloom.sources.schemas import BY_EVENT_MONTH, Table, latest_writes

EVENT_PIVOT = Table(
    "event_property_pivot", split=BY_EVENT_MONTH, order=(*SITE_KEY, "created_at")
)
SESSION_PIVOT = Table("session_property_pivot", order=SESSION_KEY)

EVENT_COLUMNS = ("event_id", *SESSION_KEY, "event_name", "url_path", "created_at")

_ARRAY_FIELDS = {
    "property_keys": "data_key",
    "property_types": "data_type",
    "property_values": "value",
}


def build_event_pivot(
    events: DataFrame, event_data: DataFrame, keep: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Build one row per event that has properties, with entries deduplicated and sorted by key."""
    entries = collect_set(struct("data_key", "data_type", format_property_value()))
    entries_by_event = event_data.groupBy(*EVENT_KEY).agg(
        sort_array(entries).alias("entries")
    )
    unique_events = events.select(*keep).dropDuplicates(list(EVENT_KEY))
    return unique_events.join(entries_by_event, list(EVENT_KEY)).select(
        *keep, *_extract_array_columns(**_ARRAY_FIELDS)
    )


def build_session_pivot(session_data: DataFrame) -> DataFrame:
    """Pivot each visitor's current properties, sorted by key, with distinct IDs and write times."""
    entry = struct(
        "data_key", "data_type", format_property_value(), "distinct_id", "created_at"
    )
    return (
        latest_writes(session_data)
        .groupBy(*SESSION_KEY)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *SESSION_KEY,
            *_extract_array_columns(
                **_ARRAY_FIELDS, distinct_ids="distinct_id", write_times="created_at"
            ),
        )
    )


def filter_sessions_with_key(pivot: DataFrame, key: str) -> DataFrame:
    """Return :func:`build_session_pivot` rows that have ``key``, with its distinct ID and write time."""
    position = array_position("property_keys", key).cast("int")
    return pivot.where(position > 0).select(
        *SESSION_KEY,
        element_at("distinct_ids", position).alias("distinct_id"),
        element_at("write_times", position).alias("written_at"),
        *_ARRAY_FIELDS,
    )


def format_property_value() -> Column:
    """Format a property's pivot ``value`` as a four-decimal number, a UTC timestamp or plain text."""
    text = (
        when(has_type(DataType.NUMBER), col("number_value").cast("string"))
        .when(has_type(DataType.DATE), format_iso8601("date_value"))
        .otherwise(col("string_value"))
    )
    return or_empty(text).alias("value")


def _extract_array_columns(**fields: str) -> list[Column]:
    return [col(f"entries.{field}").alias(name) for name, field in fields.items()]
