"""List visits that have a session recording."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from hitloom.functions.events import latest_first_order
from hitloom.functions.numbers import floor_div
from hitloom.functions.times import to_micros
from hitloom.model import EVENT_ORDER, VISIT_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.visitors.profiles import matches_visitor_search
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.ranking import first_per_group

_ATTRIBUTES = ("browser", "os", "device", "country", "city")


def list_recorded_visits(
    chunks: DataFrame,
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    min_duration: timedelta = timedelta(0),
    search: str | None = None,
) -> DataFrame:
    """Return each recorded visit with its size, duration and the attributes of its latest event.

    ``duration_ms`` is the sum of the chunk durations, so it excludes idle time between chunks.
    """
    duration_micros = F.sum(unix_micros("ended_at") - unix_micros("started_at"))
    recordings = (
        scope.in_range(chunks)
        .select(
            *VISIT_KEY,
            "replay_id",
            "event_count",
            "started_at",
            "ended_at",
            "created_at"
        )
        .distinct()
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("chunks"),
            F.sum("event_count").alias("events"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("created_at").alias("last_chunk_at"),
            floor_div(duration_micros, 1000).alias("duration_ms"),
        )
        .where(col("duration_ms") * 1000 >= to_micros(min_duration))
    )
    filtered_events = scope.select(events)
    filtered_events = (
        filtered_events.where(matches_visitor_search(search))
        if search
        else filtered_events
    )
    joined = skew_safe_join(
        filtered_events.select(*VISIT_KEY, *EVENT_ORDER, *_ATTRIBUTES),
        recordings,
        VISIT_KEY,
    )
    return first_per_group(joined, VISIT_KEY, latest_first_order()).select(
        *recordings.columns, *_ATTRIBUTES
    )
