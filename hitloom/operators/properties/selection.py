"""Select the events, visitors and property rows to include in a property report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from hitloom.functions.events import is_activity, is_event_type
from hitloom.functions.text import or_empty
from hitloom.model import EVENT_KEY, SESSION_KEY, SITE_KEY, VISIT_KEY, EventType
from hitloom.operators.properties.conditions import (
    PropertyFilter,
    match_property_filters,
    property_value_as_text,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.joins import skew_safe_join, semi_join
from hitloom.sources.schemas import latest_writes

NamedFilters = Mapping[str, Sequence[PropertyFilter]]


@dataclass(frozen=True)
class PropertySelector:
    """Restricts a report to an ``event`` name, a ``key``, and events or visitors matching ``filters``.

    All fields are optional. Reports on visitor properties ignore ``event``.
    """

    event: str | None = None
    key: str | None = None
    filters: tuple[PropertyFilter, ...] = ()

    def of_event(self, events: DataFrame) -> DataFrame:
        """Filter events by name if ``event`` is set."""
        return (
            events
            if self.event is None
            else events.where(col("event_name") == self.event)
        )

    def of_key(self, properties: DataFrame) -> DataFrame:
        """Filter property rows by key if ``key`` is set."""
        return (
            properties
            if self.key is None
            else properties.where(col("data_key") == self.key)
        )


ALL_PROPERTIES = PropertySelector()


def select_events(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope,
    filters: Sequence[PropertyFilter],
) -> DataFrame:
    """Return the events in scope whose properties match all ``filters``."""
    if not filters:
        return scope.select(events)
    matches = match_property_filters(
        scope.in_range(event_data), EVENT_KEY, {"all": filters}, scope.time_zone
    )
    return semi_join(scope.select(events), matches, EVENT_KEY)


def event_properties(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    filters: Sequence[PropertyFilter] = (),
) -> DataFrame:
    """Return the property rows of events in scope that match ``filters``, with the event name.

    Duplicate property rows are preserved. Events are deduplicated to avoid join fan-out.
    """
    matching_events = select_events(events, event_data, scope, filters)
    event_names = matching_events.select(
        *EVENT_KEY, or_empty("event_name").alias("event_name")
    ).distinct()
    return skew_safe_join(
        scope.in_range(event_data).drop("event_name"), event_names, EVENT_KEY
    )


def custom_event_properties(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    filters: Sequence[PropertyFilter] = (),
) -> DataFrame:
    """Return :func:`event_properties` for custom events only."""
    return event_properties(
        scope.select(events).where(is_event_type(EventType.CUSTOM)),
        event_data,
        scope.unfiltered,
        filters,
    )


def session_properties(
    events: DataFrame,
    session_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    filters: Sequence[PropertyFilter] = (),
) -> DataFrame:
    """Return the current properties of visitors who are active in the scope and match ``filters``.

    Properties are included regardless of write time. ``activity`` is the visitor's action count.
    """
    current_properties = latest_writes(scope.on_sites(session_data))
    activity_events = scope.select(events).where(is_activity())
    visitors = activity_events.groupBy(*SESSION_KEY).agg(count("*").alias("activity"))
    if filters:
        matches = match_property_filters(
            current_properties, SESSION_KEY, {"all": filters}, scope.time_zone
        )
        visitors = visitors.join(matches, list(SESSION_KEY), "left_semi")
    return skew_safe_join(current_properties, visitors, SESSION_KEY)


def get_current_properties(
    session_data: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each visitor's current properties as profile text, including inactive visitors."""
    current_properties = latest_writes(scope.on_sites(session_data))
    return current_properties.select(
        *SESSION_KEY, "data_key", "data_type", property_value_as_text().alias("value")
    )


def get_matching_events(
    events: DataFrame,
    event_data: DataFrame,
    filters: NamedFilters,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return one row per custom event and named filter set that its properties match."""
    output_columns = ("event_id", *SESSION_KEY, "event_name", "created_at")
    custom_events = (
        scope.select(events)
        .where(is_event_type(EventType.CUSTOM))
        .select(*output_columns)
    )
    matches = match_property_filters(
        scope.in_range(event_data), EVENT_KEY, filters, scope.time_zone
    )
    matching_events = skew_safe_join(custom_events, matches, EVENT_KEY).select(
        explode("met").alias("filter_name"), *output_columns
    )
    return matching_events.distinct()


def audience_activity(
    events: DataFrame,
    session_data: DataFrame,
    filters: NamedFilters,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count actions, visitors and visits for each audience defined by a named filter set."""
    property_keys = sorted(
        {item.key for filter_set in filters.values() for item in filter_set}
    )
    current_properties = latest_writes(
        scope.on_sites(session_data).where(col("data_key").isin(property_keys))
    )
    audience_members = match_property_filters(
        current_properties, SESSION_KEY, filters, scope.time_zone
    )
    visit_activity = (
        scope.select(events).where(is_activity()).groupBy(*VISIT_KEY).count()
    )
    return (
        skew_safe_join(visit_activity, audience_members, SESSION_KEY)
        .withColumn("filter_name", explode("met"))
        .groupBy(*SITE_KEY, "filter_name")
        .agg(
            F.sum("count").alias("activity"),
            count_distinct("session_id").alias("visitors"),
            count_distinct("visit_id").alias("visits"),
        )
    )
