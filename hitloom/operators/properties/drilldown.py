"""Profiles of the events and audiences that match named sets of property filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from hitloom.model import EVENT_KEY, SESSION_KEY
from hitloom.operators.properties import reports, selection
from hitloom.operators.properties.conditions import match_property_filters
from hitloom.operators.properties.selection import NamedFilters, PropertySelector
from hitloom.operators.scope import Scope
from hitloom.plans.joins import skew_safe_join, prefilter_by_keys
from hitloom.plans.reshape import union_all
from hitloom.session import materialize
from hitloom.sources.schemas import latest_writes

_FILTER_KEYS = ("side", "filter_name")
_VALUE_COLUMNS = ("data_type", "string_value", "number_value", "created_at")
_STATISTICS = ("samples", "total", "mean", "median", "minimum", "maximum")


def of_passing_events(
    events: DataFrame,
    event_data: DataFrame,
    filters: NamedFilters,
    scope: Scope,
    about: PropertySelector,
) -> DataFrame:
    """Return the properties of custom events that match any set in ``filters``.

    The ``met`` column lists the names of the matched sets.
    """
    matches = materialize(
        match_property_filters(
            scope.in_range(event_data), EVENT_KEY, filters, scope.time_zone
        )
    )
    candidate_events = prefilter_by_keys(
        about.of_event(scope.select(events)), matches, EVENT_KEY
    )
    candidate_data = prefilter_by_keys(event_data, matches, EVENT_KEY)
    properties = selection.custom_event_properties(
        candidate_events, candidate_data, scope.unfiltered, about.filters
    )
    return skew_safe_join(about.of_key(properties), matches, EVENT_KEY).withColumn(
        "side", lit("event")
    )


def of_passing_sessions(
    events: DataFrame,
    session_data: DataFrame,
    filters: NamedFilters,
    scope: Scope,
    about: PropertySelector,
) -> DataFrame:
    """Return the current properties of active visitors who match any set in ``filters``.

    The ``met`` column lists the names of the matched sets.
    """
    property_keys = sorted(
        {item.key for filter_set in filters.values() for item in filter_set}
    )
    current_properties = latest_writes(
        scope.on_sites(session_data).where(col("data_key").isin(property_keys))
    )
    matches = materialize(
        match_property_filters(
            current_properties, SESSION_KEY, filters, scope.time_zone
        )
    )
    candidate_events, candidate_data = (
        prefilter_by_keys(df, matches, SESSION_KEY)
        for df in (scope.select(events), session_data)
    )
    properties = selection.session_properties(
        candidate_events, candidate_data, scope.unfiltered, about.filters
    )
    labels = {"side": lit("session"), "event_name": lit("")}
    return skew_safe_join(about.of_key(properties), matches, SESSION_KEY).withColumns(
        labels
    )


def profile_properties(
    properties: DataFrame, value_zone: str = "UTC", number_zone: str = "UTC"
) -> DataFrame:
    """Compute statistics for ``numbers`` and daily counts for other ``values`` per filter set.

    A property is counted once for each filter set that its event or visitor matched. Event values
    are counted by row, and audience values by distinct visitor.
    """
    keys = (*_FILTER_KEYS, *reports.EVENT_PROPERTY_KEYS)
    exploded = properties.withColumn("filter_name", explode("met"))
    report_input = materialize(exploded.select(*keys, "session_id", *_VALUE_COLUMNS))
    count_exprs = {"event": count("*"), "session": count_distinct("session_id")}
    value_counts = union_all(
        reports.value_series(
            report_input.where(col("side") == side),
            keys,
            count_expr.alias("samples"),
            "day",
            value_zone,
        )
        for side, count_expr in count_exprs.items()
    ).withColumns({"report": lit("values"), "period": col("bucket").cast("string")})
    numeric_stats = reports.numeric_stats(report_input, keys, number_zone).withColumns(
        {"report": lit("numbers"), "value": lit("")}
    )
    return union_all([numeric_stats, value_counts]).select(
        *_FILTER_KEYS,
        "report",
        *reports.EVENT_PROPERTY_KEYS,
        "value",
        "period",
        *_STATISTICS
    )
