"""Predefined property reports over a folder of tables."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from hitloom.functions.events import is_activity
from hitloom.model import SESSION_KEY, SITE_KEY, DataType
from hitloom.operators import defaults
from hitloom.operators.properties import dates, drilldown, pivots, reports, selection
from hitloom.operators.properties.conditions import PropertyFilter
from hitloom.operators.properties.reports import (
    EVENT_PROPERTY_KEYS,
    SESSION_PROPERTY_KEYS,
)
from hitloom.operators.properties.selection import (
    ALL_PROPERTIES,
    NamedFilters,
    PropertySelector,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.visitors.profiles import activity_counts
from hitloom.plans.joins import semi_join
from hitloom.plans.ranking import Pages, paginate
from hitloom.plans.reshape import union_all
from hitloom.sources.schemas import EVENT_DATA, SESSION_DATA, Table, latest_writes
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

DATE_COUNTS = Table("date_property_counts")
DATE_WEEKDAYS = Table("date_property_weekdays")

EVENT_FILTERS = {
    "big_foreign_orders": (
        PropertyFilter("revenue", "gte", 50, DataType.NUMBER),
        PropertyFilter("currency", "neq", "USD", DataType.TEXT),
    ),
    "sale_not_gift": (
        PropertyFilter("labels", "has", "sale", DataType.ARRAY),
        PropertyFilter("gift", "eq", "false", DataType.BOOLEAN),
    ),
    "no_sale": (PropertyFilter("labels", "lacks", "sale", DataType.ARRAY),),
    "late_renewals": (
        PropertyFilter("renews_on", "after", date(2026, 9, 30), DataType.DATE),
        PropertyFilter("tier", "c", "plus", DataType.TEXT),
    ),
}
AUDIENCES = {
    "big_teams": (
        PropertyFilter("seats", "gt", 2, DataType.NUMBER),
        PropertyFilter("tier", "neq", "basic", DataType.TEXT),
    ),
    "eco_verified": (
        PropertyFilter("topics", "has", "eco", DataType.ARRAY),
        PropertyFilter("verified", "eq", "true", DataType.BOOLEAN),
    ),
    "veterans": (
        PropertyFilter("joined_on", "before", date(2025, 1, 1), DataType.DATE),
    ),
}


def event_property_catalog(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """List each website's event property keys and types with their frequencies."""
    properties = _load_event_properties(
        Tables(spark, folder), scope, about, selection.event_properties
    )
    return reports.event_catalog(properties)


def event_property_totals(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Count events with properties, distinct property keys and property rows per website."""
    properties = _load_event_properties(
        Tables(spark, folder), scope, about, selection.event_properties
    )
    return reports.event_property_totals(properties)


def event_property_fields(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Count event property rows per website, key and type."""
    properties = _load_event_properties(
        Tables(spark, folder), scope, about, selection.event_properties
    )
    return reports.event_fields(properties)


def event_property_values(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 100,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Return the most frequent values of each property per custom event."""
    properties = _load_event_properties(Tables(spark, folder), scope, about)
    return reports.top_values(properties, EVENT_PROPERTY_KEYS, limit)


def event_property_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Return daily counts of each text, boolean and array value of custom event properties."""
    properties = _load_event_properties(Tables(spark, folder), scope, about)
    row_count = count("*").alias("total")
    series = reports.value_series(
        properties, EVENT_PROPERTY_KEYS, row_count, "day", scope.time_zone
    )
    return series.withColumnRenamed("bucket", "local_date")


def event_numeric_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    unit: str = "month",
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Compute the count, sum and mean of each numeric event property per local time ``unit``."""
    properties = _load_event_properties(Tables(spark, folder), scope, about)
    return reports.numeric_series(
        properties, EVENT_PROPERTY_KEYS, unit, scope.time_zone
    )


def event_numeric_stats(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Compute the daily and overall sum, mean, median and range of each numeric event property."""
    properties = _load_event_properties(Tables(spark, folder), scope, about)
    return reports.numeric_stats(properties, EVENT_PROPERTY_KEYS, scope.time_zone)


def event_property_filter(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    filters: NamedFilters = EVENT_FILTERS,
) -> DataFrame:
    """Return the custom events that match saved sets of typed property filters."""
    tables = Tables(spark, folder)
    return selection.get_matching_events(
        tables.events, tables.event_data, filters, scope
    )


def event_property_pivot(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per event with its properties as parallel arrays, partitioned by month."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    store.commit(
        replace={
            pivots.EVENT_PIVOT: pivots.build_event_pivot(
                tables.events, tables.event_data
            )
        }
    )
    return pivots.EVENT_PIVOT.without_split(store.read(pivots.EVENT_PIVOT))


def visitor_properties(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each visitor's current properties, formatted as text for their profile."""
    return selection.get_current_properties(Tables(spark, folder).session_data, scope)


def session_property_catalog(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    key: str = "tier",
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """List each website's current visitor property keys and types."""
    return reports.session_catalog(
        _load_session_properties(Tables(spark, folder), scope, about), key
    )


def session_property_values(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Return the most frequent current values of each visitor property, weighted by activity."""
    properties = _load_session_properties(Tables(spark, folder), scope, about)
    return reports.top_values(
        properties, SESSION_PROPERTY_KEYS, limit, weight=col("activity")
    )


def session_property_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Count visitors per current text, boolean and array value, grouped by write date."""
    properties = _load_session_properties(Tables(spark, folder), scope, about)
    session_count = count_distinct("session_id").alias("sessions")
    series = reports.value_series(
        properties, SESSION_PROPERTY_KEYS, session_count, "day", scope.time_zone
    )
    return series.withColumnRenamed("bucket", "local_date")


def session_numeric_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    unit: str = "month",
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Compute the visitor count, sum and mean of each numeric visitor property per write-time bucket."""
    properties = _load_session_properties(Tables(spark, folder), scope, about)
    series = reports.numeric_series(
        properties, SESSION_PROPERTY_KEYS, unit, scope.time_zone
    )
    return series.withColumnRenamed("samples", "sessions")


def session_numeric_stats(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Compute the sum, mean, median and range of each numeric property, using one value per visitor."""
    properties = _load_session_properties(Tables(spark, folder), scope, about)
    stats = reports.numeric_stats(properties, SESSION_PROPERTY_KEYS, scope.time_zone)
    return stats.withColumnRenamed("samples", "sessions")


def session_property_leaderboard(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Rank the values of visitors' text properties, such as organisation or tier, by activity.

    The scope's filters only select the visitors; all of their activity in its time range is counted.
    """
    tables = Tables(spark, folder)
    if scope.is_filtered or about.filters:
        properties = _load_session_properties(tables, scope, about)
    else:
        properties = latest_writes(about.of_key(scope.on_sites(tables.session_data)))
    return reports.rank_values_by_activity(
        properties, activity_counts(tables.events, scope.unfiltered)
    )


def session_property_filter(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    filters: NamedFilters = AUDIENCES,
) -> DataFrame:
    """Aggregate activity for audiences defined by typed filters on current visitor properties."""
    tables = Tables(spark, folder)
    return selection.audience_activity(
        tables.events, tables.session_data, filters, scope
    )


def session_property_pivot(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    key: str = "tier",
    filters: Sequence[PropertyFilter] = (),
    pages: Pages | None = None,
) -> DataFrame:
    """Write each visitor's properties as parallel arrays and return active visitors with ``key``.

    ``filters`` restricts the result. ``pages`` paginates it by the key's write time, newest first.
    """
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    store.commit(
        replace={pivots.SESSION_PIVOT: pivots.build_session_pivot(tables.session_data)}
    )
    sessions_with_key = pivots.filter_sessions_with_key(
        store.read(pivots.SESSION_PIVOT), key
    )
    activity_events = scope.select(tables.events).where(is_activity())
    matching_rows = (
        _load_session_properties(
            tables, scope, PropertySelector(filters=tuple(filters))
        )
        if filters
        else activity_events
    )
    sessions = semi_join(sessions_with_key, matching_rows, SESSION_KEY)
    return (
        paginate(sessions, SITE_KEY, [desc("written_at"), "session_id"], pages)
        if pages
        else sessions
    )


def date_property_profile(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    about: PropertySelector = ALL_PROPERTIES,
) -> DataFrame:
    """Return a histogram of each date property, and write per-second counts and weekday shares."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    keys = ("website_id", "scope", "data_key")
    properties = union_all(
        loader(tables, scope, about).withColumn("scope", lit(name))
        for name, loader in {
            "event": _load_event_properties,
            "session": _load_session_properties,
        }.items()
    )
    store.commit(
        replace={
            DATE_COUNTS: dates.count_date_values(properties, keys, scope.time_zone)
        }
    )
    counts = store.read(DATE_COUNTS)
    store.commit(replace={DATE_WEEKDAYS: dates.compute_weekday_shares(counts, keys)})
    return dates.build_date_histogram(counts, keys)


def property_drilldown(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    event_filters: NamedFilters = EVENT_FILTERS,
    audiences: NamedFilters = AUDIENCES,
    about: PropertySelector = ALL_PROPERTIES,
    number_zone: str = "UTC",
) -> DataFrame:
    """Compute statistics and daily value counts for events and audiences matching saved filters.

    All property keys are included unless ``about`` specifies one. Date filters and value counts
    use the scope's time zone, while statistics are grouped by date in ``number_zone``.
    """
    if not event_filters and not audiences:
        raise ValueError("At least one set of filters is needed.")
    tables = Tables(spark, folder)
    sources = (
        (drilldown.of_passing_events, EVENT_DATA, event_filters),
        (drilldown.of_passing_sessions, SESSION_DATA, audiences),
    )
    properties = union_all(
        select_properties(tables.events, tables.read(table), filters, scope, about)
        for select_properties, table, filters in sources
        if filters
    )
    return drilldown.profile_properties(properties, scope.time_zone, number_zone)


def _load_event_properties(
    tables: Tables,
    scope: Scope,
    about: PropertySelector,
    select: Callable[..., DataFrame] = selection.custom_event_properties,
) -> DataFrame:
    events = about.of_event(scope.select(tables.events))
    return about.of_key(
        select(events, tables.event_data, scope.unfiltered, about.filters)
    )


def _load_session_properties(
    tables: Tables, scope: Scope, about: PropertySelector
) -> DataFrame:
    events = tables.events
    session_data = tables.session_data
    return about.of_key(
        selection.session_properties(events, session_data, scope, about.filters)
    )
