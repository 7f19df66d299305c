"""Paginated event listings. Pagination runs first, so properties join only to the returned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, isnotnull, sort_array

from hitloom.functions.events import is_activity, is_event_type, latest_first_order
from hitloom.functions.text import contains_any
from hitloom.model import EVENT_KEY, SITE_KEY, EventType
from hitloom.operators.properties.conditions import PropertyFilter
from hitloom.operators.properties.pivots import EVENT_COLUMNS, build_event_pivot
from hitloom.operators.properties.selection import select_events
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.joins import semi_join
from hitloom.plans.ranking import FIRST_PAGE, Pages, paginate
from hitloom.session import materialize

_DISPLAY_COLUMNS = (
    "event_id",
    "session_id",
    "created_at",
    "event_type",
    "event_name",
    "url_path",
)


def event_log(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    search: str | None = None,
    pages: Pages = FIRST_PAGE,
) -> DataFrame:
    """List each website's activity, newest first, with the property keys of every event.

    ``search`` is matched against page view paths and custom event names.
    """
    activity = scope.select(events).where(is_activity())
    if search:
        path_matches = is_event_type(EventType.PAGE_VIEW) & contains_any(
            "url_path", [search]
        )
        name_matches = is_event_type(EventType.CUSTOM) & contains_any(
            "event_name", [search]
        )
        activity = activity.where(path_matches | name_matches)
    deduplicated = activity.select(*SITE_KEY, *_DISPLAY_COLUMNS).distinct()
    paginated = materialize(
        paginate(deduplicated, SITE_KEY, latest_first_order(), pages)
    )
    property_keys = (
        semi_join(scope.in_range(event_data), paginated, EVENT_KEY)
        .groupBy(*EVENT_KEY)
        .agg(sort_array(collect_set("data_key")).alias("keys"))
    )
    return paginated.join(property_keys, list(EVENT_KEY), "left").select(
        *(*SITE_KEY, "rank", "page", *_DISPLAY_COLUMNS),
        isnotnull("keys").alias("has_data"),
        coalesce("keys", array()).alias("property_keys"),
        "total",
        "is_capped",
    )


def property_records(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    pages: Pages = FIRST_PAGE,
    filters: Sequence[PropertyFilter] = (),
) -> DataFrame:
    """List events with properties matching ``filters``, newest first, with all their properties."""
    filtered_events = select_events(events, event_data, scope, filters).select(
        *EVENT_COLUMNS
    )
    event_data = scope.in_range(event_data)
    events_with_data = semi_join(filtered_events, event_data, EVENT_KEY)
    paginated = materialize(
        paginate(events_with_data.distinct(), SITE_KEY, latest_first_order(), pages)
    )
    return build_event_pivot(
        paginated, semi_join(event_data, paginated, EVENT_KEY), keep=paginated.columns
    )
