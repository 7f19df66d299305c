"""Column expressions for stored events: type predicates, dimensions and first/last aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lower,
    max_by,
    min_by,
    struct,
    substring,
    when,
)

from hitloom.functions.text import holds, null_if_empty, strip_www
from hitloom.model import EVENT_ORDER, UTM_COLUMNS, VISITOR_COLUMNS, EventType

_DIMENSION_ALIASES = {
    "path": "url_path",
    "query": "url_query",
    "title": "page_title",
    "referrer": "referrer_domain",
    "event": "event_name",
}
_STORED_DIMENSIONS = (
    *_DIMENSION_ALIASES.values(),
    "hostname",
    "tag",
    "distinct_id",
    *VISITOR_COLUMNS,
    *UTM_COLUMNS,
)
DIMENSIONS = (*_DIMENSION_ALIASES, "fullPath", *_STORED_DIMENSIONS)


def is_event_type(event_type: EventType) -> Column:
    """Check whether the row is an event of the given type."""
    return col("event_type") == event_type


def is_view() -> Column:
    """Check whether the row is a view: a page view, a link click or a pixel load."""
    return ~col("event_type").isin(EventType.CUSTOM, EventType.PERFORMANCE)


def is_activity() -> Column:
    """Check whether the row is visitor activity rather than a performance measurement."""
    return col("event_type") != EventType.PERFORMANCE


def is_self_referral() -> Column:
    """Check whether the referrer domain matches the event's hostname."""
    return holds(null_if_empty("referrer_domain") == strip_www("hostname"))


def resolve_column_name(dimension: str) -> str:
    """Resolve a dimension, given by alias or stored name, to its column name."""
    if dimension not in DIMENSIONS:
        raise ValueError(
            f"Unknown dimension {dimension!r}; choose one of {DIMENSIONS}."
        )
    return _DIMENSION_ALIASES.get(dimension, dimension)


def raw_dimension_value(dimension: str) -> Column:
    """Return the stored value of a dimension, without normalization."""
    if dimension == "fullPath":
        return concat_ws("?", "url_path", null_if_empty("url_query"))
    return col(resolve_column_name(dimension))


def normalized_dimension_value(dimension: str) -> Column:
    """Normalize a dimension for rankings: null out self-referrals and strip language regions."""
    column_name = resolve_column_name(dimension)
    if column_name == "referrer_domain":
        return when(~is_self_referral(), col(column_name))
    if column_name == "language":
        return lower(substring(column_name, 1, 2))
    return raw_dimension_value(dimension)


def latest_first_order() -> list[Column]:
    """Return the sort expressions that order events from newest to oldest."""
    return [desc(name) for name in EVENT_ORDER]


def first_event_value(value: Column | str) -> Column:
    """Aggregate function: return ``value`` from the earliest event in the group."""
    return min_by(value, struct(*EVENT_ORDER))


def last_event_value(value: Column | str) -> Column:
    """Aggregate function: return ``value`` from the latest event in the group."""
    return max_by(value, struct(*EVENT_ORDER))
