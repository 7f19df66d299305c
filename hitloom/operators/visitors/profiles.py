"""Visitor profiles, statistics and activity history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, desc, lit, struct

from hitloom.functions.events import is_activity, is_event_type, latest_first_order
from hitloom.functions.text import any_of, contains_any, null_if_empty
from hitloom.functions.times import elapsed_seconds
from hitloom.model import (
    EVENT_KEY,
    EVENT_ORDER,
    PROFILE_COLUMNS,
    SESSION_KEY,
    SITE_KEY,
    VISIT_KEY,
    EventType,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import FIRST_PAGE, Pages, paginate, top_k

VISITOR_SEARCH_COLUMNS = ("distinct_id", "city", "browser", "os", "device")

_ACTION_COLUMNS = (
    "event_id",
    "visit_id",
    "created_at",
    "event_type",
    "event_name",
    "url_path",
)


def matches_visitor_search(
    search: str, columns: Sequence[str] = VISITOR_SEARCH_COLUMNS
) -> Column:
    """Return a case-insensitive predicate for whether any of ``columns`` contains ``search``."""
    return any_of(contains_any(name, [search]) for name in columns)


def visitor_stats(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count page views, custom events, and distinct visitors, visits and countries per website."""
    return (
        scope.select(events)
        .where(is_activity())
        .groupBy(*VISIT_KEY, null_if_empty("country").alias("country"))
        .agg(*_counts_by_type())
        .groupBy(*SITE_KEY)
        .agg(
            F.sum("views").alias("pageviews"),
            F.sum("events").alias("events"),
            count_distinct("session_id").alias("visitors"),
            count_distinct("visit_id").alias("visits"),
            count_distinct("country").alias("countries"),
        )
    )


def activity_counts(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count ``activity`` rows, distinct ``visits``, page ``views`` and ``events`` per visitor."""
    return (
        scope.select(events)
        .where(is_activity())
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("activity"),
            count_distinct("visit_id").alias("visits"),
            *_counts_by_type(),
        )
    )


def visitor_profiles(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    attributes: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Return one row per visitor with activity totals, time spent and latest action attributes."""
    visits = (
        scope.select(events)
        .where(is_activity())
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("created_at").alias("first_at"),
            F.max(struct(*EVENT_ORDER, *attributes)).alias("latest"),
            *_counts_by_type(),
        )
    )
    return build_profiles_from_visits(visits, attributes)


def build_profiles_from_visits(
    visits: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Aggregate visits into visitor profiles.

    ``visits`` must have ``first_at``, ``views``, ``events`` and a ``latest`` action struct.
    """
    profiles = visits.groupBy(*SESSION_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max("latest.created_at").alias("last_at"),
        count("*").alias("visits"),
        F.sum("views").alias("views"),
        F.sum("events").alias("events"),
        F.sum(elapsed_seconds("first_at", "latest.created_at")).alias("totaltime"),
        F.max("latest").alias("latest"),
    )
    return profiles.select("*", *[f"latest.{name}" for name in attributes]).drop(
        "latest"
    )


def list_visitors(
    profiles: DataFrame,
    search: str | None = None,
    pages: Pages = FIRST_PAGE,
    search_columns: Sequence[str] = VISITOR_SEARCH_COLUMNS,
) -> DataFrame:
    """Paginate visitor profiles, optionally filtered by ``search``, most recently active first."""
    filtered = (
        profiles.where(matches_visitor_search(search, search_columns))
        if search
        else profiles
    )
    return paginate(filtered, SITE_KEY, [desc("last_at"), "session_id"], pages)


def visitor_activity(
    events: DataFrame,
    event_data: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
) -> DataFrame:
    """Return each visitor's latest actions; ``has_data`` flags those with event properties."""
    output_columns = (*_ACTION_COLUMNS, "referrer_domain")
    actions = (
        scope.select(events).where(is_activity()).select(*SESSION_KEY, *output_columns)
    )
    events_with_data = (
        scope.in_range(event_data).groupBy(*EVENT_KEY).agg(lit(True).alias("has_data"))
    )
    # Both sides are deduplicated on the join key, so the join needs no additional shuffle.
    flagged = actions.dropDuplicates(list(EVENT_KEY)).join(
        events_with_data, list(EVENT_KEY), "left"
    )
    latest = top_k(
        flagged.fillna({"has_data": False}), SESSION_KEY, latest_first_order(), limit
    )
    return latest.select(*SESSION_KEY, "rank", *output_columns, "has_data")


def _counts_by_type() -> list[Column]:
    return [
        count_if(is_event_type(EventType.PAGE_VIEW)).alias("views"),
        count_if(is_event_type(EventType.CUSTOM)).alias("events"),
    ]
