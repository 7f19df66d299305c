"""Occurrence and visitor counts for custom events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc

from hitloom.functions.events import is_event_type
from hitloom.functions.text import null_if_empty
from hitloom.functions.times import time_bucket
from hitloom.model import SITE_KEY, EventType
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.measures import MEASURES, audience_sort_order, measure
from hitloom.plans.ranking import top_k

_EVENT_NAME_KEY = [*SITE_KEY, "event_name"]


def event_stats(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count custom events and their distinct visitors, visits and event names per website."""
    return (
        scope.select(events)
        .where(is_event_type(EventType.CUSTOM))
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("events"),
            count_distinct("session_id").alias("visitors"),
            count_distinct("visit_id").alias("visits"),
            count_distinct(null_if_empty("event_name")).alias("event_names"),
        )
    )


def event_metrics(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 500, offset: int = 0
) -> DataFrame:
    """Rank event names by visitor count, with their occurrences and visit metrics."""
    metrics = measure(_named(scope.select(events)), _EVENT_NAME_KEY)
    ranked = top_k(metrics, SITE_KEY, audience_sort_order("event_name"), limit, offset)
    return ranked.select(*_EVENT_NAME_KEY, "rank", *MEASURES).withColumnRenamed(
        "pageviews", "occurrences"
    )


def top_events(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 500, offset: int = 0
) -> DataFrame:
    """Return the event names with the most ``occurrences`` per website."""
    counts = (
        _named(scope.select(events))
        .groupBy(*_EVENT_NAME_KEY)
        .agg(count("*").alias("occurrences"))
    )
    return top_k(counts, SITE_KEY, [desc("occurrences"), "event_name"], limit, offset)


def event_series(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    unit: str = "day",
    names: int | None = None,
) -> DataFrame:
    """Count occurrences per event name and local time ``bucket``, optionally for the top ``names``.

    The top names ignore the scope's filters, so a chart keeps the same series as filters change.
    """
    bucket = time_bucket("created_at", unit, scope.time_zone).alias("bucket")
    named_events = _named(scope.select(events))
    counts = named_events.groupBy(*_EVENT_NAME_KEY, bucket).agg(
        count("*").alias("occurrences")
    )
    if names is None:
        return counts
    return counts.join(
        top_events(scope.in_range(events), limit=names), _EVENT_NAME_KEY, "left_semi"
    )


def _named(events: DataFrame) -> DataFrame:
    return events.where(is_event_type(EventType.CUSTOM) & (col("event_name") != ""))
