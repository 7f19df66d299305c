"""Backfills that migrate events from legacy schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, regexp_extract, when

from hitloom.functions.text import (
    all_of,
    any_of,
    truncate_to_column_limits,
    null_if_empty,
)
from hitloom.functions.times import HOUR, floor_time
from hitloom.model import CAMPAIGN_COLUMNS, PROFILE_COLUMNS, SESSION_KEY
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.scans import WHOLE_PARTITION, running_count


def fill_campaign_columns(events: DataFrame) -> DataFrame:
    """Return all events, backfilling campaign columns from ``url_query`` where all are null.

    To match legacy data, parameter names are case-insensitive and values are not URL-decoded.
    """
    extracted = {
        name: null_if_empty(
            regexp_extract("url_query", f"(?i)(?:^|[&?]){name}=([^&]+)", 1)
        )
        for name in CAMPAIGN_COLUMNS
    }
    filled = {
        name: when(col("_lacks"), value).otherwise(col(name))
        for name, value in truncate_to_column_limits(**extracted).items()
    }
    return (
        events.withColumn("_lacks", _needs_campaign_backfill())
        .withColumns(filled)
        .drop("_lacks")
    )


def get_campaign_updates(events: DataFrame) -> DataFrame:
    """Return the distinct events :func:`fill_campaign_columns` changes, with their new values."""
    filled = fill_campaign_columns(events.where(_needs_campaign_backfill()))
    updated = filled.where(any_of(map(isnotnull, CAMPAIGN_COLUMNS)))
    return updated.select("event_id", "website_id", *CAMPAIGN_COLUMNS).distinct()


def hourly_visit_sizes(events: DataFrame) -> DataFrame:
    """Return each distinct event with its ``hour_start``, visit and the visit's event count."""

    def count_visit_events(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
        event_count = running_count(frame=WHOLE_PARTITION)
        return strategy.scan(
            df.distinct(), ["visit_id"], ["event_id"], visit_events=event_count
        )

    hour_start = floor_time("created_at", HOUR).alias("hour_start")
    hourly_events = events.select("event_id", *SESSION_KEY, hour_start, "visit_id")
    return SkewAwareGroups(hourly_events, ["visit_id"]).apply(
        hourly_events, count_visit_events
    )


def is_legacy() -> Column:
    """Check if an event has the legacy schema, which stored visitor attributes on the session."""
    return all_of(map(isnull, PROFILE_COLUMNS))


def widen_with_sessions(
    legacy_events: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join session attributes onto legacy events and return ``(enriched, unmatched)``."""
    profiles = sessions.select(*SESSION_KEY, *PROFILE_COLUMNS)
    enriched = skew_safe_join(
        legacy_events.drop(*PROFILE_COLUMNS), profiles, SESSION_KEY
    )
    return enriched, skew_safe_join(
        legacy_events, profiles.select(*SESSION_KEY), SESSION_KEY, "left_anti"
    )


def _needs_campaign_backfill() -> Column:
    return (col("url_query") != "") & all_of(map(isnull, CAMPAIGN_COLUMNS))
