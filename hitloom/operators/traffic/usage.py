"""Usage statistics per website: data volume and date range."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from hitloom.functions.events import is_activity, is_event_type
from hitloom.functions.text import null_if_empty
from hitloom.model import EVENT_KEY, SITE_KEY, EventType
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.joins import semi_join
from hitloom.plans.reshape import union_all

# Earlier timestamps come from unset clocks and are excluded from a site's reported date range.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)

_USAGE_COLUMNS = (
    *("event_rows", "property_rows", "property_keys", "first_at", "last_at"),
    *("pageviews", "custom_events", "visitors", "visits", "countries"),
    *("event_visitors", "event_visits", "event_names", "events_with_data"),
)


def website_usage(
    events: DataFrame, event_data: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute row counts, the date range and distinct counts for each website in either table.

    Distinct counts run as separate aggregations over a few columns each, because combining them in
    one aggregation would expand every event into one row per count.
    """
    events, event_data = scope.select(events), scope.in_range(event_data)
    is_activity_event = is_activity()
    is_custom = is_event_type(EventType.CUSTOM)
    valid_timestamp = when(col("created_at") >= MIN_VALID_TIMESTAMP, col("created_at"))

    def count_distinct_ids(column: str, name: str) -> DataFrame:
        ids = (
            events.where(is_activity_event)
            .groupBy(*SITE_KEY, column)
            .agg(bool_or(is_custom).alias("custom"))
        )
        counts = (count("*").alias(name), count_if("custom").alias(f"event_{name}"))
        return ids.groupBy(*SITE_KEY).agg(*counts)

    audience_counts = [
        count_distinct_ids("session_id", "visitors"),
        count_distinct_ids("visit_id", "visits"),
    ]
    event_stats = (
        events.groupBy(*SITE_KEY, "event_type", "country", "event_name")
        .agg(
            count("*").alias("rows"),
            F.min(valid_timestamp).alias("first_at"),
            F.max(valid_timestamp).alias("last_at"),
        )
        .groupBy(*SITE_KEY)
        .agg(
            F.sum("rows").alias("event_rows"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum(when(is_event_type(EventType.PAGE_VIEW), col("rows"))).alias(
                "pageviews"
            ),
            F.sum(when(is_custom, col("rows"))).alias("custom_events"),
            count_distinct(when(is_activity_event, null_if_empty("country"))).alias(
                "countries"
            ),
            count_distinct(when(is_custom, null_if_empty("event_name"))).alias(
                "event_names"
            ),
        )
    )
    property_counts = event_data.groupBy(*SITE_KEY).agg(
        count("*").alias("property_rows"),
        count_distinct("data_key").alias("property_keys"),
    )
    events_with_data = semi_join(events.select(*EVENT_KEY), event_data, EVENT_KEY)
    with_data_counts = events_with_data.groupBy(*SITE_KEY).agg(
        count_distinct("event_id").alias("events_with_data")
    )

    combined = union_all(
        [event_stats, *audience_counts, property_counts, with_data_counts]
    )
    return (
        combined.groupBy(*SITE_KEY)
        .agg(*[F.max(name).alias(name) for name in _USAGE_COLUMNS])
        .fillna(0)
    )
