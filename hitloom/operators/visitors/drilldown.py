"""Drill-down into the actions, properties and recordings of selected visitors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, coalesce, col, desc, lit

from hitloom.functions.text import null_if_empty
from hitloom.model import EVENT_KEY, SESSION_KEY, SITE_KEY
from hitloom.operators.properties.pivots import build_event_pivot, format_property_value
from hitloom.operators.replays.listing import list_recorded_visits
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.visitors.profiles import visitor_activity
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join, semi_join, prefilter_by_keys
from hitloom.plans.ranking import Pages, top_k
from hitloom.plans.reshape import union_all
from hitloom.plans.scans import running_count
from hitloom.session import materialize
from hitloom.sources.schemas import latest_writes
from hitloom.sources.tables import Tables

_ARRAY_COLUMNS = ("property_keys", "property_values")


def rank_visitors(
    profiles: DataFrame, page_size: int, pages: Pages | None = None
) -> DataFrame:
    """Assign a ``rank`` and ``page`` to each website's visitors, most recently active first.

    If ``pages`` is omitted, all visitors are ranked with ``page_size`` per page, and the ranking of
    a large website is distributed across tasks.
    """
    order = [desc("last_at"), "session_id"]
    visitors = profiles.select(*SESSION_KEY, "last_at")

    def assign_ranks(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
        return strategy.scan(df, SITE_KEY, order, rank=running_count())

    if pages:
        page_size = pages.size
        ranked = top_k(
            visitors,
            SITE_KEY,
            order,
            pages.count * page_size,
            (pages.first - 1) * page_size,
        )
    else:
        visitors = materialize(visitors)
        ranked = SkewAwareGroups(visitors, SITE_KEY).apply(visitors, assign_ranks)
    rank = col("rank").cast("int")
    page = ceil(rank / page_size).cast("int")
    return ranked.select(*SESSION_KEY, rank.alias("rank"), page.alias("page"))


def get_visitor_items(
    visitors: DataFrame,
    tables: Tables,
    scope: Scope = DEFAULT_SCOPE,
    min_duration: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Return each visitor's latest actions, current properties and recordings, one row per item.

    ``kind`` identifies the item type, and the two property arrays are populated only for actions.
    Every table is prefiltered to the given visitors before it is shuffled.
    """
    visitors = materialize(visitors)

    def prefilter(df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, visitors, SESSION_KEY)

    events = materialize(
        semi_join(prefilter(scope.select(tables.events)), visitors, SESSION_KEY)
    )
    event_data = prefilter_by_keys(scope.on_sites(tables.event_data), events, EVENT_KEY)
    event_properties = build_event_pivot(events, event_data, EVENT_KEY)
    actions = visitor_activity(events, event_data).join(
        event_properties, list(EVENT_KEY), "left"
    )
    properties = latest_writes(prefilter(scope.on_sites(tables.session_data)))
    recordings = list_recorded_visits(
        prefilter(tables.replays), events, scope.unfiltered, min_duration
    )

    label = coalesce(null_if_empty("event_name"), "url_path")
    items = [
        actions.select(
            *_item_columns("event", "event_id", "created_at", label), *_ARRAY_COLUMNS
        ),
        properties.select(
            *_item_columns(
                "property", "data_key", "created_at", format_property_value()
            )
        ),
        recordings.select(
            *_item_columns("recording", "visit_id", "started_at", col("duration_ms"))
        ),
    ]
    arrays = [coalesce(name, array()).alias(name) for name in _ARRAY_COLUMNS]
    return skew_safe_join(union_all(items), visitors, SESSION_KEY).select(
        *visitors.columns, "kind", "item_id", "item_at", "detail", *arrays
    )


def _item_columns(
    kind: str, id_column: str, timestamp_column: str, detail: Column
) -> list[Column | str]:
    return [
        *SESSION_KEY,
        lit(kind).alias("kind"),
        col(id_column).alias("item_id"),
        col(timestamp_column).alias("item_at"),
        detail.cast("string").alias("detail"),
    ]
