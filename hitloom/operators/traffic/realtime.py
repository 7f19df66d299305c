"""Real-time traffic reports per website as of a given timestamp."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from hitloom.functions.events import is_activity, is_view, latest_first_order
from hitloom.functions.text import null_if_empty
from hitloom.functions.times import MINUTE, floor_time
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import top_k
from hitloom.plans.reshape import stack

LIVE_WINDOW = timedelta(minutes=30)
ACTIVE_WINDOW = timedelta(minutes=5)

_FEED_COLUMNS = (
    "event_name",
    "url_path",
    "referrer_domain",
    "browser",
    "os",
    "device",
    "country",
)
_TOTALS = ("views", "visitors", "events", "countries", "active")


def active_visitors(
    events: DataFrame, now: datetime, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the visitors per website with any event in the last five minutes."""
    recent_events = replace(scope, start=now - ACTIVE_WINDOW, end=now).in_range(events)
    return recent_events.groupBy(*SITE_KEY).agg(
        count_distinct("session_id").alias("active")
    )


def build_live_feed(
    events: DataFrame, now: datetime, scope: Scope = DEFAULT_SCOPE, limit: int = 100
) -> DataFrame:
    """Return the latest events per website; ``is_arrival`` flags each visitor's oldest feed row."""
    activity = _select_live_events(events, now, scope).where(is_activity())
    feed_events = activity.select(*SESSION_KEY, *EVENT_ORDER, *_FEED_COLUMNS)
    feed = top_k(feed_events, SITE_KEY, latest_first_order(), limit)
    oldest_rank = F.max("rank").over(Window.partitionBy(*SESSION_KEY))
    return feed.withColumn("is_arrival", col("rank") == oldest_rank)


def build_live_summary(
    events: DataFrame, feed: DataFrame, now: datetime, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the feed's page, referrer and country counts and totals, by ``section`` and ``name``.

    ``visitors`` sums per-minute distinct counts, so a visitor seen in two minutes is counted twice.
    """
    country = null_if_empty(when(col("is_arrival"), col("country")))
    sections = {
        "url": col("url_path"),
        "referrer": col("referrer_domain"),
        "country": country,
    }
    counts = (
        stack(feed, SITE_KEY, sections, "section", "name")
        .where(col("name") != "")
        .groupBy(*SITE_KEY, "section", "name")
        .agg(count("*").alias("total"))
    )
    traffic_totals = (
        _select_live_events(events, now, scope)
        .where(is_view())
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("views"),
            count_distinct(floor_time("created_at", MINUTE), "session_id").alias(
                "visitors"
            ),
        )
    )
    site_totals = (
        feed.groupBy(*SITE_KEY)
        .agg(
            count(null_if_empty("event_name")).alias("events"),
            count_distinct(country).alias("countries"),
        )
        .join(traffic_totals, list(SITE_KEY), "left")
        .join(active_visitors(events, now, scope), list(SITE_KEY), "left")
        .fillna(0)
    )
    totals = stack(
        site_totals, SITE_KEY, {name: col(name) for name in _TOTALS}, "name", "total"
    )
    return counts.unionByName(totals.withColumn("section", lit("total")))


def _select_live_events(events: DataFrame, now: datetime, scope: Scope) -> DataFrame:
    start = now.replace(second=0, microsecond=0) - LIVE_WINDOW
    return replace(scope, start=start, end=now).select(events)
