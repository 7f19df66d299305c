"""Live chart metrics: exact views, visitors and active visitors per website and minute.

Visitors are not collected into sets, which would grow with a website's traffic. Instead, streaming
deduplication keeps one small state row per visitor and five-minute window and emits only the first
occurrence; these are then summed by minute. Both the deduplication and aggregation state are
evicted once the watermark passes the end of their minute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    window,
    window_time,
    zeroifnull,
)

from hitloom.functions.events import is_view
from hitloom.functions.text import holds
from hitloom.functions.times import MINUTE, floor_time, to_interval_string
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.operators.traffic.realtime import ACTIVE_WINDOW
from hitloom.plans.reshape import union_all
from hitloom.sources.schemas import Split, Table
from hitloom.sources.store import TableStore
from hitloom.streaming.arrivals import is_on_time
from hitloom.streaming.live import LiveView

_MINUTE_KEY = (*SITE_KEY, "minute_start")
_COUNT_COLUMNS = ("views", "visitors", "active_visitors", "set_aside")


def _latest(versions: DataFrame) -> DataFrame:
    """Return the latest counts for each website and minute.

    An open minute is re-emitted on every update and its counts only grow, so the max is the latest.
    """
    return versions.groupBy(*_MINUTE_KEY).agg(
        *[F.max(name).alias(name) for name in _COUNT_COLUMNS]
    )


LIVE_MINUTES = Table(
    "live_minute",
    f"website_id string, minute_start timestamp, {', '.join(f'{n} bigint' for n in _COUNT_COLUMNS)}",
    Split("event_date", "minute_start", "day"),
    order=_MINUTE_KEY,
    combine=_latest,
)


def read_live_minutes(store: TableStore) -> DataFrame:
    """Read every minute with a nonzero count, flagged as ``closed`` once its counts are final.

    ``active_visitors`` counts visitors with any event in that minute or the previous four.
    ``set_aside`` counts events received in that minute that are excluded from the other metrics.
    """
    is_closed = holds(col("minute_start") + MINUTE <= MINUTE_VIEW.frontier(store))
    return store.read(LIVE_MINUTES).select(
        *LIVE_MINUTES.columns, is_closed.alias("closed")
    )


def _aggregate_visitor_minutes(arrivals: DataFrame) -> DataFrame:
    """Aggregate to one row per visitor and minute. Excluded events get a null ``session_id``."""
    session_id = when(is_on_time(), col("session_id")).alias("session_id")
    grouped = arrivals.groupBy(
        *SITE_KEY, session_id, floor_time("counted_at", MINUTE).alias("minute")
    )
    return grouped.agg(
        F.max("counted_at").alias("at"),
        count_if(is_on_time() & is_view()).alias("views"),
        count("reason").alias("set_aside"),
    ).drop("minute")


def _aggregate_minute_counts(rows: DataFrame, delay: str) -> DataFrame:
    minute_interval = to_interval_string(MINUTE)
    as_viewer = col("as_viewer")
    # Only on-time events advance the watermark.
    on_time_df = rows.where(isnotnull("session_id")).withWatermark("at", delay)
    has_view_in_last_minute = (col("views") > 0) & (
        col("at") >= col("window.end") - MINUTE
    )
    viewer_flags = when(has_view_in_last_minute, lit([False, True])).otherwise(
        lit([False])
    )
    visitor_increments = (
        on_time_df.withColumn(
            "window", window("at", to_interval_string(ACTIVE_WINDOW), minute_interval)
        )
        .select(*SESSION_KEY, "window", explode(viewer_flags).alias("as_viewer"))
        .dropDuplicates()
        .select(
            *SITE_KEY,
            window_time("window").alias("at"),
            as_viewer.cast("long").alias("visitors"),
            (~as_viewer).cast("long").alias("active_visitors"),
        )
    )
    excluded_df = rows.where(isnull("session_id")).select(*SITE_KEY, "at", "set_aside")
    return (
        union_all(
            [
                visitor_increments,
                on_time_df.select(*SITE_KEY, "at", "views"),
                excluded_df,
            ]
        )
        .groupBy(*SITE_KEY, window("at", minute_interval))
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS])
        .select(*SITE_KEY, col("window.start").alias("minute_start"), *_COUNT_COLUMNS)
    )


MINUTE_VIEW = LiveView(
    LIVE_MINUTES, _aggregate_visitor_minutes, _aggregate_minute_counts, "update"
)
"""Maintains ``LIVE_MINUTES``, including minutes that are still open."""
