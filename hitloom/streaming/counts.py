"""Streaming jobs for additive tables: the hourly rollup, and visitors per minute and per window."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from hitloom.functions.events import is_view
from hitloom.functions.times import MINUTE, expand_dates, floor_time
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY, VISIT_KEY
from hitloom.operators.maintenance.rollups import LIST_COLUMNS, Rollup
from hitloom.operators.traffic.realtime import ACTIVE_WINDOW
from hitloom.plans.reshape import add_up, union_all
from hitloom.session import materialize
from hitloom.sources.schemas import Split, Table
from hitloom.sources.store import TableStore, TableWrites
from hitloom.streaming.jobs import StreamJob


def _build_series_table(name: str, time_col: str, *counts: str) -> Table:
    by_month = Split("event_month", time_col, "month")
    return Table(
        name,
        split=by_month,
        order=(*SITE_KEY, time_col),
        combine=partial(add_up, counts=counts),
    )


def _build_seen_visitors_table(name: str) -> Table:
    """Define a state table of the visitors counted in each minute, to prevent double counting."""
    time_col = "minute_start"
    return Table(
        name, split=Split("event_date", time_col, "day"), key=(*SESSION_KEY, time_col)
    )


MINUTE_SERIES = _build_series_table(
    "minute_series", "minute_start", "views", "visitors"
)
ACTIVE_SERIES = _build_series_table("active_series", "window_end", "active_visitors")
_MINUTE_VISITORS = _build_seen_visitors_table("minute_series_visitor")
_ACTIVE_VISITORS = _build_seen_visitors_table("active_series_visitor")


def build_rollup_job(rollup: Rollup) -> StreamJob:
    """Build the job that maintains ``rollup`` by appending partial aggregates, merged by hour."""
    list_columns = [LIST_COLUMNS[name] for name in rollup.lists]
    required_columns = (*VISIT_KEY, *EVENT_ORDER, "event_type", "url_path", "hostname")
    columns = tuple(
        dict.fromkeys((*required_columns, *rollup.attributes, *list_columns))
    )
    return StreamJob(rollup.name, columns, lambda batch, _: rollup.of(batch))


def _compute_minute_updates(batch: DataFrame, store: TableStore) -> TableWrites:
    group_keys = (*SITE_KEY, "minute_start")
    views = batch.where(is_view()).withColumn(
        "minute_start", floor_time("created_at", MINUTE)
    )
    new_visitors = _find_new_visitors(views, _MINUTE_VISITORS, store)
    increments = [
        views.select(*group_keys, lit(1).alias("views")),
        new_visitors.select(*group_keys, lit(1).alias("visitors")),
    ]
    return {
        _MINUTE_VISITORS: new_visitors,
        MINUTE_SERIES: MINUTE_SERIES.combine(union_all(increments)),
    }


def _compute_active_window_updates(batch: DataFrame, store: TableStore) -> TableWrites:
    """Count visitors per sliding window, excluding those already counted via a stored minute."""
    events = batch.withColumn("minute_start", floor_time("created_at", MINUTE))
    new_visitors = _find_new_visitors(events, _ACTIVE_VISITORS, store)
    windows = _explode_active_windows(new_visitors)
    if store.has(_ACTIVE_VISITORS):
        dates = expand_dates(_ACTIVE_VISITORS.dates_of(new_visitors), -1, 1)
        existing_windows = _explode_active_windows(
            store.read_near(_ACTIVE_VISITORS, dates, new_visitors, SESSION_KEY)
        )
        windows = windows.join(existing_windows, windows.columns, "left_anti")
    counts = windows.groupBy(*SITE_KEY, "window_end").agg(
        count("*").alias("active_visitors")
    )
    return {_ACTIVE_VISITORS: new_visitors, ACTIVE_SERIES: counts}


def _explode_active_windows(visitor_minutes: DataFrame) -> DataFrame:
    window_ends = [
        col("minute_start") + MINUTE * (n + 1) for n in range(ACTIVE_WINDOW // MINUTE)
    ]
    return visitor_minutes.select(
        *SESSION_KEY, explode(array(*window_ends)).alias("window_end")
    ).distinct()


def _find_new_visitors(
    events: DataFrame, state_table: Table, store: TableStore
) -> DataFrame:
    return materialize(
        store.missing(state_table, events.select(*state_table.key).distinct())
    )


MINUTE_JOB = StreamJob(
    MINUTE_SERIES.name,
    (*SESSION_KEY, "created_at", "event_type"),
    _compute_minute_updates,
)
"""Maintains view counts and exact visitor counts per website and minute."""

ACTIVE_JOB = StreamJob(
    ACTIVE_SERIES.name, (*SESSION_KEY, "created_at"), _compute_active_window_updates
)
"""Maintains exact visitor counts over a trailing five-minute window that slides every minute."""
