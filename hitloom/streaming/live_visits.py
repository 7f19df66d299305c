"""Streaming sessionization that emits each visit once no on-time event can change it.

The gap rule uses Spark's session window. The token rule depends on the order of a visitor's
events, so it keeps keyed state with an event-time timeout. In both cases a closed visit is appended
to its table once and evicted from state, and open visits are read from the state store.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    posexplode,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitloom.functions.events import is_view
from hitloom.functions.text import holds
from hitloom.functions.times import HOUR, floor_time, to_interval_string, to_micros
from hitloom.model import SESSION_KEY
from hitloom.operators.visitors.visits import VISIT_TIMEOUT
from hitloom.sources.schemas import Split, Table
from hitloom.sources.store import TableStore
from hitloom.streaming.arrivals import is_on_time
from hitloom.streaming.live import LiveView

_VISIT_TOTALS_SCHEMA = (
    "visit_start timestamp, visit_end timestamp, events bigint, views bigint"
)
_VISIT_SCHEMA = f"website_id string, session_id string, {_VISIT_TOTALS_SCHEMA}"
# A run aggregates consecutive events of one token: visit hour, time bounds in microseconds, counts.
_RUN_COLUMNS = ("hour", "first", "last", "events", "views")
_SESSION_RUN_TYPES = dict.fromkeys(SESSION_KEY, "string") | dict.fromkeys(
    _RUN_COLUMNS, "bigint"
)
# Each Python call costs milliseconds, so visitors are sharded. Checkpoints depend on this value.
_NUM_TOKEN_SHARDS = 1024


@dataclass(frozen=True)
class VisitRule:
    """A live ``view`` of closed visits, with functions to read the visits still in its state.

    ``remembered`` extracts visits from the state; ``is_closed`` tests them against the frontier.
    """

    view: LiveView
    remembered: Callable[[DataFrame], DataFrame]
    is_closed: Callable[[Column], Column]

    def visits(self, store: TableStore) -> DataFrame:
        """Return the published visits and those still in state, with a ``closed`` flag."""
        columns = self.view.table.columns
        published_df = store.read(self.view.table).select(
            *columns, lit(True).alias("closed")
        )
        if (state := self.view.state(store)) is None:
            return published_df
        # The watermark lags the frontier by a millisecond, so a closed visit may still be in state.
        is_closed = holds(self.is_closed(self.view.frontier(store)))
        return published_df.union(self.remembered(state).select(*columns, is_closed))


def _build_visit_table(name: str) -> Table:
    return Table(
        name,
        _VISIT_SCHEMA,
        Split("visit_date", "visit_start", "day"),
        order=SESSION_KEY,
    )


def _count_aggregates() -> list[Column]:
    return [count("*").alias("events"), count_if(is_view()).alias("views")]


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("events", "views")]


def _aggregate_slot_endpoints(arrivals: DataFrame) -> DataFrame:
    """Reduce each visitor's half-hour slot to its first and last timestamps.

    Events in one slot always share a visit. Only the first timestamp carries the slot's counts.
    """
    slots = arrivals.where(is_on_time()).groupBy(
        *SESSION_KEY, floor_time("counted_at", VISIT_TIMEOUT)
    )
    endpoints = array_distinct(array(F.min("counted_at"), F.max("counted_at"))).alias(
        "ends"
    )
    exploded_df = slots.agg(endpoints, *_count_aggregates()).select(
        "*", posexplode("ends").alias("end", "at")
    )
    counts = [
        when(col("end") == 0, col(n)).otherwise(0).alias(n) for n in ("events", "views")
    ]
    return exploded_df.select(*SESSION_KEY, "at", *counts)


def _sessionize_by_gap(ends: DataFrame, delay: str) -> DataFrame:
    """Group slot endpoints into visits using session windows.

    Adjacent windows are merged, so a gap of exactly the timeout continues a visit.
    """
    return (
        ends.withWatermark("at", delay)
        .groupBy(*SESSION_KEY, session_window("at", to_interval_string(VISIT_TIMEOUT)))
        .agg(F.min("at").alias("visit_start"), F.max("at").alias("visit_end"), *_sums())
        .drop("session_window")
    )


def _extract_open_gap_visits(state: DataFrame) -> DataFrame:
    """Extract visits from session window state.

    The state holds the key, then aggregates named only after their functions; a cast renames them.
    """
    key_schema = ", ".join(
        field.simpleString() for field in state.schema["value"].dataType[:3]
    )
    return state.select(
        col("value").cast(f"struct<{key_schema}, {_VISIT_TOTALS_SCHEMA}>")
    ).select("value.*")


def _aggregate_by_timestamp(arrivals: DataFrame) -> DataFrame:
    on_time_df = arrivals.where(is_on_time())
    return on_time_df.groupBy(*SESSION_KEY, col("counted_at").alias("at")).agg(
        *_count_aggregates()
    )


def _sessionize_by_token(instants: DataFrame, delay: str) -> DataFrame:
    closed_df = (
        instants.withWatermark("at", delay)
        .withColumns(dict.fromkeys(("first", "last"), unix_micros("at")))
        .withColumn("shard", pmod(xxhash64(*SESSION_KEY), lit(_NUM_TOKEN_SHARDS)))
        .groupBy("shard")
        .applyInPandasWithState(
            _make_token_state_updater(to_micros(VISIT_TIMEOUT), to_micros(HOUR)),
            ", ".join(f"{name} {dtype}" for name, dtype in _SESSION_RUN_TYPES.items()),
            ", ".join(
                f"{name} array<{dtype}>" for name, dtype in _SESSION_RUN_TYPES.items()
            ),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return _with_visit_timestamps(closed_df)


def _make_token_state_updater(ttl_micros: int, hour_micros: int) -> Callable:
    """Build the state update function for a shard of visitors.

    The function is a closure, so workers do not need this library installed.

    A visitor's state is a list of runs. Anchors behind the watermark are final, so a token's events
    there are merged into one run. Later timestamps stay separate runs until the watermark passes.
    """
    key_columns = list(SESSION_KEY)
    run_columns = list(_RUN_COLUMNS)

    def find_anchors(first: np.ndarray, is_new_visitor: np.ndarray) -> np.ndarray:
        # Place all visitors on one timeline, separated by more than the token TTL.
        gaps = np.minimum(np.diff(first, prepend=first[0]), ttl_micros + 1)
        timeline = np.cumsum(np.where(is_new_visitor, ttl_micros + 1, gaps))
        next_anchor = np.searchsorted(timeline, timeline + ttl_micros, "right").tolist()
        is_anchor, index = np.zeros(len(first), bool), 0
        while index < len(first):
            is_anchor[index] = True
            index = next_anchor[index]
        return is_anchor

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        parts = list(batches)
        if state.exists:
            parts.append(dict(zip(key_columns + run_columns, state.get, strict=True)))
        keys = np.hstack(
            [np.array([part[name] for name in key_columns], object) for part in parts]
        )
        runs = np.hstack(
            [np.array([part[n] for n in run_columns[1:]], np.int64) for part in parts]
        )
        order = np.lexsort([runs[0], *(pd.factorize(ids)[0] for ids in keys)])
        keys, (first, last, events, views) = keys[:, order], runs[:, order]
        is_new_visitor = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        watermark = state.getCurrentWatermarkMs() * 1000
        is_anchor = find_anchors(first, is_new_visitor)
        hour = first[is_anchor][np.cumsum(is_anchor) - 1] // hour_micros * hour_micros

        # A token may be issued at the very end of the hour, so wait one more TTL before closing.
        is_closed = hour + hour_micros + ttl_micros <= watermark
        is_visit_start = is_new_visitor | (np.diff(hour, prepend=hour[0]) > 0)
        starts = np.flatnonzero(
            np.where(is_closed, is_visit_start, is_anchor | (first > watermark))
        )
        totals = [np.add.reduceat(counts, starts) for counts in (events, views)]
        runs = np.array(
            [hour[starts], first[starts], np.maximum.reduceat(last, starts), *totals]
        )
        keys, is_closed = keys[:, starts], is_closed[starts]

        if is_closed.all():
            state.remove()
        else:
            open_runs = runs[:, ~is_closed]
            timeout_at = first[first > watermark].min(
                initial=open_runs[0].min() + hour_micros + ttl_micros
            )
            state.update((*keys[:, ~is_closed].tolist(), *open_runs.tolist()))
            state.setTimeoutTimestamp(max(int(timeout_at) // 1000, 1))
        if is_closed.any():
            closed_visits = (*keys[:, is_closed], *runs[:, is_closed])
            yield pd.DataFrame(
                dict(zip(key_columns + run_columns, closed_visits, strict=True))
            )

    return update_state


def _extract_open_token_visits(state: DataFrame) -> DataFrame:
    runs_df = state.select("value.groupState.*").select(
        inline(arrays_zip(*_SESSION_RUN_TYPES))
    )
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return _with_visit_timestamps(
        runs_df.groupBy(*SESSION_KEY, "hour").agg(*bounds, *_sums())
    )


def _with_visit_timestamps(runs_df: DataFrame) -> DataFrame:
    source_columns = {"visit_start": "first", "visit_end": "last"}
    return runs_df.withColumns(
        {name: timestamp_micros(source) for name, source in source_columns.items()}
    )


VISIT_RULES = {
    "gap": VisitRule(
        LiveView(
            _build_visit_table("closed_gap_visit"),
            _aggregate_slot_endpoints,
            _sessionize_by_gap,
            "append",
        ),
        _extract_open_gap_visits,
        lambda frontier: frontier > col("visit_end") + VISIT_TIMEOUT,
    ),
    "token": VisitRule(
        LiveView(
            _build_visit_table("closed_token_visit"),
            _aggregate_by_timestamp,
            _sessionize_by_token,
            "append",
        ),
        _extract_open_token_visits,
        lambda frontier: frontier
        >= floor_time("visit_start", HOUR) + HOUR + VISIT_TIMEOUT,
    ),
}
"""A ``gap`` visit ends after over 30 idle minutes; a ``token`` expires 30 minutes after issue."""
