"""Sessionize a visitor's events into visits by inactivity gap, token expiry or clock hour.

Gap-based sessionization buckets time into *slots* whose length equals the allowed gap. A visitor's
events in one slot always belong to the same visit, and the number of slots per visitor is bounded
by the time range, regardless of event volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hitloom.functions.ids import deterministic_uuid
from hitloom.functions.numbers import floor_div
from hitloom.functions.times import HOUR, floor_time, to_micros
from hitloom.model import EVENT_ORDER, SESSION_KEY, VISIT_KEY
from hitloom.plans.groups import SINGLE_TASK_SCAN, SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.reshape import union_all
from hitloom.plans.scans import (
    BEFORE_CURRENT_ROW,
    RunningAggregate,
    running_count,
    window_scan,
)
from hitloom.session import materialize

VISIT_TIMEOUT = timedelta(minutes=30)

_SLOT_KEYS = (*SESSION_KEY, "_slot")
# The slot-based plan is cheap, so it pays off well before a visitor reaches the per-task row limit.
_SLOT_PLAN_WEIGHT = 10


def with_hourly_visits(events: DataFrame) -> DataFrame:
    """Assign one ``visit_id`` per visitor and UTC clock hour, without a shuffle."""
    return events.withColumn(
        "visit_id", _derive_visit_id(floor_time("created_at", HOUR))
    )


def sessionize_by_gap(events: DataFrame, gap: timedelta = VISIT_TIMEOUT) -> DataFrame:
    """Return deduplicated events with their ``visit_number`` and ``visit_start``.

    Inactivity longer than ``gap`` ends a visit. Most visitors' events are sorted directly; for
    high-volume visitors, only the aggregated slots are sorted.
    """
    event_times = events.select("event_id", *SESSION_KEY, "created_at")
    span_columns = ("visit_start", "visit_end")
    visit_columns = ("visit_number", "visit_start")

    def assign_visits(subset: DataFrame, strategy: ScanStrategy) -> DataFrame:
        deduplicated = subset.distinct()
        if strategy is SINGLE_TASK_SCAN:
            spans = deduplicated.withColumns(
                dict.fromkeys(span_columns, col("created_at"))
            )
            return _assign_visit_numbers(spans, gap, "event_id").select(
                *event_times.columns, *visit_columns
            )
        visits = _assign_visit_numbers(_aggregate_time_slots(subset, gap), gap).select(
            *_SLOT_KEYS, *visit_columns
        )
        slotted = deduplicated.withColumn("_slot", _slot("created_at", gap))
        return skew_safe_join(slotted, visits, _SLOT_KEYS).select(
            *event_times.columns, *visit_columns
        )

    return SkewAwareGroups(event_times, SESSION_KEY, _SLOT_PLAN_WEIGHT).apply(
        event_times, assign_visits
    )


def with_gap_visit_ids(
    events: DataFrame, stored: DataFrame | None = None, gap: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Assign ``visit_id`` by inactivity gap, continuing the visits of ``stored`` events.

    New and stored events are grouped into runs with no inactivity longer than ``gap``. A new event
    inherits the ID of the latest stored event at or before it in its run, falling back to the run's
    earliest stored event. Stored IDs never change, so events that bridge two stored visits do not
    merge them.
    """
    slotted = events.drop("visit_id").withColumn("_slot", _slot("created_at", gap))
    new_visit_id = _derive_visit_id("visit_start").alias("visit_id")
    if stored is None:
        runs = _assign_visit_numbers(_aggregate_time_slots(events, gap), gap).select(
            *_SLOT_KEYS, new_visit_id
        )
        return skew_safe_join(slotted, runs, _SLOT_KEYS).drop("_slot")

    event_times = union_all(
        [
            stored.select(*VISIT_KEY, *EVENT_ORDER),
            events.select(*SESSION_KEY, "created_at"),
        ]
    )
    event_times = materialize(event_times)
    slots = _aggregate_time_slots(
        event_times, gap, F.min(_stored_visit_struct()).alias("_first")
    )
    first_stored = (
        F.min("_first")
        .over(Window.partitionBy(*SESSION_KEY, "visit_number"))
        .alias("_first")
    )
    runs = _assign_visit_numbers(slots, gap).select(
        *_SLOT_KEYS, first_stored, new_visit_id
    )
    inherited_id = when(
        col("_first.created_at") <= col("created_at"), col("_latest.visit_id")
    )
    return (
        skew_safe_join(
            skew_safe_join(slotted, runs, _SLOT_KEYS),
            _get_latest_stored_events(event_times),
            [*SESSION_KEY, "created_at"],
        )
        .withColumn("visit_id", coalesce(inherited_id, "_first.visit_id", "visit_id"))
        .drop("_slot", "_first", "_latest")
    )


def merge_gap_visits(spans: DataFrame, gap: timedelta = VISIT_TIMEOUT) -> DataFrame:
    """Merge each visitor's spans that are at most ``gap`` apart.

    A span has ``visit_start``, ``visit_end``, ``events`` and ``views``. It may be a single event or
    a previously computed visit, so the result does not depend on event arrival order.
    """
    aggregates = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("views").alias("views"),
    ]
    slots = spans.groupBy(*SESSION_KEY, _slot("visit_start", gap).alias("_slot")).agg(
        *aggregates
    )
    visits = (
        _assign_visit_numbers(slots, gap)
        .groupBy(*SESSION_KEY, "visit_number")
        .agg(*aggregates)
    )
    return visits.drop("visit_number")


def sessionize_by_token(
    events: DataFrame, lifetime: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Return deduplicated events with ``anchor_at`` and ``visit_hour`` based on token expiry.

    A visitor's first event issues a token, and the first event after it expires issues the next.
    Activity does not refresh a token. Tokens issued in the same clock hour map to the same visit.
    """

    def assign_anchors(subset: DataFrame, strategy: ScanStrategy) -> DataFrame:
        with_expiry = subset.distinct().withColumn(
            "reach", col("tick") + to_micros(lifetime)
        )
        return strategy.anchors(with_expiry, SESSION_KEY)

    ticks = events.select(
        *SESSION_KEY, "event_id", unix_micros("created_at").alias("tick")
    )
    anchor_at = timestamp_micros("anchor")
    return (
        SkewAwareGroups(ticks, SESSION_KEY)
        .apply(ticks, assign_anchors)
        .select(
            "event_id",
            *SESSION_KEY,
            timestamp_micros("tick").alias("created_at"),
            anchor_at.alias("anchor_at"),
            floor_time(anchor_at, HOUR).alias("visit_hour"),
        )
    )


def _stored_visit_struct() -> Column:
    return when(isnotnull("visit_id"), struct(*EVENT_ORDER, "visit_id"))


def _get_latest_stored_events(event_times: DataFrame) -> DataFrame:
    """Return the ``_latest`` stored event as of each of a visitor's event timestamps."""

    def forward_fill(subset: DataFrame, strategy: ScanStrategy) -> DataFrame:
        timestamps = subset.groupBy(*SESSION_KEY, "created_at").agg(
            F.max(_stored_visit_struct()).alias("own")
        )
        filled = strategy.scan(
            timestamps,
            SESSION_KEY,
            ["created_at"],
            _latest=RunningAggregate("last", "own"),
        )
        return filled.drop("own")

    return SkewAwareGroups(event_times, SESSION_KEY).apply(event_times, forward_fill)


def _derive_visit_id(start: Column | str) -> Column:
    return deterministic_uuid(lit("visit"), *SESSION_KEY, unix_micros(start))


def _slot(time_column: str, gap: timedelta) -> Column:
    return floor_div(unix_micros(time_column), to_micros(gap))


def _aggregate_time_slots(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    return events.groupBy(*SESSION_KEY, _slot("created_at", gap).alias("_slot")).agg(
        F.min("created_at").alias("visit_start"),
        F.max("created_at").alias("visit_end"),
        *extra_aggs,
    )


def _assign_visit_numbers(
    spans: DataFrame, gap: timedelta, *tie_breakers: str
) -> DataFrame:
    """Add ``visit_number`` to each span and set ``visit_start`` to the start of its visit."""
    order = ["visit_start", *tie_breakers]
    previous_end = RunningAggregate("max", "visit_end", BEFORE_CURRENT_ROW)
    idle_micros = unix_micros("visit_start") - unix_micros("ended")
    is_new_visit = isnull("ended") | (idle_micros > to_micros(gap))
    return window_scan(
        window_scan(spans, SESSION_KEY, order, ended=previous_end),
        SESSION_KEY,
        order,
        visit_number=running_count(is_new_visit),
        visit_start=RunningAggregate("max", when(is_new_visit, col("visit_start"))),
    )
