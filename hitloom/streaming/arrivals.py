"""Intake for the live views: hit validation and late-data handling.

An event is on time if it is received at or after its event time and within the allowed lateness.
The *frontier* is the intake's own watermark: the latest on-time event time minus the allowed
lateness. As long as hits arrive in ``received_at`` order, no on-time event can fall behind it.

Spark silently drops rows behind a watermark, so events are classified here, before any stateful
operator. Every excluded event is stored in full with one of three reasons:

``late``
    It was received more than the allowed lateness after its event time.
``early``
    It was received before its event time, as reported by the sender's clock.
``overtaken``
    It was on time, but its file arrived after newer files had advanced the frontier past it.

Files in the same micro-batch may be in any order. Their events are split by ``received_at`` into
*slices* of bounded size, so the views process a backlog of any length like a live feed.
"""

from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from hitloom.functions.numbers import floor_div
from hitloom.functions.times import MINUTE, floor_time, to_micros
from hitloom.operators.ingest.hits import HIT_COLUMNS, deduplicate_hits
from hitloom.operators.ingest.loading import (
    HIT_KEY,
    IngestConfig,
    validate_and_enrich_hits,
    select_accepted_events,
)
from hitloom.session import materialize
from hitloom.sources.schemas import BY_RECEIVED_DATE, EVENTS, Table
from hitloom.sources.store import TableStore, TableWrites
from hitloom.streaming.jobs import StreamJob

ALLOWED_LATENESS = timedelta(minutes=30)
EVENTS_PER_SLICE = 5_000_000

_ARRIVAL_STATUS_SCHEMA = "hit_id bigint, received_at timestamp, reason string"
_EPOCH = datetime.fromtimestamp(0, UTC)

EXCLUDED_EVENTS = Table(
    "live_set_aside", f"{_ARRIVAL_STATUS_SCHEMA}, {EVENTS.schema}", BY_RECEIVED_DATE
)
"""Events excluded from the live views, with all their columns and the exclusion ``reason``."""

ARRIVALS = Table(
    "live_arrival",
    f"""{_ARRIVAL_STATUS_SCHEMA}, website_id string, session_id string, event_type int, counted_at timestamp,
    intake bigint""",
    BY_RECEIVED_DATE,
    order=("received_at",),
)
"""One row per event. ``counted_at`` is the event time, or the receive time for excluded events."""

_SLICES = Table(
    "live_slice",
    "number bigint, intake bigint, first bigint, last bigint, frontier bigint",
)


class ArrivalSlice(NamedTuple):
    """The events of one ``intake`` batch received between ``first`` and ``last``, inclusive.

    Times are epoch microseconds. ``frontier`` is the frontier after this slice, or None if unset.
    """

    number: int
    intake: int
    first: int
    last: int
    frontier: int | None

    def arrivals(self, store: TableStore) -> DataFrame:
        """Read this slice's rows from ``ARRIVALS``."""
        return _read_arrivals_between(store, self.first, self.last).where(
            col("intake") == self.intake
        )


def is_on_time() -> Column:
    """Return a predicate for the ``ARRIVALS`` rows that are included in the live views."""
    return isnull("reason")


def read_slices_from(store: TableStore, start_number: int) -> list[ArrivalSlice]:
    """Collect the slices from ``start_number`` onward, in order (roughly one per micro-batch)."""
    if not store.has(_SLICES):
        return []
    return sorted(
        map(
            ArrivalSlice._make,
            store.read(_SLICES).where(col("number") >= start_number).collect(),
        )
    )


def build_intake_job(
    config: IngestConfig,
    lateness: timedelta = ALLOWED_LATENESS,
    slice_events: int = EVENTS_PER_SLICE,
) -> StreamJob:
    """Build the job that logs deduplicated events, stores excluded ones and computes slices.

    A slice ends with the ``received_at`` minute in which it reaches ``slice_events`` events.
    """
    if lateness < timedelta(0) or slice_events < 1:
        raise ValueError(
            "The lateness cannot be negative, and a slice holds at least one event."
        )

    def compute_updates(batch: DataFrame, store: TableStore) -> TableWrites:
        intake_id, frontier = _get_next_slice_state(store)
        events = select_accepted_events(
            validate_and_enrich_hits(deduplicate_hits(batch), config, batch)
        )
        arrivals = _with_arrival_status(
            _filter_new_events(events, batch, store), lateness, frontier
        )
        arrivals = materialize(
            arrivals.drop("refused", "data").withColumn("intake", lit(intake_id))
        )
        return {
            ARRIVALS: arrivals,
            EXCLUDED_EVENTS: arrivals.where(~is_on_time()),
            _SLICES: _compute_slices(arrivals, lateness, frontier, slice_events),
        }

    return StreamJob("live_intake", HIT_COLUMNS, compute_updates)


def _get_next_slice_state(store: TableStore) -> tuple[int, int | None]:
    """Return the next slice number and the current frontier."""
    if not store.has(_SLICES):
        return 0, None
    return tuple(store.read(_SLICES).agg(count("*"), F.max("frontier")).first())


def _filter_new_events(
    events: DataFrame, batch: DataFrame, store: TableStore
) -> DataFrame:
    """Drop events that are already in ``ARRIVALS``.

    Duplicates share a ``received_at``, so only the batch's time range of the sorted log is scanned.
    """
    if not store.has(ARRIVALS):
        return events
    received_micros = unix_micros("received_at")
    start_micros, end_micros = batch.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if start_micros is None:
        return events
    return events.join(
        _read_arrivals_between(store, start_micros, end_micros),
        list(HIT_KEY),
        "left_anti",
    )


def _with_arrival_status(
    events: DataFrame, lateness: timedelta, frontier: int | None
) -> DataFrame:
    # Spark's watermark starts at the epoch, so events at or before the epoch are also excluded.
    cutoff = timestamp_micros(lit(max(frontier or 0, 1)))
    delay = unix_micros("received_at") - unix_micros("created_at")
    reason = (
        when(delay < 0, "early")
        .when(delay > to_micros(lateness), "late")
        .when(col("created_at") < cutoff, "overtaken")
    )
    # Events received in a minute that has since closed are counted in the oldest open minute.
    counted_at = when(is_on_time(), col("created_at"))
    counted_at = counted_at.otherwise(greatest("received_at", cutoff))
    return events.withColumn("reason", reason).withColumn("counted_at", counted_at)


def _compute_slices(
    arrivals: DataFrame, lateness: timedelta, frontier: int | None, slice_events: int
) -> DataFrame:
    """Split an intake batch into slices. The windows process one row per ``received_at`` minute."""
    received_micros = unix_micros("received_at")
    counted_micros = unix_micros("counted_at")
    minute_stats = arrivals.groupBy("intake", floor_time("received_at", MINUTE)).agg(
        count("*").alias("events"),
        F.min(received_micros).alias("first"),
        F.max(received_micros).alias("last"),
        F.max(when(is_on_time(), counted_micros - to_micros(lateness))).alias(
            "frontier"
        ),
    )
    running_window = Window.partitionBy("intake").orderBy("first")
    preceding_count = F.sum("events").over(running_window) - col("events")
    slices = (
        minute_stats.withColumn("stretch", floor_div(preceding_count, slice_events))
        .groupBy("intake", "stretch")
        .agg(
            F.min("first").alias("first"),
            *[F.max(name).alias(name) for name in ("last", "frontier")],
        )
    )
    return slices.withColumns(
        {
            "number": col("intake") + row_number().over(running_window) - 1,
            "frontier": greatest(F.max("frontier").over(running_window), lit(frontier)),
        }
    )


def _read_arrivals_between(
    store: TableStore, start_micros: int, end_micros: int
) -> DataFrame:
    dates = {
        day
        for day in store.dates(ARRIVALS)
        if _micros_to_date(start_micros) <= day <= _micros_to_date(end_micros)
    }
    bounds = (timestamp_micros(lit(micros)) for micros in (start_micros, end_micros))
    return store.read(ARRIVALS, dates).where(col("received_at").between(*bounds))


def _micros_to_date(micros: int) -> date:
    return (_EPOCH + timedelta(microseconds=micros)).date()
