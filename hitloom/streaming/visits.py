"""Streaming jobs for visit tables, where a late event can extend, merge or re-split stored visits.

Each batch retracts the visits it changes by appending them with negative counts, and appends their
updated versions. Rows that cancel out are dropped when the table is read or compacted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hitloom.functions.events import is_view
from hitloom.functions.times import expand_dates
from hitloom.model import EVENT_ORDER, SESSION_KEY
from hitloom.operators.visitors.visits import merge_gap_visits, sessionize_by_token
from hitloom.plans.ranking import deduplicate
from hitloom.plans.reshape import add_up
from hitloom.session import materialize
from hitloom.sources.schemas import BY_EVENT_DATE, FIRST_FOLDER, Split, Table
from hitloom.sources.store import Dates, TableStore, TableWrites
from hitloom.streaming.jobs import StreamJob

_VISITOR_SCHEMA = "website_id string, session_id string"
_GAP_COUNT_COLUMNS = ("events", "views")
# Partition by end date. Visits lasting a day or more share one partition that is always read.
_PARTITION_TIME_EXPR = (
    "IF(unix_seconds(visit_end) - unix_seconds(visit_start) < 86400, visit_end, NULL)"
)


def _sum_deltas(rows: DataFrame, counts: Sequence[str] = ("events",)) -> DataFrame:
    return add_up(rows, counts).where(col("events") != 0)


def _negate_counts(rows: DataFrame, counts: Sequence[str] = ("events",)) -> DataFrame:
    return rows.withColumns({name: -col(name) for name in counts})


GAP_VISITS = Table(
    "gap_visit",
    f"{_VISITOR_SCHEMA}, visit_start timestamp, visit_end timestamp, events bigint, views bigint",
    Split("end_date", _PARTITION_TIME_EXPR, "day"),
    combine=partial(_sum_deltas, counts=_GAP_COUNT_COLUMNS),
)
TOKEN_VISITS = Table(
    "token_visit",
    f"{_VISITOR_SCHEMA}, visit_hour timestamp, first_at timestamp, last_at timestamp, events bigint",
    Split("visit_month", "visit_hour", "month"),
    combine=_sum_deltas,
)
_SEEN_EVENTS = Table(
    "gap_visit_event",
    "event_id string, created_at timestamp",
    BY_EVENT_DATE,
    key=("event_id",),
)
_ANCHORED_EVENTS = Table(
    "token_visit_event",
    f"""{_VISITOR_SCHEMA}, event_id string, created_at timestamp, anchor_at timestamp,
    visit_hour timestamp, events bigint""",
    Split("anchor_date", "anchor_at", "day"),
    combine=_sum_deltas,
)


def _compute_gap_visit_updates(batch: DataFrame, store: TableStore) -> TableWrites:
    batch_dates = BY_EVENT_DATE.dates_of(batch)
    new_events_df = materialize(
        store.missing(_SEEN_EVENTS, deduplicate(batch, "event_id"), batch_dates)
    )
    single_event_visits_df = new_events_df.select(
        *SESSION_KEY,
        col("created_at").alias("visit_start"),
        col("created_at").alias("visit_end"),
        lit(1).alias("events"),
        is_view().cast("int").alias("views"),
    )
    existing_df = _stored(
        GAP_VISITS, expand_dates(batch_dates, -1, 2) | {FIRST_FOLDER}, batch, store
    )
    updated_df = merge_gap_visits(existing_df.unionByName(single_event_visits_df))
    deltas_df = _sum_deltas(
        updated_df.unionByName(_negate_counts(existing_df, _GAP_COUNT_COLUMNS)),
        _GAP_COUNT_COLUMNS,
    )
    return {_SEEN_EVENTS: new_events_df, GAP_VISITS: deltas_df}


def _compute_token_visit_updates(batch: DataFrame, store: TableStore) -> TableWrites:
    """Re-sessionize the dates around the batch, extending forward until anchors stop changing."""
    dates = expand_dates(BY_EVENT_DATE.dates_of(batch), -1, 1)
    lookahead_days = 1
    while True:
        existing_df = _stored(_ANCHORED_EVENTS, dates, batch, store)
        updated_df = sessionize_by_token(
            existing_df.select(*batch.columns).unionByName(batch)
        )
        deltas_df = materialize(
            updated_df.withColumn("events", lit(1)).unionByName(
                _negate_counts(existing_df)
            )
        )
        unread_dates = (store.dates(_ANCHORED_EVENTS) - dates) & expand_dates(
            dates, 1, 1
        )
        changed_dates = (
            _ANCHORED_EVENTS.dates_of(_sum_deltas(deltas_df)) if unread_dates else set()
        )
        if unread_dates.isdisjoint(expand_dates(changed_dates, 1, 1)):
            break
        lookahead_days *= 2
        dates |= expand_dates(changed_dates, 1, lookahead_days)

    visits_df = deltas_df.groupBy(
        *SESSION_KEY, "visit_hour", col("events").alias("sign")
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum("events").alias("events"),
    )
    return {
        _ANCHORED_EVENTS: _sum_deltas(deltas_df),
        TOKEN_VISITS: _sum_deltas(visits_df.drop("sign")),
    }


def _stored(
    table: Table, dates: Dates, batch: DataFrame, store: TableStore
) -> DataFrame:
    """Read the rows of ``table`` on ``dates`` for the visitors in ``batch``."""
    return table.without_split(store.read_near(table, dates, batch, SESSION_KEY))


GAP_JOB = StreamJob(
    GAP_VISITS.name,
    (*SESSION_KEY, *EVENT_ORDER, "event_type"),
    _compute_gap_visit_updates,
)
"""Maintains visits that end after more than 30 minutes of inactivity."""

TOKEN_JOB = StreamJob(
    TOKEN_VISITS.name, (*SESSION_KEY, *EVENT_ORDER), _compute_token_visit_updates
)
"""Maintains visits assigned by the live 30-minute token rule."""
