"""Upsert batches into the session table and the table of current visitor properties."""

from pyspark.sql import DataFrame

from hitloom.model import EVENT_ORDER, SESSION_KEY, VISITOR_COLUMNS
from hitloom.plans.ranking import first_per_group
from hitloom.sources.schemas import CURRENT_SESSION_DATA, SESSIONS, latest_writes
from hitloom.sources.store import TableStore


def build_sessions_from_first_events(events: DataFrame) -> DataFrame:
    """Build one session row per visitor from the attributes of their first event."""
    visitor_events = events.select(
        *SESSION_KEY, "distinct_id", *VISITOR_COLUMNS, *EVENT_ORDER
    )
    return first_per_group(visitor_events, ["session_id"], EVENT_ORDER).drop("event_id")


def upsert_sessions(events: DataFrame, store: TableStore) -> None:
    """Insert sessions for new visitors in ``events``, leaving existing sessions unchanged."""
    store.commit(insert={SESSIONS: build_sessions_from_first_events(events)})


def upsert_properties(writes: DataFrame, store: TableStore) -> None:
    """Upsert property writes, keeping the latest value regardless of arrival order.

    Values are merged on read, so updates are visible immediately. Files are compacted only after
    many batches, so that a small batch does not rewrite a large table.
    """
    store.commit(append={CURRENT_SESSION_DATA: latest_writes(writes)})
    store.compact(CURRENT_SESSION_DATA)
