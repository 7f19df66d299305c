"""Streaming jobs that load raw hits and visitor property updates into the main tables."""

from pyspark.sql import DataFrame

from hitloom.operators.ingest.hits import HIT_COLUMNS
from hitloom.operators.ingest.identity import with_hourly_visit
from hitloom.operators.ingest.loading import (
    IngestConfig,
    build_hit_writes,
    validate_new_hits,
    select_accepted_events,
)
from hitloom.sources.schemas import (
    CURRENT_PROPERTY_COLUMNS,
    CURRENT_SESSION_DATA,
    EVENTS,
    latest_writes,
)
from hitloom.sources.store import TableStore, TableWrites
from hitloom.streaming.jobs import StreamJob

PROPERTY_JOB = StreamJob(
    "session_properties",
    CURRENT_PROPERTY_COLUMNS,
    lambda batch, _: {CURRENT_SESSION_DATA: latest_writes(batch)},
)
"""Maintains each visitor's latest property values; a late write never overwrites a newer one."""


def build_ingest_job(config: IngestConfig) -> StreamJob:
    """Build a job that stores new hits' events, properties and revenue, and quarantines rejects.

    Events are append-only, so visits are assigned by clock hour, which no later hit can change.
    """

    def build_writes(batch: DataFrame, store: TableStore) -> TableWrites:
        hits_df = validate_new_hits(batch, config, store)
        return {
            **build_hit_writes(hits_df),
            EVENTS: with_hourly_visit(select_accepted_events(hits_df), config.secret),
        }

    return StreamJob("ingest", HIT_COLUMNS, build_writes)
