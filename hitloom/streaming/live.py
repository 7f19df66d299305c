"""Live views that can run indefinitely because Spark evicts finalized state.

One query ingests hits (:mod:`hitloom.streaming.arrivals`). Each view is a separate stateful query
whose watermark trails the frontier. It receives one pre-aggregated slice of events at a time, so
neither a backlog nor a very active visitor inflates a micro-batch::

    <root>/_inbox/<view>/<slice>/    the slice being processed
    <root>/_progress/<view>/         the checkpoint (offsets and Spark's state store)
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from hitloom.operators.ingest.loading import IngestConfig
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore
from hitloom.streaming.arrivals import (
    ALLOWED_LATENESS,
    ARRIVALS,
    EVENTS_PER_SLICE,
    build_intake_job,
    read_slices_from,
)
from hitloom.streaming.jobs import StreamJob

_MILLISECOND = timedelta(milliseconds=1)
_INBOX_POLL_INTERVAL = "200 milliseconds"


@dataclass(frozen=True)
class LiveView:
    """A ``table`` maintained by a stateful streaming query.

    ``reduce`` pre-aggregates a slice of arrivals in batch mode. ``track`` takes the stream of those
    rows and a watermark delay, and returns the rows to append, emitted in output mode ``mode``.
    """

    table: Table
    reduce: Callable[[DataFrame], DataFrame]
    track: Callable[[DataFrame, str], DataFrame]
    mode: Literal["append", "update"]

    def frontier(self, store: TableStore) -> Column:
        """Return the timestamp up to which the table is final, or null before any on-time event."""
        last_slice_number = store.last_batch(self._bookmark)
        frontier_micros = (
            read_slices_from(store, last_slice_number)[0].frontier
            if last_slice_number >= 0
            else None
        )
        return timestamp_micros(lit(frontier_micros).cast("long"))

    def state(self, store: TableStore) -> DataFrame | None:
        """Read the state store's ``key`` and ``value`` rows as of the last committed batch."""
        batch_id = store.last_batch(self.table.name)
        if batch_id < 0:
            return None
        reader = store.spark.read.format("statestore").option("batchId", batch_id)
        return reader.load(store.folder.path(self._job().progress))

    def start(self, store: TableStore, lateness: timedelta) -> StreamingQuery:
        """Start the streaming query that reads the view's inbox directory."""
        schema = self.reduce(store.read(ARRIVALS, ())).schema
        reader = store.spark.readStream.schema(schema)
        # Watermarks have millisecond precision and also drop rows exactly on the boundary.
        delay = f"{ceil(lateness / _MILLISECOND) + 1} milliseconds"
        output_stream = self.track(
            reader.parquet(store.folder.path(f"{self._inbox}/*")), delay
        )
        return self._job().start(
            output_stream, store.folder.root, processingTime=_INBOX_POLL_INTERVAL
        )

    def catch_up(
        self, query: StreamingQuery, open_store: Callable[[], TableStore]
    ) -> None:
        """Feed pending slices to ``query`` one at a time, waiting for each to be processed."""
        query.processAllAvailable()
        store = open_store()
        for arrival_slice in read_slices_from(
            store, store.last_batch(self._bookmark) + 1
        ):
            aggregated_df = self.reduce(arrival_slice.arrivals(store))
            with store.folder.offered(
                f"{self._inbox}/{arrival_slice.number}", aggregated_df.write.parquet
            ):
                query.processAllAvailable()
                open_store().commit(batch=(self._bookmark, arrival_slice.number))

    @property
    def _inbox(self) -> str:
        return f"_inbox/{self.table.name}"

    @property
    def _bookmark(self) -> str:
        return f"{self.table.name}_slices"

    def _job(self) -> StreamJob:
        table = self.table
        return StreamJob(
            table.name, ("*",), lambda batch, _: {table: batch}, stateful=self.mode
        )


def run_live_views(
    hits: DataFrame,
    config: IngestConfig,
    root: str,
    views: Sequence[LiveView],
    lateness: timedelta = ALLOWED_LATENESS,
    slice_events: int = EVENTS_PER_SLICE,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``views`` under ``root`` from a stream of raw ``hits``, resuming from checkpoints.

    Returns once all available hits are processed, unless ``every`` sets a trigger interval such as
    ``"10 seconds"``. A newly added view is backfilled from the first logged event. The views'
    stopped queries are returned because their progress reports include the state size.
    """
    open_store = partial(TableStore, hits.sparkSession, root)
    intake_job = build_intake_job(config, lateness, slice_events)
    queries = []

    def catch_up_views() -> None:
        for view, query in zip(views, queries, strict=True):
            view.catch_up(query, open_store)

    # Only one query processes data at a time, so the store never has concurrent writers.
    with ExitStack() as stack:
        for view in views:
            queries.append(view.start(open_store(), lateness))
            stack.callback(queries[-1].stop)
            view.catch_up(queries[-1], open_store)
        trigger = {"processingTime": every} if every else {}
        intake_query = replace(intake_job, then=catch_up_views).start(
            hits, root, **trigger
        )
        stack.callback(intake_query.stop)
        intake_query.awaitTermination()
    return queries
