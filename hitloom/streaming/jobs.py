"""Exactly-once micro-batch writes to the table store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hitloom.session import short_lived_scratch
from hitloom.sources.store import MAX_BATCHES_PER_PARTITION, TableStore, TableWrites


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that derives rows to append from a micro-batch of ``columns`` and the store.

    A partition is compacted once it spans more than ``max_deliveries`` batches. Stateful streams
    set ``stateful`` to their output mode. ``then`` is an optional callback run after each batch.
    """

    name: str
    columns: tuple[str, ...]
    changes: Callable[[DataFrame, TableStore], TableWrites]
    max_deliveries: int = MAX_BATCHES_PER_PARTITION
    stateful: str | None = None
    then: Callable[[], None] | None = None

    @property
    def progress(self) -> str:
        """The job's checkpoint directory, relative to the store root."""
        return f"_progress/{self.name}"

    def start(
        self, stream: DataFrame, root: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query that maintains the tables under ``root``, resuming from its checkpoint.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. It defaults to ``availableNow``, so
        the query stops once it has caught up.
        """
        store = TableStore(stream.sparkSession, root)
        if store.last_batch(self.name) >= 0 and not store.folder.exists(self.progress):
            raise RuntimeError(
                f"{self.progress} is lost; new batches would be taken for old ones."
            )
        return (
            stream.select(*self.columns)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, batch_id, root)
            )
            .outputMode(self.stateful or "append")
            .option("checkpointLocation", store.folder.path(self.progress))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def apply(self, batch: DataFrame, batch_id: int, root: str) -> None:
        """Commit a micro-batch's changes together with its ID, so that retries are idempotent."""
        store = TableStore(batch.sparkSession, root)
        if batch_id > store.last_batch(self.name):
            with short_lived_scratch(batch.sparkSession):
                changes = self.changes(batch, store)
                store.commit(append=changes, batch=(self.name, batch_id))
            for table in changes:
                store.compact(table, self.max_deliveries)
        elif self.stateful:
            # Force evaluation: Spark only saves a batch's state when its rows are computed.
            batch.write.format("noop").mode("append").save()
        if self.then:
            self.then()
