"""Track the input parts a derived table was built from, to detect stale date partitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hitloom.plans.reshape import union_all
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore, TableWrites
from hitloom.sources.tables import Tables


@dataclass(frozen=True)
class InputLedger:
    """A small table that records which parts of the ``watched`` tables ``job`` has processed."""

    job: str
    watched: tuple[Table, ...]

    @property
    def table(self) -> Table:
        """The ledger table, which is stored alongside the job's output."""
        return Table(f"{self.job}_input", "table_name string, day date, part string")

    def entries(self, catalog: Tables) -> TableWrites:
        """Return the ledger write that marks the current input parts in ``catalog`` as processed."""
        return {self.table: self._parts(catalog).coalesce(1)}

    def changed_days(
        self, store: TableStore, catalog: Tables
    ) -> dict[Table, set[date | None]]:
        """Return, per watched table, the dates whose parts differ from the ledger in ``store``.

        None represents an entire unpartitioned table. No rows of the watched tables are read.
        """
        all_parts_df = union_all([store.read(self.table), self._parts(catalog)])
        unmatched_df = (
            all_parts_df.groupBy(*self.table.columns).count().where("count = 1")
        )
        changed_partitions = (
            unmatched_df.select("table_name", "day").distinct().collect()
        )
        return {
            t: {day for name, day in changed_partitions if name == t.name}
            for t in self.watched
        }

    def _parts(self, catalog: Tables) -> DataFrame:
        return union_all(
            catalog.parts(table).withColumn("table_name", lit(table.name))
            for table in self.watched
        )
