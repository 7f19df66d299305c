"""The hourly rollup: one row per visit, hour, event type and combination of visitor attributes.

It is stored as two tables: one with each row's scalar columns, and one with the count of each value
in the row's lists. This keeps row size independent of visit length and lets both tables be merged
additively. An input ledger tracks the event partitions they cover, so reports never read stale days.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hitloom.functions.events import is_event_type, is_view, normalized_dimension_value
from hitloom.functions.text import or_empty
from hitloom.functions.times import HOUR, floor_time
from hitloom.model import (
    CAMPAIGN_COLUMNS,
    SESSION_KEY,
    VISIT_KEY,
    VISITOR_COLUMNS,
    EventType,
)
from hitloom.plans.groups import SkewAwareGroups, estimate_task_count
from hitloom.plans.reshape import add_up, stack, union_all
from hitloom.session import materialize_all
from hitloom.sources.inputs import InputLedger
from hitloom.sources.schemas import EVENTS, Split, Table
from hitloom.sources.store import TableStore, TableWrites
from hitloom.sources.tables import Tables

GRAIN = (*VISIT_KEY, "event_type", "hour_start")
ATTRIBUTES = ("hostname", *VISITOR_COLUMNS, "distinct_id")
ENTRY_EXIT_COLUMNS = ("min_time", "max_time", "entry_url", "exit_url")
DAILY_PARTITIONING = Split(
    "event_date", "hour_start", "day", Split("event_month", "hour_start", "month")
)

ROW_KEY = (*GRAIN, "attribute_hash")
"""Join key between value counts and scalar rows. The hash need only be unique within a visit."""

ROW_WEIGHT = 2
"""Relative cost of a stored row when sizing tasks; its key alone holds three long IDs."""

# Maps each supported list to the event column whose non-empty values it collects.
LIST_COLUMNS = {
    "url_paths": "url_path",
    "referrer_domains": "referrer_domain",
    "event_names": "event_name",
    "url_queries": "url_query",
    "page_titles": "page_title",
    "tags": "tag",
    **{f"{name}s": name for name in CAMPAIGN_COLUMNS},
}

_SORT_COLUMNS = ("website_id", "hour_start")
_HOUR_FIRST_ROW_KEY = ("hour_start", *VISIT_KEY, "event_type", "attribute_hash")
# Keep the first and last event IDs so that ties break consistently when rollups are merged.
_ENTRY_COLUMNS = ("min_time", "entry_id", "entry_url")
_EXIT_COLUMNS = ("max_time", "exit_id", "exit_url")
# Relative cost of an event when sizing tasks: the row is wide and contributes to several lists.
_EVENT_WEIGHT = 4


class RollupData(NamedTuple):
    """The scalar rows of a rollup, and their ``values`` as ``list``, ``value``, ``occurrences``."""

    hours: DataFrame
    values: DataFrame | None = None

    def with_lists(self, list_names: Sequence[str]) -> DataFrame:
        """Return the scalar rows with the given lists added as sorted array columns."""

        def collect_values(name: str) -> Column:
            repeated = array_repeat("value", col("occurrences").cast("int"))
            return sort_array(
                flatten(collect_list(when(col("list") == name, repeated)))
            )

        if not list_names:
            return self.hours
        hours, list_values = self.hours, self.values.where(
            col("list").isin(*list_names)
        )
        if (
            num_tasks := estimate_task_count(
                union_all([hours, list_values]), ROW_WEIGHT
            )
        ) > 1:
            hours, list_values = (
                df.repartition(num_tasks, *ROW_KEY) for df in (hours, list_values)
            )
        arrays = list_values.groupBy(*ROW_KEY).agg(
            *[collect_values(name).alias(name) for name in list_names]
        )
        joined = hours.join(arrays, list(ROW_KEY), "left")
        return joined.withColumns(
            {name: coalesce(name, array()) for name in list_names}
        )


@dataclass(frozen=True)
class Rollup:
    """Definition of a stored rollup: its name and the attributes and lists it includes."""

    name: str = "hourly_rollup"
    attributes: tuple[str, ...] = ATTRIBUTES
    lists: tuple[str, ...] = tuple(LIST_COLUMNS)

    @property
    def table(self) -> Table:
        """The scalar table, partitioned by month and day; partial rows are merged on read."""
        return Table(
            self.name,
            split=DAILY_PARTITIONING,
            order=_SORT_COLUMNS,
            combine=self._merge,
            by_date=True,
            merge_keys=_HOUR_FIRST_ROW_KEY,
        )

    @property
    def value_table(self) -> Table:
        """The table of occurrence counts per list value."""
        return replace(
            self.table,
            name=f"{self.name}_value",
            order=("list", *_SORT_COLUMNS),
            combine=partial(add_up, counts=["occurrences"]),
            merge_keys=(*_HOUR_FIRST_ROW_KEY, "list", "value"),
        )

    @property
    def inputs(self) -> InputLedger:
        """The ledger of event partitions that the stored rollup covers."""
        return InputLedger(self.name, (EVENTS,))

    @classmethod
    def all_in(cls, store: TableStore) -> list[Self]:
        """Discover the rollups in ``store``, each with its own attributes and all lists or none."""
        rollups = []
        for table in store.tables():
            columns = store.read(table, ()).columns
            if {*ROW_KEY, *ENTRY_EXIT_COLUMNS} <= set(columns):
                rollup = cls(
                    table.name, tuple(name for name in columns if name in ATTRIBUTES)
                )
                rollups.append(
                    rollup if rollup.is_in(store) else replace(rollup, lists=())
                )
        return rollups

    def of(self, events: DataFrame) -> TableWrites:
        """Roll up ``events``. Rolling up separate batches and merging them gives the same rows.

        Events are range-partitioned by hour before their list columns are unpivoted. Each task then
        aggregates locally and writes to a few date partitions without another shuffle. The number
        of ranges grows with the input, while their size stays bounded.
        """
        event_columns = [col(name) for name in ("created_at", "event_id", "url_path")]
        event_rows = events.withColumns(
            {
                "hour_start": floor_time("created_at", HOUR),
                "attribute_hash": xxhash64(lit(0), *map(or_empty, self.attributes)),
                **{name: or_empty(name) for name in self.attributes},
                "row_count": lit(1),
                "views": is_view().cast("int"),
                **dict(
                    zip(
                        _ENTRY_COLUMNS + _EXIT_COLUMNS,
                        event_columns + event_columns,
                        strict=True,
                    )
                ),
            }
        )
        hourly_groups = SkewAwareGroups(
            event_rows, ("hour_start", *SESSION_KEY), _EVENT_WEIGHT
        )
        aggregators = {self.table: lambda df, _: self._merge(df)}
        if self.lists:
            aggregators[self.value_table] = lambda df, _: self._count_values(df)
        return {
            table: hourly_groups.apply(
                event_rows, aggregator, in_order=True, multiplies=True
            )
            for table, aggregator in aggregators.items()
        }

    def is_in(self, store: TableStore) -> bool:
        """Return whether ``store`` contains all the tables of this rollup."""
        return store.has(self.table) and (not self.lists or store.has(self.value_table))

    def read(self, store: TableStore) -> RollupData:
        """Read the rollup from ``store`` without refreshing it."""
        return RollupData(
            store.read(self.table), store.read(self.value_table) if self.lists else None
        )

    def stale_days(self, store: TableStore, tables: Tables) -> set[date | None]:
        """Return the days on which the stored rollup is stale; a None entry means all days."""
        if not self.is_in(store):
            return {None}
        if not tables.has(EVENTS):
            return set()
        if not store.has(self.inputs.table):
            return {None}
        return self.inputs.changed_days(store, tables)[EVENTS]

    def refresh(self, store: TableStore, tables: Tables) -> None:
        """Bring the rollup in ``store`` up to date with the events, rewriting only stale days."""
        if stale := self.stale_days(store, tables):
            recomputed = self.of(tables.read(EVENTS, None if None in stale else stale))
            overwrite_dates = {} if None in stale else dict.fromkeys(recomputed, stale)
            store.commit(
                replace={**recomputed, **self.inputs.entries(tables)},
                only=overwrite_dates,
            )

    def read_current(self, store: TableStore, tables: Tables) -> RollupData:
        """Read the rollup and recompute its stale days without writing to ``store``."""
        if not (stale := self.stale_days(store, tables)):
            return self.read(store)
        recomputed = self.of(tables.read(EVENTS, None if None in stale else stale))
        dfs = materialize_all(*recomputed.values())
        if None not in stale:
            unchanged = [
                t.without_split(store.read(t, store.dates(t) - stale))
                for t in recomputed
            ]
            dfs = [
                new.unionByName(old) for new, old in zip(dfs, unchanged, strict=True)
            ]
        return RollupData(*dfs)

    def _count_values(self, event_rows: DataFrame) -> DataFrame:
        unpivoted = stack(
            event_rows,
            ROW_KEY,
            {name: _listed(LIST_COLUMNS[name]) for name in self.lists},
            "list",
        )
        grouped = unpivoted.where("value != ''").groupBy(*ROW_KEY, "list", "value")
        return grouped.agg(count("*").alias("occurrences"))

    def _merge(self, partials: DataFrame) -> DataFrame:
        keys = (*ROW_KEY, *self.attributes)
        count_columns = ("row_count", "views")
        return (
            partials.groupBy(*keys)
            .agg(
                *[F.sum(name).alias(name) for name in count_columns],
                F.min(struct(*_ENTRY_COLUMNS)).alias("first"),
                F.max(struct(*_EXIT_COLUMNS)).alias("last"),
            )
            .select(*keys, *count_columns, "first.*", "last.*")
        )


def _listed(column: str) -> Column:
    if column == "event_name":
        return when(is_event_type(EventType.CUSTOM), col(column))
    return (
        normalized_dimension_value(column)
        if column == "referrer_domain"
        else col(column)
    )
