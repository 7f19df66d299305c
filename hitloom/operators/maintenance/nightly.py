"""Nightly reconciliation of a store: apply purges and refresh revenue, the rollup and the pivots.

The job is incremental. Only days that changed since the last run are rewritten, so shuffle and
write volume scales with the new data and purges rather than with the full history.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from hitloom.model import EVENT_KEY, SITE_KEY
from hitloom.operators.maintenance import purges
from hitloom.operators.maintenance.rollups import Rollup
from hitloom.operators.properties import pivots
from hitloom.operators.properties.pivots import EVENT_PIVOT, SESSION_PIVOT
from hitloom.operators.revenue import orders
from hitloom.operators.revenue.orders import REVENUE_QUARANTINE
from hitloom.plans.joins import prefilter_by_keys
from hitloom.plans.reshape import add_up, union_all
from hitloom.session import materialize, run_concurrently
from hitloom.sources.inputs import InputLedger
from hitloom.sources.schemas import (
    BY_EVENT_DATE,
    EVENT_DATA,
    EVENTS,
    REVENUE,
    SESSION_DATA,
    SESSIONS,
    Table,
)
from hitloom.sources.store import Dates, TableStore
from hitloom.sources.tables import Tables

PartitionRewrites = dict[Table, tuple[Dates, DataFrame]]
"""Maps each table to the date partitions to overwrite and their complete new contents."""

_ROLLUP = Rollup()
_INPUT_LEDGER = InputLedger("nightly", (EVENTS, EVENT_DATA, REVENUE, SESSION_DATA))
_DERIVED_TABLES = (
    *(REVENUE, REVENUE_QUARANTINE, _ROLLUP.table, _ROLLUP.value_table),
    *(EVENT_PIVOT, SESSION_PIVOT),
)


def bootstrap_fact_tables(catalog: Tables, store: TableStore) -> None:
    """Copy the fact tables missing from ``store`` out of ``catalog``, without deduplicating."""
    missing = [
        table
        for table in purges.FACT_TABLES
        if catalog.has(table) and not store.has(table)
    ]
    if missing:
        store.commit(replace={table: catalog.read(table) for table in missing})


def reconcile(store: TableStore, purge_requests: DataFrame) -> None:
    """Apply ``purge_requests`` and refresh all derived tables as one version.

    Derived rows are rebuilt from the retained facts, so they are correct even for an hour that
    contains a reset. Changes are detected from a ledger of processed partitions, so the next run
    catches up after a failure.
    """
    changed_by_table = _INPUT_LEDGER.changed_days(
        store, Tables(store.spark, store.folder.root)
    )
    session_data_changes = changed_by_table.pop(SESSION_DATA)
    rewrites = _build_purge_rewrites(store, purge_requests)
    days = set().union(*changed_by_table.values())
    rewrites |= _rebuild_event_tables(
        store, purge_requests, _with_purged_days(days, store, purge_requests, rewrites)
    )
    if SESSION_DATA in rewrites or session_data_changes:
        session_data = purges.purge(store.read(SESSION_DATA), purge_requests)
        rewrites[SESSION_PIVOT] = {None}, pivots.build_session_pivot(session_data)
    store.commit(
        replace={table: df for table, (_, df) in rewrites.items()},
        only={table: dates for table, (dates, _) in rewrites.items()},
        insert={purges.PURGE_LOG: purge_requests},
    )
    committed = Tables(store.spark, store.folder.root)
    store.commit(
        replace={
            **_INPUT_LEDGER.entries(committed),
            **_ROLLUP.inputs.entries(committed),
        }
    )


def summarize_store(store: TableStore) -> DataFrame:
    """Return row and view counts of the main tables for each website with events or sessions."""
    metrics = {
        "events": (EVENTS, lit(1)),
        "sessions": (SESSIONS, lit(1)),
        "property_rows": (EVENT_DATA, lit(1)),
        "revenue_rows": (REVENUE, lit(1)),
        "rollup_views": (_ROLLUP.table, col("views")),
        "pivot_events": (EVENT_PIVOT, lit(1)),
    }
    combined = union_all(
        store.read(table).select(*SITE_KEY, value.alias(name))
        for name, (table, value) in metrics.items()
    )
    return add_up(combined, list(metrics)).fillna(0).where("events > 0 OR sessions > 0")


def _build_purge_rewrites(
    store: TableStore, purge_requests: DataFrame
) -> PartitionRewrites:
    """Build rewrites for the partitions that contain rows to purge.

    Covers the fact tables and any other tables that this job does not derive.
    """
    derived_names = {table.name for table in _DERIVED_TABLES}
    tables = [table for table in purges.FACT_TABLES if store.has(table)]
    tables += [
        table
        for table in purges.find_non_fact_tables(store)
        if table.name not in derived_names
    ]

    def find_affected_dates(table: Table) -> Dates:
        to_purge = purges.rows_to_purge(store.read(table), purge_requests)
        return (
            table.dates_of(to_purge) if table.split or not to_purge.isEmpty() else set()
        )

    def rebuild_partitions(table: Table, dates: Dates) -> DataFrame:
        retained = purges.purge(store.read(table, dates), purge_requests)
        if table.name not in recomputed:
            return retained
        reset_rows = table.with_split(recomputed[table.name])
        return retained.unionByName(
            reset_rows.where(col(table.split.name).isin(sorted(dates)))
        )

    affected_dates = run_concurrently(
        store.spark, [partial(find_affected_dates, table) for table in tables]
    )
    affected = {
        table: dates
        for table, dates in zip(tables, affected_dates, strict=True)
        if dates
    }
    retained_events = purges.purge(store.read(EVENTS), purge_requests)
    recomputed = purges.recompute_reset_periods(
        [t.name for t in affected], retained_events, [store], purge_requests
    )
    return {
        table: (dates, rebuild_partitions(table, dates))
        for table, dates in affected.items()
    }


def _with_purged_days(
    days: set[date],
    store: TableStore,
    purge_requests: DataFrame,
    rewrites: PartitionRewrites,
) -> set[date]:
    """Extend ``days`` with the days whose events or event properties will be purged."""
    days = days.union(rewrites[EVENTS][0] if EVENTS in rewrites else ())
    if EVENT_DATA in rewrites and (other_days := store.dates(EVENTS) - days):
        # A property can be in a different date partition than its event.
        purged_properties = purges.rows_to_purge(
            store.read(EVENT_DATA, rewrites[EVENT_DATA][0]), purge_requests
        )
        days |= EVENTS.dates_of(
            prefilter_by_keys(
                store.read(EVENTS, other_days), purged_properties, EVENT_KEY
            )
        )
    return days


def _rebuild_event_tables(
    store: TableStore, purge_requests: DataFrame, days: set[date]
) -> PartitionRewrites:
    """Rebuild revenue, the rollup and the event pivot for ``days``, excluding purged rows."""
    if not days and all(map(store.has, _DERIVED_TABLES)):
        return {}
    events = purges.purge(store.read(EVENTS, days), purge_requests)
    properties = prefilter_by_keys(store.read(EVENT_DATA), events, EVENT_KEY)
    properties = materialize(purges.purge(properties, purge_requests))
    parent_events = materialize(
        prefilter_by_keys(events.select(*pivots.EVENT_COLUMNS), properties, EVENT_KEY)
    )
    candidates = materialize(
        orders.extract_revenue_candidates(parent_events, properties)
    )
    rebuilt = {
        REVENUE: orders.revenue_rows(
            orders.orders(parent_events, properties), candidates
        ),
        REVENUE_QUARANTINE: candidates.where(isnotnull("reason")),
        EVENT_PIVOT: pivots.build_event_pivot(parent_events, properties),
        **_ROLLUP.of(events),
    }
    return {
        table: _merge_into_partitions(store, table, df, days)
        for table, df in rebuilt.items()
    }


def _merge_into_partitions(
    store: TableStore, table: Table, updates: DataFrame, days: set[date]
) -> tuple[Dates, DataFrame]:
    """Return the partitions covering ``days`` and their new contents.

    ``updates`` replaces the rows for ``days``; rows for other days in those partitions are kept.
    """
    if table.split and table.split.unit == "day":
        return days, updates
    partitions = {day.replace(day=1) for day in days} if table.split else {None}
    if not store.has(table):
        return partitions, updates
    unchanged = store.read(table, partitions).where(
        ~BY_EVENT_DATE.value().isin(sorted(days))
    )
    return partitions, updates.unionByName(table.without_split(unchanged))
