"""Maintenance jobs that read a folder of tables and write to an ``output`` folder.

Jobs never modify their input files. Passing the input folder as ``output`` publishes the result as
the next version of its tables.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    upper,
)

from hitloom.functions.times import local_date
from hitloom.model import SESSION_KEY, SITE_KEY, VISIT_KEY, VISITOR_COLUMNS
from hitloom.operators import defaults
from hitloom.operators.ingest.identity import SaltRotation
from hitloom.operators.ingest.loading import load_hits
from hitloom.operators.ingest.queries import DEMO_SECRET, build_ingest_config
from hitloom.operators.maintenance import (
    backfills,
    exports,
    from_rollup,
    nightly,
    purges,
    summaries,
    upserts,
)
from hitloom.operators.maintenance.rollups import (
    ATTRIBUTES,
    ENTRY_EXIT_COLUMNS,
    GRAIN,
    RollupData,
    Rollup,
)
from hitloom.operators.revenue.orders import (
    REVENUE_QUARANTINE,
    orders,
    extract_revenue_candidates,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Filter, Scope
from hitloom.operators.visitors.visits import with_hourly_visits
from hitloom.plans.reshape import union_all
from hitloom.session import materialize, new_work_path
from hitloom.sources import schemas, sinks
from hitloom.sources.schemas import EVENT_DATA, EVENTS, REVENUE, SESSIONS, Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

LEGACY_EVENT_QUARANTINE = Table("legacy_event_quarantine", EVENTS.schema)

TOPICS = {
    "event": EVENTS,
    "event_data": EVENT_DATA,
    "session_data": schemas.SESSION_DATA,
}
MAIN_LISTS = ("url_paths", "referrer_domains", "event_names")

CUTOVER = datetime(2026, 4, 2, 15, 45, tzinfo=UTC)
"""Two-batch jobs load the rows before this timestamp first, then merge in the rest."""


def maintain_store(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    rotation: SaltRotation = "month",
) -> DataFrame:
    """Run nightly maintenance: ingest hits, refresh revenue, rollup and pivots, and purge websites.

    The first run bootstraps the store from the folder's historical data. Returns the store's
    resulting counts per website. The job is idempotent.
    """
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    nightly.bootstrap_fact_tables(tables, store)
    load_hits(tables.raw_hits, build_ingest_config(tables, secret, rotation), store)
    nightly.reconcile(store, purges.get_purge_requests(tables.sources))
    return nightly.summarize_store(store)


def hourly_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Build the hourly per-visit rollup from historical events, then merge in later events."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    rollup = Rollup()
    events = tables.events
    is_history = col("created_at") < cutover
    # Keep the input ledger empty until the second batch commits, so no day counts as up to date.
    empty_ledger = {rollup.inputs.table: store.read(rollup.inputs.table, ())}
    store.commit(replace={**rollup.of(events.where(is_history)), **empty_ledger})
    store.commit(
        merge=rollup.of(events.where(~is_history)),
        replace=rollup.inputs.entries(tables),
    )
    hours = rollup.read(store).with_lists(MAIN_LISTS)
    return hours.select(*GRAIN, *ATTRIBUTES, "views", *ENTRY_EXIT_COLUMNS, *MAIN_LISTS)


def stats_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = defaults.BERLIN_SCOPE,
    dimensions: Sequence[str] = ("browser", "country"),
) -> DataFrame:
    """Compute daily traffic, overall and by visitor attribute, from the stored rollup."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope)
    daily = from_rollup.traffic_from_rollup(rollup_data.hours, dimensions, scope)
    return daily.withColumnRenamed("bucket", "local_date")


def rankings_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Rank pages, referrers and custom events by visitors, using the stored rollup."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope, Rollup())
    return from_rollup.rankings_from_rollup(rollup_data, MAIN_LISTS, scope)


def entry_exit_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute entry and exit pages from the stored rollup."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope)
    return from_rollup.entry_exit_from_rollup(rollup_data.hours, scope)


def weekly_traffic_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = defaults.LOCAL_SCOPE,
) -> DataFrame:
    """Count visitors by local weekday and hour from the stored rollup."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope)
    return from_rollup.weekly_traffic_from_rollup(rollup_data.hours, scope)


def event_series_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = defaults.MOBILE_SCOPE,
    names: int = 50,
) -> DataFrame:
    """Compute daily counts of the top events from the stored rollup, on mobile by default."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope, Rollup())
    series = from_rollup.event_series_from_rollup(rollup_data, scope, "day", names)
    return series.withColumnRenamed("bucket", "local_date")


def profiles_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build one profile per visitor from the stored rollup, leaving missing attributes empty."""
    rollup_data = _load_or_refresh_rollup(spark, folder, output, scope)
    return from_rollup.profiles_from_rollup(rollup_data.hours, scope)


def reports_from_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = defaults.LOCAL_SCOPE,
    series_filters: Sequence[Filter] = defaults.MOBILE_SCOPE.segment.filters,
    names: int = 50,
) -> DataFrame:
    """Compute entry/exit pages, weekly traffic, event series and visitor totals from the rollup.

    ``series_filters`` apply only to the event series, after its top ``names`` events are selected.
    """
    series_scope = scope.where(*series_filters)
    rollup_data = _load_or_refresh_rollup(spark, folder, output, series_scope, Rollup())
    return from_rollup.dashboard_from_rollup(rollup_data, scope, series_scope, names)


def summarized_range(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    delivery: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Estimate visitors, visits and web vitals for a date range from the daily summaries.

    If ``folder`` already holds summaries, it is only read. Otherwise its events are first merged
    into the summaries in ``output`` as one batch named ``delivery`` (by default the folder URI).
    """
    store = TableStore(spark, folder)
    if not store.has(summaries.SUMMARIES):
        delivery_name = delivery or store.folder.uri("")
        store = TableStore(spark, output)
        summaries.add_delivery(Tables(spark, folder).events, delivery_name, store)
    return summaries.estimate_range(store, first, last)


def upsert_sessions(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Merge the visitors seen in events into the session table; ``inserted`` marks new ones."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    if not store.has(SESSIONS):
        store.commit(replace={SESSIONS: tables.sessions})
    existing = store.read(SESSIONS).select("session_id", lit(False).alias("inserted"))
    upserts.upsert_sessions(tables.events, store)
    merged = store.read(SESSIONS).drop("hostname").join(existing, "session_id", "left")
    return merged.fillna({"inserted": True})


def upsert_session_properties(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Build the table of current visitor properties from history, then upsert later writes."""
    writes = Tables(spark, folder).session_data
    store = TableStore(spark, output)
    is_history = col("created_at") < cutover
    for batch in (writes.where(is_history), writes.where(~is_history)):
        upserts.upsert_properties(batch, store)
    return store.read(schemas.CURRENT_SESSION_DATA).select(
        *schemas.CURRENT_PROPERTY_COLUMNS
    )


def store_event_tables(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write events, properties and orders partitioned by UTC date; summarize the stored rows."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    writes = {
        EVENTS: tables.events,
        EVENT_DATA: tables.event_data,
        REVENUE: orders(tables.events, tables.event_data),
    }
    store.commit(replace=writes)
    return (
        union_all(
            store.read(table).select(
                lit(table.name).alias("table_name"), *SESSION_KEY, "created_at"
            )
            for table in writes
        )
        .groupBy("table_name", *SITE_KEY, local_date("created_at").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("sessions"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def purge_websites(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Purge deleted and reset websites from every table; count the fact rows removed."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    requests = purges.get_purge_requests(tables.sources)
    before = {
        table: tables.read(table) for table in purges.FACT_TABLES if tables.has(table)
    }
    store.commit(
        replace=purges.purge_all(before, [TableStore(spark, folder), store], requests),
        insert={purges.PURGE_LOG: requests},
    )
    return purges.purge_report(
        before, {table: store.read(table) for table in before}, requests
    )


def backfill_campaign_columns(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Backfill the events' campaign columns from query strings; return the updated events."""
    events = Tables(spark, folder).events
    TableStore(spark, output).commit(
        replace={EVENTS: backfills.fill_campaign_columns(events)}
    )
    return backfills.get_campaign_updates(events)


def backfill_visit_ids(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Backfill one visit ID per visitor and clock hour; return each event's visit."""
    store = TableStore(spark, output)
    store.commit(replace={EVENTS: with_hourly_visits(Tables(spark, folder).events)})
    return backfills.hourly_visit_sizes(store.read(EVENTS))


def backfill_revenue(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Backfill orders from historical revenue and currency properties; return the valid orders.

    Orders that are already stored are not appended again. Currencies match case-insensitively.
    """
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    candidates = materialize(
        extract_revenue_candidates(tables.events, tables.event_data)
    )
    new_orders = valid_orders = candidates.where(isnull("reason"))
    store.adopt(REVENUE)
    if store.has(REVENUE):
        currency_code = upper("currency").alias("code")
        existing = store.read(REVENUE).select("event_id", "revenue", currency_code)
        new_orders = valid_orders.select("*", currency_code).join(
            existing, existing.columns, "left_anti"
        )
    store.commit(
        append={REVENUE: new_orders},
        replace={REVENUE_QUARANTINE: candidates.where(isnotnull("reason"))},
    )
    return valid_orders.select(
        "event_id", "currency", "revenue", *SESSION_KEY, "event_name", "created_at"
    )


def widen_legacy_events(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Denormalize visitor attributes onto legacy events in one wide table; return those events."""
    tables = Tables(spark, folder)
    is_legacy = backfills.is_legacy()
    widened, orphans = backfills.widen_with_sessions(
        tables.events.where(is_legacy), tables.sessions
    )
    all_events = tables.events.where(~is_legacy).unionByName(widened)
    TableStore(spark, output).commit(
        replace={EVENTS: all_events, LEGACY_EVENT_QUARANTINE: orphans}
    )
    return widened.select(
        *("event_id", *VISIT_KEY, "event_type", "url_path", "created_at"),
        *("hostname", *VISITOR_COLUMNS, "distinct_id"),
    ).distinct()


def export_csv_reports(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the seven standard reports as spreadsheet-safe CSV to a new folder; read them back."""
    reports = exports.standard_reports(Tables(spark, folder).events, scope)
    path = output or new_work_path(spark, "export")
    sinks.write_csv(reports, path, "report")
    return sinks.read_csv(spark, path, reports.schema)


def publish_row_messages(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    max_bytes: int = sinks.MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Write events and properties as JSON messages to a new folder, one subfolder per topic."""
    tables = Tables(spark, folder)
    path = output or new_work_path(spark, "messages")
    messages = union_all(
        sinks.to_messages(table.without_split(tables.read(table)), topic)
        for topic, table in TOPICS.items()
    )
    sinks.write_messages(messages, path, max_bytes)
    return sinks.read_messages(spark, path)


def _load_or_refresh_rollup(
    spark: SparkSession,
    folder: str,
    output: str | None,
    scope: Scope,
    rollup: Rollup = Rollup(lists=()),
) -> RollupData:
    """Load the rollup from ``output``, falling back to ``folder``, and recompute stale days.

    Writes only to ``output``, and not at all if a streaming job maintains the rollup there.
    """
    from_rollup.validate_scope(scope, rollup.attributes)
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    input_store = TableStore(spark, folder)
    if store.last_batch(rollup.name) >= 0:
        return rollup.read_current(store, tables)
    if rollup.is_in(input_store) and not rollup.is_in(store):
        return rollup.read_current(input_store, tables)
    # Refresh stored list values together with the scalar rows, even if this report needs no lists.
    (Rollup() if Rollup().is_in(store) else rollup).refresh(store, tables)
    return rollup.read(store)
