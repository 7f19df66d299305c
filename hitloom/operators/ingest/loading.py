"""End-to-end pipeline that loads raw hits into the event, property, revenue and session tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    upper,
    when,
)

from hitloom.functions.ids import deterministic_uuid
from hitloom.functions.text import truncate_to_column_limits, null_if_empty
from hitloom.functions.times import expand_dates
from hitloom.model import (
    CAMPAIGN_COLUMNS,
    SESSION_KEY,
    VISIT_KEY,
    VITAL_COLUMNS,
    EventType,
)
from hitloom.operators.ingest import clients, identity, pages
from hitloom.operators.ingest.flattening import leaves_of, property_rows
from hitloom.operators.ingest.hits import (
    HIT_COLUMNS,
    deduplicate_hits,
    payload,
    with_reject_reason,
    with_unknown_website,
)
from hitloom.operators.ingest.places import (
    lookup_ip_locations,
    with_ip_location,
    with_cdn_location,
)
from hitloom.operators.maintenance.upserts import build_sessions_from_first_events
from hitloom.operators.visitors.visits import with_gap_visit_ids
from hitloom.plans.joins import skew_safe_join, semi_join, prefilter_by_keys
from hitloom.plans.ranges import RangeIndex
from hitloom.plans.reshape import union_all
from hitloom.plans.rules import RuleMatcher
from hitloom.session import materialize
from hitloom.sources import schemas
from hitloom.sources.schemas import BY_RECEIVED_DATE, Table
from hitloom.sources.store import TableStore, TableWrites

HIT_KEY = ("hit_id", "received_at")

LEDGER = Table(
    "hit_ledger",
    """hit_id bigint, outcome string, website_id string, session_id string, created_at timestamp,
    event_type int, event_name string, url_path string, device string, country string,
    received_at timestamp""",
    BY_RECEIVED_DATE,
    key=HIT_KEY,
)
"""The ingest outcome of every hit. Also used to detect redelivered hits."""

QUARANTINE = Table(
    "hit_quarantine", f"{schemas.RAW_HITS.schema}, reason string", BY_RECEIVED_DATE
)
TARGET_TABLES = (
    *(schemas.EVENTS, schemas.SESSIONS, schemas.EVENT_DATA),
    *(schemas.CURRENT_SESSION_DATA, schemas.REVENUE),
)


@dataclass(frozen=True)
class IngestConfig:
    """Ingest lookups and settings. Without ``places``, geolocation uses only CDN headers."""

    sources: DataFrame
    rules: RuleMatcher
    secret: str
    places: RangeIndex | None = None
    rotation: identity.SaltRotation = "month"
    ip_header: str | None = None
    urls: pages.UrlOptions = pages.DEFAULT_URL_OPTIONS


def load_hits(
    raw_hits: DataFrame,
    config: IngestConfig,
    store: TableStore,
    extra_inserts: TableWrites | None = None,
) -> DataFrame:
    """Load a batch of hits into all tables in a single commit and return the new hits.

    Rows in ``extra_inserts`` are inserted into their own tables in the same commit.
    """
    extra_inserts = extra_inserts or {}
    store.adopt(*TARGET_TABLES, *extra_inserts)
    hits = validate_new_hits(raw_hits, config, store)
    accepted_hits = hits.where(col("outcome") == "stored")
    events = select_accepted_events(hits)
    events_with_visits = with_gap_visit_ids(
        events, _read_adjacent_events(events, store)
    )
    store.commit(
        append={**build_hit_writes(hits), schemas.EVENTS: events_with_visits},
        insert={
            schemas.SESSIONS: build_sessions_from_first_events(accepted_hits),
            **extra_inserts,
        },
    )
    store.compact(schemas.CURRENT_SESSION_DATA)
    return hits


def load_deliveries(
    deliveries: Sequence[DataFrame], config: IngestConfig, store: TableStore
) -> DataFrame:
    """Load batches in order; return each new event with its visit and 1-based ``delivery``."""
    event_batches = [
        select_accepted_events(load_hits(raw_hits, config, store)).withColumn(
            "delivery", lit(batch_number)
        )
        for batch_number, raw_hits in enumerate(deliveries, 1)
    ]
    events_with_visits = with_stored_visits(union_all(event_batches), store)
    return events_with_visits.select(
        "hit_id", "delivery", *SESSION_KEY, "created_at", "visit_id", "visit_start"
    )


def with_outcomes(hits: DataFrame, store: TableStore) -> DataFrame:
    """Add each hit's outcome by joining to the ledger on ``hit_id`` and ``received_at``."""
    return hits.join(store.read(LEDGER, LEDGER.dates_of(hits)), list(HIT_KEY))


def with_stored_visits(hits: DataFrame, store: TableStore) -> DataFrame:
    """Add the ``visit_id`` and ``visit_start`` of each hit's stored event; null if it has none."""
    events = prefilter_by_keys(store.read(schemas.EVENTS), hits, SESSION_KEY)
    visit_starts = events.groupBy(*VISIT_KEY).agg(
        F.min("created_at").alias("visit_start")
    )
    visits = skew_safe_join(events, visit_starts, VISIT_KEY).select(
        "event_id", "visit_id", "visit_start"
    )
    return hits.withColumn("event_id", _event_id()).join(visits, "event_id", "left")


def validate_new_hits(
    raw_hits: DataFrame, config: IngestConfig, store: TableStore
) -> DataFrame:
    """Validate and enrich the hits not yet in ``store``, materialized once for all target tables.

    The JSON data of accepted hits is flattened into the ``leaves`` column.
    """
    hits = validate_and_enrich_hits(
        store.missing(LEDGER, deduplicate_hits(raw_hits)), config, raw_hits
    )
    return materialize(hits.withColumn("leaves", leaves_of(col("data"))).drop("data"))


def validate_and_enrich_hits(
    hits: DataFrame, config: IngestConfig, raw_hits: DataFrame
) -> DataFrame:
    """Add ``outcome``, the event columns and JSON ``data`` to ``hits``, a subset of ``raw_hits``.

    Rejected hits keep their original record in ``refused``. Their payload is set to null before
    enrichment, so nothing is derived from it.
    """
    hits = with_reject_reason(hits)
    hits = clients.with_bot_flag(with_client_identity(hits, config), config.rules)
    outcome = (
        when(isnotnull("reject_reason"), "invalid")
        .when(col("is_unknown"), "unknown_website")
        .when(col("is_bot"), "bot")
        .when(col("is_blocked"), "blocked")
        .otherwise("stored")
    )
    is_stored = col("outcome") == "stored"
    quarantine_record = struct(
        *HIT_COLUMNS, coalesce("reject_reason", "outcome").alias("reason")
    )
    validated = (
        with_unknown_website(hits, config.sources)
        .withColumn("outcome", outcome)
        .withColumn("refused", when(~is_stored, quarantine_record))
        .withColumn("payload", when(is_stored, col("payload")))
    )
    event_columns = [name for name in schemas.EVENTS.columns if name != "visit_id"]
    enriched = enrich_hits(validated, config, raw_hits)
    return enriched.select(
        *HIT_KEY, "outcome", "refused", *event_columns, payload("data")
    )


def with_client_identity(hits: DataFrame, config: IngestConfig) -> DataFrame:
    """Add the client's ``ip``, ``ip_key`` and ``agent``, and an ``is_blocked`` flag for the IP."""
    hits = clients.with_agent(clients.with_client_ip(hits, config.ip_header))
    return config.rules.with_listed(hits, "block", "is_blocked")


def enrich_hits(
    hits: DataFrame, config: IngestConfig, raw_hits: DataFrame
) -> DataFrame:
    """Add every event column except ``visit_id``. Requires :func:`with_client_identity`.

    The IP lookup runs on ``raw_hits``, the source of ``hits``, so it reads only two columns.
    ``event_type`` is null for identify hits, which produce no event. The event id is derived from
    the hit, so it is stable across reruns and task retries.
    """
    hits = with_cdn_location(clients.with_client(hits, config.rules), config.rules)
    if config.places:
        hits_with_ip = clients.with_client_ip(raw_hits, config.ip_header)
        hits = with_ip_location(hits, lookup_ip_locations(hits_with_ip, config.places))
    hits = identity.with_session(hits, config.secret, config.rotation)
    hits = pages.with_campaign(pages.with_page(hits, config.urls))

    is_event = col("type") == "event"
    is_performance = col("type") == "performance"
    event_name = when(is_event, null_if_empty(payload("name")))
    event_type = (
        when(is_performance, EventType.PERFORMANCE)
        .when(~is_event, None)
        .when(payload("link").isNotNull(), EventType.LINK)
        .when(payload("pixel").isNotNull(), EventType.PIXEL)
        .when(event_name.isNotNull(), EventType.CUSTOM)
        .otherwise(EventType.PAGE_VIEW)
    )
    navigation_columns = (
        "hostname",
        "url_query",
        *pages.REFERRER_COLUMNS,
        *CAMPAIGN_COLUMNS,
    )
    return hits.withColumns(
        {
            "event_id": _event_id(),
            "event_type": event_type,
            "url_path": when(is_event | is_performance, col("url_path")),
            **{column: when(is_event, col(column)) for column in navigation_columns},
            **{vital: when(is_performance, payload(vital)) for vital in VITAL_COLUMNS},
            **truncate_to_column_limits(
                event_name=event_name,
                tag=when(is_event, payload("tag")),
                distinct_id=payload("id"),
                screen=payload("screen"),
                language=payload("language"),
            ),
        }
    )


def select_accepted_events(hits: DataFrame) -> DataFrame:
    """Filter :func:`validate_new_hits` output to accepted events, which have no visit id yet."""
    return hits.where((col("outcome") == "stored") & isnotnull("event_type"))


def build_hit_writes(hits: DataFrame) -> TableWrites:
    """Build ledger, quarantine, property and revenue rows from :func:`validate_new_hits` output."""
    is_stored = col("outcome") == "stored"
    detail_columns = [
        name for name in LEDGER.columns if name not in (*HIT_KEY, "outcome")
    ]
    events = select_accepted_events(hits).where(
        col("event_type") != EventType.PERFORMANCE
    )
    event_columns = ("event_id", *SESSION_KEY, "url_path", "event_name", "created_at")
    identify_hits = hits.where(is_stored & isnull("event_type"))
    session_columns = ("write_id", *SESSION_KEY, "distinct_id", "created_at")
    session_properties = property_rows(
        identify_hits.withColumnRenamed("hit_id", "write_id"), session_columns
    )
    return {
        LEDGER: hits.withColumns(
            {name: when(is_stored, col(name)) for name in detail_columns}
        ),
        QUARANTINE: hits.where(~is_stored).select("refused.*"),
        schemas.EVENT_DATA: property_rows(events, event_columns),
        schemas.CURRENT_SESSION_DATA: schemas.latest_writes(session_properties),
        schemas.REVENUE: _filter_revenue_events(events),
    }


def _event_id() -> Column:
    return deterministic_uuid(lit("event"), "hit_id", unix_micros("received_at"))


def _read_adjacent_events(events: DataFrame, store: TableStore) -> DataFrame | None:
    """Read the stored events whose visits the new ``events`` might continue."""
    if not store.has(schemas.EVENTS):
        return None
    adjacent_events = store.read(
        schemas.EVENTS, expand_dates(schemas.EVENTS.dates_of(events), -1, 1)
    )
    return semi_join(
        prefilter_by_keys(adjacent_events, events, SESSION_KEY), events, SESSION_KEY
    )


def _filter_revenue_events(events: DataFrame) -> DataFrame:
    """Keep events with a positive numeric ``revenue`` and a ``currency`` as top-level properties."""

    def get_property(key: str, kind: str) -> Column:
        matches = F.filter(
            "leaves", lambda leaf: (leaf.key == key) & (leaf.kind == kind)
        )
        return get(matches, 0).text

    amount = get_property("revenue", "number")
    currency = get_property("currency", "text")
    return (
        events.where((amount.try_cast("double") > 0) & (currency != ""))
        .withColumn("revenue", amount.try_cast("decimal(22,4)"))
        .withColumns(truncate_to_column_limits(currency=upper(currency)))
    )
