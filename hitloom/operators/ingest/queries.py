"""Ingest jobs that read a folder of raw tables and write to an ``output`` folder."""

from warnings import warn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from hitloom.model import CAMPAIGN_COLUMNS, VISIT_KEY
from hitloom.operators.ingest import (
    clients,
    flattening,
    identity,
    loading,
    pages,
    places,
    recorder,
    request_log,
    requests,
    text_logs,
)
from hitloom.operators.ingest.agent_rules import (
    AGENT_LABELS,
    MALFORMED_RULES,
    audit_rules,
)
from hitloom.operators.ingest.hits import deduplicate_hits, with_reject_reason
from hitloom.operators.ingest.loading import IngestConfig
from hitloom.operators.ingest.requests import REQUEST_QUARANTINE
from hitloom.operators.maintenance.upserts import build_sessions_from_first_events
from hitloom.operators.traffic.overview import website_stats
from hitloom.session import materialize
from hitloom.sources import schemas
from hitloom.sources.schemas import BY_RECEIVED_DATE, RAW_HITS, Table
from hitloom.sources.store import TableStore, TableWrites
from hitloom.sources.tables import Tables

DEMO_SECRET = "demo-secret"
"""A placeholder for demos. Visitor ids can be guessed unless a private secret is passed."""

VALID_HITS = Table("valid_hit", RAW_HITS.schema, BY_RECEIVED_DATE)
REJECTED_HITS = Table(
    "rejected_hit", f"{RAW_HITS.schema}, reject_reason string", BY_RECEIVED_DATE
)


def build_ingest_config(
    tables: Tables, secret: str, rotation: identity.SaltRotation = "month"
) -> IngestConfig:
    """Build the ingest config from the catalog's lookup tables."""
    _warn_if_demo_secret(secret)
    geo_index = (
        places.build_geo_index(tables.ip_ranges)
        if tables.has(schemas.IP_RANGES)
        else None
    )
    return IngestConfig(tables.sources, tables.rules, secret, geo_index, rotation)


def ingest_hits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    rotation: identity.SaltRotation = "month",
) -> DataFrame:
    """Load raw hits as events, sessions, properties and revenue, and return each hit's outcome.

    ``output`` may contain earlier batches. Previously ingested hits are skipped, new events
    continue existing visits, and stored ids never change.
    """
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    loading.load_hits(
        tables.raw_hits, build_ingest_config(tables, secret, rotation), store
    )
    return store.read(loading.LEDGER).drop("received_at", BY_RECEIVED_DATE.name)


def raw_hits_to_overview(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Ingest raw hits, then compute each website's summary metrics from the stored events."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    loading.load_hits(tables.raw_hits, build_ingest_config(tables, secret), store)
    return website_stats(store.read(schemas.EVENTS))


def ingest_request_log(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    rotation: identity.SaltRotation = "month",
) -> DataFrame:
    """Load a request log's hits, link clicks, pixel loads and recordings, and return its hits."""
    tables = Tables(spark, folder)
    store = TableStore(spark, output)
    return request_log.load_requests(
        tables.requests, build_ingest_config(tables, secret, rotation), store
    )


def ingest_request_batches(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Store the valid hits of single and batched requests, and report each request's failures."""
    tables = Tables(spark, folder)
    unpacked = materialize(requests.unpack_requests(tables.requests, tables.sources))
    requests.store_hits(unpacked, TableStore(spark, output))
    return requests.summarize_requests(unpacked)


def import_text_log(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load a folder of line-delimited request logs as requests and hits; return one row per line.

    Malformed lines are quarantined individually. ``output`` is then ready for ``ingest_request_log``.
    """
    return text_logs.load_lines(
        text_logs.read_lines(spark, folder), TableStore(spark, output)
    )


def ingest_link_pixel_hits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    block: bool = False,
) -> DataFrame:
    """Store short-link and tracking-pixel requests as events of the source that owns the slug.

    They get a location and a session like any other hit. Set ``block`` to apply the blocklist too.
    """
    tables = Tables(spark, folder)
    config = build_ingest_config(tables, secret)
    resolved = requests.resolve_slugs(
        tables.requests, tables.sources, tables.rules, block
    )
    resolved = materialize(resolved)
    raw_hits = requests.slug_requests_to_hits(
        resolved.where(col("outcome") == "stored")
    )
    hits = loading.enrich_hits(
        loading.with_client_identity(raw_hits, config), config, raw_hits
    )
    events = materialize(
        identity.with_hourly_visit(hits, secret).select(*schemas.EVENTS.columns)
    )
    rejected = resolved.where(col("outcome") != "stored").withColumnRenamed(
        "outcome", "reason"
    )
    writes = {
        schemas.EVENTS: events,
        schemas.SESSIONS: build_sessions_from_first_events(events),
    }
    _insert(spark, output, {**writes, REQUEST_QUARANTINE: rejected})
    return resolved.select(
        *("request_id", "kind", "slug", "source_id", "outcome"),
        *("event_type", "url_query", "created_at"),
    )


def ingest_replay_chunks(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Store recorder requests as session replay chunks for websites with recording enabled."""
    tables = Tables(spark, folder)
    parsed = materialize(
        recorder.parse_recording_chunks(tables.requests, tables.sources, tables.rules)
    )
    chunks = parsed.where(isnull("reason"))
    _insert(
        spark,
        output,
        {schemas.REPLAYS: chunks, REQUEST_QUARANTINE: _filter_rejected(parsed)},
    )
    summary_columns = ("chunk_index", "event_count", "started_at", "ended_at")
    return chunks.select("request_id", *VISIT_KEY, *summary_columns)


def ingest_heatmap_samples(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Store click and scroll samples for websites with heatmaps enabled."""
    tables = Tables(spark, folder)
    parsed = materialize(
        recorder.parse_heatmap_samples(tables.requests, tables.sources, tables.rules)
    )
    samples = parsed.where(isnull("reason"))
    _insert(
        spark,
        output,
        {schemas.HEATMAP_EVENTS: samples, REQUEST_QUARANTINE: _filter_rejected(parsed)},
    )
    return samples.select(
        "request_id", "event_index", *schemas.HEATMAP_EVENTS.columns[1:]
    )


def validate_hits(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write valid and rejected hits to separate tables, and return each hit's ``reject_reason``."""
    validated = materialize(
        with_reject_reason(deduplicate_hits(Tables(spark, folder).raw_hits))
    )
    is_valid = isnull("reject_reason")
    TableStore(spark, output).commit(
        replace={
            VALID_HITS: validated.where(is_valid),
            REJECTED_HITS: validated.where(~is_valid),
        }
    )
    return validated.select("hit_id", "reject_reason")


def resolve_client_ip(
    spark: SparkSession, folder: str, *, trusted_header: str | None = None
) -> DataFrame:
    """Resolve each hit's client IP from proxy headers and check it against the blocklist."""
    tables = Tables(spark, folder)
    hits = clients.with_client_ip(deduplicate_hits(tables.raw_hits), trusted_header)
    flagged = tables.rules.with_listed(hits, "block", "is_blocked")
    return flagged.select(
        "hit_id", "ip", isnotnull("ip_key").alias("is_valid"), "is_blocked"
    )


def enrich_client(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each hit's bot flag, browser, operating system and device from its user agent."""
    tables = Tables(spark, folder)
    hits = clients.with_agent(deduplicate_hits(tables.raw_hits))
    enriched = clients.with_client(
        clients.with_bot_flag(hits, tables.rules), tables.rules
    )
    return enriched.select("hit_id", "is_bot", "browser", "os", "device")


def agent_rule_audit(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Report matches and wins per user agent rule; store agent labels and malformed patterns.

    ``rules`` has the same schema as the folder's ``match_rule`` table, which is audited by default.
    """
    tables = Tables(spark, folder)
    rules = tables.read(schemas.RULES) if rules is None else rules
    audit = audit_rules(tables.raw_hits, rules)
    TableStore(spark, output).commit(
        replace={AGENT_LABELS: audit.agents, MALFORMED_RULES: audit.malformed}
    )
    return audit.rules


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocate each hit from CDN headers, falling back to the IPv4 and IPv6 range table."""
    tables = Tables(spark, folder)
    hits = clients.with_client_ip(deduplicate_hits(tables.raw_hits))
    cdn_locations = places.with_cdn_location(hits, tables.rules)
    cdn_locations = cdn_locations.select(
        "hit_id", "geo_source", *places.GEO_COLUMNS, "unplaced_key"
    )
    ip_locations = places.lookup_ip_locations(
        hits, places.build_geo_index(tables.ip_ranges)
    )
    return places.with_ip_location(cdn_locations, ip_locations).drop("unplaced_key")


def assign_session_ids(
    spark: SparkSession,
    folder: str,
    *,
    secret: str = DEMO_SECRET,
    rotation: identity.SaltRotation = "month",
) -> DataFrame:
    """Assign each hit a cookieless visitor id, rotated by day, week or month, and a visit id."""
    _warn_if_demo_secret(secret)
    hits = deduplicate_hits(
        Tables(spark, folder).raw_hits.where(identity.source_id().isNotNull())
    )
    hits = identity.with_session(
        clients.with_agent(clients.with_client_ip(hits)), secret, rotation
    )
    hits_with_visits = identity.with_hourly_visit(hits, secret)
    return hits_with_visits.select(
        "hit_id", "website_id", "created_at", "session_id", "visit_id"
    )


def split_urls(
    spark: SparkSession,
    folder: str,
    *,
    options: pages.UrlOptions = pages.DEFAULT_URL_OPTIONS,
) -> DataFrame:
    """Split each hit's URL and referrer into the stored host, path and query columns."""
    raw_hits = Tables(spark, folder).raw_hits.where(
        col("type").isin("event", "performance")
    )
    return pages.with_page(deduplicate_hits(raw_hits), options).select(
        "hit_id", *pages.PAGE_COLUMNS
    )


def extract_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the campaign fields and ad click ids from each event hit's URL."""
    raw_hits = Tables(spark, folder).raw_hits.where(col("type") == "event")
    return pages.with_campaign(deduplicate_hits(raw_hits)).select(
        "hit_id", *CAMPAIGN_COLUMNS
    )


def flatten_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each hit's free-form JSON properties into typed rows with dotted keys."""
    hit_data = (
        Tables(spark, folder).raw_hits.select("hit_id", "payload.data").distinct()
    )
    return flattening.flatten_properties(hit_data, "data", ["hit_id"])


def _warn_if_demo_secret(secret: str) -> None:
    if secret == DEMO_SECRET:
        warn(
            "Visitor ids are keyed with the public demo secret; pass a private one.",
            stacklevel=3,
        )


def _insert(spark: SparkSession, output: str | None, writes: TableWrites) -> None:
    store = TableStore(spark, output)
    store.adopt(*writes)
    store.commit(insert=writes)


def _filter_rejected(rows: DataFrame) -> DataFrame:
    return rows.where(isnotnull("reason"))
