"""End-to-end ingestion of a raw request log into the stored tables, covering all routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from hitloom.operators.ingest import loading, recorder, requests
from hitloom.operators.ingest.loading import LEDGER, IngestConfig
from hitloom.operators.ingest.requests import REQUEST_QUARANTINE, REQUEST_HITS
from hitloom.plans.ranking import deduplicate
from hitloom.plans.reshape import union_all
from hitloom.session import materialize_all
from hitloom.sources.schemas import HEATMAP_EVENTS, REPLAYS
from hitloom.sources.store import TableStore

_REQUEST_COLUMNS = ("request_id", "received_at", "route")


def load_requests(log: DataFrame, config: IngestConfig, store: TableStore) -> DataFrame:
    """Commit the hits and recorder posts in ``log`` as one version and return each hit's outcome.

    Single hits, batches, link clicks and pixel loads are ingested together, so a visit can span
    routes. Malformed bodies, invalid hits, unknown slugs and rejected posts are quarantined.
    The load is idempotent: duplicate and previously loaded requests are not stored again.
    """
    unpacked, resolved, chunks, samples = materialize_all(
        requests.unpack_requests(log, config.sources),
        requests.resolve_slugs(log, config.sources, config.rules),
        recorder.parse_recording_chunks(log, config.sources, config.rules),
        recorder.parse_heatmap_samples(log, config.sources, config.rules),
    )
    is_valid = isnull("reason")
    api_hits = unpacked.where(is_valid & isnotnull("position")).select(
        *REQUEST_HITS.columns
    )
    hits = api_hits.unionByName(requests.slug_requests_to_hits(resolved))
    requests.check_hit_id_collisions(hits)

    unknown_slugs = resolved.where(isnull("source_id")).withColumnRenamed(
        "outcome", "reason"
    )
    posts = union_all(
        df.select(*_REQUEST_COLUMNS, "reason", "content") for df in (chunks, samples)
    )
    rejected = [
        unpacked.where(~is_valid).select(*REQUEST_QUARANTINE.columns),
        unknown_slugs.select(*_REQUEST_COLUMNS, "reason"),
        # Deduplicate because both the recording and heatmap parsers reject posts of unknown type.
        deduplicate(posts.where(~is_valid), "request_id"),
    ]
    extra_writes = {
        REPLAYS: chunks.where(is_valid),
        HEATMAP_EVENTS: samples.where(is_valid),
        REQUEST_QUARANTINE: union_all(rejected),
    }
    loading.load_hits(hits, config, store, extra_writes)

    outcomes = loading.with_outcomes(hits.select(*REQUEST_HITS.key, *LEDGER.key), store)
    detail_columns = [name for name in LEDGER.columns if name not in LEDGER.key]
    with_visits = loading.with_stored_visits(outcomes, store)
    return with_visits.select(*REQUEST_HITS.key, *detail_columns, "visit_start")
