"""Entry points for session replay jobs that read from a table directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hitloom.model import SITE_KEY
from hitloom.operators.replays import fragments, listing, quality, timelines
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import Pages, paginate
from hitloom.session import materialize
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables


def replay_list(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_duration: timedelta = timedelta(seconds=5),
    search: str | None = None,
    pages: Pages | None = None,
) -> DataFrame:
    """List recordings of at least ``min_duration`` with size, duration and visitor attributes."""
    tables = Tables(spark, folder)
    visits = listing.list_recorded_visits(
        tables.replays, tables.events, scope, min_duration, search
    )
    newest_first = [desc("last_chunk_at"), "visit_id", "session_id"]
    return paginate(visits, SITE_KEY, newest_first, pages) if pages else visits


def replay_timeline(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Merge each recording's chunks into one ordered event timeline."""
    return timelines.build_timelines(scope.on_sites(Tables(spark, folder).replays))


def replay_reassemble(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each recording with its fragmented events reassembled."""
    return fragments.reassemble_recordings(
        scope.on_sites(Tables(spark, folder).replays)
    )


def replay_quality(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write playable recordings with repaired timestamps and return quality metrics for all."""
    chunks = scope.on_sites(Tables(spark, folder).replays)
    events = materialize(quality.build_repaired_events(chunks))
    playable = quality.filter_playable_events(events)
    TableStore(spark, output).commit(replace={quality.PLAYABLE_RECORDINGS: playable})
    return quality.assess_recording_quality(events, chunks)
