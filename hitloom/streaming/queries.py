"""Predefined streaming jobs that process a table's available files in a folder and then stop.

Progress is checkpointed in ``output``, so rerunning a job, on a schedule or after a failure, reads
only unprocessed files. ``source`` overrides the folder in which the input files arrive.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit

from hitloom.functions.events import is_view
from hitloom.functions.times import local_date
from hitloom.model import SITE_KEY
from hitloom.operators.ingest.loading import TARGET_TABLES
from hitloom.operators.ingest.queries import DEMO_SECRET, build_ingest_config
from hitloom.operators.maintenance.rollups import ENTRY_EXIT_COLUMNS, GRAIN, Rollup
from hitloom.plans.reshape import union_all
from hitloom.sources import schemas
from hitloom.sources.files import Folder
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from hitloom.streaming import counts, loading, visits
from hitloom.streaming.arrivals import ALLOWED_LATENESS
from hitloom.streaming.jobs import StreamJob
from hitloom.streaming.live import LiveView, run_live_views
from hitloom.streaming.live_minutes import MINUTE_VIEW, read_live_minutes
from hitloom.streaming.live_visits import VISIT_RULES
from hitloom.streaming.sources import read_file_stream, get_table_glob

PATH_ROLLUP = Rollup("hourly_path_rollup", attributes=(), lists=("url_paths",))


def stream_hourly_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
    rollup: Rollup = PATH_ROLLUP,
) -> DataFrame:
    """Incrementally update the hourly per-visit rollup, bucketing late events by event time."""
    store = _run_incremental_job(
        counts.build_rollup_job(rollup), schemas.EVENTS, spark, folder, output, source
    )
    columns = (
        *GRAIN,
        *rollup.attributes,
        "row_count",
        "views",
        *ENTRY_EXIT_COLUMNS,
        *rollup.lists,
    )
    return rollup.read(store).with_lists(rollup.lists).select(*columns)


def stream_realtime_series(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Incrementally update views and visitors per minute for each website's live chart."""
    store = _run_incremental_job(
        counts.MINUTE_JOB, schemas.EVENTS, spark, folder, output, source
    )
    return _rows(store, counts.MINUTE_SERIES)


def stream_active_visitors(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Incrementally update the per-minute count of visitors active in the last five minutes."""
    store = _run_incremental_job(
        counts.ACTIVE_JOB, schemas.EVENTS, spark, folder, output, source
    )
    return _rows(store, counts.ACTIVE_SERIES)


def stream_gap_visits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Incrementally sessionize events, ending a visit after over 30 minutes of inactivity."""
    store = _run_incremental_job(
        visits.GAP_JOB, schemas.EVENTS, spark, folder, output, source
    )
    return _rows(store, visits.GAP_VISITS)


def stream_token_visits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Incrementally sessionize events using the live 30-minute token rule."""
    store = _run_incremental_job(
        visits.TOKEN_JOB, schemas.EVENTS, spark, folder, output, source
    )
    return _rows(store, visits.TOKEN_VISITS)


def stream_session_properties(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Maintain each visitor's latest property values from a stream of updates."""
    store = _run_incremental_job(
        loading.PROPERTY_JOB, schemas.SESSION_DATA, spark, folder, output, source
    )
    return store.read(schemas.CURRENT_SESSION_DATA).select(
        *schemas.CURRENT_PROPERTY_COLUMNS
    )


def stream_ingest_hits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Ingest hits incrementally and exactly once, then count the written rows per UTC date."""
    job = loading.build_ingest_job(build_ingest_config(Tables(spark, folder), secret))
    store = TableStore(spark, output)
    store.adopt(*TARGET_TABLES)
    store = _run_incremental_job(
        job, schemas.RAW_HITS, spark, folder, store.folder.root, source
    )
    group_keys = (*SITE_KEY, local_date("created_at").alias("event_date"))
    totals_df = (
        store.read(schemas.EVENTS)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("events"),
            count_if(is_view()).alias("views"),
            count_distinct("session_id").alias("visitors"),
        )
    )
    for name, table in {
        "property_rows": schemas.EVENT_DATA,
        "orders": schemas.REVENUE,
    }.items():
        counts_df = store.read(table).groupBy(*group_keys).agg(count("*").alias(name))
        totals_df = totals_df.join(counts_df, [*SITE_KEY, "event_date"], "left")
    return totals_df.fillna(0)


def stream_live_traffic(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
    secret: str = DEMO_SECRET,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> DataFrame:
    """Update the live chart from incoming hits; closed minutes are final and exclude late hits.

    With ``every``, such as ``"10 seconds"``, it polls for hits at that interval and never returns.
    """
    store = _update_live_views(
        [MINUTE_VIEW], spark, folder, output, source, secret, lateness, every
    )
    return read_live_minutes(store)


def stream_closed_visits(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    source: str | None = None,
    secret: str = DEMO_SECRET,
    rules: Sequence[str] = tuple(VISIT_RULES),
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> DataFrame:
    """Publish gap and token visits as they close, and return both closed and open visits.

    With ``every``, such as ``"10 seconds"``, it polls for hits at that interval and never returns.
    """
    if not rules or not set(rules) <= VISIT_RULES.keys():
        raise ValueError(f"Choose rules among {tuple(VISIT_RULES)}.")
    selected_rules = {name: VISIT_RULES[name] for name in rules}
    views = [rule.view for rule in selected_rules.values()]
    store = _update_live_views(
        views, spark, folder, output, source, secret, lateness, every
    )
    return union_all(
        rule.visits(store).select(lit(name).alias("rule"), "*")
        for name, rule in selected_rules.items()
    )


def _update_live_views(
    views: Sequence[LiveView],
    spark: SparkSession,
    folder: str,
    output: str | None,
    source: str | None,
    secret: str,
    lateness: timedelta,
    every: str | None,
) -> TableStore:
    """Run live ``views`` over unprocessed hits and return the output table store."""
    root = TableStore(spark, output).folder.root
    manifest_folder = Folder(spark, f"{root}/_followed/live")
    if input_path := source or get_table_glob(
        schemas.RAW_HITS, TableStore(spark, folder), manifest_folder
    ):
        hits_df = read_file_stream(spark, schemas.RAW_HITS, input_path, at_once=True)
        config = build_ingest_config(Tables(spark, folder), secret)
        run_live_views(hits_df, config, root, views, lateness, every=every)
    return TableStore(spark, root)


def _run_incremental_job(
    job: StreamJob,
    table: Table,
    spark: SparkSession,
    folder: str,
    output: str | None,
    source: str | None,
) -> TableStore:
    """Run ``job`` over unprocessed files and return the output table store."""
    root = TableStore(spark, output).folder.root
    manifest_folder = Folder(spark, f"{root}/_followed/{job.name}")
    if input_path := source or get_table_glob(
        table, TableStore(spark, folder), manifest_folder
    ):
        job.start(read_file_stream(spark, table, input_path), root).awaitTermination()
    store = TableStore(spark, root)
    if store.last_batch(job.name) < 0:
        # No files have arrived yet; create empty tables so readers can already query them.
        empty_df = spark.read.schema(table.schema).parquet().select(*job.columns)
        store.commit(append=job.changes(empty_df, store))
    return store


def _rows(store: TableStore, table: Table) -> DataFrame:
    return table.without_split(store.read(table))
