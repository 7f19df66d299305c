"""Purge the data of websites that were deleted or reset."""

from collections.abc import Container, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from hitloom.functions.text import holds
from hitloom.functions.times import DAY, HOUR, floor_time
from hitloom.model import SITE_KEY
from hitloom.operators.ingest.loading import LEDGER
from hitloom.operators.maintenance.rollups import Rollup
from hitloom.operators.maintenance.summaries import SUMMARIES, build_daily_summaries
from hitloom.plans.reshape import add_up, union_all
from hitloom.sources import schemas
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore, TableWrites

FACT_TABLES = (
    schemas.EVENTS,
    schemas.SESSIONS,
    schemas.EVENT_DATA,
    schemas.SESSION_DATA,
    schemas.HEATMAP_EVENTS,
    schemas.REPLAYS,
)
PURGE_LOG = Table("purge_log", key=("website_id", "action", "requested_at"))

# Candidate columns for a row's start time, in priority order; the first one present is used.
_TIME_COLUMNS = (
    *(
        "period_start",
        "day_start",
        "hour_start",
        "visit_hour",
        "visit_start",
        "minute_start",
    ),
    *("window_end", "created_at", "counted_at", "received_at"),
)


def get_purge_requests(sources: DataFrame) -> DataFrame:
    """Return each website to purge, with its ``action`` (delete or reset) and request time."""
    action = when(isnotnull("deleted_at"), "delete").otherwise("reset")
    return (
        sources.where(col("kind") == "website")
        .select(
            col("source_id").alias("website_id"),
            action.alias("action"),
            coalesce("deleted_at", "reset_at").alias("requested_at"),
        )
        .where(isnotnull("requested_at"))
    )


def purge(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove all rows of deleted websites and the rows that predate a website's reset.

    For a reset website, an aggregate row is removed if its period started before the reset, and a
    row without a timestamp is always removed. The hit ledger keeps its keys and only has its
    details cleared, so that a purged hit is not ingested again.
    """
    flagged = _flag_retained_rows(df, requests)
    is_retained = col("_stays")
    if not set(LEDGER.columns) <= set(df.columns):
        return flagged.where(is_retained).select(*df.columns)
    detail_columns = [name for name in LEDGER.columns if name not in LEDGER.key]
    redacted = {name: when(is_retained, col(name)) for name in detail_columns}
    redacted["outcome"] = redacted["outcome"].otherwise("purged")
    return flagged.withColumns(redacted).select(*df.columns)


def purge_all(
    facts: TableWrites, stores: Sequence[TableStore], requests: DataFrame
) -> TableWrites:
    """Purge ``facts`` and every other table in ``stores`` that references websites.

    Purging drops the whole hour of a reset from rollups and the whole day from summaries. Those
    periods are then recomputed from the retained events.
    """
    before = {**facts, **find_non_fact_tables(*stores)}
    after = {t.name: t.without_split(purge(df, requests)) for t, df in before.items()}
    if schemas.EVENTS in facts:
        retained_events = after[schemas.EVENTS.name]
        for name, df in recompute_reset_periods(
            after, retained_events, stores, requests
        ).items():
            after[name] = after[name].unionByName(df)
    return {table: after[table.name] for table in before}


def recompute_reset_periods(
    table_names: Container[str],
    retained_events: DataFrame,
    stores: Sequence[TableStore],
    requests: DataFrame,
) -> dict[str, DataFrame]:
    """Recompute periods that span a reset for the rollups and summaries in ``table_names``."""

    def get_reset_period_events(period: timedelta) -> DataFrame:
        with_period = retained_events.withColumn(
            "period_start", floor_time("created_at", period)
        )
        return rows_to_purge(with_period, requests)

    rollups = {
        r.name: r
        for store in stores
        for r in Rollup.all_in(store)
        if r.name in table_names
    }
    rebuilt = {
        t: df
        for r in rollups.values()
        for t, df in r.of(get_reset_period_events(HOUR)).items()
    }
    if SUMMARIES.name in table_names:
        rebuilt[SUMMARIES] = build_daily_summaries(get_reset_period_events(DAY))
    return {table.name: df for table, df in rebuilt.items()}


def rows_to_purge(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that :func:`purge` would remove or redact."""
    return _flag_retained_rows(df, requests).where(~col("_stays")).select(*df.columns)


def find_non_fact_tables(*stores: TableStore) -> dict[Table, DataFrame]:
    """Return the stored non-fact tables that hold website data; later stores take precedence."""
    excluded = {table.name for table in (*FACT_TABLES, PURGE_LOG)}
    tables_by_name = {
        table.name: (table, store.read(table))
        for store in stores
        for table in store.tables()
        if table.name not in excluded
    }
    return {
        table: df
        for table, df in tables_by_name.values()
        if _website_id_column(df) is not None
    }


def purge_report(
    before: Mapping[Table, DataFrame],
    after: Mapping[Table, DataFrame],
    requests: DataFrame,
) -> DataFrame:
    """Count rows per table and website before and after a purge."""
    counts = union_all(
        df.select(lit(table.name).alias("table_name"), *SITE_KEY, lit(1).alias(name))
        for name, tables in {"rows_before": before, "rows_after": after}.items()
        for table, df in tables.items()
    )
    return (
        add_up(counts, ["rows_before", "rows_after"])
        .join(requests, list(SITE_KEY), "left")
        .fillna({"action": "keep", "rows_after": 0})
        .withColumn("rows_removed", col("rows_before") - col("rows_after"))
        .select(
            "table_name",
            *SITE_KEY,
            "action",
            "rows_before",
            "rows_removed",
            "rows_after"
        )
    )


def _flag_retained_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    row_time = next(
        (col(name) for name in _TIME_COLUMNS if name in df.columns), lit(None)
    )
    request = struct("action", "requested_at").alias("_request")
    joined = df.withColumn("_site", _website_id_column(df)).join(
        requests.select(col("website_id").alias("_site"), request), "_site", "left"
    )
    since_reset = (col("_request.action") == "reset") & (
        row_time >= col("_request.requested_at")
    )
    return joined.withColumn("_stays", isnull("_request") | holds(since_reset))


def _website_id_column(df: DataFrame) -> Column | None:
    """Return the website ID from its own column, a raw hit payload or a rejected request body."""
    if "website_id" in df.columns:
        return col("website_id")
    if "payload" in df.columns:
        return lower("payload.website")
    if "content" in df.columns:
        return lower(regexp_extract("content", r'"website"\s*:\s*"([^"]*)"', 1))
    return None
