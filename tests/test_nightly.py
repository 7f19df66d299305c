"""Tests that the nightly job keeps tables consistent and rewrites only changed date partitions."""

import json
from datetime import date

import duckdb

from hitloom.catalog import load_sql
from hitloom.operators.ingest.queries import ingest_hits
from hitloom.operators.maintenance.queries import maintain_store
from hitloom.operators.maintenance.rollups import Rollup
from hitloom.operators.properties.pivots import (
    EVENT_PIVOT,
    SESSION_PIVOT,
    build_session_pivot,
)
from hitloom.sources import schemas
from hitloom.sources.schemas import EVENT_DATA, EVENTS, REVENUE, SESSIONS
from hitloom.sources.store import TableStore
from tests.odd_input import DELETED_SITE, SITE, SOURCES, hit
from tests.support import (
    assert_same_rows,
    at,
    event,
    open_tables,
    records,
    values,
    write_table,
)

ALL_REVENUE_SQL = f"""
    SELECT website_id, event_id, currency, amount AS revenue FROM ({load_sql("paid_orders")})
    UNION
    SELECT website_id, event_id, upper(currency), revenue FROM ({load_sql("backfill_revenue")})
"""


def assert_derived_tables_match_facts(store: TableStore) -> None:
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in (EVENTS, EVENT_DATA):
        conn.register(table.name, store.read(table).toArrow())
    revenue = conn.sql(ALL_REVENUE_SQL).to_arrow_table()
    assert_same_rows(store.read(REVENUE).select(*revenue.column_names), revenue)
    pivot = conn.sql(load_sql("event_property_pivot")).to_arrow_table()
    assert_same_rows(EVENT_PIVOT.without_split(store.read(EVENT_PIVOT)), pivot)
    assert_same_rows(
        store.read(SESSION_PIVOT), build_session_pivot(store.read(schemas.SESSION_DATA))
    )
    for table, expected_df in Rollup().of(store.read(EVENTS)).items():
        assert_same_rows(table.without_split(store.read(table)), expected_df)


def get_rewritten_dates(
    before: TableStore, after: TableStore, table: schemas.Table
) -> set[date]:
    return {day for _, day in before.paths(table).items() ^ after.paths(table).items()}


def test_store_merges_history_and_new_hits_excluding_purged_rows(
    spark, sample, tmp_path
):
    ingest_hits(spark, sample, output=str(tmp_path / "hits"))
    hits_store = TableStore(spark, str(tmp_path / "hits"))
    conn = open_tables(sample)
    for table in (EVENTS, SESSIONS, EVENT_DATA):
        conn.register("added", table.without_split(hits_store.read(table)).toArrow())
        anti_join = (
            "ANTI JOIN website_session USING (session_id)" if table == SESSIONS else ""
        )
        retained_rows = conn.sql(f"""
            SELECT t.* FROM (FROM {table.name} UNION ALL BY NAME FROM added {anti_join}) t
            LEFT JOIN traffic_source ON source_id = website_id AND kind = 'website'
            WHERE deleted_at IS NULL AND (reset_at IS NULL OR created_at >= reset_at)
        """)
        conn.register(table.name, retained_rows.to_arrow_table())
    relations_by_metric = {
        "events": "website_event",
        "sessions": "website_session",
        "property_rows": "event_data",
        "revenue_rows": f"({ALL_REVENUE_SQL})",
        "rollup_views": f"({load_sql('views')})",
        "pivot_events": f"({load_sql('event_property_pivot')})",
    }
    count_exprs = [
        f"(SELECT count(*) FROM {relation} t WHERE t.website_id = w.website_id) AS {name}"
        for name, relation in relations_by_metric.items()
    ]
    expected = conn.sql(f"""
        SELECT website_id, {", ".join(count_exprs)}
        FROM (SELECT website_id FROM website_event UNION SELECT website_id FROM website_session) w
    """)
    output = str(tmp_path / "store")
    assert_same_rows(
        maintain_store(spark, sample, output=output), expected.to_arrow_table()
    )
    assert_derived_tables_match_facts(TableStore(spark, output))


def test_incremental_runs_rewrite_only_partitions_with_new_hits_or_purges(
    spark, tmp_path
):
    times = (
        "2026-03-01 10:10",
        "2026-03-01 10:50",
        "2026-03-05 09:00",
        "2026-03-06 09:00",
    )
    history = [event(time, website_id=SITE, event_name="paid") for time in times]
    history.append(event("09:00", website_id=DELETED_SITE))
    amount = {"data_key": "revenue", "data_type": 2, "number_value": 7}
    currency = {"data_key": "currency", "data_type": 1, "string_value": "usd"}
    events = [*history[:2], history[2] | {"created_at": at("2026-02-01")}, *history[3:]]
    order = json.dumps({"revenue": 10, "currency": "eur"})
    hits = [
        hit(name="paid", data=order),
        hit("identify", data=order),
        hit(website=DELETED_SITE),
    ]
    write_table(tmp_path, EVENTS, history * 2)
    write_table(
        tmp_path,
        EVENT_DATA,
        [row | prop for row in events for prop in (amount, currency)],
    )
    write_table(tmp_path, schemas.RULES, [])

    def run_job(
        raw_hits: list[dict], sources: list[dict]
    ) -> tuple[TableStore, list[dict]]:
        write_table(tmp_path, schemas.RAW_HITS, raw_hits)
        write_table(tmp_path, schemas.SOURCES, sources)
        counts = records(
            maintain_store(spark, str(tmp_path), output=str(tmp_path / "store"))
        )
        return TableStore(spark, str(tmp_path / "store")), counts

    initial, counts = run_job(hits, SOURCES)
    assert values(counts, "website_id", "events", "revenue_rows") == [(SITE, 9, 5)]
    data_tables = [
        table for table in initial.tables() if not table.name.endswith("_input")
    ]
    rows = {table: records(initial.read(table)) for table in data_tables}
    assert [table.name for table in rows if DELETED_SITE in str(rows[table])] == [
        "purge_log"
    ]

    rerun, _ = run_job(hits, SOURCES)
    for table, initial_rows in rows.items():
        assert_same_rows(rerun.read(table), initial_rows)
        assert not (table.split and get_rewritten_dates(initial, rerun, table))

    reset = [SOURCES[0] | {"reset_at": at("2026-03-01 10:30")}, *SOURCES[1:]]
    updated, counts = run_job(
        [*hits, hit(time="2026-03-09 08:00", name="paid", data=order)], reset
    )
    assert values(counts, "events", "revenue_rows", "pivot_events") == [(8, 4, 4)]
    rewritten_dates = get_rewritten_dates(initial, updated, Rollup().table)
    assert rewritten_dates == {date(2026, 3, day) for day in (1, 5, 9)}
    assert_derived_tables_match_facts(updated)
