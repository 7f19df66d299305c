"""Tests for side output tables and for jobs that share an output directory."""

import json

import pytest

from hitloom.catalog import get_builtin_queries, load_sql
from hitloom.operators.ingest.loading import LEDGER
from hitloom.operators.maintenance.rollups import Rollup
from hitloom.operators.outage.queries import MARCH_OUTAGE
from hitloom.sources import schemas
from hitloom.sources.schemas import EVENT_DATA, EVENTS, REVENUE, Table
from hitloom.sources.store import TableStore
from hitloom.streaming.counts import MINUTE_JOB, MINUTE_SERIES
from tests.odd_input import LINK, SITE, SOURCES, hit, make_request, sent
from tests.support import (
    assert_same_rows,
    at,
    event,
    frame,
    open_tables,
    values,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with `tmp_path` as its input and output directory."""
    return lambda name: get_builtin_queries()[name](
        spark, str(tmp_path), output=str(tmp_path)
    )


@pytest.fixture
def written(spark, tmp_path):
    def read_output(table):
        return TableStore(spark, str(tmp_path)).read(
            Table(table) if isinstance(table, str) else table
        )

    return read_output


def properties(parent_event: dict, **property_values) -> list[dict]:
    return [
        (
            parent_event | {"data_key": key, "data_type": 1, "string_value": value}
            if isinstance(value, str)
            else parent_event | {"data_key": key, "data_type": 2, "number_value": value}
        )
        for key, value in property_values.items()
    ]


def test_jobs_sharing_a_directory_write_consistent_tables(
    spark, tmp_path, run, written
):
    existing_event = event("09:00", website_id=SITE, event_name="paid")
    order_json = json.dumps({"revenue": 10, "currency": "eur"})
    hits = [
        hit(name="paid", data=order_json),
        hit("identify", data=order_json),
        hit(name="=refused"),
    ]
    tables = {
        schemas.SOURCES: SOURCES,
        schemas.RULES: [],
        EVENTS: [existing_event, event("09:00", website_id=LINK)],
        EVENT_DATA: properties(
            existing_event, revenue=7, currency="usd", revenue_net="-1"
        ),
        schemas.RAW_HITS: hits,
        schemas.REQUESTS: [make_request("/api/batch", [sent(), sent(lcp="slow")])],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)
    for name in (
        "ingest_hits",
        "ingest_request_batches",
        "backfill_revenue",
        "hourly_rollup",
    ):
        run(name)
    for name in ("event_property_pivot", "session_property_pivot"):
        run(name)
    for batch_id in range(2):
        MINUTE_JOB.apply(frame(spark, EVENTS, tables[EVENTS]), batch_id, str(tmp_path))

    assert written(EVENTS).count() == 3
    assert values(written(REVENUE), "currency", "revenue") == [
        ("EUR", 10),
        ("usd", -1),
        ("usd", 7),
    ]
    assert values(run("backfill_revenue"), "currency") == ["eur", "usd", "usd"]
    stats_df = get_builtin_queries()["revenue_stats"](
        spark, str(tmp_path), stored_orders=True
    )
    assert values(stats_df, "currency", "revenue") == [("EUR", 10), ("USD", 7)]

    write_table(tmp_path, schemas.SOURCES, [SOURCES[0] | {"deleted_at": at("12:00")}])
    run("purge_websites")
    store = TableStore(spark, str(tmp_path))
    tables_with_site = [
        t.name for t in store.tables() if SITE in str(store.read(t).collect())
    ]
    assert len(store.tables()) > 14 and tables_with_site == ["purge_log"]
    assert values(written(LEDGER), "outcome") == ["invalid", "purged", "purged"]
    assert values(written(Rollup().table), "website_id") == [LINK]
    assert values(written(MINUTE_SERIES), "website_id", "views", "visitors") == [
        (LINK, 2, 1)
    ]


def test_duplicate_conversions_are_counted_once(tmp_path, run, written):
    conversions = [
        event(time, event_name="order_paid") for time in ("10:00", "10:00", "10:05")
    ]
    write_table(tmp_path, EVENTS, [*conversions, event("10:00", "b")])
    run("attribution_report")
    assert values(written("conversion_totals"), "events", "visitors", "visits") == [
        (2, 1, 1)
    ]


def test_invalid_revenue_is_quarantined(tmp_path, run, written):
    orders = [event("10:00", visitor) for visitor in "abc"]
    cases = [("1,5", "EUR"), ("1" * 16, "EUR"), (3, "")]
    write_table(tmp_path, EVENTS, orders)
    rows_per_order = [
        properties(o, revenue=r, currency=c)
        for o, (r, c) in zip(orders, cases, strict=True)
    ]
    write_table(
        tmp_path,
        EVENT_DATA,
        [row for order_rows in rows_per_order for row in order_rows],
    )
    assert run("backfill_revenue").isEmpty()
    assert values(
        written("revenue_quarantine"), "session_id", "reason", "unusable_amount"
    ) == [
        ("a", "bad_amount", "1,5"),
        ("b", "bad_amount", "1" * 16),
        ("c", "bad_currency", None),
    ]


def test_date_properties_are_counted_by_second_and_weekday(tmp_path, run, written):
    parent_event = event("10:00", event_name="booked") | {
        "data_key": "on",
        "data_type": 4,
    }
    dates = (
        "2026-03-01 08:00:00.2",
        "2026-03-01 08:00:00.9",
        "2026-03-08 09:00",
        "2026-03-04",
    )
    write_table(tmp_path, EVENTS, [parent_event])
    write_table(
        tmp_path,
        EVENT_DATA,
        [parent_event | {"date_value": at(date_str)} for date_str in dates],
    )
    write_table(tmp_path, schemas.SESSION_DATA, [])
    run("date_property_profile")
    counts = values(written("date_property_counts"), "moment", "total")
    assert [(f"{timestamp:%d %T.%f}", total) for timestamp, total in counts] == [
        ("01 08:00:00.000000", 2),
        ("04 00:00:00.000000", 1),
        ("08 09:00:00.000000", 1),
    ]
    assert values(written("date_property_weekdays"), "weekday", "share") == [
        (0, 75),
        (3, 25),
    ]


def test_outage_audit_counts_real_and_imputed_events_per_day(
    spark, sample, tmp_path, written
):
    get_builtin_queries()["outage_audit"](spark, sample, output=str(tmp_path))
    query = f"""
        SELECT website_id, timezone('{MARCH_OUTAGE.time_zone}', created_at)::DATE AS day,
            count(DISTINCT event_id) FILTER (tag IS DISTINCT FROM 'imputed') AS real_events,
            count(DISTINCT event_id) FILTER (tag = 'imputed') AS imputed_events
        FROM website_event SEMI JOIN ({load_sql("outage_audit")}) USING (website_id)
        GROUP BY ALL
    """
    expected = open_tables(sample).sql(query).to_arrow_table()
    assert_same_rows(written("outage_audit_day"), expected)


@pytest.fixture(scope="module")
def stored_sample(spark, sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stored"))
    get_builtin_queries()["store_event_tables"](spark, sample, output=output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    ["revenue_stats", "cohort_revenue_stats", "revenue_series", "revenue_by_geo"],
)
def test_reports_from_stored_orders_match_reference_sql(
    spark, sample, stored_sample, name
):
    report_df = get_builtin_queries()[name](spark, stored_sample, stored_orders=True)
    assert not any("/event_data/" in file for file in report_df.inputFiles())
    assert_same_rows(
        report_df, open_tables(sample).sql(load_sql(name)).to_arrow_table()
    )
