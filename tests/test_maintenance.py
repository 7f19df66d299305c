"""Tests for rollup parity with raw events, table rewrites, and export round trips."""

import csv
import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from hitloom.model import CAMPAIGN_COLUMNS
from hitloom.operators.events.metrics import event_series
from hitloom.operators.maintenance import from_rollup, purges, queries
from hitloom.operators.maintenance.rollups import RollupData, Rollup
from hitloom.operators.scope import DEFAULT_SCOPE, Filter, Scope, Segment
from hitloom.operators.traffic.rankings import entry_exit_pages
from hitloom.operators.traffic.series import weekly_traffic
from hitloom.operators.visitors.profiles import visitor_profiles
from hitloom.sources import schemas, sinks
from hitloom.sources.schemas import EVENTS, SESSIONS
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    event,
    frame,
    read_table,
    records,
    values,
    write_table,
)

MARCH_ON_MOBILE = Scope.for_dates(
    date(2026, 3, 1), date(2026, 3, 31), "Europe/Berlin"
).where(Filter("device", "eq", "mobile"))


@pytest.fixture(scope="module")
def rollup(spark, sample):
    """Return a stored rollup of the sample events, merged from two batches sharing most hours."""
    events = Tables(spark, sample).events
    store = TableStore(spark)
    rollup = Rollup()
    store.commit(replace=rollup.of(events.where("event_id < '8'")))
    store.commit(merge=rollup.of(events.where("event_id >= '8'")))
    return rollup.read(store)


def stored(spark, data_dir, table):
    return table.without_split(Tables(spark, str(data_dir)).read(table))


def test_incremental_rollup_matches_full_rebuild(spark, sample, rollup):
    full_rollup = Rollup().of(Tables(spark, sample).events).values()
    for merged_df, expected_df in zip(rollup, full_rollup, strict=True):
        assert_same_rows(merged_df.drop("event_date"), expected_df)


def test_rollup_value_counts_match_source_columns(sample, rollup):
    columns = {"url_queries": "url_query"} | {
        f"{name}s": name
        for name in ("url_path", "page_title", "tag", *CAMPAIGN_COLUMNS)
    }
    expected = Counter(
        (name, row["visit_id"], row[column])
        for row in read_table(sample, EVENTS)
        for name, column in columns.items()
        if row[column]
    )
    actual = Counter()
    for row in records(rollup.values.where(rollup.values.list.isin(*columns))):
        actual[row["list"], row["visit_id"], row["value"]] += row["occurrences"]
    assert actual == expected


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("partitions", [1, 4])
def test_rollup_of_skewed_visit_is_independent_of_partitioning(spark, partitions):
    rows = [event("10:00")] * 60 + [
        event("10:01", path="/last"),
        event("10:00", "calm"),
    ]
    events = frame(spark, EVENTS, rows).repartition(partitions)
    rollup = Rollup()
    result = RollupData(*rollup.of(events).values())
    assert values(result.hours, "session_id", "views") == [("a", 61), ("calm", 1)]
    assert values(result.values, "value", "occurrences") == [
        ("/", 1),
        ("/", 60),
        ("/last", 1),
    ]
    assert values(result.with_lists(["url_paths"]), "url_paths") == [
        ["/"],
        ["/"] * 60 + ["/last"],
    ]
    rankings = from_rollup.rankings_from_rollup(result, ["url_paths"])
    assert values(rankings, "value", "visitors", "occurrences") == [
        ("/", 2, 61),
        ("/last", 1, 1),
    ]


def test_merge_rewrites_one_partition_and_reports_read_only_the_rollup(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rollup = Rollup()
    rows = [event("2026-03-01 10:00"), event("2026-03-02 10:00")]
    store.commit(replace=rollup.of(frame(spark, EVENTS, rows)))
    store.commit(merge=rollup.of(frame(spark, EVENTS, rows[1:])))
    (superseded_path,) = store.superseded(rollup.table)
    assert superseded_path.endswith("/event_month=2026-03-01/event_date=2026-03-02")
    daily_df = queries.stats_from_rollup(
        spark, str(tmp_path / "no events"), output=str(tmp_path)
    )
    assert values(daily_df, "pageviews") == [1, 2]
    assert values(
        queries.rankings_from_rollup(spark, str(tmp_path)), "occurrences"
    ) == [3]


@pytest.mark.parametrize(
    ("on_rollup", "on_events"),
    [
        (from_rollup.entry_exit_from_rollup, entry_exit_pages),
        (from_rollup.weekly_traffic_from_rollup, weekly_traffic),
        (from_rollup.event_series_from_rollup, event_series),
        (
            from_rollup.profiles_from_rollup,
            lambda *args: visitor_profiles(*args).fillna(""),
        ),
    ],
)
def test_rollup_reports_match_raw_event_reports(
    spark, sample, rollup, on_rollup, on_events
):
    expected_df = on_events(Tables(spark, sample).events, MARCH_ON_MOBILE)
    rollup_input = rollup if on_events is event_series else rollup.hours
    assert_same_rows(on_rollup(rollup_input, MARCH_ON_MOBILE), expected_df)


@pytest.mark.parametrize(
    "scope",
    [
        DEFAULT_SCOPE.where(Filter("path", "eq", "/")),
        Scope(segment=Segment(exclude_bounces=True)),
        Scope(events=("one",)),
        Scope(start=at("10:30")),
        Scope(end=at("11:00")),
        replace(MARCH_ON_MOBILE, time_zone="Asia/Kolkata"),
        Scope(time_zone="Australia/Lord_Howe"),
    ],
)
def test_rollup_rejects_scopes_finer_than_hourly_grain(rollup, scope):
    with pytest.raises(ValueError):
        from_rollup.traffic_from_rollup(rollup.hours, scope=scope)


def test_campaign_backfill_updates_only_unpopulated_rows_and_is_idempotent(
    spark, tmp_path
):
    query = "xutm_term=no&UTM_Source=&utm_source=a+b%21?gclid=" + "g" * 300
    rows = [
        event("10:00", url_query=query),
        event("10:01", url_query=query, utm_term=""),
    ]
    write_table(tmp_path, EVENTS, rows * 2)
    data_dir = str(tmp_path)
    assert (
        queries.backfill_campaign_columns(spark, data_dir, output=data_dir).count() == 1
    )
    backfilled_values = {
        "utm_source": ("a+b%21?gclid=" + "g" * 300)[:255],
        "gclid": "g" * 255,
    }
    expected = make_arrow_table(EVENTS, [rows[0] | backfilled_values, rows[1]] * 2)
    assert queries.backfill_campaign_columns(spark, data_dir, output=data_dir).isEmpty()
    assert_same_rows(stored(spark, data_dir, EVENTS), expected)


def test_backfill_assigns_one_visit_id_per_visitor_and_hour(spark, sample, tmp_path):
    backfilled = records(
        queries.backfill_visit_ids(spark, sample, output=str(tmp_path))
    )
    events_by_id = {row["event_id"]: row for row in read_table(sample, EVENTS)}

    def get_visit_key(event_id):
        row = events_by_id[event_id]
        return row["website_id"], row["session_id"], row["created_at"].strftime("%F %H")

    counts = Counter(map(get_visit_key, events_by_id))
    key_id_pairs = {
        (get_visit_key(row["event_id"]), row["visit_id"]) for row in backfilled
    }
    assert len(backfilled) == len(events_by_id)
    assert (
        len(key_id_pairs)
        == len(counts)
        == len({visit_id for _, visit_id in key_id_pairs})
    )
    assert all(
        row["visit_events"] == counts[get_visit_key(row["event_id"])]
        for row in backfilled
    )
    new_ids = {row["event_id"]: row["visit_id"] for row in backfilled}
    expected = [
        row | {"visit_id": new_ids[row["event_id"]]}
        for row in read_table(sample, EVENTS)
    ]
    assert_same_rows(stored(spark, tmp_path, EVENTS), expected)


def test_widening_quarantines_events_without_a_session(spark, tmp_path):
    rows = [
        event("10:00", "old"),
        event("10:01", "old", browser=""),
        event("10:00", "lost"),
    ]
    write_table(tmp_path, EVENTS, rows * 2)
    write_table(
        tmp_path,
        SESSIONS,
        [{"website_id": "site", "session_id": "old", "city": "Oslo"}],
    )
    widened_df = queries.widen_legacy_events(spark, str(tmp_path), output=str(tmp_path))
    assert values(widened_df, "session_id", "city") == [("old", "Oslo")]
    expected = make_arrow_table(EVENTS, [rows[0] | {"city": "Oslo"}, rows[1]] * 2)
    assert_same_rows(stored(spark, tmp_path, EVENTS), expected)
    quarantined_df = stored(spark, tmp_path, queries.LEGACY_EVENT_QUARANTINE)
    assert values(quarantined_df, "session_id") == ["lost", "lost"]


def test_purge_commits_one_version_and_is_idempotent(spark, tmp_path):
    sources = [
        {
            "source_id": "deleted",
            "kind": "website",
            "deleted_at": at("09:00"),
            "reset_at": at("08:00"),
        },
        {"source_id": "reset", "kind": "website", "reset_at": at("10:00")},
        {"source_id": "link", "kind": "link", "deleted_at": at("09:00")},
    ]
    write_table(tmp_path, schemas.SOURCES, sources)
    facts = [
        event(t, website_id=s["source_id"])
        for s in sources
        for t in ("09:59:59", "10:00")
    ]
    for table in purges.FACT_TABLES:
        write_table(tmp_path, table, facts)
    path = str(tmp_path)
    report = queries.purge_websites(spark, path, output=path)
    assert set(values(report, "action", "rows_after")) == {
        ("delete", 0),
        ("reset", 1),
        ("keep", 2),
    }
    assert TableStore(spark, path).version == 1
    assert set(
        values(queries.purge_websites(spark, path, output=path), "rows_removed")
    ) == {0}
    log = values(stored(spark, path, purges.PURGE_LOG), "website_id", "requested_at")
    assert log == [("deleted", at("09:00")), ("reset", at("10:00"))]


@pytest.mark.parametrize(
    "job",
    [
        queries.upsert_sessions,
        queries.upsert_session_properties,
        queries.backfill_revenue,
    ],
)
def test_job_is_idempotent(spark, sample, tmp_path, job):
    first, second = (
        job(spark, sample, output=str(tmp_path)).drop("inserted") for _ in range(2)
    )
    assert_same_rows(second, first)


def test_csv_export_preserves_special_characters_and_escapes_formulas(spark, tmp_path):
    # Synthetic paths that look like spreadsheet formulas or would break naive CSV handling.
    paths = [
        ' a, "b" ',
        "line\nbreak",
        "line\r\nbreak",
        "back\\",
        '\\"',
        "店🌱",
        "#1",
        "null",
    ]
    formulas = ["=1+1", "+1", "-1", "@a", "\ta", "\ra"]
    write_table(
        tmp_path, EVENTS, [event("10:00", path=path) for path in paths + formulas]
    )
    exported_df = queries.export_csv_reports(
        spark, str(tmp_path), output=str(tmp_path / "csv")
    )
    expected = sorted(paths + [f"'{text}" for text in formulas])
    assert values(exported_df, "name") == expected
    (csv_path,) = (tmp_path / "csv" / "report=pages").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert values(csv.DictReader(csv_file), "name") == expected


def test_published_messages_deserialize_to_source_rows(spark, sample, tmp_path):
    def normalize_row(row):
        times = {
            k: v.strftime("%F %T") for k, v in row.items() if isinstance(v, datetime)
        }
        return sorted(
            (name, value) for name, value in (row | times).items() if value is not None
        )

    path = str(tmp_path / "messages")
    messages = records(queries.publish_row_messages(spark, sample, output=path))
    assert all(
        len(message["value"].encode()) == message["size_bytes"] for message in messages
    )
    for topic, table in queries.TOPICS.items():
        payloads = [
            json.loads(m["value"], parse_float=Decimal)
            for m in messages
            if m["topic"] == topic
        ]
        assert Counter(tuple(normalize_row(row)) for row in payloads) == Counter(
            tuple(normalize_row(row)) for row in read_table(sample, table)
        )


def test_oversized_messages_are_reported_instead_of_sent(spark, tmp_path):
    events = frame(spark, EVENTS, [event("10:00"), event("10:00", "b", "é" * 200)])
    path = str(tmp_path / "messages")
    sinks.write_messages(sinks.to_messages(events, "event"), path, max_bytes=400)
    assert values(sinks.read_messages(spark, path), "session_id") == ["a"]
    oversized_df = sinks.read_messages(spark, path, "oversized")
    assert values(oversized_df, "session_id", "value") == [("b", None)]
