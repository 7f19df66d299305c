"""Test the output tables of the ingest jobs and that reruns are idempotent."""

import json
from functools import partial

import pytest

from hitloom.operators.ingest import (
    clients,
    identity,
    loading,
    pages,
    queries,
    requests,
)
from hitloom.operators.visitors.visits import with_gap_visit_ids
from hitloom.sources import schemas
from hitloom.sources.store import TableStore
from tests.odd_input import DELETED_SITE, LINK, SOURCES, hit, make_request, sent
from tests.support import event, frame, values, write_table

RULES = [
    {"rule_id": 1, "kind": "bot", "field": "agent", "pattern": "crawl"},
    {"rule_id": 2, "kind": "block", "field": "address", "pattern": "9.0.0.0/8"},
]
RANGES = [
    {
        "range_id": 1,
        "start_ip": "1.0.0.0",
        "end_ip": "1.0.0.9",
        "country": "NO",
        "region": "3",
    }
]
CRAWLER_HEADERS = {"User-Agent": "NightCrawler"}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on a batch of rows and returns the shared output store."""
    lookups = {
        schemas.SOURCES: SOURCES,
        schemas.RULES: RULES,
        schemas.IP_RANGES: RANGES,
    }
    for table, rows in lookups.items():
        write_table(tmp_path, table, rows)

    def run_job(job, table, rows):
        write_table(tmp_path, table, rows)
        job(spark, str(tmp_path), output=str(tmp_path / "out"))
        return TableStore(spark, str(tmp_path / "out"))

    return run_job


def test_hits_fan_out_to_all_tables_exactly_once(run):
    order = json.dumps({"revenue": 9.5, "currency": "nok"})
    initial_hits = [
        hit(id="u", ip="1.0.0.5", url="/?utm_source=mail", language="x" * 40),
        hit(id="u", time="10:30", name="paid", data=order),
        hit("identify", id="u", time="10:45", data='{"tier": "plus"}'),
        hit("performance", id="u", time="11:01", url="/?a=1", lcp=1200.04, data=order),
        hit(name="=1+1"),
        hit(website=DELETED_SITE),
        hit(headers=CRAWLER_HEADERS),
        hit(ip="9.1.1.1"),
    ]
    late_hits = [
        hit(id="u", time="09:45", ip="2.2.2.2"),
        hit(id="u", time="11:20"),
        hit("identify", id="u", time="09:00", data='{"tier": "basic", "seats": 1}'),
    ]
    run(queries.ingest_hits, schemas.RAW_HITS, initial_hits * 2)
    store = run(queries.ingest_hits, schemas.RAW_HITS, initial_hits + late_hits)

    events_df = store.read(schemas.EVENTS)
    rows = values(
        events_df,
        "created_at",
        "event_type",
        "utm_source",
        "region",
        "lcp",
        "url_query",
    )
    assert [row[1:] for row in rows] == [
        (1, None, None, None, ""),
        (1, "mail", "NO-3", None, "utm_source=mail"),
        (2, None, None, None, ""),
        (5, None, None, 1200, None),
        (1, None, None, None, ""),
    ]
    visit_ids = [
        visit_id for _, visit_id in values(events_df, "created_at", "visit_id")
    ]
    assert [visit_ids.index(visit_id) for visit_id in visit_ids] == [0, 0, 0, 3, 3]
    assert values(store.read(schemas.SESSIONS), "country", "language") == [
        ("NO", "x" * 35)
    ]
    assert values(store.read(schemas.EVENT_DATA), "string_value") == ["9.5000", "nok"]
    assert values(store.read(schemas.REVENUE), "currency", "revenue") == [("NOK", 9.5)]
    assert values(store.read(schemas.CURRENT_SESSION_DATA), "string_value") == [
        "1.0000",
        "plus",
    ]
    reasons = ["blocked", "bot", "formula", "unknown_website"]
    assert values(store.read(loading.QUARANTINE), "reason") == reasons
    assert store.read(loading.LEDGER).count() == len(initial_hits + late_hits)


def test_new_events_reuse_preceding_stored_visit_id(spark, any_group_size):
    visits = {"08:00": "w", "10:00": "z", "10:10": "y", "11:00": "x"}
    stored = [event(time, visit_id=visit_id) for time, visit_id in visits.items()]
    incoming = [
        event(t)
        for t in ("09:40", "10:05", "10:10", "10:35", "11:30", "12:01", "12:02")
    ]
    result_df = with_gap_visit_ids(
        *(frame(spark, schemas.EVENTS, rows) for rows in (incoming, stored * 2))
    )
    *reused_ids, new_id, last_id = (
        visit_id for _, visit_id in values(result_df, "created_at", "visit_id")
    )
    assert reused_ids == ["z", "z", "y", "y", "x"]
    assert new_id == last_id and new_id not in visits.values()


def test_request_log_fans_out_to_all_tables_exactly_once(run):
    order = {"revenue": 3, "currency": "eur", "items": [{"z": 1, "a": 2}]}
    batch = [
        *[sent(name="paid", data=order)] * 2,
        sent("identify", data={"n": 1}),
        sent(lcp=""),
    ]
    rows = [
        make_request("/api/batch", batch),
        make_request("/api/send", "{"),
        *[
            make_request("/q/flyer", headers={"x-real-ip": ip})
            for ip in ("1.0.0.5", "9.1.1.1")
        ],
        make_request("/q/flyer", headers=CRAWLER_HEADERS),
        make_request("/p/flyer"),
        make_request("/api/record", sent("record", events=[{"type": 4}])),
        make_request(
            "/api/record", sent("heatmap", events=[{"type": "click", "url": "/"}] * 2)
        ),
        make_request("/api/record", sent("other")),
    ]
    for _ in range(2):
        store = run(queries.ingest_request_log, schemas.REQUESTS, rows * 2)
    events_df = store.read(schemas.EVENTS)
    assert values(events_df, "event_type", "country") == [
        (2, None),
        (2, None),
        (3, "NO"),
    ]
    assert len(set(values(events_df, "event_id"))) == 3
    assert values(store.read(schemas.SESSIONS), "country") == [None, "NO"]
    assert (
        values(store.read(schemas.EVENT_DATA), "string_value").count('[{"z":1,"a":2}]')
        == 2
    )
    assert values(store.read(schemas.REVENUE), "currency") == ["EUR", "EUR"]
    assert values(store.read(schemas.CURRENT_SESSION_DATA), "data_key") == ["n"]
    assert [
        store.read(t).count() for t in (schemas.REPLAYS, schemas.HEATMAP_EVENTS)
    ] == [1, 2]
    assert values(store.read(loading.QUARANTINE), "reason") == ["blocked", "bot"]
    reasons = values(store.read(requests.REQUEST_QUARANTINE), "reason")
    assert reasons == ["bad_body", "bad_body", "bad_vital", "not_found"]


def test_valid_and_rejected_hits_are_written_to_separate_tables(run):
    store = run(queries.validate_hits, schemas.RAW_HITS, [hit(), hit("view")] * 2)
    assert values(store.read(queries.VALID_HITS), "type") == ["event"]
    rejected_df = store.read(queries.REJECTED_HITS)
    assert values(rejected_df, "type", "reject_reason") == [("view", "bad_type")]


def test_invalid_hit_is_quarantined_without_dropping_batch(run):
    batch = [
        sent(url="/a", data={"n": 1}),
        sent(lcp="slow"),
        sent("identify", timestamp=5),
    ]
    rows = [
        make_request("/api/batch", batch, {"x-real-ip": "1.1.1.1"}),
        make_request("/api/send", "{"),
    ]
    for _ in range(2):
        store = run(queries.ingest_request_batches, schemas.REQUESTS, rows)
    hits_df = store.read(requests.REQUEST_HITS).select(
        "position", "payload.*", "headers.value"
    )
    assert values(hits_df, "position", "data", "timestamp", "value") == [
        (0, '{"n":1}', None, ["1.1.1.1"]),
        (2, None, 5, ["1.1.1.1"]),
    ]
    quarantine_df = store.read(requests.REQUEST_QUARANTINE)
    assert values(quarantine_df, "position", "reason") == [
        (None, "bad_body"),
        (1, "bad_vital"),
    ]


def test_link_requests_are_stored_as_events_under_their_source_id(run):
    rows = [
        make_request(
            "/q/flyer?utm_medium=print", headers={"Referer": "https://www.news.test/a"}
        ),
        make_request("/q/flyer", headers=CRAWLER_HEADERS),
        make_request("/q/Flyer"),
        make_request("/p/flyer"),
    ]
    for _ in range(2):
        store = run(queries.ingest_link_pixel_hits, schemas.REQUESTS, rows)
    columns = ("website_id", "event_type", "referrer_domain", "utm_medium")
    assert values(store.read(schemas.EVENTS), *columns) == [
        (LINK, 3, "news.test", "print")
    ]
    quarantine_df = store.read(requests.REQUEST_QUARANTINE)
    assert values(quarantine_df, "reason") == ["bot", "not_found", "not_found"]


@pytest.mark.parametrize("block", [False, True])
def test_link_hits_get_geolocation_and_session_and_can_be_blocked(run, block):
    rows = [
        make_request("/q/flyer", headers={"x-real-ip": ip})
        for ip in ("1.0.0.5", "9.1.1.1")
    ]
    with pytest.warns(UserWarning, match="demo secret"):
        store = run(
            partial(queries.ingest_link_pixel_hits, block=block), schemas.REQUESTS, rows
        )
    countries = ["NO"] if block else [None, "NO"]
    assert values(store.read(schemas.EVENTS), "country") == countries
    assert values(store.read(schemas.SESSIONS), "country") == countries
    assert (
        values(store.read(requests.REQUEST_QUARANTINE), "reason") == ["blocked"] * block
    )


def test_recorder_requests_are_stored_or_quarantined_exactly_once(run):
    recording = sent("record", events=[{"type": 4}])
    rows = [
        make_request("/api/record", recording),
        make_request(
            "/api/record",
            sent("heatmap", events=[{"type": "click", "url": "/a", "x": 1.5}]),
        ),
        make_request("/api/record", recording, session_id=None),
        make_request("/api/record", recording, CRAWLER_HEADERS),
        make_request("/api/record", sent("record", events=[1], website=DELETED_SITE)),
        make_request("/api/record", "cut off {"),
    ]
    for job in (queries.ingest_replay_chunks, queries.ingest_heatmap_samples) * 2:
        store = run(job, schemas.REQUESTS, rows)
    assert values(store.read(schemas.REPLAYS), "events") == [['{"type":4}']]
    assert values(store.read(schemas.HEATMAP_EVENTS), "url_path", "x") == [("/a", 2)]
    reasons = ["bad_body", "bot", "no_token", "not_enabled"]
    assert values(store.read(requests.REQUEST_QUARANTINE), "reason") == reasons


def test_anonymous_ids_rotate_and_depend_on_the_secret(spark):
    saturday_to_monday = [hit(time=f"2026-03-0{day} 12:00") for day in (7, 8, 9)]
    hits_df = frame(spark, schemas.RAW_HITS, saturday_to_monday)
    hits_df = clients.with_agent(clients.with_client_ip(hits_df))

    # Both secrets are dummy test values.
    def get_session_ids(rotation, secret="one"):
        return set(
            values(identity.with_session(hits_df, secret, rotation), "session_id")
        )

    assert [
        len(get_session_ids(rotation)) for rotation in ("day", "week", "month")
    ] == [3, 2, 1]
    assert get_session_ids("month") != get_session_ids("month", secret="two")


def test_trusted_ip_header_takes_precedence_over_defaults(spark):
    hits_df = frame(
        spark,
        schemas.RAW_HITS,
        [hit(headers={"true-client-ip": "1.1.1.1", "X-Edge": "2.2.2.2"})],
    )
    assert values(clients.with_client_ip(hits_df, "x-EDGE"), "ip") == ["2.2.2.2"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (pages.UrlOptions(drop_trailing_slash=True), [("/", ""), ("/a#top", "x=1")]),
        (
            pages.UrlOptions(drop_query=True, drop_fragment=True),
            [("/", ""), ("/a/", "")],
        ),
    ],
)
def test_url_options(spark, options, expected):
    hits_df = frame(spark, schemas.RAW_HITS, [hit(url="/"), hit(url="/a/?x=1#top")])
    assert (
        values(pages.with_page(hits_df, options), "url_path", "url_query") == expected
    )
