"""Compare each ingest job with a row-by-row reference implementation on sample and edge-case hits."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pytest

from hitloom.catalog import load_sql
from hitloom.operators.ingest import loading, queries
from hitloom.plans.rules import RuleMatcher
from hitloom.sources import schemas
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from hitloom.streaming.queries import stream_ingest_hits
from tests import odd_input
from tests.brute_force import hits as plain
from tests.brute_force import requests as plain_requests
from tests.brute_force.json_values import get_nested, is_number, parse
from tests.brute_force.visits import compute_visit_starts
from tests.support import assert_same_rows, open_tables, read_table, write_table


@pytest.fixture(scope="module")
def given(spark, sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ingest")
    extra_rows = {
        schemas.RAW_HITS: odd_input.make_edge_case_hits(),
        schemas.REQUESTS: odd_input.make_edge_case_requests(),
        schemas.SOURCES: odd_input.SOURCES,
        schemas.RULES: [],
        schemas.IP_RANGES: [
            {
                "range_id": -3,
                "start_ip": "1.2.3.9",
                "end_ip": "1.2.3.0",
                "country": "XA",
            },
            {
                "range_id": -2,
                "start_ip": "0.0.0.0",
                "end_ip": "ffff::",
                "country": "XB",
            },
            {
                "range_id": -1,
                "start_ip": "1.2.3.4",
                "end_ip": "1.2.3.4",
                "region": "R1",
            },
            {
                "range_id": 10**9,
                "start_ip": "0.0.0.0",
                "end_ip": "243.32.0.0",
                "country": "XC",
            },
        ],
    }
    for table, rows in extra_rows.items():
        write_table(folder, table, read_table(sample, table) + rows)
    hits, requests, sources, rules, ranges = (
        read_table(folder, table) for table in extra_rows
    )
    return SimpleNamespace(
        folder=str(folder),
        hits=plain.distinct(hits, "hit_id"),
        requests=requests,
        sources=sources,
        rules=rules,
        places=plain.GeoIpLookup(ranges, rules),
    )


def stated(given, query_name):
    return (
        open_tables(given.folder).sql(load_sql(query_name)).to_arrow_table().to_pylist()
    )


def map_hits(hits, transform):
    return [{"hit_id": hit["hit_id"]} | row for hit in hits if (row := transform(hit))]


@pytest.fixture(scope="module")
def outcomes(given):
    return get_hit_outcomes(given)


def get_hit_outcomes(given):
    """Return the expected ingest outcome for each hit."""
    invalid_ids = {
        row["hit_id"] for row in stated(given, "validate_hits") if row["reject_reason"]
    }
    clients = {row["hit_id"]: row for row in stated(given, "enrich_client")}
    active_sites = {
        s["source_id"]
        for s in given.sources
        if s["kind"] == "website" and not s["deleted_at"]
    }
    detail_columns = (
        "website_id",
        "session_id",
        "created_at",
        "event_type",
        "event_name",
        "url_path",
    )
    null_row = dict.fromkeys((*detail_columns, "device", "country"))

    def build_expected_row(hit):
        if hit["hit_id"] in invalid_ids:
            return null_row | {"outcome": "invalid"}
        payload = hit["payload"]
        client = clients[hit["hit_id"]]
        if payload["website"] and payload["website"].lower() not in active_sites:
            return null_row | {"outcome": "unknown_website"}
        if client["is_bot"] or plain.matches_ip_rule(
            plain.get_client_ip(hit), given.rules, "block"
        ):
            return null_row | {"outcome": "bot" if client["is_bot"] else "blocked"}
        row = null_row | plain.identity(hit, queries.DEMO_SECRET)
        del row["visit_id"]
        if hit["type"] != "identify":
            row |= {"url_path": plain.page(hit)["url_path"], "event_type": 5}
        if hit["type"] == "event":
            event_types = {"link": 3, "pixel": 4, "name": 2}
            row["event_type"] = next(
                (code for field, code in event_types.items() if payload[field]), 1
            )
            row["event_name"] = plain.cut(payload["name"], 50) or None
        country = given.places.of(hit)["country"]
        return row | {
            "outcome": "stored",
            "device": client["device"],
            "country": country,
        }

    return map_hits(given.hits, build_expected_row)


@pytest.mark.parametrize("name", ["validate_hits", "enrich_client"])
def test_edge_case_hits_match_reference_sql(spark, given, name):
    assert_same_rows(getattr(queries, name)(spark, given.folder), stated(given, name))


def test_client_ip_resolution(spark, given):
    def build_expected_row(hit):
        ip = plain.get_client_ip(hit)
        is_blocked = plain.matches_ip_rule(ip, given.rules, "block")
        return {
            "ip": ip,
            "is_valid": plain.address(ip) is not None,
            "is_blocked": is_blocked,
        }

    assert_same_rows(
        queries.resolve_client_ip(spark, given.folder),
        map_hits(given.hits, build_expected_row),
    )


def test_geo_enrichment(spark, given):
    assert_same_rows(
        queries.enrich_geo(spark, given.folder), map_hits(given.hits, given.places.of)
    )


def test_session_and_visit_ids(spark, given):
    expected = map_hits(
        given.hits, lambda hit: plain.identity(hit, queries.DEMO_SECRET)
    )
    assert_same_rows(queries.assign_session_ids(spark, given.folder), expected)


def test_page_columns(spark, given):
    hits = [hit for hit in given.hits if hit["type"] in ("event", "performance")]
    assert_same_rows(
        queries.split_urls(spark, given.folder), map_hits(hits, plain.page)
    )


def test_campaign_columns(spark, given):
    hits = [hit for hit in given.hits if hit["type"] == "event"]
    assert_same_rows(
        queries.extract_campaign(spark, given.folder), map_hits(hits, plain.campaign)
    )


def test_flattened_properties(spark, given):
    expected = [
        {"hit_id": h["hit_id"]} | row for h in given.hits for row in plain.properties(h)
    ]
    assert_same_rows(queries.flatten_properties(spark, given.folder), expected)


def test_ingest_outcomes(spark, given, outcomes):
    assert_same_rows(queries.ingest_hits(spark, given.folder), outcomes)


def test_ingest_outcomes_when_rules_exceed_inline_limit(spark, given, outcomes):
    tables = Tables(spark, given.folder)
    store = TableStore(spark)
    join_matcher = RuleMatcher(tables.read(schemas.RULES), max_inline=1)
    config = replace(
        queries.build_ingest_config(tables, queries.DEMO_SECRET), rules=join_matcher
    )
    loading.load_hits(tables.raw_hits, config, store)
    assert_same_rows(store.read(loading.LEDGER).select(*outcomes[0]), outcomes)


def test_overview_from_raw_hits(spark, given, outcomes):
    visits, last_seen = defaultdict(list), {}
    for row in sorted(
        (r for r in outcomes if r["event_type"]), key=lambda r: r["created_at"]
    ):
        visitor = (row["website_id"], row["session_id"])
        event_time = row["created_at"]
        if visitor not in last_seen or event_time - last_seen[visitor] > timedelta(
            minutes=30
        ):
            visits[visitor].append([])
        last_seen[visitor] = event_time
        if row["event_type"] not in (2, 5):
            visits[visitor][-1].append(event_time)
    site_metrics = defaultdict(Counter)
    for (site, _), visitor_visits in visits.items():
        for visit_index, view_times in enumerate(filter(None, visitor_visits)):
            site_metrics[site].update(
                pageviews=len(view_times),
                visitors=int(visit_index == 0),
                visits=1,
                bounces=int(len(view_times) == 1),
                totaltime=(view_times[-1] - view_times[0]) // timedelta(seconds=1),
            )
    expected = [
        {"website_id": site, **metrics} for site, metrics in site_metrics.items()
    ]
    assert_same_rows(queries.raw_hits_to_overview(spark, given.folder), expected)


def test_streaming_ingest_matches_batch(spark, given, outcomes):
    daily_counts, seen = defaultdict(Counter), set()
    for hit, row in zip(given.hits, outcomes, strict=True):
        if row["event_type"] is None:
            continue
        site_day = (row["website_id"], row["created_at"].date())
        data = parse(hit["payload"]["data"]) if hit["type"] == "event" else None
        amount = get_nested(data, "revenue")
        currency = get_nested(data, "currency")
        is_order = (
            is_number(amount)
            and amount > 0
            and type(currency) is str
            and currency != ""
        )
        daily_counts[site_day].update(
            events=1,
            views=int(row["event_type"] not in (2, 5)),
            visitors=int((site_day, row["session_id"]) not in seen),
            property_rows=len(plain.properties(hit)) if data else 0,
            orders=int(is_order),
        )
        seen.add((site_day, row["session_id"]))
    expected = [
        {"website_id": site, "event_date": day, **n}
        for (site, day), n in daily_counts.items()
    ]
    assert_same_rows(stream_ingest_hits(spark, given.folder), expected)


def test_request_summaries(spark, given):
    expected = plain_requests.summarize_requests(given.requests, given.sources)
    assert_same_rows(queries.ingest_request_batches(spark, given.folder), expected)


def test_replay_chunks(spark, given):
    expected = plain_requests.chunks(given.requests, given.sources, given.rules)
    assert_same_rows(queries.ingest_replay_chunks(spark, given.folder), expected)


def test_heatmap_samples(spark, given):
    expected = plain_requests.samples(given.requests, given.sources, given.rules)
    assert_same_rows(queries.ingest_heatmap_samples(spark, given.folder), expected)


def test_request_log_hit_outcomes(spark, given, tmp_path):
    request_hits = plain_requests.hits(given.requests, given.sources)
    indexed_hits = [hit | {"hit_id": index} for index, hit in enumerate(request_hits)]
    write_table(tmp_path, schemas.RAW_HITS, indexed_hits)
    write_table(tmp_path, schemas.RULES, given.rules)
    overrides = {
        "folder": str(tmp_path),
        "hits": read_table(tmp_path, schemas.RAW_HITS),
    }
    expected = get_hit_outcomes(SimpleNamespace(**vars(given) | overrides))
    visit_starts = compute_visit_starts([row for row in expected if row["event_type"]])
    for row, indexed_hit in zip(expected, indexed_hits, strict=True):
        row["visit_start"] = visit_starts.get(row.pop("hit_id"))
        row.update(
            request_id=indexed_hit["request_id"], position=indexed_hit["position"]
        )
    assert {3, 4} < {row["event_type"] for row in expected}
    assert_same_rows(queries.ingest_request_log(spark, given.folder), expected)


def test_overlapping_batches_extend_stored_visits(spark, given, outcomes):
    tables = Tables(spark, given.folder)
    events = [row for row in outcomes if row["event_type"]]
    batches = [
        tables.raw_hits.where(f"pmod(hit_id, 3) <= {max_bucket}")
        for max_bucket in range(3)
    ]
    visit_starts = compute_visit_starts(
        *[[row for row in events if row["hit_id"] % 3 == n] for n in range(3)]
    )
    expected = [
        {
            name: row[name]
            for name in ("hit_id", "website_id", "session_id", "created_at")
        }
        | {
            "delivery": row["hit_id"] % 3 + 1,
            "visit_start": visit_starts[row["hit_id"]],
        }
        for row in events
    ]
    config = queries.build_ingest_config(tables, queries.DEMO_SECRET)
    stored_df = loading.load_deliveries(batches, config, TableStore(spark))
    assert_same_rows(stored_df.drop("visit_id"), expected)
