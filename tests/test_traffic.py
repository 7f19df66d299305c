"""Tests for traffic reports and the scopes that filter them."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from urllib.parse import parse_qsl

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from hitloom.model import EventType
from hitloom.operators.scope import (
    DEFAULT_SCOPE,
    Action,
    Cohort,
    Filter,
    Scope,
    Segment,
)
from hitloom.operators.traffic import channels, overview, queries, rankings, series
from hitloom.plans.measures import MEASURES
from hitloom.sources.schemas import EVENTS, SOURCES
from hitloom.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    event,
    frame,
    read_table,
    records,
    values,
)

SMALL_SITE_EVENTS = [
    event("10:00", "a", "/"),
    event("10:05", "a", "/pricing"),
    event("10:35", "a", "/pricing", event_name="purchase"),
    event("2026-03-03 09:00", "a", "/docs", visit_id="a2"),
    event("11:00", "b", "/", country="DE"),
    event("11:25", "b", "/", country="DE"),
    event("11:50:00.900", "b", "/pricing", country="DE"),
    event("11:50:10", "b", "/pricing", event_type=5),
    event("2026-03-03 12:00", "c", "/pricing", event_id="1"),
    event("2026-03-03 12:00", "c", "/", event_id="2"),
    event("2026-03-03 23:59:59", "d", "/signup", event_name="signup"),
]
PRICING_PAGE_FILTER = Filter("path", "eq", "/pricing")
GERMANY_FILTER = Filter("country", "eq", "DE")


@pytest.fixture(scope="module")
def events(spark):
    return frame(spark, EVENTS, SMALL_SITE_EVENTS)


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (DEFAULT_SCOPE, (8, 3, 4, 1, 3300)),
        (DEFAULT_SCOPE.where(PRICING_PAGE_FILTER), (3, 3, 3, 3, 0)),
        (DEFAULT_SCOPE.where(Filter("country", "neq", "DE")), (5, 2, 3, 1, 300)),
        (
            DEFAULT_SCOPE.where(Filter("path", "nre", "^/(PRICING|docs)")),
            (4, 3, 3, 2, 1500),
        ),
        (
            Scope(segment=Segment((PRICING_PAGE_FILTER, GERMANY_FILTER), "any")),
            (5, 3, 3, 2, 3000),
        ),
        (
            Scope(segment=Segment((PRICING_PAGE_FILTER,), exclude_bounces=True)),
            (3, 3, 3, 0, 0),
        ),
        (Scope(segment=Segment(exclude_bounces=True)), (7, 3, 3, 0, 3300)),
        (Scope(cohort=Cohort(Action("event", "purchase"))), (3, 1, 2, 1, 300)),
        (Scope(start=at("10:05"), end=at("11:00")), (2, 2, 2, 2, 0)),
    ],
)
def test_website_stats_computes_measures_within_scope(events, scope, expected):
    assert values(overview.website_stats(events, scope), *MEASURES) == [expected]


def test_non_matching_scopes_return_no_rows(events):
    literal_percent_scope = DEFAULT_SCOPE.where(Filter("path", "c", "%"))
    for scope in (
        literal_percent_scope,
        Scope(websites=("other",)),
        Scope(event_type=EventType.LINK),
    ):
        assert scope.select(events).isEmpty()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Filter("colour", "eq", "red"),
        lambda: Filter("path", "gt", "/"),
        lambda: Segment(match="most"),
        lambda: Action("title", "Home"),
        lambda: Scope(start=at("10:00").replace(tzinfo=None)),
        lambda: DEFAULT_SCOPE.earlier("prev"),
    ],
)
def test_invalid_scopes_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_saved_segment_replaces_filters_on_same_dimensions():
    saved_segment = Segment((Filter("url_path", "c", "docs"),), "any")
    scope = DEFAULT_SCOPE.where(PRICING_PAGE_FILTER, GERMANY_FILTER).with_segment(
        saved_segment
    )
    assert scope.segment == Segment((GERMANY_FILTER, *saved_segment.filters), "any")


@pytest.mark.parametrize(
    ("days", "wanted", "unit"),
    [
        (0.04, None, "minute"),
        (2, "minute", "hour"),
        (2, "day", "day"),
        (90, None, "day"),
    ]
    + [(400, "day", "month"), (900, None, "year"), (900, "month", "month")],
)
def test_chart_granularity_is_limited_by_date_range(days, wanted, unit):
    assert (
        Scope(start=at("00:00"), end=at("00:00") + timedelta(days)).chart_unit(wanted)
        == unit
    )


def test_year_over_year_overview_starts_at_reset_time(spark):
    timestamps = ("2025-03-02 09:00", "2025-03-02 13:00", "09:00", "13:00", "14:00")
    events = frame(spark, EVENTS, [event(timestamp) for timestamp in timestamps])
    sources = [
        {"source_id": "site", "reset_at": at("12:00")},
        {"source_id": "quiet"},
        {"source_id": "gone", "deleted_at": at("00:00")},
    ]
    sources = frame(spark, SOURCES, sources)
    day = date(2026, 3, 2)
    report_df = overview.build_overview(
        events, sources, Scope.for_dates(day, day), "yoy"
    )
    assert values(
        report_df, "website_id", "period", "pageviews", "pageviews_change"
    ) == [
        ("quiet", "current", 0, 0.0),
        ("quiet", "previous", 0, None),
        ("site", "current", 2, 100.0),
        ("site", "previous", 1, None),
    ]
    assert DEFAULT_SCOPE.since_resets(sources).select(events).count() == 2


def test_local_days_follow_daylight_saving_and_empty_buckets_are_null(spark):
    timestamps = (
        "2026-03-08 04:59",
        "2026-03-08 05:00",
        "2026-03-09 03:59",
        "2026-03-09 04:00",
    )
    events = frame(spark, EVENTS, [event(timestamp) for timestamp in timestamps])
    scope = Scope.for_dates(date(2026, 3, 6), date(2026, 3, 10), "America/New_York")
    filled_series = values(
        series.filled_traffic_series(events, scope), "bucket", "views"
    )
    assert [views for _, views in filled_series] == [None, 1, 2, 1, None]
    assert series.filled_traffic_series(events, scope, "hour").count() == 5 * 24


def test_filters_select_visits_without_changing_entry_and_exit_pages(events):
    entry_exit_df = rankings.entry_exit_pages(
        events, DEFAULT_SCOPE.where(PRICING_PAGE_FILTER)
    )
    assert values(entry_exit_df, "side", "url_path", "visits", "pageviews") == [
        ("entry", "/", 2, 5),
        ("entry", "/pricing", 1, 2),
        ("exit", "/", 1, 2),
        ("exit", "/pricing", 2, 5),
    ]


def test_missing_rules_table_falls_back_to_default_channels(spark, tmp_path):
    cases = {
        "direct": {},
        "paidAds": {"url_query": "GCLID=1", "referrer_domain": "google.com"},
        "llm": {"referrer_domain": "gemini.google.com"},
        "organicSearch": {"referrer_domain": "google.de"},
        "paidVideo": {"referrer_domain": "youtube.com", "utm_medium": "cpv"},
        "referral": {"referrer_domain": "blog.test"},
        None: {"referrer_domain": "shop.test", "hostname": "www.shop.test"},
    }
    events = frame(
        spark,
        EVENTS,
        [event("10:00", tag=channel, **fields) for channel, fields in cases.items()],
    )
    classified_df = channels.with_channel(events, Tables(spark, str(tmp_path)).rules)
    assert all(row["channel"] == row["tag"] for row in records(classified_df))


def test_query_param_metrics_match_stdlib_parser(spark, sample):
    sessions_by_query = defaultdict(set)
    weights = Counter()
    for row in read_table(sample, EVENTS):
        if row["url_query"] and row["event_type"] not in (2, 5):
            sessions_by_query[row["website_id"], row["url_query"]].add(
                row["session_id"]
            )
    for (website_id, query), sessions in sessions_by_query.items():
        for pair in parse_qsl(query.removeprefix("?"), keep_blank_values=True):
            weights[website_id, *pair] += len(sessions)
    columns = ("website_id", "param", "value", "weight")
    expected = [
        dict(zip(columns, (*key, weight), strict=True))
        for key, weight in weights.items()
    ]
    assert_same_rows(queries.query_param_metrics(spark, sample), expected)


def test_visitor_sketches_are_within_tolerance_and_merge_across_days(spark):
    row_id = col("id")
    events = spark.range(200_000).select(
        when(row_id < 10, "tiny").otherwise("large").alias("website_id"),
        (row_id % 50_001).cast("string").alias("session_id"),
        row_id.cast("string").alias("visit_id"),
        timestamp_seconds(row_id % 2 * 86_400).alias("created_at"),
        lit(1).alias("event_type"),
    )
    rows = {
        (r["website_id"], r["period"]): r
        for r in records(series.estimate_audience(events))
    }
    assert {period for _, period in rows} == {
        "1970-01-01",
        "1970-01-02",
        "1970-01",
        "all",
    }
    assert (rows["tiny", "all"]["visitors"], rows["large", "all"]["pageviews"]) == (
        10,
        199_990,
    )
    assert rows["large", "all"]["visitors"] == pytest.approx(50_001, rel=0.03)
    assert rows["large", "1970-01"]["visits"] == pytest.approx(199_990, rel=0.03)
