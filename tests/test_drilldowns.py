"""Tests for options and edge cases of period comparison and the visitor and property drill-downs."""

from datetime import date

import pytest

from hitloom.catalog import load_sql
from hitloom.model import DataType
from hitloom.operators.properties.conditions import PropertyFilter
from hitloom.operators.properties.queries import property_drilldown
from hitloom.operators.properties.selection import PropertySelector
from hitloom.operators.scope import Filter, Scope, Segment
from hitloom.operators.traffic.queries import period_comparison
from hitloom.operators.visitors.queries import visitor_drilldown
from hitloom.plans.ranking import Pages
from hitloom.sources.schemas import EVENT_DATA, EVENTS, REPLAYS, SESSION_DATA, SOURCES
from tests.support import assert_same_rows, at, event, open_tables, values, write_table

AMOUNT_PROPERTY = {"data_key": "revenue", "data_type": 2, "number_value": 5}
CURRENCY_PROPERTY = {"data_key": "currency", "data_type": 1, "string_value": "usd"}


@pytest.fixture
def shop(tmp_path):
    """Write tables for five buyers (the last four share a timestamp) and one non-buying visitor."""
    purchase_times = dict(zip("abcde", ("09:00", *["10:00"] * 4), strict=True))
    purchases = [
        event(t, v, event_name="paid", city="PORTO", event_id=v)
        for v, t in purchase_times.items()
    ]
    pageviews = [
        event("11:00", "f", event_id="f"),
        event("15:00", "f", event_id="g", visit_id="f2"),
    ]
    replay = {
        "replay_id": "r",
        "started_at": at("11:00"),
        "ended_at": at("11:01"),
        "event_count": 1,
    }
    write_table(tmp_path, EVENTS, (purchases + pageviews) * 2)
    write_table(
        tmp_path,
        EVENT_DATA,
        [
            row | prop
            for row in purchases
            for prop in (AMOUNT_PROPERTY, CURRENCY_PROPERTY)
        ],
    )
    write_table(
        tmp_path, SESSION_DATA, [pageviews[0] | AMOUNT_PROPERTY | {"write_id": 1}]
    )
    write_table(tmp_path, REPLAYS, [pageviews[0] | replay])
    return str(tmp_path)


def test_pagination_breaks_ties_by_session_id(spark, shop, any_group_size):
    all_rows = values(
        visitor_drilldown(spark, shop, page_size=2), "rank", "page", "session_id"
    )
    assert all_rows == [(1, 1, "b"), (2, 1, "c"), (3, 2, "d"), (4, 2, "e"), (5, 3, "a")]
    second_page_df = visitor_drilldown(spark, shop, pages=Pages(2, size=2))
    assert values(second_page_df, "rank", "page", "session_id") == all_rows[2:4]


@pytest.mark.parametrize(
    ("ids", "items"),
    [
        ({"sessions": ("f",)}, ["f", "f1", "g", "revenue"]),
        ({"visits": ("f1",)}, ["f", "f1", "revenue"]),
        ({"events": ("g",)}, ["g", "revenue"]),
        ({"events": ("unknown",)}, []),
    ],
)
def test_id_lookup_does_not_require_purchase(spark, shop, ids, items):
    assert (
        values(visitor_drilldown(spark, shop, scope=Scope(**ids)), "item_id") == items
    )


def test_profiles_unfiltered_property_for_each_matching_filter(spark, shop):
    thresholds = (3, 4, 5)
    filters = {
        f"over {n}": [PropertyFilter("revenue", "gt", n, DataType.NUMBER)]
        for n in thresholds
    }
    selector = PropertySelector("paid", "currency")
    profile_df = property_drilldown(
        spark, shop, event_filters=filters, audiences={}, about=selector
    )
    actual = values(profile_df, "filter_name", "value", "samples")
    assert actual == [("over 3", "usd", 5), ("over 4", "usd", 5)]


def test_website_reset_truncates_both_periods(spark, tmp_path):
    reset_times = {
        "site": at("2026-04-03 12:00"),
        "late": at("2026-05-01"),
        "idle": None,
    }
    times = (
        "2026-04-01 00:00:30",
        "2026-04-02",
        "2026-04-03 12:00:30",
        "2026-04-05 23:59:59.999",
    )
    events = [
        event(time, website_id=site) for time in times for site in ("site", "late")
    ]
    misdated_event = events[2] | {"created_at": at("2020-01-01")}
    write_table(
        tmp_path,
        SOURCES,
        [{"source_id": s, "reset_at": t} for s, t in reset_times.items()],
    )
    write_table(tmp_path, EVENTS, events * 2)
    write_table(
        tmp_path,
        EVENT_DATA,
        [misdated_event | AMOUNT_PROPERTY, misdated_event | CURRENCY_PROPERTY],
    )
    comparison_df = period_comparison(spark, str(tmp_path))
    expected = open_tables(str(tmp_path)).sql(load_sql("period_comparison"))
    assert_same_rows(comparison_df, expected.to_arrow_table())
    assert (
        values(comparison_df.where("website_id = 'late'"), "day_number", "value")
        == [(0, 0)] * 2
    )
    revenue_df = comparison_df.where("measure = 'revenue'")
    assert values(revenue_df, "day_number", "change") == [
        (0, -100),
        (1, 0),
        (2, -100),
        (3, 0),
    ]


@pytest.mark.parametrize(
    ("unit", "buckets", "busy"), [("minute", 72, 59), ("month", 2, 2)]
)
def test_compares_saved_segment_year_over_year_in_local_time_buckets(
    spark, tmp_path, unit, buckets, busy
):
    times = ("09:30", "09:40", "2025-03-02 09:10")
    write_table(
        tmp_path, EVENTS, [event("09:00"), *[event(time, path="/a") for time in times]]
    )
    write_table(tmp_path, EVENT_DATA, [])
    write_table(tmp_path, SOURCES, [{"source_id": "site"}])
    scope = Scope.for_dates(date(2026, 2, 28), date(2026, 3, 2), "Europe/Berlin")
    comparison_df = period_comparison(
        spark,
        str(tmp_path),
        scope=scope.where(Filter("path", "eq", "/")),
        comparison="yoy",
        unit=unit,
        segment=Segment((Filter("path", "eq", "/a"),)),
    )
    views = values(
        comparison_df.where("measure = 'views'"),
        "day_number",
        "value",
        "previous_value",
    )
    assert views == [
        (n, 2, 1) if n in (0, busy) else (n, 0, 0) for n in range(buckets + 1)
    ]
