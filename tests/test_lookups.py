"""Tests for filtering reports by visitor, visit, event, key or page, and for pagination."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import minute

from hitloom.catalog import get_builtin_queries
from hitloom.model import DataType
from hitloom.operators.properties.conditions import PropertyFilter
from hitloom.operators.properties.selection import PropertySelector
from hitloom.operators.scope import DEFAULT_SCOPE, Filter, Scope, Segment
from hitloom.plans.ranking import Pages
from hitloom.sources.schemas import EVENT_DATA, EVENTS, SESSION_DATA, SOURCES
from tests.support import (
    assert_same_rows,
    at,
    event,
    frame,
    get_physical_plan,
    values,
    write_table,
)

QUERIES = get_builtin_queries()


@pytest.mark.parametrize(
    ("name", "column", "narrowed"),
    [
        (
            "visitor_activity",
            "session_id",
            lambda val: {"scope": Scope(sessions=(val,))},
        ),
        (
            "visitor_properties",
            "session_id",
            lambda val: {"scope": Scope(sessions=(val,))},
        ),
        ("replay_list", "session_id", lambda val: {"scope": Scope(sessions=(val,))}),
        ("replay_timeline", "visit_id", lambda val: {"scope": Scope(visits=(val,))}),
        ("heatmap_click_points", "url_path", lambda val: {"path": val}),
        (
            "event_property_values",
            "event_name",
            lambda val: {"about": PropertySelector(event=val)},
        ),
        (
            "event_property_series",
            "data_key",
            lambda val: {"about": PropertySelector(key=val)},
        ),
        (
            "session_property_values",
            "data_key",
            lambda val: {"about": PropertySelector(key=val)},
        ),
    ],
)
def test_filter_is_pushed_down_and_returns_matching_rows(
    spark, sample, name, column, narrowed
):
    all_rows = QUERIES[name](spark, sample).toArrow().to_pylist()
    filter_value = max(row[column] for row in all_rows)
    filtered_df = QUERIES[name](spark, sample, **narrowed(filter_value))
    assert f"EqualTo({column}," in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df, [row for row in all_rows if row[column] == filter_value]
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner over three orders, the first two of which are on the "plus" tier."""
    orders = [
        event(f"10:0{n}", visitor, event_name="paid") for n, visitor in enumerate("abc")
    ]
    rows = []
    for order, tier, amount in zip(
        orders, ("plus", "plus", "basic"), (1, 2, 40), strict=True
    ):
        order["event_id"] = order["session_id"]
        rows.append(order | {"data_key": "tier", "data_type": 1, "string_value": tier})
        rows.append(
            order | {"data_key": "amount", "data_type": 2, "number_value": amount}
        )
    views = [
        event("10:05", "a", "/one"),
        event("10:06", "a", "/two"),
        event("09:40", "b", "/one"),
    ]
    for table, data in {
        EVENTS: orders + views,
        EVENT_DATA: rows,
        SESSION_DATA: rows,
    }.items():
        write_table(tmp_path, table, data)
    return lambda name, **options: QUERIES[name](spark, str(tmp_path), **options)


def test_property_records_filter_by_event_id(ask):
    result_df = ask("event_property_records", scope=Scope(events=("c",)))
    assert values(result_df, "event_id", "property_values") == [
        ("c", ["40.0000", "basic"])
    ]


def test_property_filter_applies_to_report_on_another_key(ask):
    filters = (PropertyFilter("tier", "eq", "plus", DataType.TEXT),)
    for name in ("event_numeric_stats", "session_numeric_stats"):
        stats = ask(name, about=PropertySelector("paid", "amount", filters)).where(
            "period = 'all'"
        )
        assert values(stats, "total") == [3]
    page = ask("session_property_pivot", filters=filters, pages=Pages(first=2, size=1))
    assert values(page, "session_id", "page", "total") == [("a", 2, 2)]


def test_since_resets_excludes_events_before_reset(spark, ask):
    sources = frame(spark, SOURCES, [{"source_id": "site", "reset_at": at("10:01")}])
    scope = DEFAULT_SCOPE.since_resets(sources)
    assert values(ask("event_metrics", scope=scope), "occurrences") == [2]
    assert values(ask("event_numeric_series", scope=scope), "total") == [42]


def test_traffic_chart_applies_saved_segment_and_adjusts_time_unit(ask):
    scope = Scope(start=at("10:00"), end=at("10:30")).where(
        Filter("path", "eq", "/two")
    )
    saved_segment = Segment((Filter("path", "eq", "/one"),))
    chart = ask("traffic_chart", scope=scope, segment=saved_segment, unit="second")
    assert chart.count() == 2 * 31
    non_null_df = chart.dropna().withColumn("minute", minute("bucket"))
    assert values(non_null_df, "period", "unit", "minute") == [
        ("current", "minute", 5),
        ("previous", "minute", 40),
    ]


def test_empty_period_is_zero_filled(ask):
    overview = ask("event_overview", scope=Scope(start=at("09:59"), end=at("10:30")))
    assert values(overview, "period", "events") == [("current", 3), ("previous", 0)]


def test_engaged_visits_are_classified_before_filtering(ask):
    scope = DEFAULT_SCOPE.where(Filter("path", "eq", "/one"))
    engaged_df = (
        ask("segment_stats", scope=scope).where("segment = 'engaged'").drop("segment")
    )
    no_bounce_scope = replace(
        scope, segment=replace(scope.segment, exclude_bounces=True)
    )
    assert values(engaged_df, "pageviews", "bounces") == [(1, 0)]
    assert_same_rows(
        engaged_df, ask("cohort_stats", scope=no_bounce_scope).drop("month_start")
    )


def test_replay_list_pages_are_contiguous(spark, sample):
    first_page, second_page, both_pages = (
        QUERIES["replay_list"](spark, sample, pages=Pages(start, count, size=2))
        for start, count in ((1, 1), (2, 1), (1, 2))
    )
    assert set(values(second_page, "rank")) == {3, 4}
    assert_same_rows(first_page.union(second_page), both_pages)
