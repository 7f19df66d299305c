"""Edge case tests for sessionization, funnels, attribution and page-load vitals."""

from datetime import timedelta
from decimal import Decimal

import pytest

from hitloom.operators.behavior.conversions import attribution
from hitloom.operators.behavior.funnels import Step, funnel
from hitloom.operators.scope import DEFAULT_SCOPE, Action, Filter
from hitloom.operators.visitors import visits
from hitloom.operators.vitals import page_loads
from hitloom.operators.vitals.percentiles import estimate_vitals
from hitloom.sources.schemas import EVENTS, PERF_ENTRIES
from tests.support import event, frame, records, values

FUNNEL_STEPS = (Step("path", "/"), Step("path", "/pric*"), Step("event", "purchase"))


def get_group_indices(df, column):
    """Return each event's group index, with groups numbered chronologically."""
    labels = [label for _, label in values(df, "created_at", column)]
    return [list(dict.fromkeys(labels)).index(label) for label in labels]


def test_hourly_token_and_gap_sessionization_differ(spark):
    events_df = frame(
        spark, EVENTS, map(event, ("10:40", "11:00", "11:15", "11:50", "12:05"))
    )
    assert get_group_indices(visits.with_hourly_visits(events_df), "visit_id") == [
        0,
        1,
        1,
        1,
        2,
    ]
    assert get_group_indices(visits.sessionize_by_token(events_df), "visit_hour") == [
        0,
        0,
        1,
        1,
        1,
    ]
    assert get_group_indices(visits.sessionize_by_gap(events_df), "visit_number") == [
        0,
        0,
        0,
        1,
        1,
    ]


@pytest.mark.usefixtures("any_group_size")
def test_gap_of_exactly_thirty_minutes_continues_visit(spark):
    times = ("1969-12-31 23:45", "1970-01-01 00:15", "1970-01-01 00:45:00.000001")
    events_df = frame(spark, EVENTS, map(event, times * 7))
    assert get_group_indices(visits.sessionize_by_token(events_df), "anchor_at") == [
        0,
        0,
        1,
    ]
    assert get_group_indices(visits.sessionize_by_gap(events_df), "visit_start") == [
        0,
        0,
        1,
    ]


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize(("minutes", "expected"), [(30, [4, 3, 2]), (29, [4, 3, 1])])
def test_funnel_advances_from_any_prior_step_match_within_window(
    spark, minutes, expected
):
    rows = [
        event("10:00", "at the limit", "/"),
        event("10:05", "at the limit", "/pricing"),
        event("10:35", "at the limit", "/pay", event_name="purchase"),
        *[event(time, "second try", "/") for time in ("09:00", "11:00", "11:25")],
        event("11:50", "second try", "/pricing"),
        event("12:00", "one instant", "/pricing", event_name="purchase"),
        event("12:00", "one instant", "/"),
        event("12:00", "backwards", "/pricing"),
        event("12:01", "backwards", "/"),
    ]
    funnel_df = funnel(
        frame(spark, EVENTS, rows), FUNNEL_STEPS, timedelta(minutes=minutes)
    )
    assert [
        visitors for _, visitors in values(funnel_df, "step", "visitors")
    ] == expected


def test_funnel_filters_only_first_step_by_default(spark):
    events_df = frame(
        spark, EVENTS, [event("10:00", device="tv"), event("10:01", path="/pricing")]
    )
    scope = DEFAULT_SCOPE.where(Filter("device", "eq", "tv"))
    window = timedelta(hours=1)
    assert values(funnel(events_df, FUNNEL_STEPS, window, scope), "visitors") == [
        0,
        1,
        1,
    ]
    all_steps_filtered_df = funnel(
        events_df, FUNNEL_STEPS, window, scope, filter_all_steps=True
    )
    assert values(all_steps_filtered_df, "visitors") == [0, 0, 1]
    with pytest.raises(ValueError):
        funnel(events_df, FUNNEL_STEPS[:1], window)


def test_last_click_credits_tied_touchpoints_before_last_conversion(spark):
    rows = [
        event("09:00", utm_source="first"),
        event("09:30", event_name="purchase"),
        event("10:00", utm_source="tied"),
        event("10:00", gclid="", fbclid="1", twclid="2"),
        event("10:30", event_name="purchase", utm_source="own"),
        event("11:00", utm_source="after"),
        event("10:00", "never converts", utm_source="first"),
    ]
    attribution_df = attribution(
        frame(spark, EVENTS, rows * 2), Action("event", "purchase")
    )
    assert values(attribution_df, "model", "value", "visitors") == [
        ("first-click", "first", 1),
        ("last-click", "fbclid", 1),
        ("last-click", "tied", 1),
    ]


def entry(entry_id, entry_type, start=0, duration=0, load=1, **columns):
    timing = {"start_ms": Decimal(str(start)), "duration_ms": Decimal(duration)}
    identifiers = {
        "entry_id": entry_id,
        "website_id": "site",
        "load_id": load,
        "entry_type": entry_type,
    }
    return identifiers | timing | columns


@pytest.mark.usefixtures("any_group_size")
def test_layout_shift_bursts_split_on_gap_or_max_duration(spark):
    starts = [0, 999, 1998, 2997, 3996, 4990, 4999.9, 5000, 5999.9, 6999.9]
    shifts = [
        entry(n, "layout-shift", start, shift_value=1.0)
        for n, start in enumerate(starts)
    ]
    ignored_shifts = [
        entry(20, "layout-shift", 6500, shift_value=9.0, had_recent_input=True),
        entry(21, "layout-shift", 6500, shift_value=float("nan")),
    ]
    scores_df = page_loads.layout_shift_scores(
        frame(spark, PERF_ENTRIES, shifts * 2 + ignored_shifts)
    )
    assert values(scores_df, "shifts", "bursts", "cls") == [(10, 3, 7.0)]


@pytest.mark.usefixtures("any_group_size")
def test_inp_drops_one_outlier_per_fifty_interactions(spark):
    timings = [
        entry(n, "event", duration=duration, load=count, interaction_id=n)
        for count in (49, 50, 100)
        for n in range(1, count + 1)
        for duration in (0, n)
    ]
    latencies_df = page_loads.interaction_latencies(frame(spark, PERF_ENTRIES, timings))
    assert values(latencies_df, "interactions", "inp") == [
        (49, 49),
        (50, 49),
        (100, 98),
    ]


def test_estimated_vitals_have_at_most_one_percent_rank_error(spark):
    samples_df = spark.range(50_000).selectExpr(
        *(
            "'site' AS website_id",
            "5 AS event_type",
            "id * 7919 % 50000 AS lcp",
            "1 AS cls",
        ),
        *[f"CAST(NULL AS bigint) AS {name}" for name in ("inp", "fcp", "ttfb")],
    )
    by_metric = {row["metric"]: row for row in records(estimate_vitals(samples_df))}
    assert (set(by_metric), by_metric["lcp"]["samples"], by_metric["cls"]["p95"]) == (
        {"lcp", "cls"},
        50_000,
        1,
    )
    estimates = [by_metric["lcp"][name] for name in ("p50", "p75", "p95")]
    assert estimates == pytest.approx([25_000, 37_500, 47_500], abs=500)
