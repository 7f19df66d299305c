"""Heatmap edge cases: tie-breaking, half-up rounding and invalid dimensions."""

from hitloom.operators.heatmaps import reports
from hitloom.operators.scope import DEFAULT_SCOPE, Filter
from hitloom.sources.schemas import EVENTS, HEATMAP_EVENTS
from tests.support import event, frame, values

SCREEN_DIMENSIONS = {
    "page_w": 1000,
    "page_h": 3000,
    "viewport_w": 1024,
    "viewport_h": 700,
}


def click(page_x: int = 0, **overrides) -> dict:
    return (
        event("10:00", x=0, y=0, page_x=page_x, page_y=0)
        | SCREEN_DIMENSIONS
        | overrides
    )


def scroll(visit: str, percent: int, **overrides) -> dict:
    return (
        event("10:00", visit_id=visit, event_type=2, scroll_pct=percent)
        | SCREEN_DIMENSIONS
        | overrides
    )


def test_clicks_snap_to_narrower_width_on_ties_and_round_half_up(spark):
    rows = [
        click(8, viewport_w=400),
        click(-8, viewport_w=400),
        click(401, viewport_w=401),
        click(2, viewport_w=0),
        click(5, page_h=None),
    ]
    normalized_df = reports.normalized_clicks(frame(spark, HEATMAP_EVENTS, rows))
    assert values(normalized_df, "width", "norm_x") == [
        (320, 640),
        (375, -7),
        (375, 8),
        (425, 425),
    ]


def test_scroll_reach_counts_each_visit_once_at_max_depth(spark):
    rows = [
        scroll("a", 5),
        scroll("a", 19, viewport_w=1920),
        scroll("b", -3),
        scroll("c", 140),
    ]
    reach_df = reports.scroll_reach(
        reports.scroll_depths(frame(spark, HEATMAP_EVENTS, rows))
    )
    assert set(values(reach_df, "width", "visits")) == {(1024, 3)}
    deeper_bands = [(band, 0, 1) for band in range(20, 100, 10)]
    assert values(reach_df, "band", "stopped", "passed") == [
        (0, 1, 2),
        (10, 1, 1),
        *deeper_bands,
    ]


def test_dominant_viewport_counts_clicks_per_event_and_scrolls_per_visit(spark):
    narrow = {"viewport_w": 320}
    rows = [
        click(),
        click(),
        click(),
        click(visit_id="b", **narrow),
        click(visit_id="c", **narrow),
    ]
    rows += [scroll("a", 1)] * 3 + [scroll("b", 1, **narrow), scroll("c", 1, **narrow)]
    viewports_df = reports.dominant_viewports(frame(spark, HEATMAP_EVENTS, rows))
    assert values(viewports_df, "mode", "viewport_w") == [
        ("click", 1024),
        ("scroll", 320),
    ]


def test_path_filters_apply_to_samples_and_other_filters_to_visits(spark):
    rows = [
        click(1, url_path="/a"),
        click(2, url_path="/b"),
        click(3, url_path="/a", visit_id="b"),
    ]
    events_df = frame(spark, EVENTS, [event("10:00", path="/b", device="mobile")] * 2)
    scope = DEFAULT_SCOPE.where(
        Filter("path", "eq", "/a"), Filter("device", "eq", "mobile")
    )
    filtered_df = reports.select_samples(
        frame(spark, HEATMAP_EVENTS, rows), events_df, scope
    )
    assert values(filtered_df, "page_x") == [1]
