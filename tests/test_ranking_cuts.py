"""Test that rankings match their reference SQL when truncated with ties at the row limit."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from hitloom.catalog import get_builtin_queries, load_sql
from hitloom.sources import schemas
from tests.support import assert_same_rows, at, event, open_tables, values, write_table

NUM_VISITORS = 620
ROW_LIMITS = {
    **dict.fromkeys(("page_metrics", "visitor_metrics", "entry_exit_pages"), 500),
    **dict.fromkeys(("breakdown_report", "event_metrics", "visitor_activity"), 500),
    **dict.fromkeys(("rankings_from_rollup", "entry_exit_from_rollup"), 500),
    **dict.fromkeys(("event_property_catalog", "session_property_catalog"), 500),
    **dict.fromkeys(("event_property_values", "session_property_leaderboard"), 100),
    **dict.fromkeys(("heatmap_pages", "segment_heatmap_pages", "journey_report"), 100),
    **dict.fromkeys(("attribution_report", "event_property_records"), 20),
    **dict.fromkeys(("visitor_search_page", "buyer_search_page"), 20),
    "session_property_values": 500,
    "heatmap_click_points": 5000,
    "event_log_page": 60,
    "utm_report": 50,
    "dimension_value_search": 10,
}
OTHER_QUERIES = (
    "vitals_by_dimension",
    "event_series",
    "event_series_from_rollup",
    "export_csv_reports",
)


def make_tables_with_ties() -> dict:
    """Build tables with unique values per visitor to force ties; the last ten share values."""
    events = []
    event_data = []
    session_data = []
    heatmap_events = []
    for i in range(NUM_VISITORS):
        label = f"{min(i, NUM_VISITORS - 10):04d}"
        visitor = f"v{i}"
        dimensions = {
            **dict.fromkeys(
                ("page_title", "utm_source", "browser", "city"), f"plan {label}"
            ),
            **{
                "referrer_domain": f"{label}.test",
                "device": "mobile" if i % 7 else "laptop",
            },
        }
        path = f"/store/{label}"
        order = event("10:02", visitor, path, event_name="order_paid", **dimensions)
        events += [
            event("10:00", visitor, path, **dimensions),
            event("10:01", visitor, path, event_name=f"did_{label}", **dimensions),
            order,
            event(
                "10:03",
                visitor,
                path,
                event_type=5,
                lcp=900,
                inp=90,
                device=label,
                browser=label,
            ),
        ]
        text_properties = {f"key_{label}": "x", "tier": label, "currency": "usd"}
        properties = [
            {"data_key": k, "data_type": 1, "string_value": v}
            for k, v in text_properties.items()
        ]
        properties.append({"data_key": "revenue", "data_type": 2, "number_value": 5})
        event_data += [order | row for row in properties]
        session_data += [order | row | {"write_id": i} for row in properties]
    for i in range(510):
        events.append(
            event(at("11:00") + timedelta(seconds=i // 7), "busy", tag=str(i))
        )
    sizes = dict.fromkeys(
        ("page_w", "page_h", "viewport_w", "viewport_h", "y", "page_y"), 800
    )
    for i in range(5200):
        click = event("10:00", "v1", "/" if i < 5050 else f"/{i}", x=i, page_x=1)
        heatmap_events.append(click | sizes | {"heatmap_event_id": str(i)})
    return {
        schemas.EVENTS: events,
        schemas.EVENT_DATA: event_data,
        schemas.SESSION_DATA: session_data,
        schemas.HEATMAP_EVENTS: heatmap_events,
    }


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory):
    """Yield a function returning a query's rows on the tied data, verified against its SQL."""
    data_dir = tmp_path_factory.mktemp("crowded")
    queries = get_builtin_queries()
    for table, rows in make_tables_with_ties().items():
        write_table(data_dir, table, rows)

    def run_and_verify(name):
        rows = queries[name](spark, str(data_dir)).toArrow()
        assert_same_rows(
            rows, open_tables(str(data_dir)).sql(load_sql(name)).to_arrow_table()
        )
        return rows

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_and_verify, name)
            for name in (*ROW_LIMITS, *OTHER_QUERIES)
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ROW_LIMITS)
def test_ranking_is_truncated_at_row_limit(checked, name):
    assert max(values(checked(name), "rank")) == ROW_LIMITS[name]


def test_vitals_list_all_devices_but_limit_other_dimensions(checked):
    max_ranks = dict(values(checked("vitals_by_dimension"), "dimension", "rank"))
    assert (max_ranks["browser"], max_ranks["device"]) == (500, NUM_VISITORS - 9)


@pytest.mark.parametrize("name", ["event_series", "event_series_from_rollup"])
def test_event_series_selects_top_names_before_filtering(checked, name):
    assert 40 < len(set(values(checked(name), "event_name"))) < 50


def test_export_is_truncated_at_row_limit(checked):
    assert values(checked("export_csv_reports"), "report").count("pages") == 500
