"""Extract click and scroll samples for sites that only have session recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from hitloom.functions.json_values import (
    is_non_null,
    member,
    number_of,
    parse_strict,
    text_of,
)
from hitloom.functions.numbers import clamp, round_half_up
from hitloom.functions.urls import extract_root_path
from hitloom.model import SampleType
from hitloom.operators.replays.recordings import (
    RECORDING_KEYS,
    STORED_ORDER,
    ReplayEventType,
    for_each_recording,
)
from hitloom.plans.groups import ScanStrategy
from hitloom.plans.scans import RunningAggregate

# Change event codes: the pointer source, the resize source and the click interaction type.
_POINTER, _RESIZE, _CLICK = 2, 4, 2
_FORWARD_FILL_COLUMNS = ("url_path", "viewport_w", "viewport_h")


def extract_samples_from_recordings(chunks: DataFrame) -> DataFrame:
    """Return each recorded click and scroll with the last known URL path and viewport size."""
    return for_each_recording(chunks, _forward_fill_state)


def _forward_fill_state(elements: DataFrame, walk: ScanStrategy) -> DataFrame:
    last_values = {
        name: RunningAggregate("last", f"sets_{name}") for name in _FORWARD_FILL_COLUMNS
    }
    return (
        walk.scan(_parse_events(elements), RECORDING_KEYS, STORED_ORDER, **last_values)
        .withColumns(
            {name: coalesce(f"own_{name}", name) for name in _FORWARD_FILL_COLUMNS}
        )
        .where(isnotnull("event_type") & isnotnull("url_path"))
        .select(
            *("replay_id", "event_index", *RECORDING_KEYS, "event_type", "url_path"),
            *("x", "y", "scroll_pct", "viewport_w", "viewport_h"),
        )
    )


def _parse_events(elements: DataFrame) -> DataFrame:
    """Parse sample fields, state to forward-fill (``sets_``) and per-event overrides (``own_``)."""
    event = col("json")

    def get_number(path: str) -> Column:
        return number_of(member(event, path))

    def get_pixels(condition: Column, path: str) -> Column:
        return when(condition, round_half_up(get_number(path)))

    def get_url_path(condition: Column, path: str) -> Column:
        return when(condition, extract_root_path(text_of(member(event, path))))

    kind = col("kind")
    source = col("source")
    tag = col("tag")
    is_meta = kind == ReplayEventType.META
    is_change = kind == ReplayEventType.CHANGE
    is_custom = kind == ReplayEventType.CUSTOM
    is_resize = is_meta | (is_change & (source == _RESIZE))
    is_navigation = is_custom & (tag == "url-change")
    is_click = is_change & (source == _POINTER) & (get_number("data.type") == _CLICK)
    is_scroll = (
        is_custom
        & (tag == "scroll-progress")
        & is_non_null(member(event, "data.payload"))
    )
    scroll_depth = round_half_up(clamp(get_number("data.payload.scrollPct"), 0, 100))
    new_url_path = coalesce(
        get_url_path(is_meta, "data.href"),
        get_url_path(is_navigation, "data.payload.url"),
    )

    type_columns = {
        "kind": get_number("type"),
        "source": get_number("data.source"),
        "tag": text_of(member(event, "data.tag")),
    }
    output_columns = {
        "event_type": when(is_click, SampleType.CLICK).when(
            is_scroll, SampleType.SCROLL
        ),
        "x": get_pixels(is_click, "data.x"),
        "y": get_pixels(is_click, "data.y"),
        "scroll_pct": when(is_scroll, scroll_depth),
        "own_url_path": get_url_path(is_scroll, "data.payload.url"),
        "own_viewport_w": get_pixels(is_scroll, "data.payload.viewportW"),
        "own_viewport_h": get_pixels(is_scroll, "data.payload.viewportH"),
        "sets_url_path": new_url_path,
        "sets_viewport_w": get_pixels(is_resize, "data.width"),
        "sets_viewport_h": get_pixels(is_resize, "data.height"),
    }
    parsed = elements.withColumn("json", parse_strict("event"))
    extracted = parsed.withColumns(type_columns).withColumns(output_columns)
    return extracted.select(*RECORDING_KEYS, *STORED_ORDER, *output_columns)
