"""Parse recorder requests into session replay chunks and heatmap click and scroll events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    octet_length,
    posexplode_outer,
    size,
    timestamp_seconds,
    to_json,
    transform,
    try_parse_json,
    unix_seconds,
    when,
    zip_with,
)

from hitloom.functions.ids import deterministic_uuid
from hitloom.functions.json_text import extract_raw_value, split_array, minify_json
from hitloom.functions.json_values import (
    as_variant_array,
    as_integer,
    integer_or_digits,
    is_object,
    is_true,
    member,
    number_of,
    parse_strict,
    text_of,
)
from hitloom.functions.numbers import clamp, round_half_up
from hitloom.functions.text import holds
from hitloom.functions.times import (
    SECOND,
    floor_time,
    from_epoch_millis,
    sanitize_epoch_seconds,
)
from hitloom.functions.urls import extract_root_path
from hitloom.model import VISIT_KEY, SampleType
from hitloom.operators.ingest.clients import with_bot_flag
from hitloom.operators.ingest.hits import header, with_headers
from hitloom.operators.replays.recordings import parse_fragment
from hitloom.plans.ranking import deduplicate
from hitloom.plans.reshape import evaluate_once
from hitloom.plans.rules import RuleMatcher

RECORD_ROUTE = "/api/record"
MAX_POST_BYTES = 1_000_000
MAX_POST_EVENTS = 200

_POST_COLUMNS = ("request_id", "received_at", "route", *VISIT_KEY, "reason", "content")

# Maps each post type to the website setting that enables it.
_SETTING_BY_POST_TYPE = {"record": "replayEnabled", "heatmap": "heatmapEnabled"}
# Map the stored geometry columns to the recorder's payload fields.
_POSITION_FIELDS = {"x": "x", "y": "y", "page_x": "pageX", "page_y": "pageY"}
_SIZE_FIELDS = {
    "page_w": "pageW",
    "page_h": "pageH",
    "viewport_w": "viewportW",
    "viewport_h": "viewportH",
}


def parse_recording_chunks(
    requests: DataFrame, sources: DataFrame, rules: RuleMatcher
) -> DataFrame:
    """Parse deduplicated recording posts into one replay table row each.

    An event split into fragments is counted once. Rejected posts have a ``reason`` and their raw
    ``content`` instead of events.
    """

    def parse_event_time(event: Column) -> Column:
        epoch_millis = integer_or_digits(member(event, "timestamp"))
        return from_epoch_millis(when(epoch_millis > 0, epoch_millis))

    def serialize_event(event: Column, raw_json: Column) -> Column:
        is_nested = is_object(event) | as_variant_array(event).isNotNull()
        return when(is_nested, raw_json).otherwise(to_json(event))

    raw_events = split_array(
        minify_json(extract_raw_value(col("body"), "payload", "events"))
    )
    sent_at = sanitize_epoch_seconds(as_integer(col("timestamp")))
    chunk_at = timestamp_seconds("chunk_index")
    continuations = F.filter("events", lambda event: parse_fragment(event)["index"] > 0)
    return (
        _validate_posts(requests, sources, rules, "record", lambda _: lit(True))
        .withColumn("chunk_index", coalesce(sent_at, unix_seconds("received_at")))
        .withColumn("instants", transform("events", parse_event_time))
        .select(
            *_POST_COLUMNS,
            deterministic_uuid(lit("chunk"), "request_id").alias("replay_id"),
            "chunk_index",
            zip_with("events", raw_events, serialize_event).alias("events"),
            (size("events") - size(continuations)).alias("event_count"),
            coalesce(array_min("instants"), chunk_at).alias("started_at"),
            coalesce(array_max("instants"), chunk_at).alias("ended_at"),
            col("received_at").alias("created_at"),
        )
    )


def parse_heatmap_samples(
    requests: DataFrame, sources: DataFrame, rules: RuleMatcher
) -> DataFrame:
    """Explode deduplicated heatmap posts into one heatmap table row per click or scroll.

    A rejected post produces a single row with a ``reason`` and its raw ``content``.
    """
    event = col("event")

    def is_valid_sample(item: Column) -> Column:
        is_known_type = text_of(member(item, "type")).isin("click", "scroll")
        return is_known_type & text_of(member(item, "url")).isNotNull()

    def round_field(field: str) -> Column:
        return round_half_up(number_of(member(event, field)))

    is_click = text_of(member(event, "type")) == "click"
    created_at = coalesce(
        from_epoch_millis(floor(number_of(member(event, "timestamp")))),
        from_epoch_millis(floor(nullifzero(number_of(col("timestamp"))) * 1000)),
        floor_time("received_at", SECOND),
    )
    return (
        _validate_posts(requests, sources, rules, "heatmap", is_valid_sample)
        .select("*", posexplode_outer("events").alias("event_index", "event"))
        .select(
            *_POST_COLUMNS,
            "event_index",
            deterministic_uuid(lit("sample"), "request_id", "event_index").alias(
                "heatmap_event_id"
            ),
            coalesce(extract_root_path(text_of(member(event, "url"))), lit("/")).alias(
                "url_path"
            ),
            when(is_click, SampleType.CLICK)
            .otherwise(SampleType.SCROLL)
            .alias("event_type"),
            *[
                when(is_click, round_field(f)).alias(name)
                for name, f in _POSITION_FIELDS.items()
            ],
            *[round_field(field).alias(name) for name, field in _SIZE_FIELDS.items()],
            when(~is_click, clamp(round_field("scrollPct"), 0, 100)).alias(
                "scroll_pct"
            ),
            created_at.alias("created_at"),
        )
    )


def _validate_posts(
    requests: DataFrame,
    sources: DataFrame,
    rules: RuleMatcher,
    post_type: str,
    is_valid_event: Callable[[Column], Column],
) -> DataFrame:
    """Deduplicate and validate recorder posts, setting ``reason`` on the rejected ones.

    Posts of the other known type are skipped because their own job validates them.
    """
    body, events = col("json"), col("events")
    within_limit = octet_length("body") <= MAX_POST_BYTES
    deduplicated = deduplicate(
        requests.where(col("route") == RECORD_ROUTE), "request_id"
    )
    parsed = deduplicated.withColumn(
        "json", evaluate_once(when(within_limit, parse_strict("body")))
    )
    posts = (
        with_headers(parsed)
        .withColumns(
            {
                "agent": header("user-agent"),
                "type": text_of(member(body, "type")),
                "website_id": text_of(member(body, "payload.website")),
                "timestamp": member(body, "payload.timestamp"),
                "events": as_variant_array(member(body, "payload.events")),
            }
        )
        .where(~holds(col("type").isin(*(_SETTING_BY_POST_TYPE.keys() - {post_type}))))
    )

    setting = member(try_parse_json("replay_config"), _SETTING_BY_POST_TYPE[post_type])
    websites = sources.select(
        col("source_id").alias("website_id"),
        holds(col("recorder_enabled") & is_true(setting)).alias("is_enabled"),
    )
    has_valid_events = size(events).between(1, MAX_POST_EVENTS) & forall(
        events, is_valid_event
    )
    reason = (
        when(isnull("session_id") | isnull("visit_id"), "no_token")
        .when(~within_limit, "too_large")
        .when(~holds(col("type") == post_type), "bad_body")
        .when(~holds(has_valid_events), "bad_events")
        .when(isnull("is_enabled"), "unknown_website")
        .when(~col("is_enabled"), "not_enabled")
        .when(col("is_bot"), "bot")
    )
    return (
        with_bot_flag(posts.join(websites, "website_id", "left"), rules)
        .withColumn("reason", reason)
        .select(
            *(
                "request_id",
                "received_at",
                "route",
                *VISIT_KEY,
                "reason",
                "timestamp",
                "body",
            ),
            when(isnull("reason"), events).alias("events"),
            when(isnotnull("reason"), col("body")).alias("content"),
        )
    )
