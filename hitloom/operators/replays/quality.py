"""Check whether recordings are playable and impute missing event timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    min_by,
    regexp_extract,
    struct,
    try_add,
    try_subtract,
    when,
)

from hitloom.functions.json_values import (
    as_variant_array,
    as_integer,
    integer_or_digits,
    is_non_null,
    member,
    number_of,
    parse_strict,
    text_of,
)
from hitloom.functions.text import holds
from hitloom.operators.replays.fragments import merge_fragments
from hitloom.operators.replays.recordings import (
    RECORDING_KEYS,
    STORED_ORDER,
    ReplayEventType,
    for_each_recording,
)
from hitloom.plans.groups import ScanStrategy
from hitloom.plans.joins import semi_join
from hitloom.plans.reshape import evaluate_once, union_all
from hitloom.plans.scans import WHOLE_PARTITION, RunningAggregate, running_count
from hitloom.sources.schemas import Table

PLAYABLE_RECORDINGS = Table("playable_recording", order=(*RECORDING_KEYS, "seq"))

_NUMERIC_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def build_repaired_events(chunks: DataFrame) -> DataFrame:
    """Return reassembled events per recording with ``seq``, ``timestamp_ms`` and playback metadata.

    Elements that are not JSON objects with a type are dropped. An event without a valid timestamp
    is flagged as ``repaired`` and gets the previous event's timestamp plus one millisecond, or the
    recording's first valid timestamp if there is no previous event.
    """
    return for_each_recording(chunks, _repair_events)


def filter_playable_events(events: DataFrame) -> DataFrame:
    """Filter the output of :func:`build_repaired_events` to recordings with a full snapshot."""
    playable = semi_join(events, events.where("is_snapshot"), RECORDING_KEYS)
    return playable.select(*RECORDING_KEYS, "seq", "timestamp_ms", "repaired", "event")


def assess_recording_quality(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute quality metrics per recording from the output of :func:`build_repaired_events`.

    Recordings with no events are included.
    """
    has_viewport = (col("width") > 0) & (col("height") > 0)
    viewport_seq = when(has_viewport, col("seq"))
    return (
        union_all([events, chunks.select(*RECORDING_KEYS)])
        .groupBy(*RECORDING_KEYS)
        .agg(
            count("seq").alias("events"),
            holds(bool_or("is_meta")).alias("has_meta"),
            holds(bool_or("is_snapshot")).alias("playable"),
            min_by("width", viewport_seq).alias("viewport_w"),
            min_by("height", viewport_seq).alias("viewport_h"),
            count_if("repaired").alias("repaired"),
            min_by("timestamp_ms", "seq").alias("first_ms"),
            max_by("timestamp_ms", "seq").alias("last_ms"),
        )
    )


def _repair_events(elements: DataFrame, walk: ScanStrategy) -> DataFrame:
    raw_timestamp, seq = col("stated"), col("seq")
    events = walk.scan(
        _parse_elements(merge_fragments(elements, walk)),
        RECORDING_KEYS,
        STORED_ORDER,
        seq=running_count(),
    )
    # Forward-fill (timestamp - seq) so that adding seq back advances each repaired event by 1 ms.
    with_offsets = walk.scan(
        events.withColumn("seq", seq - 1),
        RECORDING_KEYS,
        STORED_ORDER,
        base=RunningAggregate("last", try_subtract(raw_timestamp, seq)),
        first=RunningAggregate(
            "min",
            when(raw_timestamp.isNotNull(), struct(seq, raw_timestamp)),
            WHOLE_PARTITION,
        ),
    )
    timestamp = try_add(coalesce("base", "first.stated"), seq)
    repaired = with_offsets.withColumns(
        {"timestamp_ms": timestamp, "repaired": raw_timestamp.isNull()}
    )
    return repaired.drop("stated", "base", "first", *STORED_ORDER)


def _parse_elements(elements: DataFrame) -> DataFrame:
    event = col("json")
    event_type = number_of(member(event, "type"))
    is_meta = event_type == ReplayEventType.META
    has_dom_tree = (
        as_integer(member(event, "data.node.type")).isNotNull()
        & as_variant_array(member(event, "data.node.childNodes")).isNotNull()
    )
    return (
        elements.withColumn("json", evaluate_once(parse_strict("event")))
        .where(is_non_null(member(event, "type")))
        .select(
            *RECORDING_KEYS,
            *STORED_ORDER,
            "event",
            integer_or_digits(member(event, "timestamp")).alias("stated"),
            is_meta.alias("is_meta"),
            ((event_type == ReplayEventType.SNAPSHOT) & has_dom_tree).alias(
                "is_snapshot"
            ),
            when(is_meta, _parse_dimension(member(event, "data.width"))).alias("width"),
            when(is_meta, _parse_dimension(member(event, "data.height"))).alias(
                "height"
            ),
        )
    )


def _parse_dimension(value: Column) -> Column:
    numeric_text = regexp_extract(text_of(value), _NUMERIC_PATTERN, 0)
    return coalesce(number_of(value), numeric_text.try_cast("double"))
