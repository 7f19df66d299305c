"""Reassemble large events that the recorder split into fragments, possibly across chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from hitloom.functions.json_values import parse_strict
from hitloom.operators.replays.recordings import (
    FRAGMENT_TYPE,
    RECORDING_KEYS,
    STORED_ORDER,
    for_each_recording,
    parse_fragment,
)
from hitloom.plans.groups import ScanStrategy
from hitloom.plans.reshape import evaluate_once
from hitloom.plans.scans import (
    BEFORE_CURRENT_ROW,
    WHOLE_PARTITION,
    RunningAggregate,
    running_count,
)

_FRAGMENT_KEYS = (*RECORDING_KEYS, "id")
_RUN_KEYS = (*_FRAGMENT_KEYS, "run", "total")
_MAX_POSITION_SENTINEL = 2**62


def reassemble_recordings(chunks: DataFrame) -> DataFrame:
    """Return each recording's elements with split events reassembled and a zero-based ``seq``."""

    def merge_and_sequence(elements: DataFrame, strategy: ScanStrategy) -> DataFrame:
        ordered = strategy.scan(
            merge_fragments(elements, strategy),
            RECORDING_KEYS,
            STORED_ORDER,
            seq=running_count(),
        )
        return ordered.select(
            *RECORDING_KEYS, (col("seq") - 1).alias("seq"), "event", "fragments"
        )

    return for_each_recording(chunks, merge_and_sequence)


def merge_fragments(elements: DataFrame, strategy: ScanStrategy) -> DataFrame:
    """Merge each complete fragment group into one event at the position of its last fragment.

    Groups that are incomplete or do not concatenate to valid JSON are dropped. ``fragments`` is
    the fragment count for reassembled events and 0 for all others.
    """
    event = col("event")
    # Only parse events that contain the fragment type or Unicode escapes that could encode it.
    candidate_text = when(
        event.contains(FRAGMENT_TYPE) | event.contains("\\u00"), event
    )
    parsed = elements.withColumn("json", parse_strict(candidate_text)).withColumn(
        "fragment", evaluate_once(parse_fragment(col("json")))
    )
    unfragmented = parsed.where(isnull("fragment")).withColumn("fragments", lit(0))
    fragments = parsed.where(isnotnull("fragment")).select(
        *RECORDING_KEYS, struct(*STORED_ORDER).alias("place"), "fragment.*"
    )
    columns = (*RECORDING_KEYS, *STORED_ORDER, "event", "fragments")
    reassembled = _concat_fragments(
        _assign_fragment_groups(fragments.drop("value"), strategy), fragments, strategy
    )
    return unfragmented.select(*columns).unionByName(reassembled.select(*columns))


def _assign_fragment_groups(fragments: DataFrame, strategy: ScanStrategy) -> DataFrame:
    """Add ``run`` and ``anchor``, which together identify each fragment's group.

    A change in ``total`` starts a new run. A group is complete once it contains every index:
    indexes seen in the run before the group started must recur, and the rest must appear once.
    """
    ordered = strategy.scan(
        fragments,
        _FRAGMENT_KEYS,
        ["place"],
        tick=running_count(),
        previous=RunningAggregate("last", "total", BEFORE_CURRENT_ROW),
    )
    runs = strategy.scan(
        ordered,
        _FRAGMENT_KEYS,
        ["place"],
        run=running_count(col("total") != col("previous")),
    )
    by_index = strategy.scan(
        runs,
        [*_RUN_KEYS, "index"],
        [desc("tick")],
        comes_again=RunningAggregate("min", "tick", BEFORE_CURRENT_ROW),
        comes_first=RunningAggregate("min", "tick", WHOLE_PARTITION),
    )
    with_group_end = strategy.scan(
        by_index,
        _RUN_KEYS,
        ["tick"],
        all_again=RunningAggregate(
            "max",
            coalesce("comes_again", lit(_MAX_POSITION_SENTINEL)),
            BEFORE_CURRENT_ROW,
        ),
        all_first=RunningAggregate("max", "comes_first", WHOLE_PARTITION),
    ).withColumn("reach", greatest("all_again", "all_first"))
    return strategy.anchors(
        with_group_end.select(*_RUN_KEYS, "tick", "reach", "place", "index"), _RUN_KEYS
    )


def _concat_fragments(
    grouped: DataFrame, fragments: DataFrame, strategy: ScanStrategy
) -> DataFrame:
    """Concatenate each complete group into an event, keeping the first value of a duplicate index.

    Payloads are joined from ``fragments`` only after incomplete groups are filtered out.
    """
    group_keys = [*_RUN_KEYS, "anchor"]
    deduplicated = grouped.groupBy(*group_keys, "index").agg(
        F.min("place").alias("place"), F.max("place").alias("last")
    )
    with_counts = strategy.scan(
        deduplicated,
        group_keys,
        ["index"],
        fragments=running_count(frame=WHOLE_PARTITION),
        closed_at=RunningAggregate("max", "last", WHOLE_PARTITION),
    )
    sorted_values = sort_array(collect_list(struct("index", "value")))["value"]
    concatenated = (
        with_counts.where(col("fragments") == col("total"))
        .join(
            fragments.select(*RECORDING_KEYS, "place", "value"),
            [*RECORDING_KEYS, "place"],
        )
        .groupBy(
            *group_keys, col("fragments").cast("int").alias("fragments"), "closed_at"
        )
        .agg(array_join(sorted_values, "").alias("event"))
    )
    return concatenated.where(parse_strict("event").isNotNull()).select(
        "*", "closed_at.*"
    )
