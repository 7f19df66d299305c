"""Merge a recording's chunks into one timeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when, zeroifnull

from hitloom.functions.json_values import integer_or_digits, member, parse_strict
from hitloom.functions.text import holds
from hitloom.operators.replays.recordings import (
    RECORDING_KEYS,
    STORED_ORDER,
    for_each_recording,
)
from hitloom.plans.groups import ScanStrategy
from hitloom.plans.scans import (
    BEFORE_CURRENT_ROW,
    WHOLE_PARTITION,
    RunningAggregate,
    running_count,
)


def build_timelines(
    chunks: DataFrame, until_ms: int | None = None, end: tuple[int, int] | None = None
) -> DataFrame:
    """Assign ``seq`` per recording in stored order, or by timestamp if any are out of order.

    ``until_ms`` drops events with a later timestamp. ``end`` is a ``(chunk_index, event_index)``
    position; everything stored after it is dropped.
    """
    timestamp = col("timestamp_ms")

    def assign_sequence(elements: DataFrame, strategy: ScanStrategy) -> DataFrame:
        raw_timestamp = integer_or_digits(member(parse_strict("event"), "timestamp"))
        timestamped = elements.withColumn("timestamp_ms", raw_timestamp)
        if until_ms is not None:
            timestamped = timestamped.where(~holds(timestamp > until_ms))
        if end is not None:
            timestamped = timestamped.where(
                array("chunk_index", "event_index") <= lit(list(end))
            )
        by_position = strategy.scan(
            timestamped,
            RECORDING_KEYS,
            STORED_ORDER,
            stored_at=running_count(),
            latest=RunningAggregate("max", timestamp, BEFORE_CURRENT_ROW),
        )
        by_time = strategy.scan(
            by_position,
            RECORDING_KEYS,
            [zeroifnull(timestamp), "stored_at"],
            timed_at=running_count(),
            reordered=RunningAggregate(
                "max", holds(timestamp < col("latest")), WHOLE_PARTITION
            ),
        )
        seq = when(col("reordered"), col("timed_at")).otherwise(col("stored_at")) - 1
        output_columns = (
            "replay_id",
            "event_index",
            "timestamp_ms",
            "reordered",
            "event",
        )
        return by_time.select(*RECORDING_KEYS, seq.alias("seq"), *output_columns)

    return for_each_recording(chunks, assign_sequence)
