"""Compute CLS and INP per page load from raw browser performance entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hitloom.functions.numbers import floor_div
from hitloom.functions.text import holds
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.quantiles import value_at, compute_value_positions
from hitloom.plans.scans import BEFORE_CURRENT_ROW, RunningAggregate, running_count

PAGE_LOAD_KEYS = ("website_id", "load_id")

# Gap and duration limits that end a burst of layout shifts (a CLS session window).
_BURST_PAUSE_MS, _BURST_LENGTH_MS = 1000, 5000
# Entry timestamps have a resolution of 0.1 ms.
_TICKS_PER_MS = 10
# For every this many interactions, one of the slowest is ignored as an outlier.
_INTERACTIONS_PER_OUTLIER = 50


def layout_shift_scores(entries: DataFrame) -> DataFrame:
    """Compute ``cls`` per page load: the highest burst total, excluding input-driven shifts."""
    is_finite = F.abs("shift_value") < float("inf")
    shifts = entries.where(
        (col("entry_type") == "layout-shift")
        & is_finite
        & ~holds(col("had_recent_input"))
    ).select(*PAGE_LOAD_KEYS, "entry_id", "start_ms", "duration_ms", "shift_value")
    return SkewAwareGroups(shifts, PAGE_LOAD_KEYS).apply(shifts, _score_bursts)


def interaction_latencies(entries: DataFrame) -> DataFrame:
    """Compute ``inp`` per page load: the slowest interaction, ignoring one outlier per 50."""
    timings = entries.where(
        (col("entry_type") == "event") & isnotnull("interaction_id")
    )
    return SkewAwareGroups(timings, PAGE_LOAD_KEYS).apply(timings, _select_inp)


def _score_bursts(shifts: DataFrame, walk: ScanStrategy) -> DataFrame:
    """Split shifts into runs by gap, split runs into bursts by duration, and compute CLS."""
    order = ["start_ms", "entry_id"]
    start = col("start_ms")
    previous_end = RunningAggregate(
        "last", start + col("duration_ms"), BEFORE_CURRENT_ROW
    )
    ordered = walk.scan(shifts.distinct(), PAGE_LOAD_KEYS, order, ended=previous_end)
    runs = walk.scan(
        ordered,
        PAGE_LOAD_KEYS,
        order,
        run=running_count(start - col("ended") >= _BURST_PAUSE_MS),
    )
    tick = (start * _TICKS_PER_MS).cast("long")
    end_tick = tick + (_BURST_LENGTH_MS * _TICKS_PER_MS - 1)
    intervals = runs.select(
        *PAGE_LOAD_KEYS,
        "run",
        tick.alias("tick"),
        end_tick.alias("reach"),
        "shift_value"
    )
    return (
        walk.anchors(intervals, [*PAGE_LOAD_KEYS, "run"])
        .groupBy(*PAGE_LOAD_KEYS, "run", "anchor")
        .agg(F.count("*").alias("shifts"), F.sum("shift_value").alias("score"))
        .groupBy(*PAGE_LOAD_KEYS)
        .agg(
            F.sum("shifts").alias("shifts"),
            F.count("*").alias("bursts"),
            F.max("score").alias("cls"),
        )
    )


def _select_inp(timings: DataFrame, walk: ScanStrategy) -> DataFrame:
    durations = timings.groupBy(*PAGE_LOAD_KEYS, "interaction_id").agg(
        F.max("duration_ms").alias("value")
    )
    count = col("population")
    position = count - 1 - floor_div(count, _INTERACTIONS_PER_OUTLIER)
    return (
        compute_value_positions(durations, PAGE_LOAD_KEYS, walk)
        .groupBy(*PAGE_LOAD_KEYS)
        .agg(F.sum("copies").alias("interactions"), value_at(position).alias("inp"))
    )
