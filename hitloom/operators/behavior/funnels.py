"""Funnel analysis: count the visitors who complete an ordered sequence of steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count_if,
    get,
    greatest,
    posexplode,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from hitloom.functions.text import any_of, holds
from hitloom.functions.times import to_micros
from hitloom.model import EVENT_KEY, SESSION_KEY, SITE_KEY
from hitloom.operators.properties.conditions import (
    PropertyFilter,
    match_property_filters,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Action, Scope
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.reshape import union_all
from hitloom.plans.scans import RunningAggregate

MIN_STEPS, MAX_STEPS = 2, 8


@dataclass(frozen=True)
class Step(Action):
    """A funnel step: a path or event, with optional property ``filters`` that must all match."""

    filters: tuple[PropertyFilter, ...] = ()


def funnel(
    events: DataFrame,
    steps: Sequence[Step],
    window: timedelta,
    scope: Scope = DEFAULT_SCOPE,
    event_data: DataFrame | None = None,
    filter_all_steps: bool = False,
) -> DataFrame:
    """Count the visitors who reach each ``step`` and the drop-off from the previous step.

    A matching row reaches a step if the same visitor reached the previous step at most ``window``
    earlier. Only the latest such row needs checking, so a running maximum per step replaces
    self-joins. Scope filters apply to the first step, or to every step with ``filter_all_steps``.
    """
    if not MIN_STEPS <= len(steps) <= MAX_STEPS:
        raise ValueError(f"A funnel has {MIN_STEPS} to {MAX_STEPS} steps.")
    steps_by_name = {f"step_{number}": step for number, step in enumerate(steps, 1)}
    step_events = scope.select(events) if filter_all_steps else scope.audience(events)
    step_events = step_events.where(any_of(step.mentioned() for step in steps))

    def compute_furthest_step(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
        # Rows with the same timestamp can satisfy steps in any order, so merge them first.
        step_flags = df.groupBy(*SESSION_KEY, "tick").agg(
            *[bool_or(n).alias(n) for n in steps_by_name]
        )
        timestamp = col("tick")
        for previous, current in pairwise(steps_by_name):
            last_reached_at = RunningAggregate("max", when(col(previous), timestamp))
            step_flags = strategy.scan(
                step_flags, SESSION_KEY, ["tick"], witness=last_reached_at
            ).withColumn(
                current,
                col(current) & (timestamp - col("witness") <= to_micros(window)),
            )
        step_numbers = [
            when(col(name), number) for number, name in enumerate(steps_by_name, 1)
        ]
        return step_flags.groupBy(*SESSION_KEY).agg(
            F.max(greatest(*step_numbers)).alias("furthest")
        )

    matched = _match_steps(step_events, steps_by_name, scope, event_data)
    visitors = SkewAwareGroups(step_events, SESSION_KEY).apply(
        matched, compute_furthest_step
    )
    websites = scope.in_range(events).select(*SITE_KEY)
    return _count_visitors_per_step(union_all([visitors, websites]), len(steps))


def _match_steps(
    events: DataFrame,
    steps: dict[str, Step],
    scope: Scope,
    event_data: DataFrame | None,
) -> DataFrame:
    """Return the session key and timestamp of each matching event, with a boolean flag per step."""
    conditions = {name: step.mentioned() for name, step in steps.items()}
    conditions["step_1"] &= scope.condition()
    filters = {name: step.filters for name, step in steps.items() if step.filters}
    if filters:
        if event_data is None:
            raise ValueError("Steps with property filters need the event properties.")
        matches = match_property_filters(
            scope.in_range(event_data), EVENT_KEY, filters, scope.time_zone
        )
        needs_join = holds(any_of(steps[name].mentioned() for name in filters))
        events = union_all(
            [
                events.where(~needs_join),
                skew_safe_join(events.where(needs_join), matches, EVENT_KEY, "left"),
            ]
        )
        for name in filters:
            conditions[name] &= array_contains("met", name)
    flags = [condition.alias(name) for name, condition in conditions.items()]
    flagged = events.select(
        *SESSION_KEY, unix_micros("created_at").alias("tick"), *flags
    )
    return flagged.where(any_of(map(col, steps)))


def _count_visitors_per_step(visitors: DataFrame, num_steps: int) -> DataFrame:
    step_counts = [
        count_if(col("furthest") >= number) for number in range(1, num_steps + 1)
    ]
    position = col("position")
    count = col("visitors")
    previous_count = get("counts", position - 1)
    return (
        visitors.groupBy(*SITE_KEY)
        .agg(array(*step_counts).alias("counts"))
        .select("*", posexplode("counts").alias("position", "visitors"))
        .select(
            *SITE_KEY,
            (position + 1).alias("step"),
            count,
            zeroifnull(previous_count).alias("previous"),
            zeroifnull(previous_count - count).alias("dropped"),
            try_divide(previous_count - count, previous_count).alias("dropoff"),
            try_divide(count, get("counts", 0)).alias("remaining"),
        )
    )
