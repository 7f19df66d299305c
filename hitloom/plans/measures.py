"""Compute the five traffic measures: pageviews, visitors, visits, bounces and total time.

Rows are first aggregated to one *span* per report key and visit, and spans are then aggregated by
key. No website, visitor or visit has to fit in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    xxhash64,
)

from hitloom.functions.times import elapsed_seconds
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import semi_join
from hitloom.plans.reshape import add_up, union_all
from hitloom.session import run_concurrently

MEASURES = ("pageviews", "visitors", "visits", "bounces", "totaltime")
VIEW_COLUMNS = ("website_id", "session_id", "visit_id", "created_at")
SPAN_COLUMNS = ("website_id", "session_id", "visit_id", "views", "min_time", "max_time")


def build_visit_spans(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``views``, ``min_time``, ``max_time`` and ``extra_aggs`` per key and visit."""
    return df.groupBy(*keys, "session_id", "visit_id").agg(
        count("*").alias("views"),
        F.min("created_at").alias("min_time"),
        F.max("created_at").alias("max_time"),
        *extra_aggs,
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up finer-grained spans to one per key and visit, as in :func:`build_visit_spans`."""
    return spans.groupBy(*keys, "session_id", "visit_id").agg(
        F.sum("views").alias("views"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        *extra_aggs,
    )


def measure_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five measures per key, given one span per key and visit."""
    return spans.groupBy(*keys).agg(
        F.sum("views").alias("pageviews"),
        count_distinct("session_id").alias("visitors"),
        count_distinct("visit_id").alias("visits"),
        count_if(col("views") == 1).alias("bounces"),
        F.sum(elapsed_seconds("min_time", "max_time")).alias("totaltime"),
    )


def measure(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five measures per key. A visit with one row for a key is a bounce for that key."""
    return measure_spans(build_visit_spans(df, keys), keys)


def measure_stacked(
    df: DataFrame,
    stack: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    fanout: int = 1,
) -> DataFrame:
    """Compute ``measure(stack(df), keys)``, where ``stack`` emits up to ``fanout`` rows per row.

    Rows are first repartitioned by visitor, except for visitors too large for a single task. They
    are stacked and aggregated within each partition, so only counts are shuffled for the expanded
    keys, not IDs.
    """

    def aggregate_per_visitor(subset: DataFrame, _: ScanStrategy) -> DataFrame:
        totals = (
            build_visit_spans(stack(subset), keys)
            .groupBy(*keys, "session_id")
            .agg(
                F.sum("views").alias("pageviews"),
                lit(1).alias("visitors"),
                count("*").alias("visits"),
                count_if(col("views") == 1).alias("bounces"),
                F.sum(elapsed_seconds("min_time", "max_time")).alias("totaltime"),
            )
        )
        return totals.drop("session_id")

    visit_keys = [*SITE_KEY, "visit_id"]
    visitor_hash = xxhash64("session_id")
    shared_visits = (
        df.groupBy(*visit_keys)
        .agg((F.min(visitor_hash) < F.max(visitor_hash)).alias("_is"))
        .where("_is")
    )
    visitor_groups, no_shared_visits = run_concurrently(
        df.sparkSession,
        [lambda: SkewAwareGroups(df, SESSION_KEY, fanout), shared_visits.isEmpty],
    )
    partial_totals = [visitor_groups.apply(df, aggregate_per_visitor, multiplies=True)]
    if not no_shared_visits:
        # Correct the overcount: a visit ID shared by several visitors was counted once per visitor.
        spans = build_visit_spans(stack(semi_join(df, shared_visits, visit_keys)), keys)
        correction = count_distinct("visit_id") - count("*")
        partial_totals.append(spans.groupBy(*keys).agg(correction.alias("visits")))
    return add_up(union_all(partial_totals), MEASURES)


def audience_sort_order(*tie_breakers: str) -> list[Column | str]:
    """Return the default sort order: visitors and visits descending, then ``tie_breakers``."""
    return [desc("visitors"), desc("visits"), *tie_breakers]
