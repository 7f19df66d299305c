"""Summary traffic metrics per website, by segment and period over period."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from hitloom.functions.events import is_event_type, is_view
from hitloom.functions.times import MINUTE, local_date, to_micros, time_bucket
from hitloom.model import SITE_KEY, VISIT_KEY, EventType
from hitloom.operators.scope import DEFAULT_SCOPE, Comparison, Scope, Segment
from hitloom.plans.measures import MEASURES, VIEW_COLUMNS, measure, measure_spans
from hitloom.plans.ranking import percentage
from hitloom.plans.reshape import stack, union_all

PERIODS = ["current", "previous"]


def website_stats(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, unit: str | None = None
) -> DataFrame:
    """Compute ``MEASURES`` per website with views, and per local ``bucket`` if ``unit`` is set."""
    views = scope.select(events).where(is_view())
    if unit:
        views = views.withColumn(
            "bucket", time_bucket("created_at", unit, scope.time_zone)
        )
    return _adjust_bounces(
        measure(views, [*SITE_KEY, "bucket"] if unit else SITE_KEY), scope
    )


def compare_periods(
    report: Callable[[Scope], DataFrame], scope: Scope, comparison: Comparison = "prev"
) -> DataFrame:
    """Union the results of ``report`` for the current and previous periods, adding ``period``."""
    periods = zip(PERIODS, (scope, scope.earlier(comparison)), strict=True)
    return union_all(
        report(period).withColumn("period", lit(name)) for name, period in periods
    )


def fill_missing_periods(counts: DataFrame) -> DataFrame:
    """Zero-fill missing periods in per-website counts produced by :func:`compare_periods`."""
    count_columns = [
        name for name in counts.columns if name not in (*SITE_KEY, "period")
    ]
    is_original_period = col("period") == col("own")
    exploded = counts.withColumns(
        {"own": col("period"), "period": explode(lit(PERIODS))}
    )
    totals = [
        F.sum(when(is_original_period, col(name)).otherwise(0)).alias(name)
        for name in count_columns
    ]
    return exploded.groupBy(*SITE_KEY, "period").agg(*totals).select(*counts.columns)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, reporting any change from zero as 100."""
    change_from_zero = when(current == 0, 0.0).otherwise(100.0)
    return when(previous == 0, change_from_zero).otherwise(
        percentage(current - previous, previous)
    )


def build_overview(
    events: DataFrame, sources: DataFrame, scope: Scope, comparison: Comparison = "prev"
) -> DataFrame:
    """Compute measures and rates per non-deleted source for the current and previous periods.

    If a source was reset, its current period starts no earlier than the reset, which also shortens
    its previous period. Measures are zero-filled for sources without views.
    """
    keys = [*SITE_KEY, "period"]
    periods = get_source_periods(sources, scope, comparison)
    extended_scope = replace(scope, start=scope.earlier(comparison).start)
    views = extended_scope.select(events).where(is_view()).select(*VIEW_COLUMNS)
    in_period = col("created_at").between(col("span.start"), col("span.end"))
    period_views = views.join(periods, list(SITE_KEY)).where(in_period)
    metrics = _adjust_bounces(measure(period_views, keys), scope)

    pageviews = col("pageviews")
    previous = lead(pageviews).over(Window.partitionBy(*SITE_KEY).orderBy("period"))
    return (
        periods.select(*keys)
        .join(metrics, keys, "left")
        .fillna(0, subset=list(MEASURES))
        .withColumns(
            {
                "bounce_rate": percentage(least("bounces", "visits"), "visits"),
                "mean_duration": try_divide("totaltime", "visits"),
                "pageviews_change": percent_change(pageviews, previous),
            }
        )
    )


def segment_stats(
    events: DataFrame, segments: Mapping[str, Segment], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute ``MEASURES`` per website and saved segment.

    A single per-visit aggregation computes every segment's span and the visit's page view count, so
    any number of segments, with or without bounces, requires one scan and no join.
    """

    def build_span(segment: Segment) -> Column:
        matched_at = when(scope.condition() & segment.condition(), col("created_at"))
        in_segment = count(matched_at) > 0
        if segment.exclude_bounces:
            in_segment &= count_if(is_event_type(EventType.PAGE_VIEW)) > 1
        agg_fns = {"views": count, "min_time": F.min, "max_time": F.max}
        return when(
            in_segment,
            struct(*[fn(matched_at).alias(name) for name, fn in agg_fns.items()]),
        )

    columns = {name: f"span_{index}" for index, name in enumerate(segments)}
    visits = (
        scope.audience(events)
        .where(is_view())
        .groupBy(*VISIT_KEY)
        .agg(
            *[
                build_span(segment).alias(columns[name])
                for name, segment in segments.items()
            ]
        )
    )
    spans = stack(
        visits,
        VISIT_KEY,
        {name: col(c) for name, c in columns.items()},
        "segment",
        "span",
    )
    spans = spans.where(col("span").isNotNull()).select(*VISIT_KEY, "segment", "span.*")
    excludes_bounces = col("segment").isin(
        [name for name, s in segments.items() if s.exclude_bounces]
    )
    bounces = when(excludes_bounces, 0).otherwise(col("bounces"))
    metrics = measure_spans(spans, [*SITE_KEY, "segment"]).withColumn(
        "bounces", bounces
    )
    return _adjust_bounces(metrics, scope)


def get_source_periods(
    sources: DataFrame, scope: Scope, comparison: Comparison
) -> DataFrame:
    """Return two rows per non-deleted source, each with a ``period`` and its start/end ``span``."""
    start = greatest(lit(scope.edges[0]), "reset_at")
    end = lit(scope.edges[1])

    def shift_to_previous(bound: Column) -> Column:
        if comparison == "yoy":
            day = local_date(bound)
            shift_micros = datediff(day, add_months(day, -12)) * to_micros(
                timedelta(days=1)
            )
        else:
            duration_micros = unix_micros(end) - unix_micros(start)
            shift_micros = duration_micros - duration_micros % to_micros(MINUTE)
        return timestamp_micros(unix_micros(bound) - shift_micros)

    spans = {
        "current": struct(start.alias("start"), end.alias("end")),
        "previous": struct(
            shift_to_previous(start).alias("start"), shift_to_previous(end).alias("end")
        ),
    }
    active_sources = sources.where(isnull("deleted_at")).withColumnRenamed(
        "source_id", "website_id"
    )
    return stack(scope.on_sites(active_sources), SITE_KEY, spans, "period", "span")


def _adjust_bounces(metrics: DataFrame, scope: Scope) -> DataFrame:
    """Set bounces to 0 if the scope excludes them, even when filters reduce a visit to one view."""
    if scope.segment.exclude_bounces:
        return metrics.withColumn("bounces", lit(0).cast("long"))
    return metrics
