"""Aggregate stored samples into click and scroll heatmaps."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from hitloom.functions.numbers import clamp, floor_div
from hitloom.functions.text import all_of, any_of
from hitloom.model import SITE_KEY, VISIT_KEY, SampleType
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.joins import skew_safe_join, semi_join
from hitloom.plans.ranking import first_per_group, top_k
from hitloom.sources.schemas import Table

PAGE_KEY = ("website_id", "url_path")
POSITION_COLUMNS = ("x", "y", "page_x", "page_y")
SIZE_COLUMNS = ("page_w", "page_h", "viewport_w", "viewport_h")

SCROLL_DEPTHS = Table("heatmap_scroll_depth", order=PAGE_KEY)

# The screen widths, in pixels, at which heatmaps are rendered.
STANDARD_WIDTHS = (320, 375, 425, 768, 1024, 1440, 1920)
_SCROLL_BUCKET_PCT = 10
_MODES = {
    "click": (SampleType.CLICK, POSITION_COLUMNS),
    "scroll": (SampleType.SCROLL, ("scroll_pct",)),
}


def select_samples(
    samples: DataFrame, events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter samples by scope. Path filters apply directly; others select visits via ``events``."""
    path_filters = tuple(f for f in scope.segment.filters if f.column == "url_path")
    visit_filters = tuple(f for f in scope.segment.filters if f not in path_filters)
    visit_scope = replace(scope, segment=replace(scope.segment, filters=visit_filters))
    filtered = scope.in_range(samples).where(
        replace(scope.segment, filters=path_filters).condition()
    )
    return (
        semi_join(filtered, visit_scope.select(events), VISIT_KEY)
        if visit_scope.is_filtered
        else filtered
    )


def rank_pages(
    samples: DataFrame, modes: Sequence[str] = tuple(_MODES), limit: int = 100
) -> DataFrame:
    """Rank pages by the number of visits with a sample, per ``mode`` (click or scroll)."""
    mode_key = [*SITE_KEY, "mode"]
    pages = (
        _filter_valid_samples(samples, *modes)
        .groupBy(*mode_key, "url_path")
        .agg(*_count_aggregates())
    )
    ranked = top_k(
        pages, mode_key, [desc("visits"), desc("samples"), "url_path"], limit
    )
    return ranked.select(*mode_key, "url_path", "rank", "samples", "visits")


def dominant_viewports(samples: DataFrame) -> DataFrame:
    """Return each page's top viewport by clicks or scrolling visits, with its maximum page size."""
    page_mode_key = [*SITE_KEY, "mode", "url_path"]
    viewport_columns = ["viewport_w", "viewport_h"]
    viewports = (
        _filter_valid_samples(samples, *_MODES)
        .groupBy(*page_mode_key, *viewport_columns)
        .agg(
            *_count_aggregates(),
            F.max("page_w").alias("page_w"),
            F.max("page_h").alias("page_h"),
        )
    )
    frequency = when(col("mode") == "click", col("samples")).otherwise(col("visits"))
    return first_per_group(
        viewports, page_mode_key, [frequency.desc(), *viewport_columns]
    ).drop("samples", "visits")


def click_points(samples: DataFrame, limit: int = 5000) -> DataFrame:
    """Return each page's most clicked combinations of exact position and screen geometry."""
    geometry_columns = (*POSITION_COLUMNS, *SIZE_COLUMNS)
    clicks = _filter_valid_samples(samples, "click")
    points = clicks.groupBy(*PAGE_KEY, *geometry_columns).agg(
        count("*").alias("click_count")
    )
    ranked = top_k(points, PAGE_KEY, [desc("click_count"), *geometry_columns], limit)
    return ranked.select(*PAGE_KEY, "rank", *geometry_columns, "click_count")


def normalized_clicks(samples: DataFrame) -> DataFrame:
    """Rescale clicks to the nearest standard ``width`` and count them per normalized position."""
    page_width_key = [*PAGE_KEY, "width"]
    clicks = _filter_valid_samples(samples, "click").withColumn(
        "width", _nearest_standard_width()
    )
    viewport_width = greatest("viewport_w", lit(1)).cast("long")

    def rescale(name: str) -> Column:
        # Round half up with integer arithmetic; floating point can misround exact halves.
        return floor_div(
            col(name).cast("long") * col("width") * 2 + viewport_width,
            viewport_width * 2,
        )

    points = clicks.groupBy(
        *page_width_key,
        rescale("page_x").alias("norm_x"),
        rescale("page_y").alias("norm_y"),
    ).agg(count("*").alias("click_count"))
    width_stats = clicks.groupBy(*page_width_key).agg(
        count("*").alias("width_clicks"),
        F.min("viewport_w").alias("min_viewport_w"),
        F.max("viewport_w").alias("max_viewport_w"),
    )
    return skew_safe_join(points, width_stats, page_width_key)


def scroll_depths(samples: DataFrame) -> DataFrame:
    """Count visits by page, deepest 10% scroll band and the visit's modal page and screen size."""
    depth = (
        floor_div(clamp(F.max("scroll_pct"), 0, 100), _SCROLL_BUCKET_PCT)
        * _SCROLL_BUCKET_PCT
    )
    return (
        _filter_valid_samples(samples, "scroll")
        .groupBy(*PAGE_KEY, "visit_id")
        .agg(
            depth.cast("int").alias("depth"),
            *[F.mode(name, deterministic=True).alias(name) for name in SIZE_COLUMNS],
        )
        .groupBy(*PAGE_KEY, "depth", *SIZE_COLUMNS)
        .agg(count("*").alias("visits"))
    )


def scroll_reach(depths: DataFrame) -> DataFrame:
    """Count the :func:`scroll_depths` visits that stop in or pass each band, per standard width."""
    page_width_key = [*PAGE_KEY, "width"]
    depth = col("depth")
    band = col("band")
    visits = col("visits")
    bands = sequence(
        lit(0), least(depth, lit(100 - _SCROLL_BUCKET_PCT)), lit(_SCROLL_BUCKET_PCT)
    )
    reach = (
        depths.withColumn("band", explode(bands))
        .groupBy(*PAGE_KEY, _nearest_standard_width().alias("width"), band)
        .agg(
            F.sum(when(depth == band, visits).otherwise(0)).alias("stopped"),
            F.sum(when(depth > band, visits).otherwise(0)).alias("passed"),
        )
    )
    # Every visit reaches the first band, so the maximum across bands equals the total visit count.
    total_visits = F.max(col("stopped") + col("passed")).over(
        Window.partitionBy(*page_width_key)
    )
    band_counts = reach.select(
        *page_width_key, band, total_visits.alias("visits"), "stopped", "passed"
    )
    return band_counts.withColumn("ratio", col("passed") / visits)


def _filter_valid_samples(samples: DataFrame, *modes: str) -> DataFrame:
    """Keep samples of the given modes whose geometry columns are all non-null, and add ``mode``."""

    def is_complete(mode: str) -> Column:
        sample_type, required_columns = _MODES[mode]
        return (col("event_type") == sample_type) & all_of(
            map(isnotnull, required_columns)
        )

    conditions = {mode: is_complete(mode) for mode in modes}
    mode = coalesce(*[when(condition, name) for name, condition in conditions.items()])
    samples_with_size = samples.where(all_of(map(isnotnull, SIZE_COLUMNS)))
    return samples_with_size.where(any_of(conditions.values())).withColumn("mode", mode)


def _count_aggregates() -> list[Column]:
    return [count("*").alias("samples"), count_distinct("visit_id").alias("visits")]


def _nearest_standard_width() -> Column:
    """Return the standard width nearest to the viewport width, preferring the narrower on a tie."""
    viewport_width = col("viewport_w")
    cases = [
        when(viewport_width <= (a + b) // 2, a) for a, b in pairwise(STANDARD_WIDTHS)
    ]
    return coalesce(*cases, lit(STANDARD_WIDTHS[-1]))
