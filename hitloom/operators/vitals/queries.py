"""Predefined web vitals reports over a folder of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import defaults
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.vitals import page_loads, percentiles
from hitloom.sources.tables import Tables


def vitals_summary(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return exact percentiles and a rating for each of the five web vitals per website."""
    return percentiles.vitals_summary(Tables(spark, folder).events, scope)


def vitals_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LOCAL_SCOPE,
    metric: str = "lcp",
) -> DataFrame:
    """Return daily percentiles of one vital, by default Largest Contentful Paint (LCP)."""
    series = percentiles.vitals_series(Tables(spark, folder).events, metric, scope)
    return series.withColumnRenamed("bucket", "local_date")


def vitals_by_dimension(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    metric: str = "lcp",
    dimensions: Sequence[str] = ("path", "title", "device", "browser"),
) -> DataFrame:
    """Return the slowest pages, titles, devices and browsers per website."""
    return percentiles.vitals_by_dimension(
        Tables(spark, folder).events, metric, dimensions, scope
    )


def approx_vitals_percentiles(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate percentiles of each vital, shuffling one sketch per task and website."""
    return percentiles.estimate_vitals(Tables(spark, folder).events, scope)


def layout_shift_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return Cumulative Layout Shift (CLS) per page load, from its worst burst of raw shifts."""
    return page_loads.layout_shift_scores(Tables(spark, folder).perf_entries)


def interaction_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return interaction latency (INP) per page load, roughly the p98 of its raw timings."""
    return page_loads.interaction_latencies(Tables(spark, folder).perf_entries)
