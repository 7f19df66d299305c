"""Predefined heatmap reports that read from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators.heatmaps import reports
from hitloom.operators.heatmaps.from_recordings import extract_samples_from_recordings
from hitloom.operators.scope import DEFAULT_SCOPE, Filter, Scope
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

MOBILE_PUBLIC_PAGES_SCOPE = DEFAULT_SCOPE.where(
    Filter("path", "dnc", "member"), Filter("device", "eq", "mobile")
)


def heatmap_pages(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pages with the most heatmap data, each with its dominant viewport for display."""
    samples = _samples(spark, folder, scope)
    viewports = reports.dominant_viewports(samples)
    return reports.rank_pages(samples).join(
        viewports, ["website_id", "mode", "url_path"]
    )


def segment_heatmap_pages(
    spark: SparkSession, folder: str, *, scope: Scope = MOBILE_PUBLIC_PAGES_SCOPE
) -> DataFrame:
    """Return a segment's most clicked pages, using the event table to select its visits."""
    pages = reports.rank_pages(_samples(spark, folder, scope), modes=["click"])
    return pages.drop("mode").withColumnRenamed("samples", "click_count")


def heatmap_click_points(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    path: str | None = None,
) -> DataFrame:
    """Count clicks per page, exact position and screen geometry, optionally for one ``path``."""
    return reports.click_points(_samples(spark, folder, scope, path))


def heatmap_normalized_clicks(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    path: str | None = None,
) -> DataFrame:
    """Count clicks from all screen sizes, normalized to the seven standard widths."""
    return reports.normalized_clicks(_samples(spark, folder, scope, path))


def heatmap_scroll_reach(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    path: str | None = None,
) -> DataFrame:
    """Write visit counts per page and scroll depth, and return scroll reach per 10% band."""
    samples = _samples(spark, folder, scope, path)
    store = TableStore(spark, output)
    store.commit(replace={reports.SCROLL_DEPTHS: reports.scroll_depths(samples)})
    return reports.scroll_reach(store.read(reports.SCROLL_DEPTHS))


def heatmap_from_replay(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract click and scroll samples from session recordings."""
    return extract_samples_from_recordings(
        scope.on_sites(Tables(spark, folder).replays)
    )


def _samples(
    spark: SparkSession, folder: str, scope: Scope, path: str | None = None
) -> DataFrame:
    tables = Tables(spark, folder)
    samples = reports.select_samples(tables.heatmap_events, tables.events, scope)
    return samples if path is None else samples.where(samples.url_path == path)
