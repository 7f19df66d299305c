"""Predefined traffic reports that read from a folder of tables."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hitloom.model import SITE_KEY, VISITOR_COLUMNS
from hitloom.operators import defaults
from hitloom.operators.scope import (
    DEFAULT_SCOPE,
    Action,
    Cohort,
    Comparison,
    Filter,
    Scope,
    Segment,
)
from hitloom.operators.traffic import (
    channels,
    overview,
    rankings,
    realtime,
    series,
    usage,
)
from hitloom.operators.traffic.comparison import compare_buckets
from hitloom.plans.reshape import union_all
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

LIVE_FEED = Table("realtime_feed", order=("website_id", "rank"))

PAGE_DIMENSIONS = ("path", "fullPath", "title", "query", "referrer", "hostname", "tag")
VISITOR_DIMENSIONS = (*VISITOR_COLUMNS, "distinct_id")
SEGMENTS = {
    "mobile_shoppers": Segment(
        (
            Filter("device", "eq", ("mobile", "tablet")),
            Filter("path", "re", "^/(store|basket)"),
            Filter("country", "neq", "US"),
        )
    ),
    "campaigns": Segment(
        (
            Filter("referrer", "c", "findle"),
            Filter("utm_medium", "c", "mail"),
            Filter("utm_campaign", "c", "_spring"),
        ),
        match="any",
    ),
    "engaged": Segment((Filter("path", "dnc", "member"),), exclude_bounces=True),
}
MARCH_SIGNUP_SCOPE = Scope(
    cohort=Cohort(
        Action("path", "/join"),
        Segment(
            (Filter("device", "eq", "mobile"), Filter("country", "neq", "US")),
            match="any",
        ),
        start=datetime(2026, 3, 1, tzinfo=UTC),
        end=datetime(2026, 3, 15, 23, 59, 59, 999_000, tzinfo=UTC),
    )
)


def website_overview(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
) -> DataFrame:
    """Compare each source's summary metrics with the previous period (prev) or year (yoy)."""
    tables = Tables(spark, folder)
    return overview.build_overview(tables.events, tables.sources, scope, comparison)


def segment_stats(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    segments: Mapping[str, Segment] = SEGMENTS,
) -> DataFrame:
    """Compute traffic per saved segment (by default mobile shoppers, campaigns, engaged visits)."""
    return overview.segment_stats(Tables(spark, folder).events, segments, scope)


def cohort_stats(
    spark: SparkSession, folder: str, *, scope: Scope = MARCH_SIGNUP_SCOPE
) -> DataFrame:
    """Compute a cohort's monthly traffic (by default sign-up page visitors from March 1 to 15)."""
    monthly_stats = overview.website_stats(
        Tables(spark, folder).events, scope, unit="month"
    )
    return monthly_stats.withColumnRenamed("bucket", "month_start")


def traffic_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.FULL_RANGE_SCOPE,
    units: Sequence[str] = ("day", "month"),
) -> DataFrame:
    """Count views and visitors per local time bucket of each unit, with nulls for empty buckets."""
    events = Tables(spark, folder).events
    return union_all(
        series.filled_traffic_series(events, scope, unit).select(
            *SITE_KEY, lit(unit).alias("unit"), "bucket", "views", "visitors"
        )
        for unit in units
    )


def traffic_chart(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
    unit: str | None = None,
    segment: Segment | None = None,
) -> DataFrame:
    """Return time series of views and visitors for the current and previous periods.

    ``unit`` defaults to a granularity that suits the time range and is coarsened if too fine. A
    saved ``segment`` overrides the scope's filters on the same dimensions.
    """
    events, unit = Tables(spark, folder).events, scope.chart_unit(unit)
    period_series = overview.compare_periods(
        lambda period: series.filled_traffic_series(events, period, unit),
        scope.with_segment(segment) if segment else scope,
        comparison,
    )
    return period_series.withColumn("unit", lit(unit))


def period_comparison(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
    unit: str = "day",
    segment: Segment | None = None,
) -> DataFrame:
    """Compare each source's traffic and revenue with the previous period, per bucket and in total.

    A ``unit`` that is too fine for the time range is coarsened. A saved ``segment`` applies to both
    periods and overrides the scope's filters on the same dimensions.
    """
    tables = Tables(spark, folder)
    scope = scope.with_segment(segment) if segment else scope
    inputs = tables.events, tables.event_data, tables.sources
    return compare_buckets(*inputs, scope, comparison, scope.chart_unit(unit))


def weekly_traffic(
    spark: SparkSession, folder: str, *, scope: Scope = defaults.LOCAL_SCOPE
) -> DataFrame:
    """Count visitors by local weekday and hour to show each website's peak times."""
    return series.weekly_traffic(Tables(spark, folder).events, scope)


def approx_unique_visitors(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate daily, monthly and total visitors and visits with sketches, for very large sites."""
    return series.estimate_audience(Tables(spark, folder).events, scope)


def page_metrics(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    dimensions: Sequence[str] = PAGE_DIMENSIONS,
) -> DataFrame:
    """Return the top pages, titles, query strings, referrers, hosts and tags by visitor count."""
    return rankings.page_metrics(Tables(spark, folder).events, dimensions, scope)


def visitor_metrics(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    dimensions: Sequence[str] = VISITOR_DIMENSIONS,
) -> DataFrame:
    """Rank browsers, operating systems, devices, screens, languages, locations and known users."""
    return rankings.visitor_metrics(Tables(spark, folder).events, dimensions, scope)


def entry_exit_pages(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top entry and exit pages."""
    return rankings.entry_exit_pages(Tables(spark, folder).events, scope)


def breakdown_report(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    dimensions: Sequence[str] = ("url_path", "country", "device"),
) -> DataFrame:
    """Compute traffic for the top dimension combinations (by default page, country and device)."""
    return rankings.compute_breakdown(Tables(spark, folder).events, dimensions, scope)


def utm_report(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count page views per UTM source, medium, campaign, content and term."""
    return rankings.utm_report(Tables(spark, folder).events, scope)


def dimension_value_search(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    dimensions: Sequence[str] = ("url_path", "page_title", "referrer_domain", "city"),
    terms: Sequence[str] = ("plan", "findle", "store/", "bürg", "100%"),
) -> DataFrame:
    """Return the ten most frequent values containing any search term, as filter suggestions."""
    return rankings.suggest_values(
        Tables(spark, folder).events, dimensions, terms, scope
    )


def query_param_metrics(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return query string parameters and their values, weighted by visitor count."""
    return rankings.query_parameters(Tables(spark, folder).events, scope)


def channel_metrics(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute traffic per marketing channel."""
    tables = Tables(spark, folder)
    return channels.channel_metrics(tables.events, tables.rules, scope)


def referrer_groups(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute traffic per referrer group."""
    tables = Tables(spark, folder)
    return channels.referrer_groups(tables.events, tables.rules, scope)


def realtime_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Write each website's live feed as of ``now`` and return a summary of the last 30 minutes."""
    events = Tables(spark, folder).events
    store = TableStore(spark, output)
    store.commit(replace={LIVE_FEED: realtime.build_live_feed(events, now, scope)})
    return realtime.build_live_summary(events, store.read(LIVE_FEED), now, scope)


def website_usage(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute row counts, the date range and distinct counts per website."""
    tables = Tables(spark, folder)
    return usage.website_usage(tables.events, tables.event_data, scope)
