"""Predefined custom event reports that read from a folder of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import defaults
from hitloom.operators.events import log, metrics
from hitloom.operators.scope import DEFAULT_SCOPE, Comparison, Scope
from hitloom.operators.traffic.overview import compare_periods, fill_missing_periods
from hitloom.plans.ranking import FIRST_PAGE, Pages
from hitloom.sources.tables import Tables

THREE_PAGES = Pages(count=3)


def event_metrics(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each website's top custom events, with occurrences and visit metrics."""
    return metrics.event_metrics(Tables(spark, folder).events, scope)


def event_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.MOBILE_SCOPE,
    names: int = 50,
) -> DataFrame:
    """Return daily counts of each website's top custom events, by default on mobile devices."""
    series = metrics.event_series(Tables(spark, folder).events, scope, "day", names)
    return series.withColumnRenamed("bucket", "local_date")


def event_overview(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
) -> DataFrame:
    """Return custom event totals per website for the current and comparison periods."""
    report = partial(metrics.event_stats, Tables(spark, folder).events)
    return fill_missing_periods(compare_periods(report, scope, comparison))


def event_log_page(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    search: str = "or",
    pages: Pages = THREE_PAGES,
) -> DataFrame:
    """Search each website's activity log and return paginated results with a capped total."""
    tables = Tables(spark, folder)
    return log.event_log(tables.events, tables.event_data, scope, search, pages)


def event_property_records(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    pages: Pages = FIRST_PAGE,
) -> DataFrame:
    """Paginate each website's latest events that have properties, including those properties."""
    tables = Tables(spark, folder)
    return log.property_records(tables.events, tables.event_data, scope, pages)
