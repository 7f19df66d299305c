"""Entry points for revenue reports that read from a table directory.

By default, orders are extracted from event properties. Set ``stored_orders`` to read the revenue
table instead, once ingest, ``store_event_tables`` or ``backfill_revenue`` has loaded all history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitloom.model import SESSION_KEY
from hitloom.operators import defaults
from hitloom.operators.revenue import reports
from hitloom.operators.scope import (
    DEFAULT_SCOPE,
    Action,
    Cohort,
    Comparison,
    Filter,
    Scope,
)
from hitloom.operators.traffic.overview import compare_periods
from hitloom.operators.visitors.profiles import list_visitors
from hitloom.plans.ranking import FIRST_PAGE, Pages
from hitloom.sources.schemas import REVENUE
from hitloom.sources.tables import Tables

NON_DESKTOP_BASKET_SCOPE = Scope(cohort=Cohort(Action("event", "basket_add"))).where(
    Filter("device", "neq", "desktop")
)

_BUYER_COLUMNS = (
    *(*SESSION_KEY, "revenue", "first_at", "last_at", "visits", "views", "events"),
    *("browser", "device", "country", "city"),
)


def revenue_stats(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    stored_orders: bool = False,
) -> DataFrame:
    """Return revenue, orders, buyers, average order and revenue per visitor by site and currency."""
    return reports.revenue_stats(
        *_load_inputs(Tables(spark, folder), stored_orders), scope
    )


def revenue_comparison(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
    stored_orders: bool = False,
) -> DataFrame:
    """Compare revenue metrics per website and currency with an earlier period."""
    inputs = _load_inputs(Tables(spark, folder), stored_orders)
    return compare_periods(
        lambda period: reports.revenue_stats(*inputs, period), scope, comparison
    )


def cohort_revenue_stats(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = NON_DESKTOP_BASKET_SCOPE,
    stored_orders: bool = False,
) -> DataFrame:
    """Return a cohort's revenue metrics, with revenue per visitor computed over all visitors.

    Defaults to non-desktop orders from visitors who have ever added to a basket.
    """
    stats = revenue_stats(spark, folder, scope=scope, stored_orders=stored_orders)
    return stats.drop("average_order")


def revenue_series(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.FULL_RANGE_SCOPE,
    currency: str = "USD",
    now: datetime = defaults.NOW,
    stored_orders: bool = False,
) -> DataFrame:
    """Return daily revenue per event name, with each website's running total up to today."""
    inputs = _load_inputs(Tables(spark, folder), stored_orders)
    series = reports.revenue_series(*inputs, currency, scope, now)
    return series.withColumnRenamed("bucket", "local_date")


def revenue_by_geo(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    stored_orders: bool = False,
) -> DataFrame:
    """Return revenue by country and by region, per website and currency."""
    return reports.revenue_by_geo(
        *_load_inputs(Tables(spark, folder), stored_orders), scope
    )


def revenue_by_source(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    stored_orders: bool = False,
) -> DataFrame:
    """Return revenue by referrer and marketing channel using first-touch attribution."""
    tables = Tables(spark, folder)
    return reports.revenue_by_source(
        *_load_inputs(tables, stored_orders), tables.rules, scope
    )


def revenue_sessions(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    currency: str = "USD",
    stored_orders: bool = False,
) -> DataFrame:
    """Return buyers with their revenue, activity and latest attributes."""
    inputs = _load_inputs(Tables(spark, folder), stored_orders)
    return reports.buyer_profiles(*inputs, currency, scope).select(*_BUYER_COLUMNS)


def buyer_search_page(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    currency: str = "USD",
    search: str | None = "mobile",
    pages: Pages = FIRST_PAGE,
    stored_orders: bool = False,
) -> DataFrame:
    """Paginate each website's latest buyers whose city, browser, OS or device matches ``search``."""
    inputs = _load_inputs(Tables(spark, folder), stored_orders)
    buyers = reports.buyer_profiles(*inputs, currency, scope)
    paginated = list_visitors(buyers, search, pages, reports.BUYER_SEARCH_COLUMNS)
    return paginated.select(*_BUYER_COLUMNS, "rank", "page", "total", "is_capped")


def _load_inputs(tables: Tables, stored_orders: bool) -> tuple[DataFrame, DataFrame]:
    return tables.events, tables.read(REVENUE) if stored_orders else tables.event_data
