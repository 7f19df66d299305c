"""Predefined visitor reports over a folder of tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.model import SESSION_KEY
from hitloom.operators import defaults
from hitloom.operators.revenue.reports import BUYER_SEARCH_COLUMNS, buyer_profiles
from hitloom.operators.scope import DEFAULT_SCOPE, Comparison, Scope
from hitloom.operators.traffic.overview import compare_periods, fill_missing_periods
from hitloom.operators.visitors import drilldown, profiles, visits
from hitloom.plans.ranking import FIRST_PAGE, Pages
from hitloom.sources.tables import Tables


def visitor_profiles(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one profile per visitor with latest attributes, activity totals and time spent."""
    return profiles.visitor_profiles(Tables(spark, folder).events, scope)


def visitor_search_page(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    search: str = "mobile",
    pages: Pages = FIRST_PAGE,
) -> DataFrame:
    """Return visitors whose latest attributes match ``search``, paginated per website."""
    return profiles.list_visitors(
        visitor_profiles(spark, folder, scope=scope), search, pages
    )


def visitor_overview(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = defaults.LAST_TWO_WEEKS_SCOPE,
    comparison: Comparison = "prev",
) -> DataFrame:
    """Compare each website's audience totals, including countries, with an earlier period."""
    report = partial(profiles.visitor_stats, Tables(spark, folder).events)
    return fill_missing_periods(compare_periods(report, scope, comparison))


def visitor_activity(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each visitor's latest 500 actions, flagging those that have properties."""
    tables = Tables(spark, folder)
    return profiles.visitor_activity(tables.events, tables.event_data, scope)


def visitor_drilldown(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    currency: str = "USD",
    search: str | None = "or",
    pages: Pages | None = None,
    page_size: int = FIRST_PAGE.size,
) -> DataFrame:
    """Return the actions, properties and recordings of paying visitors who match ``search``.

    All pages of ``page_size`` matches are returned unless ``pages`` selects a subset. If the scope
    specifies session, visit or event IDs, those are looked up instead, including for non-paying
    visitors.
    """
    tables = Tables(spark, folder)
    if any(ids is not None for ids in (scope.sessions, scope.visits, scope.events)):
        by_visitor = scope.select(tables.events).groupBy(*SESSION_KEY)
        visitors = by_visitor.agg(F.max("created_at").alias("last_at"))
    else:
        visitors = buyer_profiles(tables.events, tables.event_data, currency, scope)
        visitors = (
            visitors.where(
                profiles.matches_visitor_search(search, BUYER_SEARCH_COLUMNS)
            )
            if search
            else visitors
        )
    return drilldown.get_visitor_items(
        drilldown.rank_visitors(visitors, page_size, pages), tables, scope
    )


def visits_by_gap(
    spark: SparkSession, folder: str, *, gap: timedelta = visits.VISIT_TIMEOUT
) -> DataFrame:
    """Assign events to visits using an inactivity timeout (30 minutes by default)."""
    return visits.sessionize_by_gap(Tables(spark, folder).events, gap).drop(
        "created_at"
    )


def visits_by_token(
    spark: SparkSession, folder: str, *, lifetime: timedelta = visits.VISIT_TIMEOUT
) -> DataFrame:
    """Assign events to visits using a token (30 minutes by default) not refreshed by activity."""
    return visits.sessionize_by_token(Tables(spark, folder).events, lifetime).drop(
        "created_at"
    )
