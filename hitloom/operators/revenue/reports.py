"""Revenue reports by currency, time, location, source and buyer.

``sales`` is either the event properties table, from which orders are extracted, or the stored
revenue table. With the latter, events are read only when a report needs their columns.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from hitloom.functions.text import or_empty
from hitloom.functions.times import time_bucket
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY
from hitloom.operators.revenue.orders import (
    extract_payments,
    filter_strict_orders,
    join_payments,
)
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.traffic.channels import CHANNEL_INPUTS, with_channel
from hitloom.operators.visitors.profiles import visitor_profiles
from hitloom.plans.joins import skew_safe_join, semi_join
from hitloom.plans.ranking import first_per_group
from hitloom.plans.reshape import stack
from hitloom.plans.rules import RuleMatcher
from hitloom.plans.series import fill_series
from hitloom.session import materialize

BUYER_SEARCH_COLUMNS = ("city", "browser", "os", "device")
"""Columns matched by the buyer search."""

_SITE_CURRENCY_KEYS = (*SITE_KEY, "currency")


def revenue_stats(
    events: DataFrame, sales: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate revenue, orders and buyers per currency. The visitor count ignores filters."""
    revenue = col("revenue").cast("double")
    visitor_counts = (
        scope.in_range(events)
        .groupBy(*SITE_KEY)
        .agg(count_distinct("session_id").alias("visitors"))
    )
    return (
        _select_orders(events, sales, scope)
        .groupBy(*_SITE_CURRENCY_KEYS)
        .agg(*_revenue_aggregates(), count_distinct("session_id").alias("buyers"))
        .withColumn("average_order", revenue / col("orders"))
        .join(visitor_counts, list(SITE_KEY))
        .withColumn("revenue_per_visitor", revenue / col("visitors"))
    )


def revenue_series(
    events: DataFrame,
    sales: DataFrame,
    currency: str,
    scope: Scope,
    now: datetime,
    unit: str = "day",
) -> DataFrame:
    """Return revenue and orders per event name for every ``bucket`` in the range.

    ``cumulative`` is the website's running total across event names; null in buckets after ``now``.
    """
    first_bucket, last_bucket, current_bucket = (
        time_bucket(lit(t), unit, scope.time_zone) for t in (*scope.edges, now)
    )
    totals = materialize(
        _select_orders(events, sales, scope, currency)
        .groupBy(
            *SITE_KEY,
            or_empty("event_name").alias("event_name"),
            time_bucket("created_at", unit, scope.time_zone).alias("bucket"),
        )
        .agg(*_revenue_aggregates())
    )
    by_name = fill_series(
        totals, [*SITE_KEY, "event_name"], "bucket", unit, first_bucket, last_bucket
    )
    by_site = fill_series(
        totals.groupBy(*SITE_KEY, "bucket").agg(_total()),
        SITE_KEY,
        "bucket",
        unit,
        first_bucket,
        last_bucket,
    )
    running_total = F.sum(zeroifnull("revenue")).over(
        Window.partitionBy(*SITE_KEY).orderBy("bucket")
    )
    cumulative_by_site = by_site.select(
        *SITE_KEY,
        "bucket",
        when(col("bucket") <= current_bucket, running_total).alias("cumulative"),
    )
    return (
        by_name.fillna(0, subset=["revenue", "orders"])
        .join(cumulative_by_site, [*SITE_KEY, "bucket"])
        .select(*by_name.columns, "cumulative")
    )


def revenue_by_geo(
    events: DataFrame, sales: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate revenue and orders per currency at both the country and the region ``level``."""
    orders = _select_orders(events, sales, scope, whole=True).withColumn(
        "country", or_empty("country")
    )
    region_by_level = {"country": lit(""), "region": or_empty("region")}
    unpivoted = stack(
        orders,
        [*_SITE_CURRENCY_KEYS, "country", "revenue"],
        region_by_level,
        "level",
        "region",
    )
    return unpivoted.groupBy(*_SITE_CURRENCY_KEYS, "level", "country", "region").agg(
        *_revenue_aggregates()
    )


def revenue_by_source(
    events: DataFrame,
    sales: DataFrame,
    rules: RuleMatcher,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Attribute each buyer's revenue to the referrer and channel of their first event in range."""
    buyer_revenue = (
        _select_orders(events, sales, scope)
        .groupBy(*SESSION_KEY, "currency")
        .agg(_total())
    )
    buyer_revenue = materialize(buyer_revenue)
    touches = scope.in_range(events).select(*SESSION_KEY, *EVENT_ORDER, *CHANNEL_INPUTS)
    touches = semi_join(touches, buyer_revenue, SESSION_KEY)
    first_touches = skew_safe_join(
        buyer_revenue, first_per_group(touches, SESSION_KEY, EVENT_ORDER), SESSION_KEY
    )
    sources = {
        "referrer": or_empty("referrer_domain"),
        "channel": coalesce("channel", lit("Unknown")),
    }
    return (
        stack(
            with_channel(first_touches, rules),
            [*_SITE_CURRENCY_KEYS, "revenue"],
            sources,
        )
        .groupBy(*_SITE_CURRENCY_KEYS, "dimension", "value")
        .agg(_total(), count("*").alias("buyers"))
    )


def buyer_profiles(
    events: DataFrame, sales: DataFrame, currency: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the profile and total ``revenue`` of each visitor who paid in ``currency``."""
    buyer_revenue = (
        _select_orders(events, sales, scope, currency)
        .groupBy(*SESSION_KEY)
        .agg(_total())
    )
    attributes = (
        "distinct_id",
        "browser",
        "os",
        "device",
        "country",
        "city",
        "revenue",
    )
    buyer_revenue = materialize(buyer_revenue)
    buyer_events = scope.select(events).join(buyer_revenue, list(SESSION_KEY))
    return visitor_profiles(buyer_events, attributes=attributes)


def _select_orders(
    events: DataFrame,
    sales: DataFrame,
    scope: Scope,
    currency: str | None = None,
    whole: bool = False,
) -> DataFrame:
    """Return the orders in scope. Set ``whole`` to ensure that all event columns are included.

    An order uses its event's timestamp, which may differ from the timestamps of its properties.
    """
    is_stored = "revenue" in sales.columns
    payments = (
        filter_strict_orders(scope.in_range(sales))
        if is_stored
        else extract_payments(scope.on_sites(sales))
    )
    payments = (
        payments.where(col("currency") == currency.upper()) if currency else payments
    )
    if is_stored and not whole and not scope.is_filtered:
        return payments
    return join_payments(scope.select(events), payments)


def _total() -> Column:
    return F.sum("revenue").cast("decimal(38,4)").alias("revenue")


def _revenue_aggregates() -> list[Column]:
    return [_total(), count("*").alias("orders")]
