"""Predefined behavior reports that read from a folder of tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.times import HOUR
from hitloom.operators import defaults
from hitloom.operators.behavior import conversions, journeys
from hitloom.operators.behavior.funnels import Step, funnel
from hitloom.operators.behavior.journeys import Variant
from hitloom.operators.behavior.retention import retention
from hitloom.operators.properties.conditions import PropertyFilter
from hitloom.operators.scope import DEFAULT_SCOPE, Action, Filter, Scope
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

CONVERSION_TOTALS = Table("conversion_totals")

SIGN_UP_STEPS = (
    Step("path", "/"),
    Step("path", "/plans"),
    Step("path", "/join"),
    Step("event", "account_created"),
)
PURCHASE_STEPS = (
    Step("path", "/store*"),
    Step("event", "basket_add", (PropertyFilter("quantity", "eq", "1"),)),
    Step("path", "*pay"),
    Step("event", "order_*", (PropertyFilter("tier", "c", "plus"),)),
)
ORDER_PAID = Action("event", "order_paid")
GOALS = (
    Action("path", "/join"),
    Action("path", "/store/*"),
    Action("path", "*plans*"),
    ORDER_PAID,
    Action("event", "*_created"),
)
VARIANTS = {
    "all": Variant(),
    "from_home": Variant(start="/"),
    "to_order": Variant(end="order_paid"),
}
PORTABLE_DEVICE_SCOPE = DEFAULT_SCOPE.where(
    Filter("device", "eq", ("mobile", "laptop"))
)
CAMPAIGN_SCOPE = defaults.LOCAL_SCOPE.where(Filter("utm_source", "neq", ""))


def funnel_report(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    steps: Sequence[Step] = SIGN_UP_STEPS,
    window: timedelta = HOUR,
) -> DataFrame:
    """Compute a funnel, by default from home page to sign-up with up to an hour between steps."""
    return funnel(Tables(spark, folder).events, steps, window, scope)


def funnel_with_properties(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = PORTABLE_DEVICE_SCOPE,
    steps: Sequence[Step] = PURCHASE_STEPS,
    window: timedelta = HOUR,
) -> DataFrame:
    """Compute a purchase funnel with wildcard steps, property filters and a device filter."""
    tables = Tables(spark, folder)
    step_counts = funnel(tables.events, steps, window, scope, tables.event_data)
    return step_counts.select("website_id", "step", "visitors", "remaining")


def journey_report(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    steps: int = 5,
    variants: Mapping[str, Variant] = VARIANTS,
) -> DataFrame:
    """Return the most common journeys: overall, from the home page, and ending in an order."""
    return journeys.journeys(Tables(spark, folder).events, steps, variants, scope)


def journey_flows(
    spark: SparkSession, folder: str, *, scope: Scope = DEFAULT_SCOPE, steps: int = 3
) -> DataFrame:
    """Return the most common journeys as flow edges, with node totals and change per step."""
    ranked = journey_report(
        spark, folder, scope=scope, steps=steps, variants={"all": Variant()}
    )
    return journeys.journey_flows(ranked).drop("variant")


def retention_report(
    spark: SparkSession, folder: str, *, scope: Scope = defaults.BERLIN_SCOPE
) -> DataFrame:
    """Compute retention over the next 31 days for each daily cohort of new visitors."""
    return retention(Tables(spark, folder).events, scope)


def segment_retention(
    spark: SparkSession, folder: str, *, scope: Scope = CAMPAIGN_SCOPE
) -> DataFrame:
    """Compute retention for campaign visitors, with cohorts based on their first campaign event."""
    return retention(Tables(spark, folder).events, scope)


def goal_report(
    spark: SparkSession,
    folder: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    goals: Sequence[Action] = GOALS,
) -> DataFrame:
    """Compute each website's visitor conversion rate for the given page and event goals."""
    return conversions.goal_rates(Tables(spark, folder).events, goals, scope)


def attribution_report(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    goal: Action = ORDER_PAID,
) -> DataFrame:
    """Write conversion totals per website and return first-click and last-click attribution."""
    events = Tables(spark, folder).events
    totals = conversions.conversion_totals(events, goal, scope)
    TableStore(spark, output).commit(replace={CONVERSION_TOTALS: totals})
    return conversions.attribution(events, goal, scope=scope)
