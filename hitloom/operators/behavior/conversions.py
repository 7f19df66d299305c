"""Goal conversion metrics and traffic source attribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    rank,
    struct,
    unix_micros,
    when,
)

from hitloom.functions.events import normalized_dimension_value
from hitloom.model import CLICK_ID_COLUMNS, SESSION_KEY, SITE_KEY, UTM_COLUMNS
from hitloom.operators.scope import DEFAULT_SCOPE, Action, Scope
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.ranking import percentage, top_k
from hitloom.plans.reshape import stack

ATTRIBUTION_MODELS = ("first-click", "last-click")


def goal_rates(
    events: DataFrame, goals: Sequence[Action], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute converted visitors and the conversion rate per website and goal in a single scan."""
    goals_by_flag = {f"goal_{index}": goal for index, goal in enumerate(goals)}
    goal_structs = [
        struct(
            lit(goal.kind).alias("goal_type"),
            lit(goal.value).alias("goal_value"),
            count_if(flag).alias("converted"),
        )
        for flag, goal in goals_by_flag.items()
    ]
    return (
        scope.select(events)
        .groupBy(*SESSION_KEY)
        .agg(
            *[
                bool_or(goal.performed()).alias(flag)
                for flag, goal in goals_by_flag.items()
            ]
        )
        .groupBy(*SITE_KEY)
        .agg(array(*goal_structs).alias("goals"), count("*").alias("total"))
        .select(*SITE_KEY, inline("goals"), "total")
        .withColumn("percentage", percentage("converted", "total"))
    )


def conversion_totals(
    events: DataFrame, goal: Action, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count distinct converting events, visitors and visits per website."""
    return (
        scope.select(events)
        .where(goal.performed())
        .groupBy(*SITE_KEY)
        .agg(
            count_distinct("event_id").alias("events"),
            count_distinct("session_id").alias("visitors"),
            count_distinct("visit_id").alias("visits"),
        )
    )


def attribution(
    events: DataFrame,
    goal: Action,
    models: Sequence[str] = ATTRIBUTION_MODELS,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 20,
) -> DataFrame:
    """Return the top referrers, ad networks and campaign values by attributed converting visitors.

    Credit goes to all of a visitor's rows at one timestamp: the earliest (first-click), or the
    latest before the last conversion (last-click), whether or not those rows have a source.
    """
    if not set(models) <= set(ATTRIBUTION_MODELS):
        raise ValueError(
            f"Unknown model among {models!r}; choose from {ATTRIBUTION_MODELS}."
        )
    converters = (
        scope.select(events)
        .where(goal.performed())
        .groupBy(*SESSION_KEY)
        .agg(F.max("created_at").alias("converted_at"))
    )
    sources = _attribution_sources()
    touchpoints = (
        scope.in_range(events)
        .withColumns(sources)
        .select(*SESSION_KEY, "created_at", *sources)
    )
    event_micros = unix_micros("created_at")
    # Each model credits the rows with the minimum distance.
    distance_by_model = {
        "first-click": event_micros,
        "last-click": when(col("created_at") < col("converted_at"), -event_micros),
    }
    candidates = stack(
        skew_safe_join(touchpoints, converters, SESSION_KEY).distinct(),
        [*SESSION_KEY, *sources],
        {model: distance_by_model[model] for model in models},
        "model",
        "distance",
    ).where(isnotnull("distance"))
    distance_rank = rank().over(
        Window.partitionBy(*SESSION_KEY, "model").orderBy("distance")
    )
    attributed = candidates.withColumn("place", distance_rank).where(col("place") == 1)

    group_keys = [*SITE_KEY, "model", "dimension"]
    visitor_counts = (
        stack(attributed, [*SESSION_KEY, "model"], {name: name for name in sources})
        .where(col("value") != "")
        .groupBy(*group_keys, "value")
        .agg(count_distinct("session_id").alias("visitors"))
    )
    ranked = top_k(visitor_counts, group_keys, [desc("visitors"), "value"], limit)
    return ranked.select(*group_keys, "value", "rank", "visitors")


def _attribution_sources() -> dict[str, Column]:
    """Return a column per attribution dimension. Ad networks are labeled by click id column."""
    ad_networks = [when(col(name) != "", name) for name in CLICK_ID_COLUMNS]
    return {
        "referrer": normalized_dimension_value("referrer"),
        "paidAds": coalesce(*ad_networks),
        **{name: col(name) for name in UTM_COLUMNS},
    }
