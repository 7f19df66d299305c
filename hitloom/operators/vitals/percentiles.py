"""Exact and approximate percentiles of the five web vitals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from hitloom.functions.events import is_event_type, raw_dimension_value
from hitloom.functions.text import or_empty
from hitloom.functions.times import time_bucket
from hitloom.model import SITE_KEY, VITAL_COLUMNS, EventType
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.quantiles import percentile, compute_value_positions
from hitloom.plans.reshape import stack
from hitloom.plans.scans import running_count

PERCENTILES = {"p50": 50, "p75": 75, "p95": 95}

# Published Web Vitals thresholds: inclusive p75 upper bounds for "good" and "needs-improvement".
RATING_THRESHOLDS = {
    "lcp": (2500, 4000),
    "inp": (200, 500),
    "cls": (0.1, 0.25),
    "fcp": (1800, 3000),
    "ttfb": (800, 1800),
}


def vitals_summary(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute percentiles and a ``rating`` per website and ``metric``; unreported metrics get 0."""
    samples = _samples(events, scope)
    stats = SkewAwareGroups(samples, SITE_KEY).apply(
        samples,
        lambda subset, strategy: _compute_percentiles(
            _unpivot_vitals(subset), [*SITE_KEY, "metric"], strategy
        ),
    )
    metric, p75 = col("metric"), col("p75")
    ratings = [
        when(
            metric == name,
            when(p75 <= good_max, "good").when(p75 <= fair_max, "needs-improvement"),
        )
        for name, (good_max, fair_max) in RATING_THRESHOLDS.items()
    ]
    return stats.fillna(0).withColumn("rating", coalesce(*ratings, lit("poor")))


def vitals_series(
    events: DataFrame, metric: str, scope: Scope = DEFAULT_SCOPE, unit: str = "day"
) -> DataFrame:
    """Compute percentiles of one vital per website and local time ``bucket``."""
    samples = _samples(events, scope)
    bucket = time_bucket("created_at", unit, scope.time_zone)
    values = samples.withColumns(
        {"bucket": bucket, "value": col(_validate_metric(metric))}
    )
    keys = [*SITE_KEY, "bucket"]
    return SkewAwareGroups(values, keys).apply(
        values, lambda subset, strategy: _compute_percentiles(subset, keys, strategy)
    )


def vitals_by_dimension(
    events: DataFrame,
    metric: str,
    dimensions: Sequence[str],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
) -> DataFrame:
    """Return the ``limit`` values with the worst p75 per dimension; devices are not limited."""
    samples = _samples(events, scope)
    group_keys = [*SITE_KEY, "dimension"]
    labels = {name: or_empty(raw_dimension_value(name)) for name in dimensions}

    def rank_by_p75(subset: DataFrame, strategy: ScanStrategy) -> DataFrame:
        values = stack(
            subset, [*SITE_KEY, _validate_metric(metric)], labels, value="label"
        )
        stats = _compute_percentiles(
            values.withColumnRenamed(metric, "value"), [*group_keys, "label"], strategy
        )
        return strategy.scan(
            stats, group_keys, [desc_nulls_last("p75"), "label"], rank=running_count()
        )

    ranked = SkewAwareGroups(samples, SITE_KEY).apply(samples, rank_by_p75)
    top_values = ranked.where((col("rank") <= limit) | (col("dimension") == "device"))
    return top_values.select(
        *group_keys,
        col("label").alias("value"),
        col("rank").cast("int"),
        "samples",
        *PERCENTILES,
    )


def estimate_vitals(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles per website and ``metric``, with rank error up to ``1 / accuracy``."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = percentile_approx(col("value").cast("double"), quantiles, accuracy)
    return (
        _unpivot_vitals(_samples(events, scope))
        .where(isnotnull("value"))
        .groupBy(*SITE_KEY, "metric")
        .agg(
            count("*").alias("samples"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def _samples(events: DataFrame, scope: Scope) -> DataFrame:
    return scope.select(events).where(is_event_type(EventType.PERFORMANCE))


def _unpivot_vitals(samples: DataFrame) -> DataFrame:
    return stack(samples, SITE_KEY, {name: name for name in VITAL_COLUMNS}, "metric")


def _validate_metric(metric: str) -> str:
    if metric not in VITAL_COLUMNS:
        raise ValueError(f"Unknown metric {metric!r}; choose one of {VITAL_COLUMNS}.")
    return metric


def _compute_percentiles(
    values: DataFrame, keys: Sequence[str], strategy: ScanStrategy
) -> DataFrame:
    return (
        compute_value_positions(values, keys, strategy)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("samples"),
            *[percentile(percent).alias(name) for name, percent in PERCENTILES.items()],
        )
    )
