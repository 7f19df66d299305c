"""Traffic time series: exact counts, hour-of-week patterns and approximate visitor counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dayofweek,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    try_element_at,
    xxhash64,
)

from hitloom.functions.events import is_view
from hitloom.functions.times import local_date, time_bucket, to_local_time
from hitloom.model import SITE_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.series import fill_series

HOURS_PER_WEEK = 7 * 24


def traffic_series(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, unit: str = "day"
) -> DataFrame:
    """Count ``views`` and distinct ``visitors`` per website and non-empty local time ``bucket``."""
    bucket = time_bucket("created_at", unit, scope.time_zone).alias("bucket")
    return (
        scope.select(events)
        .where(is_view())
        .groupBy(*SITE_KEY, bucket)
        .agg(count("*").alias("views"), count_distinct("session_id").alias("visitors"))
    )


def filled_traffic_series(
    events: DataFrame, scope: Scope, unit: str = "day"
) -> DataFrame:
    """Return :func:`traffic_series` with null counts for each empty bucket in the time range."""
    first, last = (
        time_bucket(lit(bound), unit, scope.time_zone) for bound in scope.edges
    )
    return fill_series(
        traffic_series(events, scope, unit), SITE_KEY, "bucket", unit, first, last
    )


def weekly_traffic(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count distinct visitors in each of the week's 168 local hours; ``weekday`` 0 is Sunday."""
    local_time = to_local_time("created_at", scope.time_zone)
    hour_of_week = (dayofweek(local_time) - 1) * 24 + F.hour(local_time)
    hourly_maps = (
        scope.select(events)
        .where(is_view())
        .groupBy(*SITE_KEY, hour_of_week.alias("cell"))
        .agg(count_distinct("session_id").alias("visitors"))
        .groupBy(*SITE_KEY)
        .agg(map_from_entries(collect_list(struct("cell", "visitors"))).alias("week"))
    )
    hours = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    counts = transform(
        hours, lambda hour: coalesce(try_element_at("week", hour), lit(0))
    )
    return hourly_maps.select(
        *SITE_KEY, posexplode(counts).alias("cell", "visitors")
    ).select(
        *SITE_KEY,
        (col("cell") / 24).cast("int").alias("weekday"),
        (col("cell") % 24).alias("hour_of_day"),
        "visitors",
    )


def estimate_audience(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, lg_nom_entries: int = 13
) -> DataFrame:
    """Compute exact views and approximate visitors and visits per local day, month and overall.

    Daily Theta sketches with ``2 ** lg_nom_entries`` entries are merged into the longer periods, so
    only sketches are shuffled. Estimates are exact below that size, and otherwise within about 1%.
    """
    hashed_ids = {"visitors": xxhash64("session_id"), "visits": xxhash64("visit_id")}
    daily_sketches = (
        scope.select(events)
        .where(is_view())
        .groupBy(*SITE_KEY, local_date("created_at", scope.time_zone).alias("day"))
        .agg(
            count("*").alias("pageviews"),
            *[
                theta_sketch_agg(ids, lg_nom_entries).alias(name)
                for name, ids in hashed_ids.items()
            ],
        )
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy(*SITE_KEY, "period")
        .agg(
            F.sum("pageviews").alias("pageviews"),
            *[
                theta_sketch_estimate(theta_union_agg(n, lg_nom_entries)).alias(n)
                for n in hashed_ids
            ],
        )
    )
