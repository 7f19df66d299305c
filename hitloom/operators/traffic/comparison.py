"""Period-over-period comparison of traffic and revenue, in total and per time bucket."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from hitloom.functions.events import is_view
from hitloom.functions.times import bucket_index, time_bucket
from hitloom.model import SITE_KEY
from hitloom.operators.revenue.orders import orders
from hitloom.operators.scope import Comparison, Scope
from hitloom.operators.traffic.overview import (
    PERIODS,
    percent_change,
    get_source_periods,
)
from hitloom.plans.reshape import stack, union_all

_SERIES_KEYS = (*SITE_KEY, "measure", "currency")
_DECIMAL_TYPE = "decimal(38,4)"


def compare_buckets(
    events: DataFrame,
    event_data: DataFrame,
    sources: DataFrame,
    scope: Scope,
    comparison: Comparison = "prev",
    unit: str = "day",
) -> DataFrame:
    """Compare views, visitors, revenue, orders and buyers across periods per non-deleted source.

    ``day_number`` 0 holds the period totals, and n compares the nth local time bucket of each
    period, up to the end of the current period. A source reset shortens both periods. Revenue is
    reported in every currency with an order in either period. Missing values are filled with 0.
    """
    periods = get_source_periods(sources, scope, comparison)
    scoped_events = replace(scope, start=scope.earlier(comparison).start).select(events)

    def aggregate_by_bucket(df: DataFrame, **measures: Column) -> DataFrame:
        event_idx, start_idx = (
            bucket_index(t, unit, scope.time_zone) for t in ("created_at", "span.start")
        )
        group_keys = [*SITE_KEY, "currency", "period", "day_number"]
        totals = (
            df.join(periods, list(SITE_KEY))
            .where(col("created_at").between(col("span.start"), col("span.end")))
            .withColumn(
                "day_number",
                explode(array(lit(0), (event_idx - start_idx + 1).cast("int"))),
            )
            .groupBy(*group_keys)
            .agg(
                *[
                    expr.cast(_DECIMAL_TYPE).alias(name)
                    for name, expr in measures.items()
                ]
            )
        )
        return stack(totals, group_keys, {name: name for name in measures}, "measure")

    row_count = count("*")
    visitor_count = count_distinct("session_id")
    no_currency = lit("")
    views = scoped_events.where(is_view()).withColumn("currency", no_currency)
    scoped_orders = orders(scoped_events, scope.on_sites(event_data))
    required_measures = explode(lit(["views", "visitors"])).alias("measure")
    measure_dfs = [
        aggregate_by_bucket(views, views=row_count, visitors=visitor_count),
        aggregate_by_bucket(
            scoped_orders,
            revenue=F.sum("revenue"),
            orders=row_count,
            buyers=visitor_count,
        ),
        periods.select(*SITE_KEY, required_measures, no_currency.alias("currency")),
    ]
    return _align_periods(
        union_all(measure_dfs), _build_bucket_calendars(periods, unit, scope.time_zone)
    )


def _build_bucket_calendars(periods: DataFrame, unit: str, time_zone: str) -> DataFrame:
    """Return one row per source with an array of the time buckets overlapping each period."""
    start = col("span.start")
    end = col("span.end")
    first, last = (time_bucket(bound, unit, time_zone) for bound in (start, end))
    bucket_range = sequence(first, greatest(first, last), F.expr(f"INTERVAL 1 {unit}"))
    buckets = when(start <= end, bucket_range).otherwise(array())
    bucket_arrays = [
        F.first(_value_in_period(name, buckets), True).alias(f"{name}_buckets")
        for name in PERIODS
    ]
    return periods.groupBy(*SITE_KEY).agg(*bucket_arrays)


def _align_periods(bucket_totals: DataFrame, calendars: DataFrame) -> DataFrame:
    """Align current and previous values by bucket, filling gaps with 0.

    Each series is collected into a single row, whose size is bounded by the calendar.
    """
    day_number = col("day_number")
    entry = struct("day_number", "value")
    period_maps = [
        map_from_entries(collect_list(_value_in_period(p, entry))).alias(p)
        for p in PERIODS
    ]
    current, previous = (
        zeroifnull(try_element_at(p, day_number)).cast(_DECIMAL_TYPE) for p in PERIODS
    )
    return (
        bucket_totals.groupBy(*_SERIES_KEYS)
        .agg(*period_maps)
        .join(calendars, list(SITE_KEY))
        .withColumn("day_number", explode(sequence(lit(0), size("current_buckets"))))
        .select(
            *_SERIES_KEYS,
            day_number,
            get("current_buckets", day_number - 1).alias("bucket"),
            get("previous_buckets", day_number - 1).alias("previous_bucket"),
            current.alias("value"),
            previous.alias("previous_value"),
            percent_change(current, previous).alias("change"),
        )
    )


def _value_in_period(period: str, value: Column) -> Column:
    return when(col("period") == period, value)
