"""Estimate the expected traffic for each hour of an outage.

Events are first aggregated to counts per website and hour. The model then runs as window functions
over each website's calendar, whose size depends on the history length rather than traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from hitloom.functions.numbers import clamp
from hitloom.functions.times import HOUR, floor_time, local_date, to_micros
from hitloom.model import SITE_KEY
from hitloom.operators.outage.definition import GAP_BOUND_COLUMNS, Outage
from hitloom.plans.series import fill_series
from hitloom.session import get_shuffle_partitions

# A date is used for the trend only if its observed hours' usual share of daily traffic exceeds this.
_MIN_COVERAGE = 0.4
# Round sums of shares to this many decimals first so results don't depend on summation order.
_DECIMALS = 9


def build_hourly_calendar(events: DataFrame, outage: Outage) -> DataFrame:
    """Build one row per hour of history for each website with a gap.

    ``events`` and ``visits`` are null unless the hour was observed: entirely outside the gap,
    before the website's last event, and not on an excluded date.
    """
    hour_start = col("hour_start")
    hour_end = hour_start + HOUR
    site_bounds = {
        "gap_start": _over_site_window(F.max("gap_start")),
        "gap_end": _over_site_window(F.min("gap_end")),
        "last_at": _over_site_window(F.max("last_at")),
    }
    hourly_counts = (
        outage.history(events)
        .groupBy(*SITE_KEY, floor_time("created_at", HOUR).alias("hour_start"))
        .agg(
            count_distinct("event_id").alias("events"),
            count_distinct("visit_id").alias("visits"),
            F.max("created_at").alias("last_at"),
            *outage.borders(),
        )
        .repartition(get_shuffle_partitions(events.sparkSession), *SITE_KEY)
        .withColumns(site_bounds)
        .dropna(subset=list(GAP_BOUND_COLUMNS))
    )
    first_hour = lit(outage.start)
    last_hour = lit(outage.end - HOUR)
    hours = fill_series(
        hourly_counts,
        [*SITE_KEY, *site_bounds],
        "hour_start",
        "hour",
        first_hour,
        last_hour,
    )
    is_after_gap = (hour_start >= col("gap_end")) & (hour_end <= col("last_at"))
    is_observed = ~col("excluded") & ((hour_end <= col("gap_start")) | is_after_gap)
    return outage.with_calendar(hours, "hour_start").withColumns(
        {name: when(is_observed, zeroifnull(name)) for name in ("events", "visits")}
    )


def observed_hours(calendar: DataFrame) -> DataFrame:
    """Return the observed hours and their counts from :func:`build_hourly_calendar` output."""
    observed = calendar.where(isnotnull("events"))
    return observed.select(
        *SITE_KEY, "hour_start", *GAP_BOUND_COLUMNS, "events", "visits"
    )


def compute_weekly_baseline(calendar: DataFrame) -> DataFrame:
    """Compute expected events per hour of the week from :func:`build_hourly_calendar` output."""
    baseline_keys = (*SITE_KEY, "weekday", "hour_of_day")
    baseline = _with_expected_events(calendar).dropDuplicates(list(baseline_keys))
    extrapolated = (col("observed_hours") == 0).alias("extrapolated")
    return baseline.select(
        *baseline_keys, "observed_hours", "expected_events", extrapolated
    )


def estimate_missing_hours(calendar: DataFrame, outage: Outage) -> DataFrame:
    """Estimate ``target_events`` for each hour that overlaps the gap.

    ``calendar`` is the output of :func:`build_hourly_calendar`.
    """
    hour_start = col("hour_start")
    overlap_start = greatest(hour_start, "gap_start")
    overlap_end = least(hour_start + HOUR, "gap_end")
    overlaps_gap = col("lost_micros") > 0
    coverage = _over_site_window(F.sum("observed_share"), "day")
    is_trend_day = ~col("weekend") & (F.round(coverage, _DECIMALS) > _MIN_COVERAGE)
    # Set the daily total on only one row per date so that averages weight each date equally.
    day_total = when(
        is_trend_day & (hour_start == _over_site_window(F.min(hour_start), "day")),
        try_divide(_over_site_window(F.sum("events"), "day"), coverage),
    )
    trend_input = (
        _with_expected_events(calendar)
        .withColumns(
            {
                "day_total": day_total,
                "lost_from": overlap_start,
                "lost_micros": unix_micros(overlap_end) - unix_micros(overlap_start),
            }
        )
        .where(overlaps_gap | isnotnull("day_total"))
    )
    target_events = col("expected_events") * col("lost_fraction") * col("trend_factor")
    return (
        _with_trend_factor(trend_input, outage)
        .where(overlaps_gap)
        .withColumn("lost_fraction", col("lost_micros") / to_micros(HOUR))
        .withColumn("target_events", round_half_up(target_events))
    )


def round_half_up(value: Column) -> Column:
    """Round ``value`` half up to an integer, ignoring floating-point error from summation order."""
    return floor(F.round(value, _DECIMALS) + 0.5)


def _with_expected_events(calendar: DataFrame) -> DataFrame:
    """Add ``expected_events``, the mean over observed hours with the same weekday and hour.

    If there are none, fall back to the weekday's daily level times the hour's usual share of a day.
    """
    full_day_events = F.sum("whole_day_events")
    coverage = F.sum("observed_share")
    share = try_divide(
        _over_site_window(full_day_events, "weekend", "hour_of_day"),
        _over_site_window(full_day_events, "weekend"),
    )
    daily_level = try_divide(
        _over_site_window(F.sum("events"), "weekday"),
        _over_site_window(coverage, "weekday"),
    )
    hourly_mean = _over_site_window(avg("events"), "weekday", "hour_of_day")
    is_full_day = _over_site_window(count("events"), "day") == 24
    return (
        calendar.withColumn("whole_day_events", when(is_full_day, col("events")))
        .withColumn("share", share)
        .withColumn("observed_share", when(isnotnull("events"), col("share")))
        .withColumns(
            {
                "observed_hours": _over_site_window(
                    count("events"), "weekday", "hour_of_day"
                ),
                "expected_events": coalesce(
                    hourly_mean, daily_level * col("share"), lit(0.0)
                ),
                "has_baseline": _over_site_window(count("events")) > 0,
            }
        )
        .where("has_baseline")
    )


def _with_trend_factor(hours: DataFrame, outage: Outage) -> DataFrame:
    """Add ``trend_factor`` by linearly interpolating between the mean pre- and post-gap levels."""
    day = unix_date("day")
    level = col("level")
    day_total = col("day_total")
    mean_total = avg(day_total)
    deseasonalized = hours.withColumn(
        "level",
        try_divide(
            day_total * _over_site_window(mean_total),
            _over_site_window(mean_total, "weekday"),
        ),
    )

    def compute_centroid(in_period: Column) -> tuple[Column, Column]:
        is_sample = in_period & level.isNotNull()
        return _over_site_window(avg(when(is_sample, day))), _over_site_window(
            avg(when(is_sample, level))
        )

    day_before, level_before = compute_centroid(
        col("day") < local_date("gap_start", outage.time_zone)
    )
    day_after, level_after = compute_centroid(
        col("day") > local_date("gap_end", outage.time_zone)
    )
    weight = clamp((day - day_before) / (day_after - day_before), 0, 1)
    interpolated_level = level_before + (level_after - level_before) * weight
    factor = coalesce(
        try_divide(interpolated_level, _over_site_window(avg(level))), lit(1.0)
    )
    return deseasonalized.withColumn("trend_factor", factor)


def _over_site_window(aggregate: Column, *keys: str) -> Column:
    return aggregate.over(Window.partitionBy(*SITE_KEY, *keys))
