"""Estimate total, new and returning visitors during an outage from historical traffic."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    every,
    expr,
    greatest,
    isnotnull,
    lit,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from hitloom.functions.text import holds
from hitloom.functions.times import DAY, local_date, to_micros
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY, VISIT_KEY
from hitloom.operators.outage.definition import GAP_BOUND_COLUMNS, Outage
from hitloom.operators.outage.donors import get_hours_to_impute
from hitloom.operators.outage.seasonality import build_hourly_calendar, round_half_up
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.scans import running_count
from hitloom.session import materialize, materialize_all

SITE_DAY_KEYS = (*SITE_KEY, "day")

# Lower bound on a visitor's visits per active day.
MIN_INTENSITY = 0.25
# An observed day's weight in the new-visitor share halves with each week from the outage probe.
_HALF_LIFE_DAYS = 7


class AudienceModel:
    """Visitor statistics around each website's gap. Each DataFrame is computed lazily and cached.

    Events are scanned twice: once for the hourly calendar and once to aggregate by visit and day.
    """

    def __init__(self, events: DataFrame, sessions: DataFrame, outage: Outage) -> None:
        self.outage = outage
        self._stored = sessions.select(
            "session_id",
            lit(True).alias("is_stored"),
            col("created_at").alias("stored_at"),
        )
        distinct_events = (
            outage.history(events).select(*VISIT_KEY, *EVENT_ORDER).distinct()
        )
        visit_days = distinct_events.groupBy(
            *VISIT_KEY, self._day("created_at").alias("day")
        ).agg(
            count("*").alias("events"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        calendar = build_hourly_calendar(events, outage)
        self._calendar, self._visit_days = materialize_all(calendar, visit_days)

    @cached_property
    def hours(self) -> DataFrame:
        """The missing hours that need imputed events."""
        return materialize(get_hours_to_impute(self._calendar, self.outage))

    @cached_property
    def visitor_days(self) -> DataFrame:
        """Daily ``events`` and ``visits`` per visitor; ``is_stored`` marks those with a session row."""
        daily_counts = self._visit_days.groupBy(*SESSION_KEY, "day").agg(
            F.sum("events").alias("events"), count("*").alias("visits")
        )
        return materialize(daily_counts.join(self._stored, "session_id", "left"))

    @cached_property
    def targets(self) -> DataFrame:
        """The ``target_visitors`` and ``target_new`` counts for each ``day`` with missing events.

        Both use the mean ratios of fully observed days of the same day type (``day_off``); a day is
        omitted if there are none. A ``border_day`` also has real events, and its imputed traffic is
        attributed to the visitors observed that day.
        """
        ratios = (
            self._days.where("is_observed")
            .groupBy(*SITE_KEY, "day_off")
            .agg(
                avg(col("events") / col("visitors")).alias("events_per_visitor"),
                avg(col("new") / col("visitors")).alias("new_share"),
            )
        )
        active_days = self._days.select(*SITE_DAY_KEYS, lit(True).alias("border_day"))
        border_day = holds(col("border_day"))
        visitors = greatest(
            round_half_up(expr("target_events / events_per_visitor")), lit(1)
        )
        new_visitors = when(border_day, 0).otherwise(
            round_half_up(visitors * col("new_share"))
        )
        return materialize(
            self.hours.groupBy(*SITE_DAY_KEYS, "day_off")
            .agg(F.sum("target_events").alias("target_events"))
            .join(ratios, [*SITE_KEY, "day_off"])
            .join(active_days, list(SITE_DAY_KEYS), "left")
            .select(
                *(*SITE_DAY_KEYS, "target_events", "events_per_visitor", "new_share"),
                border_day.alias("border_day"),
                visitors.alias("target_visitors"),
                new_visitors.alias("target_new"),
            )
        )

    @cached_property
    def nearby_shares(self) -> DataFrame:
        """The new-visitor share (``nearby_new_share``) per day type, weighted towards the gap.

        An unweighted mean is biased by distant days: at the start of the data, every visitor is new.
        """
        distance = F.abs(datediff("day", self._day(lit(self.outage.probe))))
        weight = F.pow(0.5, distance / _HALF_LIFE_DAYS)
        share = try_divide(F.sum(weight * col("new")), F.sum(weight * col("visitors")))
        observed_by_day_type = self._days.where("is_observed").groupBy(
            *SITE_KEY, "day_off"
        )
        return observed_by_day_type.agg(share.alias("nearby_new_share"))

    @cached_property
    def regulars(self) -> DataFrame:
        """All visitors seen before the gap, with their sampling weights and an ``in_core`` flag.

        ``return_rate`` is the daily return probability, with additive smoothing (0.5 returns over
        two days) so that a short history yields neither 0 nor 1. ``intensity`` is the number of
        visits per active day.

        Most visitors never return. Sampling from all of them would select some one-time visitors
        every day and inflate the gap's distinct visitor count, so only a core with the highest
        return rates is eligible. Its size is the larger of the number who returned in a gap-length
        window before the gap and the peak daily target for returning visitors.
        """
        visitor_rates = materialize(self._rated())
        required_sizes = self.targets.select(
            *SITE_KEY, expr("target_visitors - target_new").alias("size")
        )
        observed_sizes = visitor_rates.groupBy(*SITE_KEY).agg(
            count_if("came_back").alias("size")
        )
        core_sizes = (
            observed_sizes.union(required_sizes)
            .groupBy(*SITE_KEY)
            .agg(F.max("size").alias("size"))
        )

        def rank_visitors(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
            order = [desc("return_rate"), "session_id"]
            return strategy.scan(
                df, SITE_KEY, order, place=running_count(col("is_stored"))
            )

        in_core = holds(col("is_stored") & (col("place") <= col("size"))).alias(
            "in_core"
        )
        ranked = skew_safe_join(
            SkewAwareGroups(visitor_rates, SITE_KEY).apply(
                visitor_rates, rank_visitors
            ),
            core_sizes,
            SITE_KEY,
        )
        stat_columns = (
            "first_date",
            "active_days",
            "first_day_visits",
            "intensity",
            "return_rate",
        )
        return materialize(ranked.select(*SESSION_KEY, *stat_columns, in_core))

    @cached_property
    def _days(self) -> DataFrame:
        """Totals for each day with real events; ``is_observed`` marks days with every hour observed."""
        coverage = self._calendar.groupBy(*SITE_DAY_KEYS, "day_off").agg(
            every(isnotnull("events")).alias("is_observed")
        )
        traffic = self.visitor_days.groupBy(*SITE_DAY_KEYS).agg(
            F.sum("events").alias("events"),
            count("*").alias("visitors"),
            count_if(self._day("stored_at") == col("day")).alias("new"),
        )
        return materialize(traffic.join(coverage, list(SITE_DAY_KEYS)))

    def _rated(self) -> DataFrame:
        gap_start = col("gap_start")
        active_days = col("active_days")
        gap_days = greatest(
            datediff(self._day("gap_end"), self._day(gap_start)), lit(1)
        )
        window_start = timestamp_micros(
            unix_micros(gap_start) - gap_days * to_micros(DAY)
        )
        gaps = self._calendar.select(
            *SITE_KEY, *GAP_BOUND_COLUMNS, window_start.alias("window_start")
        ).distinct()
        first_days = self.visitor_days.withColumnsRenamed(
            {"day": "first_date", "visits": "first_day_visits"}
        )
        predates_window = col("stored_at") < col("window_start")
        age_days = datediff(self._day(gap_start), "first_date")
        return (
            skew_safe_join(self._visit_days, gaps, SITE_KEY)
            .where(col("first_at") < gap_start)
            .groupBy(*SESSION_KEY, "gap_start", "window_start")
            .agg(
                F.min("day").alias("first_date"),
                size(collect_set("day")).cast("long").alias("active_days"),
                count_distinct("visit_id").alias("visits"),
                F.max("last_at").alias("last_at"),
            )
            .join(first_days, [*SESSION_KEY, "first_date"])
            .withColumns(
                {
                    "intensity": greatest(
                        col("visits") / active_days, lit(MIN_INTENSITY)
                    ),
                    "return_rate": (active_days - 0.5) / (age_days + 2),
                    "came_back": predates_window
                    & (col("last_at") >= col("window_start")),
                }
            )
        )

    def _day(self, timestamp: Column | str) -> Column:
        return local_date(timestamp, self.outage.time_zone)
