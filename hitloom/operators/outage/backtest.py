"""Evaluate outage imputation against held-out days with known traffic."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from hitloom.functions.text import holds
from hitloom.functions.times import local_date
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.operators.outage.definition import Outage
from hitloom.operators.outage.repair import impute

_HOLDOUT_DAY_KEYS = (*SITE_KEY, "held_date")
# Round errors before comparing, so that a value exactly at the tolerance limit passes.
_DECIMALS = 9


@dataclass(frozen=True)
class ErrorTolerance:
    """Maximum daily error: relative for the visitor count, absolute for the returning share."""

    visitors: float = 0.25
    returning: float = 0.15


class HoldoutBacktest:
    """Backtest that imputes consecutive ``held_dates`` with their events and new sessions held out.

    ``outage`` defines the training history; its probe is moved into the holdout period. No table
    is modified.
    """

    def __init__(
        self,
        events: DataFrame,
        sessions: DataFrame,
        outage: Outage,
        held_dates: Sequence[date],
    ) -> None:
        dates = sorted(set(held_dates))
        if not dates or (dates[-1] - dates[0]).days != len(dates) - 1:
            raise ValueError("The held-out dates must be one or more consecutive days.")
        probe = datetime.combine(
            dates[len(dates) // 2], time(), ZoneInfo(outage.time_zone)
        )
        day = local_date("created_at", outage.time_zone)
        history = outage.history(events)
        is_holdout = holds(day.isin(dates))
        simulated_outage = replace(outage, probe=probe)
        result = impute(
            history.where(~is_holdout), sessions.where(~is_holdout), simulated_outage
        )

        self._hidden = history.where(is_holdout).withColumn("held_date", day)
        self._imputed = result.events.where(is_holdout).withColumn("held_date", day)
        self._arrivals = sessions.where(is_holdout).select(
            *SESSION_KEY, day.alias("first_date")
        )
        self._planned = result.casting.days().select(
            *SITE_KEY, "day", "visitors", "new_visitors"
        )

    def by_day(self, tolerance: ErrorTolerance = ErrorTolerance()) -> DataFrame:
        """Compare actual and imputed events, visitors and returning share per website and day."""
        actual = (
            self._hidden.groupBy(*SESSION_KEY, "held_date")
            .agg(count_distinct("event_id").alias("events"))
            .join(self._arrivals, list(SESSION_KEY), "left")
            .groupBy(*_HOLDOUT_DAY_KEYS)
            .agg(
                F.sum("events").alias("actual_events"),
                count("*").alias("actual_visitors"),
                count_if(col("first_date") == col("held_date")).alias("actual_new"),
            )
        )
        imputed = self._imputed.groupBy(*_HOLDOUT_DAY_KEYS).agg(
            count("*").alias("imputed_events")
        )
        planned = self._planned.toDF(
            *_HOLDOUT_DAY_KEYS, "planned_visitors", "planned_new"
        )
        comparison = actual.join(imputed, list(_HOLDOUT_DAY_KEYS), "left").join(
            planned, list(_HOLDOUT_DAY_KEYS), "left"
        )
        return _with_error_metrics(comparison.fillna(0), tolerance)

    def over_the_gap(self) -> DataFrame:
        """Compare actual and imputed distinct visitors and visits per website over the full holdout.

        Daily counts can be accurate even if the period has too many distinct visitors or visits get
        merged. ``visitor_error`` and ``intensity_error`` (visits per visitor) are relative errors.
        """

        def aggregate_totals(events: DataFrame, prefix: str) -> DataFrame:
            visitors = events.groupBy(*SESSION_KEY).agg(
                count_distinct("visit_id").alias("visits")
            )
            return visitors.groupBy(*SITE_KEY).agg(
                count("*").alias(f"{prefix}_visitors"),
                F.sum("visits").alias(f"{prefix}_visits"),
            )

        def ratio(metric: str) -> Column:
            return col(f"imputed_{metric}") / col(f"actual_{metric}")

        errors = {
            "visitor_error": ratio("visitors") - 1,
            "intensity_error": try_divide(ratio("visits"), ratio("visitors")) - 1,
        }
        actual = aggregate_totals(self._hidden, "actual")
        imputed = aggregate_totals(self._imputed, "imputed")
        return (
            actual.join(imputed, list(SITE_KEY), "left").fillna(0).withColumns(errors)
        )


def _with_error_metrics(
    daily_counts: DataFrame, tolerance: ErrorTolerance
) -> DataFrame:
    def returning_share(prefix: str) -> Column:
        return 1 - try_divide(f"{prefix}_new", f"{prefix}_visitors")

    def is_within_limit(error_column: str, limit: float) -> Column:
        return holds(F.round(F.abs(error_column), _DECIMALS) <= limit)

    errors = {
        "visitor_error": col("planned_visitors") / col("actual_visitors") - 1,
        "returning_error": returning_share("planned") - returning_share("actual"),
    }
    return daily_counts.withColumns(errors).withColumn(
        "within_tolerance",
        is_within_limit("visitor_error", tolerance.visitors)
        & is_within_limit("returning_error", tolerance.returning),
    )
