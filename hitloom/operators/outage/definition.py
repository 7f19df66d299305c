"""Define an outage and the historical window used to impute it."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, when

from hitloom.functions.times import HOUR, local_date, to_local_time
from hitloom.operators.scope import Scope

GAP_BOUND_COLUMNS = ("gap_start", "gap_end")

_FRIDAY = 5
_BAND_HOURS = 3


@dataclass(frozen=True)
class Outage:
    """An outage in progress at ``probe``, within the history window ``[start, end)``.

    Each website's gap runs from its last real event before the probe to its first one after it.
    ``excluded_dates`` lists days with anomalous traffic, and ``tag`` marks imputed events.
    """

    probe: datetime
    start: datetime
    end: datetime
    excluded_dates: tuple[date, ...] = ()
    tag: str = "imputed"
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if not self.start < self.probe < self.end or self.end - self.start < timedelta(
            weeks=1
        ):
            raise ValueError(
                "The history must hold the probe and cover at least a week."
            )
        if any(
            bound.timestamp() % HOUR.total_seconds() for bound in (self.start, self.end)
        ):
            raise ValueError("The history must start and end on whole hours.")

    def is_imputed(self) -> Column:
        """Return a predicate that matches events with the imputation tag."""
        return col("tag").eqNullSafe(self.tag)

    def history(self, events: DataFrame) -> DataFrame:
        """Return the real (non-imputed) events in the history window."""
        scope = Scope(start=self.start, end=self.end - timedelta.resolution)
        return scope.in_range(events).where(~self.is_imputed())

    def borders(self) -> list[Column]:
        """Return ``gap_start`` and ``gap_end`` aggregates, each null if its side has no real event."""
        real_event_time = when(~self.is_imputed(), col("created_at"))
        return [
            F.max(when(real_event_time < self.probe, real_event_time)).alias(
                "gap_start"
            ),
            F.min(when(real_event_time > self.probe, real_event_time)).alias("gap_end"),
        ]

    def with_calendar(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add the local ``day``, ``weekday`` (Monday = 1), ``hour_of_day`` and derived categories.

        Visits with the same three-hour ``band`` and day type (``day_off``) are interchangeable.
        """
        day, weekday = col("day"), F.weekday("day") + 1
        is_excluded = day.isin(list(self.excluded_dates))
        return df.withColumns(
            {
                "day": local_date(timestamp_column, self.time_zone),
                "hour_of_day": hour(to_local_time(timestamp_column, self.time_zone)),
            }
        ).withColumns(
            {
                "weekday": weekday,
                "weekend": weekday > _FRIDAY,
                "excluded": is_excluded,
                "day_off": (weekday > _FRIDAY) | is_excluded,
                "band": floor(col("hour_of_day") / _BAND_HOURS),
            }
        )
