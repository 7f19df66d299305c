"""Report scope: websites, a time range, filters, a segment and a cohort.

Every report covers all websites in its scope in one pass and returns ``website_id`` on each row.
"""

from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal, Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from hitloom.functions.events import (
    is_self_referral,
    is_event_type,
    resolve_column_name,
    raw_dimension_value,
)
from hitloom.functions.text import (
    all_of,
    any_of,
    contains_any,
    matches_wildcard,
    or_empty,
)
from hitloom.functions.times import MINUTE, TIME_UNITS
from hitloom.model import SESSION_KEY, VISIT_KEY, EventType
from hitloom.plans.joins import semi_join
from hitloom.sources.schemas import BY_EVENT_DATE

MatchMode = Literal["all", "any"]
Comparison = Literal["prev", "yoy"]

# Equals, contains and regex match, each followed by its negation.
TEXT_OPERATORS = ("eq", "neq", "c", "dnc", "re", "nre")


def build_text_predicate(
    text: Column, operator: str, value: str | tuple[str, ...]
) -> Column:
    """Compare ``text`` with a value, or with any of several. Only equality is case-sensitive."""
    values = (value,) if isinstance(value, str) else value
    if operator in ("eq", "neq"):
        matched = text.isin(*values)
    elif operator in ("c", "dnc"):
        matched = contains_any(text, values)
    else:
        matched = any_of(text.rlike(f"(?iu){pattern}") for pattern in values)
    return ~matched if operator in ("neq", "dnc", "nre") else matched


@dataclass(frozen=True)
class Filter:
    """A predicate on one event dimension. Nulls are treated as empty strings."""

    dimension: str
    operator: str
    value: str | tuple[str, ...]

    def __post_init__(self) -> None:
        resolve_column_name(self.dimension)
        if self.operator not in TEXT_OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; choose one of {TEXT_OPERATORS}."
            )

    @property
    def column(self) -> str:
        """The name of the table column that this filter applies to."""
        return resolve_column_name(self.dimension)

    def condition(self) -> Column:
        """Return the row predicate for this filter."""
        return build_text_predicate(
            or_empty(raw_dimension_value(self.dimension)), self.operator, self.value
        )


@dataclass(frozen=True)
class Segment:
    """Filters combined with AND or OR, optionally limited to visits with multiple page views."""

    filters: tuple[Filter, ...] = ()
    match: MatchMode = "all"
    exclude_bounces: bool = False

    def __post_init__(self) -> None:
        if self.match not in ("all", "any"):
            raise ValueError(f"Unknown match {self.match!r}; choose 'all' or 'any'.")

    def condition(self) -> Column:
        """Combine the filters into one predicate. A referrer filter also excludes self-referrals."""
        predicates = [item.condition() for item in self.filters]
        combined = (
            any_of(predicates)
            if predicates and self.match == "any"
            else all_of(predicates)
        )
        if any(item.column == "referrer_domain" for item in self.filters):
            return combined & ~is_self_referral()
        return combined


@dataclass(frozen=True)
class Action:
    """A page view by path or a custom event by name. A leading or trailing ``*`` is a wildcard."""

    kind: Literal["path", "event"]
    value: str

    def __post_init__(self) -> None:
        if self.kind not in ("path", "event"):
            raise ValueError(f"Unknown action {self.kind!r}; choose 'path' or 'event'.")

    def mentioned(self) -> Column:
        """Return a predicate matching the path or event name, regardless of event type."""
        return matches_wildcard(resolve_column_name(self.kind), self.value)

    def performed(self) -> Column:
        """Return a predicate matching both the event type and the path or event name."""
        event_type = EventType.PAGE_VIEW if self.kind == "path" else EventType.CUSTOM
        return is_event_type(event_type) & self.mentioned()


@dataclass(frozen=True)
class Cohort:
    """Visitors with an event matching ``action`` and ``segment`` in the cohort's own time range."""

    action: Action
    segment: Segment = Segment()
    start: datetime | None = None
    end: datetime | None = None


@dataclass(frozen=True)
class Scope:
    """The rows that a report covers. Range bounds are inclusive; None means unbounded.

    ``sessions``, ``visits`` and ``events`` are ID filters that are pushed down to the scan.
    """

    websites: tuple[str, ...] | None = None
    start: datetime | None = None
    end: datetime | None = None
    time_zone: str = "UTC"
    segment: Segment = Segment()
    cohort: Cohort | None = None
    event_type: EventType | None = None
    sessions: tuple[str, ...] | None = None
    visits: tuple[str, ...] | None = None
    events: tuple[str, ...] | None = None
    resets: DataFrame | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        ZoneInfo(self.time_zone)
        if any(
            bound is not None and bound.tzinfo is None
            for bound in (self.start, self.end)
        ):
            raise ValueError("The range needs instants with a time zone.")

    @classmethod
    def for_dates(cls, first: date, last: date, time_zone: str = "UTC") -> Self:
        """Create a scope covering the full local days from ``first`` through ``last``."""
        zone = ZoneInfo(time_zone)
        start = datetime.combine(first, time(), zone).astimezone(UTC)
        exclusive_end = datetime.combine(
            last + timedelta(days=1), time(), zone
        ).astimezone(UTC)
        return cls(
            start=start, end=exclusive_end - timedelta.resolution, time_zone=time_zone
        )

    def where(self, *filters: Filter) -> Self:
        """Return a copy with ``filters`` added to the segment."""
        return replace(
            self, segment=replace(self.segment, filters=self.segment.filters + filters)
        )

    def since_resets(self, sources: DataFrame) -> Self:
        """Return a copy that excludes data from before each website's last reset in ``sources``."""
        resets = sources.where(isnotnull("reset_at"))
        return replace(
            self, resets=resets.selectExpr("source_id AS website_id", "reset_at")
        )

    def with_segment(self, segment: Segment) -> Self:
        """Return a copy with a saved segment applied, overriding filters on the same dimensions."""
        overridden_columns = {item.column for item in segment.filters}
        retained_filters = tuple(
            item
            for item in self.segment.filters
            if item.column not in overridden_columns
        )
        exclude_bounces = segment.exclude_bounces or self.segment.exclude_bounces
        return replace(
            self,
            segment=Segment(
                retained_filters + segment.filters, segment.match, exclude_bounces
            ),
        )

    @property
    def is_filtered(self) -> bool:
        """Whether the scope has filters that can only be evaluated against the event table."""
        has_segment_filter = self.segment.filters or self.segment.exclude_bounces
        has_id_filter = self.visits is not None or self.events is not None
        return bool(
            has_segment_filter or has_id_filter or self.cohort or self.event_type
        )

    @property
    def unfiltered(self) -> Self:
        """A copy of this scope with only its IDs, range, resets and time zone."""
        return replace(self, segment=Segment(), cohort=None, event_type=None)

    @property
    def edges(self) -> tuple[datetime, datetime]:
        """The start and end in UTC, for reports that require a bounded range."""
        if self.start is None or self.end is None:
            raise ValueError("This report needs a range with a start and an end.")
        return self.start.astimezone(UTC), self.end.astimezone(UTC)

    def earlier(self, comparison: Comparison) -> Self:
        """Return a copy shifted back by the range length in whole minutes (prev) or a year (yoy)."""
        start, end = self.edges
        if comparison == "yoy":
            return replace(self, start=_subtract_year(start), end=_subtract_year(end))
        if comparison != "prev":
            raise ValueError(
                f"Unknown comparison {comparison!r}; choose 'prev' or 'yoy'."
            )
        duration = int((end - start) / MINUTE) * MINUTE
        return replace(self, start=start - duration, end=end - duration)

    def chart_unit(self, requested_unit: str | None = None) -> str:
        """Choose the chart granularity, using ``requested_unit`` unless too fine for the range."""
        start, end = self.edges
        months = (end.year - start.year) * 12 + end.month - start.month
        if (end - start) // MINUTE <= 60:
            finest_unit = "minute"
        elif (end - start).days <= 30:
            finest_unit = "hour"
        else:
            finest_unit = "day" if months <= 7 else "month"
        if requested_unit in TIME_UNITS[TIME_UNITS.index(finest_unit) :]:
            return requested_unit
        return "year" if months > 24 else finest_unit

    def on_sites(self, df: DataFrame) -> DataFrame:
        """Filter any table by the scope's IDs and drop rows that predate a website reset."""
        ids_by_column = {
            "website_id": self.websites,
            "session_id": self.sessions,
            "visit_id": self.visits,
            "event_id": self.events,
        }
        for column, ids in ids_by_column.items():
            if ids is not None and column in df.columns:
                df = df.where(col(column).isin(list(ids)))
        if self.resets is None or "created_at" not in df.columns:
            return df
        reset_predicate = isnull("reset_at") | (col("created_at") >= col("reset_at"))
        return (
            df.join(self.resets, "website_id", "left")
            .where(reset_predicate)
            .select(*df.columns)
        )

    def in_range(self, df: DataFrame) -> DataFrame:
        """Filter any fact table to the scope's websites and time range, pruning date partitions."""
        df = self.on_sites(df)
        if self.start is None and self.end is None:
            return df
        created_at = col("created_at")
        partition_date = col(BY_EVENT_DATE.name)
        is_partitioned = BY_EVENT_DATE.name in df.columns
        if self.start is not None:
            df = df.where(created_at >= self.start)
            df = (
                df.where(partition_date >= self.start.astimezone(UTC).date())
                if is_partitioned
                else df
            )
        if self.end is not None:
            df = df.where(created_at <= self.end)
            df = (
                df.where(partition_date <= self.end.astimezone(UTC).date())
                if is_partitioned
                else df
            )
        return df

    def condition(self) -> Column:
        """Return the row-level predicate for the segment filters and event type."""
        predicate = self.segment.condition()
        return (
            predicate & is_event_type(self.event_type) if self.event_type else predicate
        )

    def audience(self, events: DataFrame) -> DataFrame:
        """Return the events in range, applying the cohort filter and bounce exclusion if set."""
        df = self.in_range(events)
        if self.segment.exclude_bounces:
            page_views = (
                df.where(is_event_type(EventType.PAGE_VIEW)).groupBy(*VISIT_KEY).count()
            )
            df = semi_join(df, page_views.where(col("count") > 1), VISIT_KEY)
        if cohort := self.cohort:
            cohort_scope = Scope(
                self.websites, cohort.start, cohort.end, segment=cohort.segment
            )
            qualifying_events = cohort_scope.select(events).where(
                cohort.action.mentioned()
            )
            df = semi_join(df, qualifying_events, SESSION_KEY)
        return df

    def select(self, events: DataFrame) -> DataFrame:
        """Return the events that the scope covers."""
        df = self.audience(events)
        return df.where(self.condition()) if self.is_filtered else df


DEFAULT_SCOPE = Scope()


def _subtract_year(timestamp: datetime) -> datetime:
    is_leap_day = (timestamp.month, timestamp.day) == (2, 29)
    return timestamp.replace(
        year=timestamp.year - 1, day=28 if is_leap_day else timestamp.day
    )
