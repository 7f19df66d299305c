"""Reports computed from the hourly rollup that match the results from raw events."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hitloom.functions.events import (
    is_activity,
    is_event_type,
    is_view,
    normalized_dimension_value,
)
from hitloom.functions.times import HOUR, time_bucket
from hitloom.model import PROFILE_COLUMNS, SESSION_KEY, SITE_KEY, VISIT_KEY, EventType
from hitloom.operators.maintenance.rollups import ROW_KEY, ROW_WEIGHT, RollupData
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.operators.traffic.rankings import rank_entry_exit_pages
from hitloom.operators.traffic.series import weekly_traffic
from hitloom.operators.visitors.profiles import build_profiles_from_visits
from hitloom.plans.groups import SkewAwareGroups
from hitloom.plans.joins import semi_join
from hitloom.plans.measures import MEASURES, SPAN_COLUMNS, measure_spans, merge_spans
from hitloom.plans.ranking import top_k
from hitloom.plans.reshape import stack, union_all

# Default year bounds for checking UTC offsets when a time range is open-ended.
_FIRST_YEAR, _LAST_YEAR = 2000, 2040
# A visit's entry and exit are each counted three times: for the visitor, the visit and the totals.
_ENTRY_EXIT_WEIGHT = 6


def select_hours(rollup: DataFrame, scope: Scope) -> DataFrame:
    """Filter the rollup to ``scope``, with ``created_at`` set to the start of each row's hour.

    Raises ``ValueError`` for event-level filters and for ranges or time zones not aligned to hours.
    """
    validate_scope(scope, rollup.columns)
    return scope.select(rollup.withColumn("created_at", col("hour_start")))


def traffic_from_rollup(
    rollup: DataFrame,
    dimensions: Sequence[str] = (),
    scope: Scope = DEFAULT_SCOPE,
    unit: str = "day",
) -> DataFrame:
    """Compute the five traffic measures per local time ``bucket``, in total and by dimension."""
    validate_scope(scope, rollup.columns, unit)
    keys = [*SITE_KEY, "bucket", "dimension", "value"]
    values = {
        "total": lit(""),
        **{name: normalized_dimension_value(name) for name in dimensions},
    }
    hourly_views = select_hours(rollup, scope).where(is_view())
    bucketed = hourly_views.withColumn(
        "bucket", time_bucket("hour_start", unit, scope.time_zone)
    )
    spans = stack(bucketed, [*SPAN_COLUMNS, "bucket"], values)
    return measure_spans(
        merge_spans(spans.where("dimension = 'total' OR value != ''"), keys), keys
    )


def rankings_from_rollup(
    rolled: RollupData,
    list_names: Sequence[str],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
) -> DataFrame:
    """Return the top values of each stored list by visitors, with their occurrence counts.

    Event names are counted over custom events, and all other lists over views.
    """
    group_keys = [*SITE_KEY, "list"]

    def sum_by_visitor(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys, "value", "session_id").agg(_sum_occurrences())

    is_counted = is_view() | (col("list") == "event_names")
    totals = (
        _run_partitioned_by_visitor(
            _select_values(rolled, list_names, scope).where(is_counted), sum_by_visitor
        )
        .groupBy(*group_keys, "value")
        .agg(count("session_id").alias("visitors"), _sum_occurrences())
    )
    return top_k(totals, group_keys, [desc("visitors"), "value"], limit)


def entry_exit_from_rollup(
    rollup: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 500
) -> DataFrame:
    """Return the top entry and exit pages by visitors."""
    validate_scope(scope, rollup.columns)

    def aggregate_visits(df: DataFrame) -> DataFrame:
        return merge_spans(
            df,
            SITE_KEY,
            min_by("entry_url", struct("min_time", "entry_id")).alias("entry_url"),
            max_by("exit_url", struct("max_time", "exit_id")).alias("exit_url"),
            bool_or(scope.condition()).alias("chosen"),
        )

    hourly_views = select_hours(rollup, scope.unfiltered).where(is_view())
    return rank_entry_exit_pages(
        _run_partitioned_by_visitor(
            hourly_views, aggregate_visits, _ENTRY_EXIT_WEIGHT
        ).where("chosen"),
        limit,
    )


def weekly_traffic_from_rollup(
    rollup: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count distinct visitors for each of the 168 local hours of the week."""
    return weekly_traffic(select_hours(rollup, scope), scope.unfiltered)


def event_series_from_rollup(
    rolled: RollupData,
    scope: Scope = DEFAULT_SCOPE,
    unit: str = "day",
    names: int | None = None,
) -> DataFrame:
    """Count occurrences per event name and local time ``bucket``.

    If ``names`` is set, only that many top event names are kept, ranked without the scope's filters.
    """
    validate_scope(scope, rolled.hours.columns, unit)
    name_keys = [*SITE_KEY, "event_name"]
    bucket = time_bucket("hour_start", unit, scope.time_zone)

    # Only custom events have names, so drop other rows before the filter join shuffles and sorts.
    custom_rollup = rolled._replace(
        hours=rolled.hours.where(is_event_type(EventType.CUSTOM))
    )

    def select_event_names(event_scope: Scope) -> DataFrame:
        values = _select_values(custom_rollup, ["event_names"], event_scope)
        return values.withColumnRenamed("value", "event_name")

    counts = (
        select_event_names(scope)
        .groupBy(*name_keys, bucket.alias("bucket"))
        .agg(_sum_occurrences())
    )
    if names is None:
        return counts
    totals = (
        select_event_names(scope.unfiltered).groupBy(*name_keys).agg(_sum_occurrences())
    )
    top_names = top_k(totals, SITE_KEY, [desc("occurrences"), "event_name"], names)
    return counts.join(top_names, name_keys, "left_semi")


def profiles_from_rollup(rollup: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return each visitor's activity totals and latest attributes.

    Missing attributes are empty strings rather than null.
    """

    def count_events(event_type: EventType) -> Column:
        return F.sum(when(is_event_type(event_type), col("row_count")).otherwise(0))

    def build_profiles(df: DataFrame) -> DataFrame:
        latest = struct(
            col("max_time").alias("created_at"), "exit_id", *PROFILE_COLUMNS
        )
        visits = df.groupBy(*VISIT_KEY).agg(
            F.min("min_time").alias("first_at"),
            F.max(latest).alias("latest"),
            count_events(EventType.PAGE_VIEW).alias("views"),
            count_events(EventType.CUSTOM).alias("events"),
        )
        return build_profiles_from_visits(visits, PROFILE_COLUMNS)

    return _run_partitioned_by_visitor(
        select_hours(rollup, scope).where(is_activity()), build_profiles
    )


def dashboard_from_rollup(
    rolled: RollupData, scope: Scope, series_scope: Scope, names: int | None = None
) -> DataFrame:
    """Combine four reports into one long-format table.

    There is one ``value`` per website, ``report``, ``item``, ``period`` and ``measure``. Items are
    entry and exit pages, weekdays by hour, event names by date, and visitors.
    """

    def unpivot(
        df: DataFrame, report: Column, item: str, period: Column, *measures: str
    ) -> DataFrame:
        labels = {"report": report, "item": col(item), "period": period}
        labelled = df.withColumns(
            {name: label.cast("string") for name, label in labels.items()}
        )
        values = {name: col(name).cast("long") for name in measures}
        return stack(labelled, [*SITE_KEY, *labels], values, "measure")

    entry_exit = entry_exit_from_rollup(rolled.hours, scope)
    weekly = weekly_traffic_from_rollup(rolled.hours, scope)
    series = event_series_from_rollup(rolled, series_scope, "day", names)
    visitors = profiles_from_rollup(rolled.hours, scope)
    no_period = lit("")
    visitor_measures = ("visits", "views", "events", "totaltime")
    return union_all(
        [
            unpivot(entry_exit, col("side"), "url_path", no_period, "rank", *MEASURES),
            unpivot(weekly, lit("weekly"), "weekday", col("hour_of_day"), "visitors"),
            unpivot(series, lit("events"), "event_name", col("bucket"), "occurrences"),
            unpivot(
                visitors, lit("visitors"), "session_id", no_period, *visitor_measures
            ),
        ]
    )


def validate_scope(
    scope: Scope, rollup_columns: Sequence[str], unit: str = "hour"
) -> None:
    """Raise ``ValueError`` if ``scope`` or ``unit`` needs a finer grain than the rollup has."""
    needs_events = any(
        item.column not in rollup_columns for item in scope.segment.filters
    )
    needs_events = needs_events or scope.events is not None or scope.resets is not None
    if needs_events or scope.cohort or scope.segment.exclude_bounces:
        raise ValueError("The rollup cannot answer filters on single events.")
    bounds = filter(None, (scope.start, scope.end and scope.end + timedelta.resolution))
    if unit in ("second", "minute") or any(
        b.timestamp() % HOUR.total_seconds() for b in bounds
    ):
        raise ValueError("The rollup can only answer in whole hours.")
    first_year = scope.start.year if scope.start else _FIRST_YEAR
    last_year = scope.end.year if scope.end else _LAST_YEAR
    zone = ZoneInfo(scope.time_zone)
    sample_dates = (
        datetime(year, month, 1)
        for year in range(first_year, last_year + 2)
        for month in (1, 7)
    )
    if any(zone.utcoffset(sample_date) % HOUR for sample_date in sample_dates):
        raise ValueError(f"{scope.time_zone} is not in whole hours from UTC.")


def _select_values(
    rolled: RollupData, list_names: Sequence[str], scope: Scope
) -> DataFrame:
    values = select_hours(
        rolled.values.where(col("list").isin(*list_names)), scope.unfiltered
    )
    if not scope.is_filtered:
        return values
    return semi_join(values, select_hours(rolled.hours, scope), ROW_KEY)


def _run_partitioned_by_visitor(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], weight: int = ROW_WEIGHT
) -> DataFrame:
    """Apply ``transform``, which must process each visitor independently, to ``df``.

    The number of tasks scales with the input, so larger inputs do not produce larger tasks.
    """
    return SkewAwareGroups(df, SESSION_KEY, weight).apply(
        df, lambda subset, _: transform(subset), multiplies=True
    )


def _sum_occurrences() -> Column:
    return F.sum("occurrences").alias("occurrences")
