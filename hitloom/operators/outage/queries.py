"""Entry points for outage jobs that run on a folder of tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hitloom.operators.outage import donors, repair, review, seasonality
from hitloom.operators.outage.assignment import build_visit_assignment
from hitloom.operators.outage.audience import AudienceModel
from hitloom.operators.outage.backtest import HoldoutBacktest, ErrorTolerance
from hitloom.operators.outage.definition import Outage
from hitloom.operators.outage.donors import MISSING_HOUR_KEYS, SLOT_KEYS
from hitloom.session import materialize
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables

AUDIT_DAYS = Table("outage_audit_day")
AUDIT_PAGES = Table("outage_audit_page")
DAILY_VISITORS = Table("outage_daily_visitors")

MARCH_OUTAGE = Outage(
    probe=datetime(2026, 3, 19, tzinfo=UTC),
    start=datetime(2026, 2, 16, tzinfo=UTC),
    end=datetime(2026, 4, 6, tzinfo=UTC),
    excluded_dates=(date(2026, 4, 2),),
)
HOLDOUT_DATES = tuple(date(2026, 3, day) for day in range(10, 13))
OUTAGE_DATES = tuple(date(2026, 3, day) for day in range(17, 21))
BACKTEST_OUTAGE = replace(
    MARCH_OUTAGE, excluded_dates=OUTAGE_DATES + MARCH_OUTAGE.excluded_dates
)
"""The same history window for backtests, which must not train on the real outage dates."""


def outage_coverage(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Return each website's tracking gap and its traffic in every fully observed hour."""
    calendar = seasonality.build_hourly_calendar(Tables(spark, folder).events, outage)
    return seasonality.observed_hours(calendar)


def seasonal_baseline(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Estimate each website's expected events per weekday and hour from its observed hours."""
    calendar = seasonality.build_hourly_calendar(Tables(spark, folder).events, outage)
    return seasonality.compute_weekly_baseline(calendar)


def outage_targets(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Estimate the missing events per hour from the baseline and the trend across the gap."""
    calendar = seasonality.build_hourly_calendar(Tables(spark, folder).events, outage)
    hours = seasonality.estimate_missing_hours(calendar, outage)
    return hours.select(
        *MISSING_HOUR_KEYS, "lost_fraction", "trend_factor", "target_events"
    )


def sample_donor_visits(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Deterministically sample real visits from similar days and hours to meet hourly targets."""
    slots = donors.fill_slots(
        *donors.prepare_donor_inputs(Tables(spark, folder).events, outage)
    )
    return slots.select(*SLOT_KEYS, "visit_id", "size", "keep_events")


def outage_visitor_targets(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Estimate each day's missing total and new visitors from the ratios on observed days."""
    tables = Tables(spark, folder)
    targets = AudienceModel(tables.events, tables.sessions, outage).targets
    return targets.withColumnRenamed("day", "gap_date")


def outage_returning_core(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Return each visitor's pre-gap return rate and flag the core eligible to return in the gap."""
    tables = Tables(spark, folder)
    return AudienceModel(tables.events, tables.sessions, outage).regulars


def outage_visitor_roster(
    spark: SparkSession, folder: str, *, outage: Outage = MARCH_OUTAGE
) -> DataFrame:
    """Return each gap day's new and returning visitors with their allocated donor visits."""
    tables = Tables(spark, folder)
    roster = build_visit_assignment(tables.events, tables.sessions, outage).roster()
    return roster.withColumnRenamed("day", "gap_date")


def outage_slot_assignment(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    outage: Outage = MARCH_OUTAGE,
) -> DataFrame:
    """Assign each donor visit to an available visitor and write daily visitor and visit counts.

    ``session_id`` is null if all of the day's visitors have their guaranteed visit in that hour.
    """
    tables = Tables(spark, folder)
    assignment = build_visit_assignment(tables.events, tables.sessions, outage)
    TableStore(spark, output).commit(replace={DAILY_VISITORS: assignment.days()})
    available_session_id = when(~col("crowded"), col("session_id")).alias("session_id")
    return assignment.slots.select(
        *SLOT_KEYS, "visit_id", "keep_events", available_session_id, "guaranteed"
    )


def outage_reconstruct(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    outage: Outage = MARCH_OUTAGE,
) -> DataFrame:
    """Fill the gap with tagged copies of real visits, commit, and return the imputed events."""
    tables = Tables(spark, folder)
    imputed = repair.repair_outage(
        tables.events, tables.sessions, outage, TableStore(spark, output)
    )
    return imputed.select(
        *(
            *SLOT_KEYS,
            "source_event_id",
            "event_id",
            "session_id",
            "visit_id",
            "created_at",
        ),
        *("event_type", "event_name", "url_path", "referrer_domain", "tag"),
    )


def outage_backtest(
    spark: SparkSession,
    folder: str,
    *,
    outage: Outage = BACKTEST_OUTAGE,
    held_dates: Sequence[date] = HOLDOUT_DATES,
    tolerance: ErrorTolerance = ErrorTolerance(),
) -> DataFrame:
    """Impute held-out days and evaluate daily events, visitors and returning share."""
    tables = Tables(spark, folder)
    return HoldoutBacktest(tables.events, tables.sessions, outage, held_dates).by_day(
        tolerance
    )


def outage_gap_scores(
    spark: SparkSession,
    folder: str,
    *,
    outage: Outage = BACKTEST_OUTAGE,
    held_dates: Sequence[date] = HOLDOUT_DATES,
) -> DataFrame:
    """Impute held-out days and evaluate distinct visitors and visits over the whole period."""
    tables = Tables(spark, folder)
    return HoldoutBacktest(
        tables.events, tables.sessions, outage, held_dates
    ).over_the_gap()


def outage_audit(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    outage: Outage = MARCH_OUTAGE,
) -> DataFrame:
    """Audit a previous repair and write real vs. imputed event counts per day and per page."""
    tables = Tables(spark, folder)
    audit_events = materialize(review.get_audit_events(tables.events, outage))
    TableStore(spark, output).commit(
        replace={
            AUDIT_DAYS: review.compare_daily_counts(audit_events, outage),
            AUDIT_PAGES: review.compare_page_shares(audit_events),
        }
    )
    return review.audit_repair(audit_events, tables.sessions)


def outage_rollback(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    outage: Outage = MARCH_OUTAGE,
) -> DataFrame:
    """Rewrite the tables without the imputed events and the sessions created inside the gap."""
    tables = Tables(spark, folder)
    return review.roll_back_repair(
        tables.events, tables.sessions, outage, TableStore(spark, output)
    )
