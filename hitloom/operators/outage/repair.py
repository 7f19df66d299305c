"""Generate tagged events from assigned donor slots and commit them to the table store."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hitloom.functions.ids import deterministic_uuid, hash_to_unit_interval
from hitloom.functions.times import SECOND, to_micros
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY, VISITOR_COLUMNS
from hitloom.operators.outage.assignment import VisitAssignment, build_visit_assignment
from hitloom.operators.outage.definition import Outage
from hitloom.operators.outage.donors import SLOT_KEYS
from hitloom.operators.outage.roster import is_synthetic_visitor
from hitloom.operators.visitors.visits import with_gap_visit_ids
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join, semi_join
from hitloom.plans.ranking import first_per_group
from hitloom.plans.reshape import add_up, union_all
from hitloom.plans.scans import running_count
from hitloom.session import materialize
from hitloom.sources.schemas import EVENTS, SESSIONS, Table
from hitloom.sources.store import TableStore

REJECTED_WEBSITES = Table("outage_refused_website")
DAILY_IMPUTATION = Table("outage_daily_fill")

_DONOR_KEYS = (*SITE_KEY, "visit_id")
# A copied visit starts at least _END_MARGIN seconds before its hour's missing interval ends, except
# that the window of possible start times is never shorter than _MIN_SPREAD seconds.
_END_MARGIN, _MIN_SPREAD = 300, 60


class ImputationResult(NamedTuple):
    """The visit-to-visitor assignment (``casting``) and the resulting events and new sessions."""

    casting: VisitAssignment
    events: DataFrame
    new_sessions: DataFrame


def impute(events: DataFrame, sessions: DataFrame, outage: Outage) -> ImputationResult:
    """Compute the imputed events and sessions for each website's gap without committing them."""
    assignment = build_visit_assignment(events, sessions, outage)
    slots = assignment.slots.withColumn("is_new", is_synthetic_visitor())
    copied_events = materialize(_copy_donor_events(events, slots, outage))

    profiles = _build_imputed_sessions(copied_events, sessions)
    profile_columns = ("distinct_id", *VISITOR_COLUMNS)
    sessionized = with_gap_visit_ids(copied_events)
    imputed = materialize(
        skew_safe_join(
            sessionized.drop(*profile_columns),
            profiles.select(*SESSION_KEY, *profile_columns),
            SESSION_KEY,
        )
    )
    return ImputationResult(assignment, imputed, profiles.where("is_new"))


def repair_outage(
    events: DataFrame, sessions: DataFrame, outage: Outage, store: TableStore
) -> DataFrame:
    """Impute each website's gap and write events, sessions and reports in a single commit.

    Websites that already have tagged events are rejected. If the store lacks the events or sessions
    table, it is initialized from the input. Returns the imputed events, each with its slot and the
    donor's ``source_event_id``.
    """
    repaired_sites = (
        events.where(outage.is_imputed())
        .groupBy(*SITE_KEY)
        .agg(count("*").alias("events"))
    )
    repaired_sites = materialize(repaired_sites)
    result = impute(
        events.join(repaired_sites, list(SITE_KEY), "left_anti"), sessions, outage
    )
    inserts = {EVENTS: result.events, SESSIONS: result.new_sessions}
    overwrites = {
        REJECTED_WEBSITES: repaired_sites,
        DAILY_IMPUTATION: _summarize_daily_imputation(
            result.casting.hours, result.events
        ),
    }
    for table, df in {EVENTS: events, SESSIONS: sessions}.items():
        if not store.has(table):
            overwrites[table] = union_all([df, inserts.pop(table)])
    store.commit(insert=inserts, replace=overwrites)
    return result.events


def _copy_donor_events(
    events: DataFrame, slots: DataFrame, outage: Outage
) -> DataFrame:
    """Copy each donor's first ``keep_events`` events, shifted by one offset into the slot's hour."""

    def number_events(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
        return strategy.scan(
            df.distinct(), _DONOR_KEYS, EVENT_ORDER, number=running_count()
        )

    donor_events = semi_join(
        outage.history(events).select(*EVENTS.columns), slots, _DONOR_KEYS
    )
    donor_groups = SkewAwareGroups(
        slots.select(*_DONOR_KEYS, "size").distinct(), _DONOR_KEYS, weight=col("size")
    )
    source_events = donor_groups.apply(donor_events, number_events).withColumnsRenamed(
        {"event_id": "source_event_id", "session_id": "source_session_id"}
    )
    spread_seconds = greatest(
        col("lost_micros") / to_micros(SECOND) - _END_MARGIN, lit(_MIN_SPREAD)
    )
    jitter_micros = floor(
        hash_to_unit_interval("start", "day", "hour_of_day", "slot") * spread_seconds
    ) * to_micros(SECOND)
    offset_micros = unix_micros("lost_from") + jitter_micros - unix_micros("first_at")
    event_key = (*SITE_KEY, unix_micros("hour_start"), "slot", "source_event_id")
    created_at = col("created_at")
    return (
        skew_safe_join(source_events, slots, _DONOR_KEYS)
        .where(col("number") <= col("keep_events"))
        .withColumns(
            {
                "created_at": timestamp_micros(unix_micros(created_at) + offset_micros),
                "event_id": deterministic_uuid(lit(outage.tag), *event_key),
                "tag": lit(outage.tag),
            }
        )
        .where((created_at > col("gap_start")) & (created_at < col("gap_end")))
        .select(
            *EVENTS.columns,
            *SLOT_KEYS[1:],
            "day",
            "is_new",
            "source_event_id",
            "source_session_id"
        )
    )


def _build_imputed_sessions(copied_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one session per visitor. New visitors get their first donor's profile, anonymized."""
    is_new = col("is_new")
    template_id = when(is_new, col("source_session_id")).otherwise(col("session_id"))
    templates = sessions.select(
        col("session_id").alias("model_id"),
        struct("distinct_id", *VISITOR_COLUMNS).alias("model"),
    )
    return (
        skew_safe_join(
            first_per_group(copied_events, SESSION_KEY, EVENT_ORDER).withColumn(
                "model_id", template_id
            ),
            templates,
            ["model_id"],
            "left",
        )
        .withColumn("model", coalesce("model", struct("distinct_id", *VISITOR_COLUMNS)))
        .select(*SESSION_KEY, "created_at", is_new, "model.*")
        .withColumn("distinct_id", when(~is_new, col("distinct_id")))
    )


def _summarize_daily_imputation(hours: DataFrame, imputed: DataFrame) -> DataFrame:
    """Return target and inserted event counts per website and day."""
    targets = hours.select(*SITE_KEY, "day", "target_events")
    inserted = imputed.select(*SITE_KEY, "day", lit(1).alias("inserted_events"))
    return add_up(
        union_all([targets, inserted]), ["target_events", "inserted_events"]
    ).fillna(0)
