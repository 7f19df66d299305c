"""Audit or roll back a previous outage repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hitloom.functions.text import holds
from hitloom.functions.times import local_date, elapsed_seconds
from hitloom.model import EVENT_ORDER, SESSION_KEY, SITE_KEY, VISIT_KEY
from hitloom.operators.outage.definition import GAP_BOUND_COLUMNS, Outage
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.measures import build_visit_spans
from hitloom.plans.ranking import percentage
from hitloom.plans.reshape import add_up, union_all
from hitloom.plans.scans import BEFORE_CURRENT_ROW, RunningAggregate
from hitloom.session import materialize
from hitloom.sources.schemas import EVENTS, SESSIONS
from hitloom.sources.store import TableStore

_IMPUTED_FLAG_BY_LABEL = {"real": False, "imputed": True}
_VISIT_METRICS = ("events", "visits", "bounces", "seconds")
_INTEGRITY_CHECKS = ("overlapping_pairs", "orphans", "out_of_range")
_ROLLBACK_COUNTS = (
    "events_removed",
    "events_kept",
    "sessions_removed",
    "sessions_kept",
)


def get_repaired_gaps(events: DataFrame, outage: Outage) -> DataFrame:
    """Return the gap bounds of each website that has imputed events."""
    is_repaired = bool_or(outage.is_imputed()).alias("is_repaired")
    gaps = events.groupBy(*SITE_KEY).agg(*outage.borders(), is_repaired)
    return gaps.where("is_repaired").drop("is_repaired")


def get_audit_events(events: DataFrame, outage: Outage) -> DataFrame:
    """Return deduplicated events of repaired websites, with gap bounds and an ``imputed`` flag."""
    projected = events.select(
        *VISIT_KEY, *EVENT_ORDER, "url_path", outage.is_imputed().alias("imputed")
    )
    return projected.join(
        materialize(get_repaired_gaps(events, outage)), list(SITE_KEY)
    ).distinct()


def compare_daily_counts(audit_events: DataFrame, outage: Outage) -> DataFrame:
    """Count real and imputed events per local day from :func:`get_audit_events` output."""
    dated_events = audit_events.withColumn(
        "day", local_date("created_at", outage.time_zone)
    )
    return _count_real_and_imputed(dated_events, "day")


def compare_page_shares(audit_events: DataFrame) -> DataFrame:
    """Compute each page's percentage of real and imputed events from :func:`get_audit_events`."""
    totals = _count_real_and_imputed(audit_events).toDF(
        *SITE_KEY, *_IMPUTED_FLAG_BY_LABEL
    )
    shares = {
        f"{label}_share": percentage(f"{label}_events", label)
        for label in _IMPUTED_FLAG_BY_LABEL
    }
    return (
        skew_safe_join(
            _count_real_and_imputed(audit_events, "url_path"), totals, SITE_KEY
        )
        .withColumns(shares)
        .drop(*_IMPUTED_FLAG_BY_LABEL)
    )


def audit_repair(audit_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Report real and imputed visit metrics and integrity violations from :func:`get_audit_events`."""
    size = col("views")
    created_at = col("created_at")
    metric_values = (
        size,
        lit(1),
        (size == 1).cast("int"),
        elapsed_seconds("min_time", "max_time"),
    )
    metrics = {
        f"{label}_{name}": when(col("imputed") == is_imputed, value)
        for label, is_imputed in _IMPUTED_FLAG_BY_LABEL.items()
        for name, value in zip(_VISIT_METRICS, metric_values, strict=True)
    }
    visits = build_visit_spans(
        audit_events, [*SITE_KEY, *GAP_BOUND_COLUMNS, "imputed"]
    ).withColumns(metrics)

    imputed = audit_events.where("imputed")
    known_sessions = sessions.select("session_id", lit(True).alias("is_known"))
    is_outside_gap = (created_at <= col("gap_start")) | (created_at >= col("gap_end"))
    violation_flags = skew_safe_join(
        imputed, known_sessions, ["session_id"], "left"
    ).withColumns(
        {
            "orphans": isnull("is_known").cast("int"),
            "out_of_range": is_outside_gap.cast("int"),
        }
    )
    overlaps = SkewAwareGroups(imputed, SESSION_KEY).apply(imputed, _count_overlaps)
    return (
        union_all([visits, violation_flags, overlaps])
        .groupBy(*SITE_KEY)
        .agg(
            *[F.max(name).alias(name) for name in GAP_BOUND_COLUMNS],
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in (*metrics, *_INTEGRITY_CHECKS)
            ],
        )
    )


def roll_back_repair(
    events: DataFrame, sessions: DataFrame, outage: Outage, store: TableStore
) -> DataFrame:
    """Revert the repair in both tables and return removed and kept counts per repaired website."""

    def validate_rollback(staged_store: TableStore) -> None:
        if staged_store.read(EVENTS).where(outage.is_imputed()).count():
            raise RuntimeError(
                f"Events tagged {outage.tag!r} would remain after the rollback."
            )

    gaps = materialize(get_repaired_gaps(events, outage))
    created_at = col("created_at")
    in_gap = holds((created_at > col("gap_start")) & (created_at < col("gap_end")))
    sessions_with_gaps = sessions.join(gaps, list(SITE_KEY), "left")
    overwrites = {
        EVENTS: events.where(~outage.is_imputed()),
        SESSIONS: sessions_with_gaps.where(~in_gap),
    }
    store.commit(replace=overwrites, check=validate_rollback)

    imputed = events.where(outage.is_imputed())
    dfs_to_count = (
        imputed,
        store.read(EVENTS),
        sessions_with_gaps.where(in_gap),
        store.read(SESSIONS),
    )
    indicators = union_all(
        df.select(*SITE_KEY, lit(1).alias(name))
        for name, df in zip(_ROLLBACK_COUNTS, dfs_to_count, strict=True)
    )
    return gaps.join(add_up(indicators, _ROLLBACK_COUNTS).fillna(0), list(SITE_KEY))


def _count_real_and_imputed(audit_events: DataFrame, *keys: str) -> DataFrame:
    is_imputed = col("imputed")
    return audit_events.groupBy(*SITE_KEY, *keys).agg(
        count_if(~is_imputed).alias("real_events"),
        count_if(is_imputed).alias("imputed_events"),
    )


def _count_overlaps(imputed: DataFrame, walk: ScanStrategy) -> DataFrame:
    """Count overlapping visits with a sweep line, avoiding a self-join.

    Each visit overlaps those still open when it starts. At equal timestamps, ends sort first, then
    zero-duration visits, then starts, so visits that only share an endpoint do not overlap.
    """
    start_delta = (col("min_time") < col("max_time")).cast("int")
    endpoints = array(
        struct(col("min_time").alias("at"), start_delta.alias("change")),
        when(
            start_delta == 1,
            struct(col("max_time").alias("at"), lit(-1).alias("change")),
        ),
    )
    deltas = build_visit_spans(imputed, SITE_KEY).select(
        *VISIT_KEY, inline(array_compact(endpoints))
    )
    open_counts = walk.scan(
        deltas,
        SESSION_KEY,
        ["at", "change", "visit_id"],
        overlapping_pairs=RunningAggregate("sum", "change", BEFORE_CURRENT_ROW),
    )
    return open_counts.where(col("change") >= 0).select(*SITE_KEY, "overlapping_pairs")
