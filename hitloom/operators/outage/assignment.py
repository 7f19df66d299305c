"""Assign each missing hour's donor visits to distinct visitors from the day's roster.

Two visits by the same visitor in one hour would merge into a single visit. Each visitor is therefore
first guaranteed one slot per day. An hour's remaining slots go to visitors with no visit in that
hour, sampled without replacement and weighted by browsing intensity.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    nullifzero,
    when,
)

from hitloom.functions.ids import hash_to_unit_interval
from hitloom.operators.outage.audience import SITE_DAY_KEYS, AudienceModel
from hitloom.operators.outage.definition import Outage
from hitloom.operators.outage.donors import (
    MISSING_HOUR_KEYS,
    fill_slots,
    get_donor_visits,
)
from hitloom.operators.outage.roster import sample_daily_visitors
from hitloom.plans.draws import prefilter_sample_candidates, rank_by_draw
from hitloom.plans.groups import SkewAwareGroups, ScanStrategy
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.scans import running_count
from hitloom.session import materialize, run_concurrently

_VISITOR_COLUMNS = ("session_id", "origin", "return_rate", "intensity")


class VisitAssignment(NamedTuple):
    """The missing ``hours``, and their donor visits as ``slots`` with a visitor assigned to each.

    A slot is ``guaranteed`` if it is the one reserved for its visitor that day. It is ``crowded``
    if all of the day's visitors have their guaranteed slot in its hour, so one must be reused.
    """

    hours: DataFrame
    slots: DataFrame

    def roster(self) -> DataFrame:
        """Return each day's visitors with their assigned ``visits`` and ``events`` counts."""
        by_visitor = self.slots.groupBy(*SITE_DAY_KEYS, *_VISITOR_COLUMNS)
        totals = by_visitor.agg(
            count("*").alias("visits"), F.sum("keep_events").alias("events")
        )
        return totals.withColumn("is_new", col("origin") == "new")

    def days(self) -> DataFrame:
        """Return daily totals of ``visitors``, ``new_visitors``, ``visits`` and ``events``."""
        return (
            self.roster()
            .groupBy(*SITE_DAY_KEYS)
            .agg(
                count("*").alias("visitors"),
                count_if("is_new").alias("new_visitors"),
                *[F.sum(name).alias(name) for name in ("visits", "events")],
            )
        )


def build_visit_assignment(
    events: DataFrame, sessions: DataFrame, outage: Outage
) -> VisitAssignment:
    """Sample donor visits for each website's outage and assign a visitor to each."""
    spark = events.sparkSession
    load_donor_visits = partial(materialize, get_donor_visits(events, outage))
    audience, visits = run_concurrently(
        spark, [partial(AudienceModel, events, sessions, outage), load_donor_visits]
    )
    hours = audience.hours

    def build_ranked_slots() -> DataFrame:
        random_key = 1 - hash_to_unit_interval("spread", "day", "hour_of_day", "slot")
        slots = materialize(fill_slots(hours, visits).withColumn("draw", random_key))
        ranked = rank_by_draw(slots, SITE_DAY_KEYS, ties=["hour_start", "slot"])
        return materialize(ranked.drop("draw", "before"))

    slots, _ = run_concurrently(spark, [build_ranked_slots, lambda: audience.regulars])
    return VisitAssignment(
        hours,
        materialize(
            assign_visitors_to_slots(slots, sample_daily_visitors(audience, slots))
        ),
    )


def assign_visitors_to_slots(slots: DataFrame, roster: DataFrame) -> DataFrame:
    """Assign a visitor to each slot; ``slots`` must have a random ``rank`` within each day."""
    randomized = roster.withColumn(
        "draw", 1 - hash_to_unit_interval("shuf", "day", "session_id")
    )
    ranked_roster = rank_by_draw(randomized, SITE_DAY_KEYS, ["session_id"]).select(
        *SITE_DAY_KEYS, "rank", *_VISITOR_COLUMNS
    )
    paired = materialize(
        slots.join(ranked_roster, [*SITE_DAY_KEYS, "rank"], "full").drop("rank")
    )
    visitors, slots = (paired.where(isnotnull(name)) for name in ("session_id", "slot"))
    guaranteed = slots.where(isnotnull("session_id"))
    unassigned = slots.where(isnull("session_id"))

    def number_slots(df: DataFrame, strategy: ScanStrategy) -> DataFrame:
        return strategy.scan(df, MISSING_HOUR_KEYS, ["slot"], turn=running_count())

    hours = materialize(_get_unassigned_hours(slots, visitors))
    numbered = SkewAwareGroups(unassigned, MISSING_HOUR_KEYS).apply(
        unassigned.drop(*_VISITOR_COLUMNS), number_slots
    )
    pending = skew_safe_join(
        numbered,
        hours.select(*MISSING_HOUR_KEYS, "takers", "crowded"),
        MISSING_HOUR_KEYS,
    )
    pending = pending.withColumn("rank", (col("turn") - 1) % col("takers") + 1)
    assigned = skew_safe_join(
        pending,
        _sample_visitors_per_hour(visitors, hours),
        [*MISSING_HOUR_KEYS, "rank"],
    )
    guaranteed = guaranteed.withColumns(
        {"guaranteed": lit(True), "crowded": lit(False)}
    )
    return guaranteed.union(
        assigned.withColumn("guaranteed", lit(False)).select(*guaranteed.columns)
    )


def _get_unassigned_hours(slots: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return the hours with unassigned slots and the number of visitors to sample (``takers``)."""
    hours = slots.groupBy(*MISSING_HOUR_KEYS, "day", "hour_of_day").agg(
        count("session_id").alias("busy"), count_if(isnull("session_id")).alias("open")
    )
    available_count = nullifzero(col("count") - col("busy"))
    return (
        hours.where(col("open") > 0)
        .join(visitors.groupBy(*SITE_DAY_KEYS).count(), list(SITE_DAY_KEYS))
        .withColumns(
            {
                "takers": least("open", "count", available_count),
                "crowded": available_count.isNull(),
            }
        )
        .drop("busy", "open", "count")
    )


def _sample_visitors_per_hour(visitors: DataFrame, hours: DataFrame) -> DataFrame:
    """Draw a ranked, weighted sample of visitors per hour (Efraimidis and Spirakis, 2006)."""
    uniform = hash_to_unit_interval("hs", "day", "hour_of_day", "session_id")
    is_eligible = col("crowded") | ~col("busy_at").eqNullSafe(col("hour_start"))
    candidates = prefilter_sample_candidates(
        visitors.select(
            *SITE_DAY_KEYS, *_VISITOR_COLUMNS, col("hour_start").alias("busy_at")
        ),
        hours,
        on=SITE_DAY_KEYS,
        keys=MISSING_HOUR_KEYS,
        draw=when(is_eligible, F.pow(uniform, 1 / col("intensity"))),
        quota="takers",
        density=col("intensity"),
    )
    sampled = rank_by_draw(
        candidates, MISSING_HOUR_KEYS, ["session_id"], quota="takers"
    )
    return sampled.select(*MISSING_HOUR_KEYS, "rank", *_VISITOR_COLUMNS)
