"""Sample the visitors for each gap day, so that visitor counts are as plausible as event counts.

Each visitor in the roster has one ``origin``:

``core``
    A real visitor from before the gap with a high return rate.
``border``
    A real visitor who was active in the observed part of that day.
``new``
    A synthetic visitor on their first day, with behavior copied from a randomly sampled real one.
``newcomer``
    A synthetic visitor returning later in the gap. Only eligible if their template visitor returned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    least,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from hitloom.functions.ids import deterministic_uuid, hash_to_unit_interval
from hitloom.functions.text import holds
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.operators.outage.audience import SITE_DAY_KEYS, AudienceModel
from hitloom.operators.outage.seasonality import round_half_up
from hitloom.plans.draws import prefilter_sample_candidates, rank_by_draw
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.reshape import union_all
from hitloom.session import materialize

_BEHAVIOR_COLUMNS = ("return_rate", "intensity")
# Fallback for websites with no pre-gap visitors: the behavior of a visitor with a single visit.
_DEFAULT_BEHAVIOR = {"return_rate": 0.25, "intensity": 1.0}


def is_synthetic_visitor() -> Column:
    """Return a predicate that matches roster rows whose visitor has no real session."""
    return col("origin").isin("new", "newcomer")


def sample_daily_visitors(audience: AudienceModel, slots: DataFrame) -> DataFrame:
    """Return the visitors for each ``day`` with their ``origin``, ``return_rate`` and ``intensity``.

    ``slots`` contains the donor visits, numbered within each day by ``rank``. Each day gets its
    target visitor count, capped at its visit count, with the new-visitor share of the days around
    the gap. Without a target, every visit gets a new visitor. Returning visitors are sampled without
    replacement, weighted by return rate, and new visitors cover any shortfall. Sampling is
    hash-based, so reruns are deterministic.
    """
    daily_targets = materialize(_compute_daily_targets(slots, audience))
    visitor_slots = skew_safe_join(
        slots.select(*SITE_DAY_KEYS, col("rank").alias("seat")),
        daily_targets,
        SITE_DAY_KEYS,
    )
    synthetic_visitors = materialize(
        _generate_synthetic_visitors(
            visitor_slots.where(col("seat") <= col("visitors")), audience
        )
    )
    synthetic_candidates = synthetic_visitors.where(
        "ever_returns AND seat <= visitors - returning"
    )
    returning_visitors = materialize(
        _sample_returning_visitors(
            _get_return_candidates(audience, synthetic_candidates, daily_targets),
            daily_targets,
        )
    )

    returning_counts = returning_visitors.groupBy(*SITE_DAY_KEYS).agg(
        count("*").alias("found")
    )
    is_unfilled = col("seat") <= col("visitors") - zeroifnull("found")
    new_visitors = skew_safe_join(
        synthetic_visitors.withColumn("origin", lit("new")),
        returning_counts,
        SITE_DAY_KEYS,
        "left",
    )
    new_visitors = new_visitors.where(is_unfilled)
    return returning_visitors.unionByName(
        new_visitors.select(*returning_visitors.columns)
    )


def _compute_daily_targets(slots: DataFrame, audience: AudienceModel) -> DataFrame:
    visitors = least("count", "target_visitors")
    border_day = holds(col("border_day"))
    new_share = when(border_day, 0).otherwise(coalesce("nearby_new_share", lit(1)))
    return (
        slots.groupBy(*SITE_DAY_KEYS, "day_off")
        .count()
        .join(audience.targets, list(SITE_DAY_KEYS), "left")
        .join(audience.nearby_shares, [*SITE_KEY, "day_off"], "left")
        .select(
            *SITE_DAY_KEYS,
            border_day.alias("border_day"),
            visitors.alias("visitors"),
            (visitors - round_half_up(visitors * new_share)).alias("returning"),
        )
    )


def _generate_synthetic_visitors(
    visitor_slots: DataFrame, audience: AudienceModel
) -> DataFrame:
    """Generate one visitor per slot, copying a real visitor's behavior from their first day onward."""
    templates = audience.regulars.select(
        *SESSION_KEY,
        "return_rate",
        (col("active_days") > 1).alias("ever_returns"),
        col("first_day_visits").cast("double").alias("intensity"),
        hash_to_unit_interval("model", "session_id").alias("draw"),
    )
    ranked_templates = rank_by_draw(templates, SITE_KEY, ["session_id"]).drop(
        "session_id", "draw", "before"
    )
    session_id = deterministic_uuid(
        lit("visitor"), lit(audience.outage.tag), *SITE_DAY_KEYS, "seat"
    )
    visitors = (
        skew_safe_join(
            visitor_slots, templates.groupBy(*SITE_KEY).count(), SITE_KEY, "left"
        )
        .withColumn("session_id", session_id)
        .withColumn("rank", pmod(xxhash64("session_id"), col("count")) + 1)
    )
    return skew_safe_join(
        visitors, ranked_templates, [*SITE_KEY, "rank"], "left"
    ).fillna(_DEFAULT_BEHAVIOR)


def _get_return_candidates(
    audience: AudienceModel, synthetic_visitors: DataFrame, daily_targets: DataFrame
) -> DataFrame:
    """List visitors eligible to return, with ``border_day`` and optional ``since``/``until`` bounds."""
    border_days = daily_targets.where("border_day").select(*SITE_DAY_KEYS)
    border_visitors = skew_safe_join(
        audience.visitor_days.where("is_stored"), border_days, SITE_DAY_KEYS
    ).withColumns(
        {"return_rate": lit(1.0), "intensity": col("visits").cast("double")}
        | dict.fromkeys(("since", "until"), col("day"))
    )
    candidates_by_origin = {
        "core": audience.regulars.where("in_core").select(
            *SESSION_KEY, *_BEHAVIOR_COLUMNS
        ),
        "newcomer": synthetic_visitors.select(
            *SESSION_KEY, *_BEHAVIOR_COLUMNS, date_add("day", 1).alias("since")
        ),
        "border": border_visitors.select(
            *SESSION_KEY, *_BEHAVIOR_COLUMNS, "since", "until"
        ),
    }
    candidates = union_all(
        df.withColumn("origin", lit(origin))
        for origin, df in candidates_by_origin.items()
    )
    return materialize(candidates.withColumn("border_day", col("origin") == "border"))


def _sample_returning_visitors(
    candidates: DataFrame, daily_targets: DataFrame
) -> DataFrame:
    day, rate = col("day"), col("return_rate")
    is_eligible = ~holds(day < col("since")) & ~holds(day > col("until"))
    # The key below sorts like the standard sampling key, u ** (1 / rate), without clustering near zero.
    exponential_draw = -ln(hash_to_unit_interval("return", day, "session_id"))
    prefiltered = prefilter_sample_candidates(
        candidates,
        daily_targets.where(col("returning") > 0),
        on=[*SITE_KEY, "border_day"],
        keys=SITE_DAY_KEYS,
        draw=when(is_eligible, zeroifnull(rate / (rate + exponential_draw))),
        quota="returning",
        density=rate,
    )
    sampled = rank_by_draw(
        prefiltered, SITE_DAY_KEYS, ties=["session_id"], quota="returning"
    )
    return sampled.select(*SITE_DAY_KEYS, "session_id", "origin", *_BEHAVIOR_COLUMNS)
