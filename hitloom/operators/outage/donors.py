"""Sample real visits as donors for imputing missing traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    least,
    transform,
)

from hitloom.functions.ids import hash_to_unit_interval
from hitloom.model import EVENT_ORDER, SITE_KEY, VISIT_KEY
from hitloom.operators.outage.definition import GAP_BOUND_COLUMNS, Outage
from hitloom.operators.outage.seasonality import (
    build_hourly_calendar,
    estimate_missing_hours,
)
from hitloom.plans.draws import prefilter_sample_candidates, rank_by_draw
from hitloom.session import materialize_all

MISSING_HOUR_KEYS = ("website_id", "hour_start")
SLOT_KEYS = (*MISSING_HOUR_KEYS, "slot")

# A visit's sampling weight is its size raised to this power, which compensates for truncation.
_SIZE_BIAS = 0.05


def prepare_donor_inputs(events: DataFrame, outage: Outage) -> list[DataFrame]:
    """Materialize and return the hours to impute and the candidate donor visits."""
    hours = get_hours_to_impute(build_hourly_calendar(events, outage), outage)
    return materialize_all(hours, get_donor_visits(events, outage))


def get_hours_to_impute(calendar: DataFrame, outage: Outage) -> DataFrame:
    """Return the missing hours in the hourly calendar that have a positive event target."""
    hours = estimate_missing_hours(calendar, outage).select(
        *(
            *MISSING_HOUR_KEYS,
            *GAP_BOUND_COLUMNS,
            "lost_from",
            "lost_micros",
            "target_events",
        ),
        *("day", "hour_of_day", "day_off", "band"),
    )
    return hours.where(col("target_events") > 0)


def get_donor_visits(events: DataFrame, outage: Outage) -> DataFrame:
    """Return each historical visit with its ``size``, visitor and first event's calendar columns."""
    visits = (
        outage.history(events)
        .select(*VISIT_KEY, *EVENT_ORDER)
        .distinct()
        .groupBy(*SITE_KEY, "visit_id")
        .agg(
            count("*").alias("size"),
            F.min("created_at").alias("first_at"),
            F.min("session_id").alias("session_id"),
        )
    )
    dated_visits = outage.with_calendar(visits, "first_at")
    return dated_visits.select(*visits.columns, "day", "day_off", "band")


def fill_slots(hours: DataFrame, visits: DataFrame) -> DataFrame:
    """Assign donor visits to numbered slots in each missing hour until its event target is met.

    Donors come from the same day type and the nearest non-empty band. Sampling is weighted and
    without replacement (Efraimidis and Spirakis, 2006), and hash-based so reruns are deterministic.
    A visit is a candidate only for the few missing hours matched to its band, and ``keep_events``
    truncates the last visit of each hour.
    """
    day_type_keys = [*SITE_KEY, "day_off"]
    bands = visits.groupBy(*day_type_keys).agg(collect_set("band").alias("bands"))
    distances = transform("bands", lambda band: array(F.abs(band - col("band")), band))
    matched_hours = hours.join(bands, day_type_keys).withColumn(
        "band", array_min(distances)[1]
    )

    size = col("size")
    target = col("target_events")
    uniform_draw = hash_to_unit_interval("slot", "day", "hour_of_day", "visit_id")
    candidates = prefilter_sample_candidates(
        visits.drop("day", "session_id"),
        matched_hours.drop("bands"),
        on=[*day_type_keys, "band"],
        keys=MISSING_HOUR_KEYS,
        draw=F.pow(uniform_draw, 1 / F.pow(size, _SIZE_BIAS)),
        quota="target_events",
        weight=size,
    )
    sampled = rank_by_draw(
        candidates, MISSING_HOUR_KEYS, ["visit_id"], size, "target_events"
    )
    return sampled.withColumns(
        {
            "slot": col("rank").cast("int"),
            "keep_events": least(size, target - col("before")),
        }
    ).drop("rank", "before", "draw", "band")
