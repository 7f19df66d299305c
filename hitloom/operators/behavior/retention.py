"""Cohort retention: count the visitors who return in the days after they were first seen."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, datediff, explode, when

from hitloom.functions.times import local_date
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import percentage


def retention(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, max_days: int = 31
) -> DataFrame:
    """Compute the percentage of each daily cohort that is active ``day_number`` local days later.

    A visitor's cohort date is the first day with an event that matches the scope's filters. Any
    event counts as a return, so a filtered scope can also yield negative day numbers. Aggregation
    state per visitor is just the set of active dates, which is bounded by the date range.
    """
    cohort_key = [*SITE_KEY, "cohort_date"]
    event_date = local_date("created_at", scope.time_zone)
    day_number = col("day_number")
    return_counts = (
        scope.audience(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(when(scope.condition(), event_date)).alias("cohort_date"),
            collect_set(event_date).alias("days"),
        )
        .withColumn("day", explode("days"))
        .withColumn("day_number", datediff("day", "cohort_date"))
        .where(day_number <= max_days)
        .groupBy(*cohort_key, day_number)
        .agg(count("*").alias("returned"))
    )
    # Every cohort member is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("returned").over(Window.partitionBy(*cohort_key))
    return return_counts.select(
        *cohort_key, day_number, cohort_size.alias("visitors"), "returned"
    ).withColumn("percentage", percentage("returned", "visitors"))
