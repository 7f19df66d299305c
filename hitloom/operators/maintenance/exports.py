"""The seven standard reports that a website's owner can download."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit

from hitloom.functions.events import is_view, normalized_dimension_value
from hitloom.model import SESSION_KEY, SITE_KEY
from hitloom.operators.events.metrics import top_events
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import top_k
from hitloom.plans.reshape import stack

# Maps each visitor-count report to the dimension it groups by.
VISITOR_REPORTS = {
    "pages": "path",
    "referrers": "referrer",
    "browsers": "browser",
    "os": "os",
    "devices": "device",
    "countries": "country",
}


def standard_reports(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 500
) -> DataFrame:
    """Return the top ``limit`` names per website and ``report``.

    The events report is ranked by occurrences, and all others by distinct visitors.
    """
    group_keys = [*SITE_KEY, "report"]
    values = {
        report: normalized_dimension_value(dimension)
        for report, dimension in VISITOR_REPORTS.items()
    }
    visitor_counts = (
        stack(
            scope.select(events).where(is_view()), SESSION_KEY, values, "report", "name"
        )
        .where(col("name") != "")
        .groupBy(*group_keys, "name")
        .agg(count_distinct("session_id").alias("total"))
    )
    event_counts = (
        top_events(events, scope, limit)
        .withColumnsRenamed({"event_name": "name", "occurrences": "total"})
        .withColumn("report", lit("events"))
    )
    ranked = top_k(
        visitor_counts, group_keys, [desc("total"), "name"], limit
    ).unionByName(event_counts)
    return ranked.select(*group_keys, "rank", "name", "total")
