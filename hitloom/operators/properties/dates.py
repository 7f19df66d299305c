"""Profiles of date-valued properties, such as renewal or delivery dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from hitloom.functions.times import time_bucket, week_start
from hitloom.model import DataType
from hitloom.operators.properties.conditions import has_type
from hitloom.plans.ranking import percent_of_total

# Maximum date span, in days, for each histogram bucket unit. Longer spans are bucketed by year.
_UNIT_SPANS = {"day": 45, "week": 180, "month": 730}


def count_date_values(
    properties: DataFrame, keys: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Count rows per property and local timestamp (``moment``), truncated to the second."""
    local_timestamp = time_bucket("date_value", "second", time_zone).alias("moment")
    date_properties = properties.where(
        has_type(DataType.DATE) & isnotnull("date_value")
    )
    return date_properties.groupBy(*keys, local_timestamp).agg(
        count("*").alias("total")
    )


def compute_weekday_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each property's percentage of rows per ``weekday``, with Sunday as 0.

    ``counts`` is the output of :func:`count_date_values`.
    """
    weekday = (dayofweek("moment") - 1).alias("weekday")
    totals = counts.groupBy(*keys, weekday).agg(F.sum("total").alias("total"))
    return totals.withColumn("share", percent_of_total("total", keys))


def build_date_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram per property from :func:`count_date_values` output.

    The bucket unit depends on the property's date span. Every row also includes the property's
    earliest, latest and most frequent (``busiest``) date, with ties broken by the later date.
    """
    day = col("day")
    property_window = Window.partitionBy(*keys)
    span_days = datediff("latest", "earliest")
    unit = coalesce(
        *[when(span_days <= max_days, name) for name, max_days in _UNIT_SPANS.items()],
        lit("year")
    )
    bucket = (
        when(col("unit") == "day", day)
        .when(col("unit") == "week", week_start(day))
        .otherwise(call_function("trunc", day, "unit"))
    )
    summary_columns = {
        "earliest": F.min(day).over(property_window),
        "latest": F.max(day).over(property_window),
        "busiest": max_by(day, struct("total", day)).over(property_window),
    }
    return (
        counts.groupBy(*keys, to_date("moment").alias("day"))
        .agg(F.sum("total").alias("total"))
        .withColumns(summary_columns)
        .withColumn("unit", unit)
        .groupBy(*keys, bucket.alias("bucket"), "unit", *summary_columns)
        .agg(F.sum("total").alias("total"))
        .select(*keys, "bucket", "unit", "total", *summary_columns)
    )
