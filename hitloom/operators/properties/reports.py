"""Reports on the property rows returned by :mod:`hitloom.operators.properties.selection`.

Most work for both events and visitors; ``keys`` are the columns that identify a property.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from hitloom.functions.json_values import array_elements_as_strings
from hitloom.functions.times import (
    HOUR,
    floor_time,
    format_iso8601,
    local_date,
    time_bucket,
)
from hitloom.model import SESSION_KEY, SITE_KEY, DataType
from hitloom.operators.properties.conditions import has_type, property_value_as_text
from hitloom.plans.groups import SkewAwareGroups
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.quantiles import percentile, compute_value_positions
from hitloom.plans.ranking import top_k
from hitloom.session import materialize

EVENT_PROPERTY_KEYS = ("website_id", "event_name", "data_key")
SESSION_PROPERTY_KEYS = ("website_id", "data_key")

_FIELD_KEYS = ("website_id", "data_key", "data_type")


def event_property_totals(properties: DataFrame) -> DataFrame:
    """Count events with properties, distinct property keys and property rows per website."""
    return properties.groupBy(*SITE_KEY).agg(
        count_distinct("event_id").alias("events"),
        count_distinct("data_key").alias("properties"),
        count("*").alias("records"),
    )


def event_fields(properties: DataFrame) -> DataFrame:
    """Count property rows per website, key and type."""
    return properties.groupBy(*_FIELD_KEYS).agg(count("*").alias("total"))


def event_catalog(properties: DataFrame, limit: int = 500) -> DataFrame:
    """Return each website's most frequent combinations of event name, key and type.

    ``field_total`` is the row count for the key and type across all event names.
    """
    entry_keys = ("event_name", "data_key", "data_type")
    counts = properties.groupBy(*SITE_KEY, *entry_keys).agg(count("*").alias("total"))
    field_totals = counts.groupBy(*_FIELD_KEYS).agg(F.sum("total").alias("field_total"))
    ranked = top_k(counts, SITE_KEY, [desc("total"), *entry_keys], limit)
    return ranked.join(field_totals, list(_FIELD_KEYS)).select(
        *SITE_KEY, *entry_keys, "rank", "total", "field_total"
    )


def session_catalog(
    properties: DataFrame, with_key: str, limit: int = 500
) -> DataFrame:
    """Return the top keys and types by visitor count, and how many visitors also have ``with_key``."""
    sessions_with_key = properties.where(col("data_key") == with_key)
    counts = (
        skew_safe_join(
            properties,
            sessions_with_key.select(*SESSION_KEY, lit(True).alias("holds")),
            SESSION_KEY,
            "left",
        )
        .groupBy(*_FIELD_KEYS)
        .agg(
            count("*").alias("sessions"),
            count("holds").alias(f"sessions_with_{with_key}"),
        )
    )
    ranked = top_k(counts, SITE_KEY, [desc("sessions"), "data_key", "data_type"], limit)
    return ranked.select(
        *_FIELD_KEYS, "rank", "sessions", f"`sessions_with_{with_key}`"
    )


def top_values(
    properties: DataFrame, keys: Sequence[str], limit: int, weight: Column | int = 1
) -> DataFrame:
    """Return the top values of each property by ``total`` weight.

    Dates are truncated to the hour, and array elements are counted individually.
    """
    hour = format_iso8601(floor_time("date_value", HOUR))
    scalar_value = when(has_type(DataType.DATE), hour).otherwise(
        property_value_as_text()
    )
    totals = (
        _explode_values(properties, scalar_value)
        .groupBy(*keys, "value")
        .agg(F.sum(lit(weight)).alias("total"))
    )
    ranked = top_k(totals, keys, [desc("total"), "value"], limit)
    return ranked.select(*keys, "value", "rank", "total")


def value_series(
    properties: DataFrame,
    keys: Sequence[str],
    count_expr: Column,
    unit: str = "day",
    time_zone: str = "UTC",
) -> DataFrame:
    """Aggregate ``count_expr`` per text, boolean or array element and local time ``bucket``."""
    categorical = properties.where(
        has_type(DataType.TEXT, DataType.BOOLEAN, DataType.ARRAY)
    )
    bucket = time_bucket("created_at", unit, time_zone).alias("bucket")
    return (
        _explode_values(categorical, col("string_value"))
        .groupBy(*keys, "value", bucket)
        .agg(count_expr)
    )


def numeric_series(
    properties: DataFrame,
    keys: Sequence[str],
    unit: str = "day",
    time_zone: str = "UTC",
) -> DataFrame:
    """Compute the count, sum and mean of each numeric property per local time ``bucket``."""
    bucket = time_bucket("created_at", unit, time_zone).alias("bucket")
    return (
        _select_numeric_values(properties)
        .groupBy(*keys, bucket)
        .agg(*_weighted_aggregates(lit(1)))
    )


def numeric_stats(
    properties: DataFrame, keys: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Compute the count, exact sum, mean, exact median and range of each numeric property.

    Each property has one row per local date, plus an overall row with ``period`` set to ``all``.
    """
    group_keys = [*keys, "period"]
    numeric_values = materialize(
        _select_numeric_values(properties).select(*keys, "created_at", "value")
    )
    periods = array(local_date("created_at", time_zone).cast("string"), lit("all"))
    positions = compute_value_positions(
        numeric_values.withColumn("period", explode(periods)),
        group_keys,
        SkewAwareGroups(numeric_values, keys).walk,
    )
    return positions.groupBy(*group_keys).agg(
        *_weighted_aggregates(col("copies")),
        percentile(50).alias("median"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def rank_values_by_activity(
    properties: DataFrame, activity: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top values of visitors' text properties by total activity.

    ``activity`` has one row per visitor with ``activity``, ``visits``, ``views`` and ``events``.
    """
    text_properties = properties.where(
        has_type(DataType.TEXT) & (col("string_value") != "")
    )
    values = text_properties.select(
        *SESSION_KEY, "data_key", col("string_value").alias("value")
    )
    metrics = ("activity", "sessions", "visits", "views", "events")
    totals = (
        skew_safe_join(values.withColumn("sessions", lit(1)), activity, SESSION_KEY)
        .groupBy(*SESSION_PROPERTY_KEYS, "value")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    ranked = top_k(totals, SESSION_PROPERTY_KEYS, [desc("activity"), "value"], limit)
    return ranked.select(*SESSION_PROPERTY_KEYS, "value", "rank", *metrics)


def _explode_values(properties: DataFrame, scalar_value: Column) -> DataFrame:
    """Return one row per non-null ``value``, exploding arrays and using ``scalar_value`` otherwise."""
    array_values = when(
        has_type(DataType.ARRAY), array_elements_as_strings(col("string_value"))
    )
    exploded = properties.withColumn(
        "value", explode(array_values.otherwise(array(scalar_value)))
    )
    return exploded.where(isnotnull("value"))


def _select_numeric_values(properties: DataFrame) -> DataFrame:
    numeric_properties = properties.where(
        has_type(DataType.NUMBER) & isnotnull("number_value")
    )
    return numeric_properties.withColumnRenamed("number_value", "value")


def _weighted_aggregates(frequency: Column) -> list[Column]:
    total = F.sum(col("value") * frequency).cast("decimal(38,4)")
    return [
        F.sum(frequency).alias("samples"),
        total.alias("total"),
        (total.cast("double") / F.sum(frequency)).alias("mean"),
    ]
