"""Deduplicate raw hits, parse their headers and validate them against the collection schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    element_at,
    get,
    isnull,
    lower,
    map_from_arrays,
    size,
    transform,
    when,
)

from hitloom.functions.ids import is_uuid
from hitloom.functions.json_values import is_json_object_text
from hitloom.functions.text import any_of, looks_like_formula, or_empty
from hitloom.plans.ranking import deduplicate

HIT_TYPES = ("event", "identify", "performance")
SOURCE_FIELDS = ("website", "pixel", "link")
LABEL_FIELDS = ("name", "tag")
HIT_COLUMNS = ("hit_id", "received_at", "headers", "type", "payload")

# The maximum value accepted for each web vital; the minimum is 0.
VITAL_LIMITS = {"lcp": 60_000, "inp": 60_000, "cls": 100, "fcp": 60_000, "ttfb": 60_000}

# Matches an http or https URL whose host is empty or contains a space.
_MALFORMED_URL_PATTERN = r"(?i)^https?://(?:[/?#]|\z|[^/?#]* )"


def payload(field: str) -> Column:
    """Return a field of the hit's ``payload`` struct."""
    return col(f"payload.{field}")


def deduplicate_hits(raw_hits: DataFrame) -> DataFrame:
    """Return one row per ``hit_id``."""
    return deduplicate(raw_hits, "hit_id")


def with_headers(df: DataFrame) -> DataFrame:
    """Add ``header_map`` if missing, mapping each lowercased header name to its first value."""
    if "header_map" in df.columns:
        return df
    names = transform("headers.name", lambda name: lower(or_empty(name)))
    distinct_names = array_distinct("header_map")
    first_headers = transform(
        distinct_names,
        lambda name: element_at(
            "headers", array_position("header_map", name).cast("int")
        ),
    )
    header_map = map_from_arrays(distinct_names, first_headers["value"])
    return df.withColumn("header_map", names).withColumn("header_map", header_map)


def header(name: str) -> Column:
    """Return the first value of a header, ignoring name case. Requires :func:`with_headers`."""
    return element_at("header_map", name.lower())


def with_reject_reason(hits: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation rule a hit fails, or null if it is valid."""
    source_ids = array_compact(array(*map(payload, SOURCE_FIELDS)))
    reason = (
        when(isnull("type") | ~col("type").isin(*HIT_TYPES), "bad_type")
        .when((size(source_ids) != 1) | ~is_uuid(get(source_ids, 0)), "bad_source")
        .when(
            any_of(looks_like_formula(payload(name)) for name in LABEL_FIELDS),
            "formula",
        )
        .when(
            any_of(~payload(v).between(0, limit) for v, limit in VITAL_LIMITS.items()),
            "bad_vital",
        )
        .when(
            payload("url").rlike(_MALFORMED_URL_PATTERN)
            | payload("referrer").rlike(_MALFORMED_URL_PATTERN),
            "bad_url",
        )
        .when(
            payload("data").isNotNull() & ~is_json_object_text(payload("data")),
            "bad_data",
        )
    )
    return hits.withColumn("reject_reason", reason)


def with_unknown_website(hits: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``is_unknown``: whether the hit references a nonexistent or deleted website."""
    active_websites = sources.where(
        (col("kind") == "website") & isnull("deleted_at")
    ).select("source_id")
    joined = hits.join(
        active_websites, lower(payload("website")) == col("source_id"), "left"
    )
    is_unknown = payload("website").isNotNull() & isnull("source_id")
    return joined.withColumn("is_unknown", is_unknown).drop("source_id")
