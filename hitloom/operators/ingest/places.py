"""Geolocate hits using CDN headers or an IP range lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hitloom.functions.addresses import encode_ip_key
from hitloom.functions.text import truncate_to_column_limits, null_if_empty
from hitloom.functions.urls import decode_component
from hitloom.operators.ingest.hits import header, payload, with_headers
from hitloom.plans.ranges import RangeIndex
from hitloom.plans.rules import RuleMatcher
from hitloom.session import materialize

GEO_COLUMNS = ("country", "region", "city")

# The country, region and city headers of each CDN, in order of precedence.
GEO_HEADERS = (
    ("cf-ipcountry", "cf-region-code", "cf-ipcity"),
    ("x-vercel-ip-country", "x-vercel-ip-country-region", "x-vercel-ip-city"),
    (
        "cloudfront-viewer-country",
        "cloudfront-viewer-country-region",
        "cloudfront-viewer-city",
    ),
    ("eo-ipcountry", "eo-region-code", "eo-ipcity"),
)


def build_geo_index(ip_ranges: DataFrame) -> RangeIndex:
    """Build a lookup index over the IP ranges. The lowest ``range_id`` wins where they overlap."""
    return RangeIndex(
        ip_ranges.select(
            encode_ip_key(col("start_ip")).alias("first_key"),
            encode_ip_key(col("end_ip")).alias("last_key"),
            struct("range_id", struct(*GEO_COLUMNS).alias("place")).alias("entry"),
        )
    )


def with_cdn_location(hits: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Add ``geo_source`` and the location from CDN headers to hits that have ``ip_key``.

    Invalid and local IPs get no location. CDN headers describe the sender of the request, so they
    are ignored when the payload forwards another IP. ``unplaced_key`` is the join key for hits
    that fall back to :func:`with_ip_location`.
    """
    is_public = isnotnull("ip_key") & ~col("_is_local")
    is_direct = null_if_empty(payload("ip")).isNull()
    cdn_location = coalesce(*[_location_from_headers(*names) for names in GEO_HEADERS])
    return (
        rules.with_listed(with_headers(hits), "local", "_is_local")
        .withColumn("_stated", when(is_public & is_direct, cdn_location))
        .withColumns(
            {
                "geo_source": when(isnotnull("_stated"), "header").otherwise("none"),
                "unplaced_key": when(is_public & isnull("_stated"), col("ip_key")),
                **_normalize_location("_stated"),
            }
        )
        .drop("_is_local", "_stated")
    )


def lookup_ip_locations(hits: DataFrame, geo_index: RangeIndex) -> DataFrame:
    """Look up each distinct ``ip_key`` once and materialize the resulting location columns."""
    ip_locations = geo_index.look_up(hits, "ip_key").select(
        col("ip_key").alias("unplaced_key"),
        lit("range").alias("_geo_source"),
        *[
            value.alias(f"_{name}")
            for name, value in _normalize_location("entry.place").items()
        ],
    )
    return materialize(ip_locations)


def with_ip_location(hits: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Fill in locations from :func:`lookup_ip_locations` for hits without a CDN location."""
    coalesced = {
        name: coalesce(f"_{name}", name) for name in ("geo_source", *GEO_COLUMNS)
    }
    return (
        hits.join(ip_locations, "unplaced_key", "left")
        .withColumns(coalesced)
        .select(*hits.columns)
    )


def _normalize_location(location_column: str) -> dict[str, Column]:
    """Return a location struct's decoded geo columns, with the region prefixed by its country."""
    country, region, city = (col(f"{location_column}.{name}") for name in GEO_COLUMNS)
    qualified_region = when(region.contains("-"), region).otherwise(
        concat_ws("-", country, region)
    )
    return truncate_to_column_limits(
        country=decode_component(country),
        region=when(
            (country != "") & (region != ""), decode_component(qualified_region)
        ),
        city=decode_component(city),
    )


def _location_from_headers(
    country_header: str, region_header: str, city_header: str
) -> Column:
    country = header(country_header)
    fields = (
        country.alias("country"),
        header(region_header).alias("region"),
        header(city_header).alias("city"),
    )
    return when(country != "", struct(*fields))
