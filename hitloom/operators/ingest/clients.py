"""Enrich hits with the client IP address and the user agent's browser, OS and device."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from hitloom.functions.addresses import (
    encode_ip_key,
    format_ip_key,
    strip_port,
    unmap_ipv4,
)
from hitloom.functions.text import truncate_to_column_limits, null_if_empty
from hitloom.operators.ingest.hits import header, payload, with_headers
from hitloom.plans.rules import RuleMatcher

# Proxy headers that forward the client IP address, most trusted first.
CLIENT_IP_HEADERS = (
    "true-client-ip",
    "cf-connecting-ip",
    "fastly-client-ip",
    "x-nf-client-connection-ip",
    "do-connecting-ip",
    "x-real-ip",
    "x-appengine-user-ip",
    "x-forwarded-for",
    "forwarded",
    "x-client-ip",
    "x-cluster-client-ip",
    "x-forwarded",
)
# Maximum screen width, in pixels, at which a computer is classified as a laptop.
_LAPTOP_WIDTH = 1920


def with_client_ip(hits: DataFrame, trusted_header: str | None = None) -> DataFrame:
    """Add ``ip`` and its sortable encoding ``ip_key``, which is null unless the address is valid.

    An address from the payload is kept unchanged. One from ``trusted_header`` or the standard
    proxy headers has its port stripped and is normalized to canonical form.
    """
    header_names = (
        CLIENT_IP_HEADERS
        if trusted_header is None
        else (trusted_header, *CLIENT_IP_HEADERS)
    )
    header_ip = coalesce(
        *[
            _extract_header_ip(name.lower(), null_if_empty(header(name)))
            for name in header_names
        ]
    )
    payload_ip = null_if_empty(payload("ip"))
    ip = col("ip")
    ip_key = col("ip_key")
    has_payload_ip = payload_ip.isNotNull()
    canonical_ip = when(~has_payload_ip & ip.contains(":"), format_ip_key(ip_key))
    return (
        with_headers(hits)
        .withColumn("ip", coalesce(payload_ip, strip_port(header_ip)))
        .withColumn("ip_key", encode_ip_key(ip))
        .withColumn(
            "ip_key", when(has_payload_ip, ip_key).otherwise(unmap_ipv4(ip_key))
        )
        .withColumn("ip", coalesce(canonical_ip, null_if_empty(ip)))
    )


def with_agent(hits: DataFrame) -> DataFrame:
    """Add ``agent``: the user agent from the payload, falling back to the request header."""
    agent = coalesce(null_if_empty(payload("userAgent")), header("user-agent"))
    return with_headers(hits).withColumn("agent", agent)


def with_bot_flag(df: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Add ``is_bot``: whether the row's ``agent`` matches a bot rule."""
    matched = rules.with_match(df, "bot", col("agent"), "is_bot")
    return matched.withColumn("is_bot", isnotnull("is_bot"))


def with_client(hits: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Add ``browser``, ``os`` and ``device`` from ``agent``; payload values take precedence."""
    labels = {}
    for kind in ("browser", "os", "device"):
        hits = rules.with_match(hits, kind, col("agent"), kind)
        labels[kind] = coalesce(payload(kind), f"{kind}.label")
    screen_width = regexp_extract(payload("screen"), r"^([0-9]+)(x|\z)", 1).try_cast(
        "double"
    )
    fallback_device = when(screen_width <= _LAPTOP_WIDTH, "laptop").otherwise("desktop")
    labels["device"] = coalesce(labels["device"], fallback_device)
    return hits.withColumns(truncate_to_column_limits(**labels))


def _extract_header_ip(name: str, value: Column) -> Column:
    """Extract the client IP from a header; ``x-forwarded-for`` and ``forwarded`` list every hop."""
    if name == "x-forwarded-for":
        return btrim(substring_index(value, ",", 1), lit(" \t\r\n"))
    if name == "forwarded":
        return regexp_extract(value, r"for=(\[?[\p{XDigit}.:]+\]?)", 1)
    return value
