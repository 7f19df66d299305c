"""Encode IPv4 and IPv6 addresses as sortable keys.

A key is the IP version followed by the address in fixed-width hex: ``4`` plus 8 digits, or ``6``
plus 32. Keys of the same version sort in address order, so a range check is a string comparison
and never matches across versions.
"""

import re
from ipaddress import ip_network

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    split,
    transform,
    upper,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"(?:{_OCTET}\.){{3}}{_OCTET}"
_HEXTET = r"\p{XDigit}{1,4}"
_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
# Either eight hextets, or at most seven with a single "::".
_IPV6 = rf"^(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?::*+\p{{XDigit}}++){{8}}){_HEXTETS}::{_HEXTETS})\z"
_CIDR = "([^/%]*)/([0-9]{1,3})"
_IPV4_MAPPED_PREFIX = "6" + "0" * 20 + "FFFF"
# Given :a:b:c:d:e:f:g:h:, strip leading zeros, compress the first longest zero run, and trim the
# outer colons.
_IPV6_COMPRESSION_RULES = (
    (":0{1,3}", ":"),
    (r"^(.*?):((?:0:){2,}+)(?!.*:\2(?:0:))", "$1::"),
    (r"^:(?!:)|(?<!:):\z", ""),
)


def strip_port(address: Column) -> Column:
    """Remove the port from a dotted-decimal or bracketed address."""
    return regexp_replace(address, r"(\.[0-9]+|\]):[0-9]+\z", "$1")


def encode_ip_key(address: Column) -> Column:
    """Encode an IP address as a key; null if it is invalid or has brackets or a zone id."""
    return when(address.rlike(rf"^{_IPV4}\z"), _encode_ipv4_key(address)).when(
        regexp_replace(address, rf":{_IPV4}\z", ":0:0").rlike(_IPV6),
        _encode_ipv6_key(address),
    )


def unmap_ipv4(key: Column) -> Column:
    """Convert an IPv4-mapped IPv6 key to an IPv4 key, leaving other keys unchanged."""
    return regexp_replace(key, f"^{_IPV4_MAPPED_PREFIX}", "4")


def format_ip_key(key: Column) -> Column:
    """Format a key as a canonical address: dotted decimal for IPv4, RFC 5952 for IPv6."""
    hex_digits = key.substr(2, 32)
    octets = transform(
        regexp_extract_all(hex_digits, lit("(..)")), lambda x: conv(x, 16, 10)
    )
    hextets = concat(lit(":"), lower(regexp_replace(hex_digits, "....", "$0:")))
    for pattern, replacement in _IPV6_COMPRESSION_RULES:
        hextets = regexp_replace(hextets, pattern, replacement)
    return when(key.startswith("4"), array_join(octets, ".")).otherwise(hextets)


def parse_network(cidr: str) -> tuple[str, str] | None:
    """Return the first and last key of a CIDR block, or None if it is malformed."""
    try:
        network = ip_network(cidr if re.fullmatch(_CIDR, cidr) else "", strict=False)
    except ValueError:
        return None
    return tuple(
        f"{network.version}{network[index].packed.hex().upper()}" for index in (0, -1)
    )


def with_network_bounds(df: DataFrame, cidr: str) -> DataFrame:
    """Add ``first_key`` and ``last_key`` for the ``cidr`` column, or nulls if it is malformed.

    This is the DataFrame equivalent of :func:`parse_network`.
    """
    key = col("first_key")
    prefix_bits = col("_bits")
    parsed_columns = {
        "first_key": encode_ip_key(regexp_extract(cidr, rf"^{_CIDR}\z", 1)),
        "_bits": regexp_extract(cidr, rf"^{_CIDR}\z", 2).try_cast("int"),
    }
    key_length = length(key)
    prefix_chars = (prefix_bits / 4).cast("int") + 1
    nibble_span = F.pow(lit(2), 4 - prefix_bits % 4).cast("int")
    nibble = conv(rpad(key.substr(prefix_chars + 1, lit(1)), 1, "0"), 16, 10).cast(
        "int"
    )
    min_nibble = nibble - nibble % nibble_span

    def build_bound(boundary_nibble: Column, pad_char: str) -> Column:
        prefix = concat(left(key, prefix_chars), F.hex(boundary_nibble))
        return when(
            prefix_bits <= 4 * (key_length - 1), rpad(prefix, key_length, pad_char)
        )

    bounds = {
        "first_key": build_bound(min_nibble, "0"),
        "last_key": build_bound(min_nibble + nibble_span - 1, "F"),
    }
    return df.withColumns(parsed_columns).withColumns(bounds).drop("_bits")


def _encode_ipv4_key(address: Column) -> Column:
    octets = split(address, r"\.").cast("array<bigint>")
    return F.hex(
        aggregate(octets, lit(4).cast("long"), lambda acc, octet: acc * 256 + octet)
    )


def _encode_ipv6_key(address: Column) -> Column:
    def encode_group(group: Column) -> Column:
        return when(
            group.contains("."), _encode_ipv4_key(group).substr(2, 8)
        ).otherwise(lpad(group, 4, "0"))

    def encode_segment(segment: Column) -> Column:
        return array_join(transform(split(segment, ":"), encode_group), "")

    def pad_and_concat(head: Column, tail: Column) -> Column:
        return concat_ws("", rpad(head, 32 - length(tail), "0"), tail)

    segments = transform(
        split(replace(address, lit("::"), lit("/")), "/"), encode_segment
    )
    return concat(
        lit("6"), upper(aggregate(segments, lit(None).cast("string"), pad_and_concat))
    )
