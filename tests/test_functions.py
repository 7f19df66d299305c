"""Fuzz the IP address and URL expressions against the standard library with mostly malformed input."""

import random
from ipaddress import IPv6Address

from pyspark.sql.functions import col

from hitloom.functions.addresses import (
    encode_ip_key,
    format_ip_key,
    parse_network,
    unmap_ipv4,
    with_network_bounds,
)
from hitloom.model import CAMPAIGN_COLUMNS
from hitloom.operators.ingest.pages import PAGE_COLUMNS, with_campaign, with_page
from hitloom.sources.schemas import RAW_HITS
from tests.brute_force import hits as plain
from tests.odd_input import hit
from tests.support import assert_same_rows, frame

URL_FRAGMENTS = (
    *(
        "/",
        "/",
        "/",
        "//",
        ".",
        "..",
        "a",
        "É",
        " ",
        "+",
        "?",
        "#",
        "&",
        "=",
        ":",
        "@",
        "https://",
    ),
    *(
        "www.",
        ":80",
        "%",
        "%2F",
        "%25",
        "%41",
        "%C3",
        "%A9",
        "%ED",
        "%F0%9F",
        "%8C",
        "%B1",
        "%E0",
    ),
    *("?gclid=", "&utm_term=", "undefined"),
)
ADDRESS_FRAGMENTS = (
    "0",
    "0",
    "0",
    "0000",
    "1",
    "0a",
    "FFFF",
    "ffff",
    "",
    "1.2.3.4",
    "10000",
    "g",
)


def generate_random_addresses(rng: random.Random) -> set[str]:
    ipv6_like = {
        ":".join(rng.choices(ADDRESS_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(4000)
    }
    full_ipv6 = {":".join(rng.choices(ADDRESS_FRAGMENTS[:8], k=8)) for _ in range(1000)}
    octets = ("0", "00", "9", "255", "256", "")
    ipv4_like = {
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 5]))) for _ in range(1000)
    }
    return ipv6_like | full_ipv6 | ipv4_like | {f"::{text}" for text in ipv6_like}


def test_ip_canonicalization_matches_stdlib(spark):
    def build_expected_row(text):
        parsed = plain.address(text)
        parsed = (
            (parsed.ipv4_mapped or parsed)
            if isinstance(parsed, IPv6Address)
            else parsed
        )
        return {"text": text, "canonical": parsed and str(parsed)}

    expected = list(
        map(build_expected_row, generate_random_addresses(random.Random(1)))
    )
    df = frame(spark, "text string", expected).withColumn(
        "key", encode_ip_key(col("text"))
    )
    canonical_df = df.select(
        "text", format_ip_key(unmap_ipv4(col("key"))).alias("canonical")
    )
    assert_same_rows(canonical_df, expected)


def test_network_bounds_match_parse_network(spark):
    rng = random.Random(2)
    networks = [
        f"{text}/{rng.randrange(131)}"
        for text in sorted(generate_random_addresses(rng))
    ]
    networks += [f"243.21.77.9/{prefix_length}" for prefix_length in range(34)]
    columns = ("cidr", "first_key", "last_key")
    expected = [
        dict(zip(columns, (cidr, *(parse_network(cidr) or (None, None))), strict=True))
        for cidr in networks
    ]
    assert_same_rows(
        with_network_bounds(frame(spark, "cidr string", expected), "cidr"), expected
    )


def test_url_parsing_matches_reference(spark):
    rng = random.Random(3)
    urls = [
        "".join(rng.choices(URL_FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)
    ]
    hits = [hit(url=url, referrer=url, title=url) for url in urls]
    parsed_df = with_campaign(with_page(frame(spark, RAW_HITS, hits)))
    assert_same_rows(
        parsed_df.select("hit_id", *PAGE_COLUMNS, *CAMPAIGN_COLUMNS),
        [
            {"hit_id": row["hit_id"]} | plain.page(row) | plain.campaign(row)
            for row in hits
        ],
    )
