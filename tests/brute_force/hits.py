"""Row-by-row reference ingestion, using the standard library's IP, URL and UUID parsers."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from email.utils import format_datetime
from ipaddress import IPv4Address, IPv6Address, ip_address, ip_network
from urllib.parse import parse_qsl, unquote

import numpy as np

from hitloom.model import CAMPAIGN_COLUMNS
from tests.brute_force.json_values import get_nested, parse

# Client IP and geolocation headers, in order of precedence.
CLIENT_IP_HEADERS = """
    true-client-ip cf-connecting-ip fastly-client-ip x-nf-client-connection-ip do-connecting-ip
    x-real-ip x-appengine-user-ip x-forwarded-for forwarded x-client-ip x-cluster-client-ip
    x-forwarded
""".split()
GEO_HEADERS = [
    "cf-ipcountry cf-region-code cf-ipcity".split(),
    "x-vercel-ip-country x-vercel-ip-country-region x-vercel-ip-city".split(),
    "cloudfront-viewer-country cloudfront-viewer-country-region cloudfront-viewer-city".split(),
    "eo-ipcountry eo-region-code eo-ipcity".split(),
]


def distinct(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def field(hit: dict, name: str) -> object:
    return get_nested(hit, "payload", name)


def header(row: dict, name: str) -> str | None:
    matches = (
        h for h in row["headers"] or [] if h and (h["name"] or "").lower() == name
    )
    return next(matches, {}).get("value")


def address(text: str | None) -> IPv4Address | IPv6Address | None:
    try:
        return None if not text or "%" in text else ip_address(text)
    except ValueError:
        return None


def get_client_ip(hit: dict) -> str | None:
    if field(hit, "ip"):
        return field(hit, "ip")
    name = next((name for name in CLIENT_IP_HEADERS if header(hit, name)), None)
    text = header(hit, name) if name else ""
    if name == "x-forwarded-for":
        text = text.split(",")[0].strip()
    elif name == "forwarded":
        text = next(iter(re.findall(r"for=(\[?[0-9a-fA-F:.]+\]?)", text)), "")
    host, _, port = text.rpartition(":")
    if port.isdigit() and ("." in host or host.endswith("]")):
        text = host
    parsed = address(text)
    if isinstance(parsed, IPv6Address):
        return str(parsed.ipv4_mapped or parsed)
    return text or None


def matches_ip_rule(ip: str | None, rules: list[dict], kind: str) -> bool:
    patterns = [rule["pattern"] for rule in rules if rule["kind"] == kind]
    networks = [
        ip_network(p, strict=False)
        for p in patterns
        if "/" in p and address(p.split("/")[0])
    ]
    return ip in patterns or (
        address(ip) is not None and any(address(ip) in n for n in networks)
    )


def is_bot(user_agent: str | None, rules: list[dict]) -> bool:
    patterns = [rule["pattern"].lower() for rule in rules if rule["kind"] == "bot"]
    return user_agent is not None and any(
        pattern in user_agent.lower() for pattern in patterns
    )


class GeoIpLookup:
    """Geolocates an IP address with a linear scan of all IP ranges."""

    def __init__(self, ranges: list[dict], rules: list[dict]) -> None:
        self.rules = rules
        self.ranges = [
            row
            for row in sorted(ranges, key=lambda row: row["range_id"])
            if address(row["start_ip"])
            and type(address(row["start_ip"])) is type(address(row["end_ip"]))
        ]
        self.starts, self.ends = (
            np.array([self._key(row[bound]) for row in self.ranges], dtype=str)
            for bound in ("start_ip", "end_ip")
        )

    def of(self, hit: dict) -> dict:
        source, (country, region, city) = self._find(hit)
        if not country or not region:
            region = None
        elif "-" not in region:
            region = f"{country}-{region}"
        return {
            "geo_source": source,
            "country": cut(percent_decode(country), 2),
            "region": cut(percent_decode(region), 20),
            "city": cut(percent_decode(city), 50),
        }

    def _find(self, hit: dict) -> tuple[str, list]:
        ip = get_client_ip(hit)
        if address(ip) and not matches_ip_rule(ip, self.rules, "local"):
            for names in () if field(hit, "ip") else GEO_HEADERS:
                if header(hit, names[0]):
                    return "header", [header(hit, name) for name in names]
            matches = np.flatnonzero(
                (self.starts <= self._key(ip)) & (self.ends >= self._key(ip))
            )
            if len(matches):
                return "range", [
                    self.ranges[matches[0]][n] for n in ("country", "region", "city")
                ]
        return "none", [None] * 3

    @staticmethod
    def _key(ip: str) -> str:
        return f"{address(ip).version}{address(ip).packed.hex()}"


def identity(hit: dict, secret: str) -> dict | None:
    def digest(text: str) -> str:
        return hashlib.sha512(text.encode()).hexdigest()

    def derive_uuid(*parts: str | None) -> str:
        joined = "".join(part or "" for part in parts)
        return str(uuid.uuid5(uuid.NAMESPACE_DNS, digest(joined + digest(secret))))

    website_id = (
        field(hit, "website") or field(hit, "pixel") or field(hit, "link") or ""
    ).lower()
    if not website_id:
        return None
    client_ts = field(hit, "timestamp") or 0
    created_at = (
        datetime.fromtimestamp(client_ts, UTC)
        if 0 < client_ts < 2**32
        else hit["received_at"]
    )
    hour = created_at.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
    month_salt = digest(format_datetime(hour.replace(day=1, hour=0), usegmt=True))
    user_agent = field(hit, "userAgent") or header(hit, "user-agent")
    user_id = field(hit, "id")
    session_id = (
        derive_uuid(website_id, user_id)
        if user_id
        else derive_uuid(website_id, get_client_ip(hit), user_agent, month_salt)
    )
    return {
        "website_id": website_id,
        "created_at": created_at,
        "session_id": session_id,
        "visit_id": derive_uuid(session_id, digest(format_datetime(hour, usegmt=True))),
    }


def cut(text: str | None, length: int) -> str | None:
    return text and text[:length]


def percent_decode(text: str | None, reserved: str = "") -> str | None:
    """Percent-decode all but ``reserved`` characters; return malformed ``text`` unchanged."""
    if text is None or re.search("%(?![0-9a-fA-F]{2})", text):
        return text
    escaped = re.sub(
        "%(..)",
        lambda m: f"%25{m[1]}" if chr(int(m[1], 16)) in reserved else m[0],
        text,
    )
    try:
        return unquote(escaped, errors="strict")
    except UnicodeDecodeError:
        return text


def split_url(url: str, default_host: str) -> tuple[str, str, str, str]:
    """Split a URL into its domain, resolved path, query and fragment."""
    rest, _, fragment = url.partition("#")
    path, _, query = rest.partition("?")
    host = ""
    if prefix := re.match("([A-Za-z][A-Za-z0-9+.-]*:)?//", path):
        authority, _, path = path[prefix.end() :].partition("/")
        host = re.sub(r":[^:\]]*$", "", authority.rpartition("@")[2])
        path = f"/{path}"
    resolved = []
    segments = path.removeprefix("/").split("/")
    for segment in segments:
        if segment == "..":
            resolved = resolved[:-1]
        elif segment != ".":
            resolved.append(segment)
    resolved += [""] * (segments[-1] in (".", ".."))
    domain = (host or default_host).lower().removeprefix("www.")
    return domain, "/" + "/".join(resolved), query, fragment


def page(hit: dict) -> dict:
    host = field(hit, "hostname") or "localhost"
    url = field(hit, "url")
    domain, path, query, fragment = split_url(
        "/undefined" if url is None else url, host
    )
    full_path = f"{path}#{fragment}" if fragment and hit["type"] == "event" else path
    referrer = (
        split_url(field(hit, "referrer"), host)
        if field(hit, "referrer")
        else [None] * 3
    )
    reserved = ";/?:@&=+$,#"
    return {
        "hostname": cut(field(hit, "hostname") or domain, 100),
        "url_path": (
            ""
            if path == "/undefined"
            else cut(percent_decode(full_path, reserved), 500)
        ),
        "url_query": cut(query, 500),
        "page_title": cut(percent_decode(field(hit, "title")), 500),
        "referrer_domain": cut(referrer[0], 500),
        "referrer_path": cut(percent_decode(referrer[1], reserved), 500),
        "referrer_query": cut(referrer[2], 500),
    }


def campaign(hit: dict) -> dict:
    query = (field(hit, "url") or "").partition("#")[0].partition("?")[2]
    first_values = dict(reversed(parse_qsl(query, keep_blank_values=True)))
    return {name: cut(first_values.get(name), 255) for name in CAMPAIGN_COLUMNS}


def properties(hit: dict) -> list[dict]:
    data = parse(field(hit, "data"), exact=True)
    columns = ("data_key", "data_type", "string_value", "number_value", "date_value")
    leaves = _flatten_json(data, []) if isinstance(data, dict) else []
    return [
        dict(zip(columns, (key[:500], *_to_typed_property(value)), strict=True))
        for key, value in leaves
    ]


def _flatten_json(value: object, path: list[str]) -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _flatten_json(child, [*path, name])
    else:
        yield ".".join(path), value


def _to_typed_property(value: object) -> tuple:
    if isinstance(value, bool):
        return 3, str(value).lower(), None, None
    if isinstance(value, int | Decimal):
        if abs(value) >= 10**18:
            return 2, None, None, None
        number = Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
        return 2, f"{number:f}", number, None
    if not isinstance(value, str):
        text = json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, default=float
        )
        return 5, text if len(text) <= 500 else None, None, None
    if timestamp := _parse_timestamp(value):
        return (
            4,
            timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            None,
            timestamp,
        )
    return 1, value[:500], None, None


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}(-\d\d){2}T\d\d(:\d\d){2}(\.\d{3})?(Z|\+\d\d:\d\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
