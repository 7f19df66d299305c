"""Hits and requests that are made up for the tests, many of them broken on purpose."""

import json
from itertools import count

from tests.support import at

SITE = "0a0a0a0a-0000-4000-8000-00000000000a"
DELETED_SITE = "0b0b0b0b-0000-4000-8000-00000000000b"
LINK = "0c0c0c0c-0000-4000-8000-00000000000c"

SOURCES = [
    {
        "source_id": SITE,
        "kind": "website",
        "name": "Shop",
        "recorder_enabled": True,
        "replay_config": '{"replayEnabled": true, "heatmapEnabled": true}',
    },
    {
        "source_id": DELETED_SITE,
        "kind": "website",
        "name": "Old",
        "deleted_at": at("00:00"),
    },
    {"source_id": LINK, "kind": "link", "name": "Flyer", "slug": "flyer"},
]

_EDGE_CASE_ADDRESSES = (
    *(
        "1.2.3.4",
        "1.2.3.4:80",
        "01.2.3.4",
        "256.1.1.1",
        "1.2.3",
        "243.31.255.255",
        "243.32.0.0",
    ),
    *("::", "::1", "1::", "1:0:0:2:0:0:0:3", "1:0:0:2:0:0:3:4"),
    *("1:2:3:4:5:6:7::", "1:0:2:3:4:5:6:7"),
    *(
        "::ffff:243.16.0.1",
        "::FFFF:f310:1",
        "64:ff9b::1.2.3.4",
        "1:2:3:4:5:6:1.2.3.4",
        ":::",
    ),
    *(
        "1::2::3",
        "1:2:3:4:5:6:7:8:9",
        "1:2:3:4::5:6:7:8",
        "fe80::1%eth0",
        "[::1]",
        "[::1]:443",
    ),
    *(
        "2001:DB8:47FF::1",
        "2001:db8:4800::",
        "12345::1",
        "unknown",
        "bad-range/8",
        " , 1.2.3.4",
    ),
)
_EDGE_CASE_URLS = (
    *(
        "",
        "?",
        "#",
        "a/b",
        "/undefined",
        "/undefined#x",
        "/a/../..",
        "/a/./b/.",
        "/a//b/../c/",
    ),
    *("//WWW.Shop.test", "HTTPS://user:p@ss@Shop.test:8080?x=1#y?z"),
    *("http://[::1]:80/x", "https://"),
    *(
        "/caf%C3%A9%2f%23+%25",
        "/%E9",
        "/%",
        "/%ED%A0%80",
        "/%F0%9F%8C%B1",
        "/%2541",
        "/x\ny#a\nb",
    ),
    "/?utm_source=&utm_source=b&utm%5Fmedium=a+b%2B&UTM_TERM=x&gclid&&fbclid=%zz%C3%28=#twclid=1",
    "/?utm_campaign=%ED%A0%80%F0%9F%8C%-1%+1&utm_content=" + "🌱" * 300,
)
_EDGE_CASE_JSON = (
    *(
        "",
        "null",
        "[]",
        "{}",
        '{"a": 1} {"b": 2}',
        '{"a": 1},2',
        '{"a": NaN}',
        "{'a': 1}",
    ),
    '{"a": {"b": 1}, "a.b": 2, "": {"": null}, "twice": 1, "twice": "later"}',
    '{"half": 0.00005, "minus": -0.00005, "tiny": -1e-999999}',
    '{"big": 1e18, "long": 999999999999999999}',
    '{"exact": 12345678901234.56785, "text": "1", "flag": false}',
    '{"list": [{"z": "é🌱", "a": 1.5}, null]}',
    '{"no": "2026-02-30T00:00:00Z", "local": "2026-03-08T02:30:00"}',
    '{"east": "2026-01-01T01:00:00.123+02:00"}',
    '{"short": "2026-01-01T00:00:00.1Z", "leap": "2026-01-01T23:59:60"}',
    '{"revenue": 5, "currency": "eur"}',
    json.dumps(
        {"k" * 600: "v" * 600, "list": ["x" * 600], "revenue": "5", "currency": "EUR"}
    ),
    '{"n":' * 60 + "true" + "}" * 60,
)
_ids = count(10**12)


def hit(
    kind: str | None = "event",
    headers: dict | None = None,
    time: str = "10:00",
    **payload,
) -> dict:
    """Build a raw hit for the active website."""
    return {
        "hit_id": next(_ids),
        "received_at": at(time),
        "headers": _listed(headers),
        "type": kind,
        "payload": {"website": SITE, "url": "/"} | payload,
    }


def make_request(
    route: str, body: object = None, headers: dict | None = None, **overrides
) -> dict:
    """Build a request with a recorder token, JSON-encoding the body unless it is a str or None."""
    return {
        "request_id": next(_ids),
        "received_at": at("10:00:00.750"),
        "route": route,
        "headers": _listed(headers),
        "session_id": "a",
        "visit_id": "a1",
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides


def sent(kind: object = "event", **payload) -> dict:
    """Build a request body for the active website."""
    return {"type": kind, "payload": {"website": SITE} | payload}


def make_edge_case_hits() -> list[dict]:
    """Build hits covering edge cases in IP addresses, URLs, properties and validation."""
    return [
        *[
            hit(headers={"X-Forwarded-For": address})
            for address in _EDGE_CASE_ADDRESSES
        ],
        *[
            hit(headers={"forwarded": f"by=x;for={address}", "x-client-ip": "9.9.9.9"})
            for address in _EDGE_CASE_ADDRESSES
        ],
        *[
            hit(ip=address, headers={"cf-ipcountry": "DE"})
            for address in _EDGE_CASE_ADDRESSES
        ],
        *[hit(url=url, referrer=url, title=url) for url in _EDGE_CASE_URLS],
        *[
            hit("performance", url=url, hostname="WWW.Shop.test")
            for url in _EDGE_CASE_URLS
        ],
        *[hit(name="custom", data=raw_json) for raw_json in _EDGE_CASE_JSON],
        *[hit(timestamp=seconds) for seconds in (-1, 0, 1, 2**32 - 1, 2**32)],
        *[
            hit(screen=size)
            for size in ("1920x1080", "1921x1", "1920", "x", "9" * 30, "12 x3")
        ],
        hit(
            headers={
                "x-real-ip": "1.2.3.4",
                "EO-IPCountry": "USA",
                "eo-ipcity": "S%C3%A3o+P%",
            }
        ),
        hit(
            headers={
                "true-client-ip": "",
                "True-Client-IP": "1.1.1.1",
                "x-real-ip": "2.2.2.2",
            }
        ),
        hit(website=SITE.upper(), id="", userAgent=""),
        hit(website=DELETED_SITE),
        hit(website=f"{SITE}\n"),
        hit(website=None, link=LINK, name="ignored by the type"),
        hit(link=LINK),
        hit("performance", lcp=float("nan")),
        hit("performance", lcp=60_000.0, cls=100.0),
        hit(None),
        hit() | {"payload": None, "headers": [None, {"name": None, "value": "x"}]},
    ]


def make_edge_case_requests() -> list[dict]:
    """Build requests covering edge cases in bodies, batches and recorder payloads."""
    click = {
        "type": "click",
        "url": "https://shop.test?a=/b",
        "x": -2.5,
        "y": "3",
        "pageX": 1e12,
    }
    scroll = {
        "type": "scroll",
        "url": "relative",
        "scrollPct": 100.5,
        "x": 1,
        "timestamp": 0,
    }
    fragment = {
        "type": "event-fragment",
        "data": {"id": "f", "value": "", "index": 1, "total": 2},
    }
    invalid_bodies = [
        sent(name=None),
        sent(name=7),
        sent(lcp="1"),
        sent(cls=True),
        sent(data=[]),
        sent(link=None),
    ]
    return [
        *[
            make_request("/api/send", body)
            for body in (None, "", "{}", "[]", "{} {}", [sent()], sent())
        ],
        *[
            make_request("/api/batch", body)
            for body in ([], sent(), [sent(), 1], [sent()] * 501)
        ],
        make_request(
            "/api/batch",
            [sent(url=5), *invalid_bodies, sent(1), {"type": "event", "payload": []}],
        ),
        make_request(
            "/api/batch",
            [sent(website=DELETED_SITE), *[sent(website=SITE.upper())] * 499],
        ),
        make_request(
            "/api/batch",
            [sent(timestamp=t) for t in ("1772000000", "-5", True, 1772000001)],
        ),
        make_request("/q/flyer?a=1", headers={"REFERER": "https://news.test"}),
        make_request("/q/flyer", headers={"referer": "https://"}),
        make_request(
            "/api/record", sent("heatmap", events=[click, scroll], timestamp=0)
        ),
        make_request(
            "/api/record", sent("heatmap", events=[click], timestamp=1_772_000_000)
        ),
        make_request("/api/record", sent("heatmap", events=[click, None])),
        make_request("/api/record", sent("heatmap", events=[click]), visit_id=None),
        make_request(
            "/api/record",
            sent("record", events=[None, fragment, {"timestamp": -5}], timestamp=1.5),
        ),
        make_request(
            "/api/record",
            sent("record", events=[{"timestamp": "7"}, {"timestamp": 9.5}]),
        ),
        make_request("/api/record", sent("record", events=["é" * 500_000])),
        *[
            make_request("/api/record", sent("record", events=e))
            for e in ([], [1] * 200, [1] * 201, {})
        ],
    ]


def _listed(headers: dict | None) -> list[dict] | None:
    return headers and [
        {"name": name, "value": value} for name, value in headers.items()
    ]
