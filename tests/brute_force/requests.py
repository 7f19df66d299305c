"""Row-by-row reference implementation of tracking and recorder request parsing."""

import json
import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from tests.brute_force.hits import distinct, header, is_bot
from tests.brute_force.json_values import (
    get_nested,
    is_number,
    extract_url_path,
    parse,
    percent,
    to_pixels,
    whole,
)
from tests.brute_force.recordings import fragment

_EPOCH = datetime.fromtimestamp(0, UTC)


def summarize_requests(requests: list[dict], sources: list[dict]) -> Iterator[dict]:
    website_ids = {
        s["source_id"]
        for s in sources
        if s["kind"] == "website" and not s["deleted_at"]
    }
    for request in distinct(requests, "request_id"):
        if request["route"] not in ("/api/send", "/api/batch"):
            continue
        body = parse(request["body"])
        hits = [body] if request["route"] == "/api/send" else body
        accepted = (
            isinstance(hits, list) and len(hits) <= 500 and {*map(type, hits)} <= {dict}
        )
        hits = hits if accepted else []
        failed = [
            position
            for position, hit in enumerate(hits)
            if not _is_valid_hit(hit, website_ids)
        ]
        yield {
            "request_id": request["request_id"],
            "accepted": accepted,
            "size": len(hits),
            "processed": len(hits) - len(failed),
            "errors": len(failed),
            "failed_positions": failed,
        }


def hits(requests: list[dict], sources: list[dict]) -> Iterator[dict]:
    """Yield valid hits from request bodies and known link or pixel slugs, without hit ids."""
    accepted = [row for row in summarize_requests(requests, sources) if row["accepted"]]
    failed_positions = {row["request_id"]: row["failed_positions"] for row in accepted}
    active_sources = [source for source in sources if not source["deleted_at"]]
    for request in distinct(requests, "request_id"):
        metadata = {
            name: request[name] for name in ("request_id", "received_at", "headers")
        }
        route = request["route"]
        body = parse(request["body"])
        kind, slug = {"/q/": "link", "/p/": "pixel"}.get(route[:3]), route[
            3:
        ].partition("?")[0]
        if source_ids := [
            s["source_id"]
            for s in active_sources
            if (s["kind"], s["slug"]) == (kind, slug)
        ]:
            payload = {
                kind: min(source_ids),
                "url": route,
                "referrer": header(request, "referer"),
            }
            yield metadata | {"position": 0, "type": "event", "payload": payload}
        elif request["request_id"] in failed_positions:
            for position, hit in enumerate([body] if route == "/api/send" else body):
                if position not in failed_positions[request["request_id"]]:
                    payload = {
                        name: _coerce_field(name, value)
                        for name, value in hit["payload"].items()
                    }
                    yield metadata | {
                        "position": position,
                        "type": hit["type"],
                        "payload": payload,
                    }


def chunks(
    requests: list[dict], sources: list[dict], bot_rules: list[dict]
) -> Iterator[dict]:
    for ids, received_at, payload in _iter_recorder_posts(
        requests, sources, bot_rules, "record", "replayEnabled"
    ):
        client_ts, events = payload.get("timestamp"), payload["events"]
        is_valid_ts = type(client_ts) is int and 0 < client_ts < 2**32
        chunk_index = client_ts if is_valid_ts else int(received_at.timestamp())
        times_ms = [
            t for e in events if (t := whole(get_nested(e, "timestamp")) or 0) > 0
        ] or [chunk_index * 1000]
        yield ids | {
            "chunk_index": chunk_index,
            "event_count": sum(
                not get_nested(fragment(event), "index") for event in events
            ),
            "started_at": _EPOCH + timedelta(milliseconds=min(times_ms)),
            "ended_at": _EPOCH + timedelta(milliseconds=max(times_ms)),
        }


def samples(
    requests: list[dict], sources: list[dict], bot_rules: list[dict]
) -> Iterator[dict]:
    posts = _iter_recorder_posts(
        requests, sources, bot_rules, "heatmap", "heatmapEnabled"
    )
    for ids, received_at, payload in posts:
        events, client_ts = payload["events"], payload.get("timestamp")
        if any(
            get_nested(e, "type") not in ("click", "scroll")
            or type(get_nested(e, "url")) is not str
            for e in events
        ):
            continue
        sent_at = received_at.replace(microsecond=0)
        if is_number(client_ts) and client_ts:
            sent_at = _EPOCH + timedelta(seconds=client_ts)
        for index, event in enumerate(events):
            click, scroll = (event, {}) if event["type"] == "click" else ({}, event)
            millis = event.get("timestamp")
            created_at = (
                _EPOCH + timedelta(milliseconds=millis)
                if is_number(millis)
                else sent_at
            )
            yield ids | {
                "event_index": index,
                "url_path": extract_url_path(event["url"]) or "/",
                "event_type": 1 if click else 2,
                "x": to_pixels(click.get("x")),
                "y": to_pixels(click.get("y")),
                "page_x": to_pixels(click.get("pageX")),
                "page_y": to_pixels(click.get("pageY")),
                "page_w": to_pixels(event.get("pageW")),
                "page_h": to_pixels(event.get("pageH")),
                "viewport_w": to_pixels(event.get("viewportW")),
                "viewport_h": to_pixels(event.get("viewportH")),
                "scroll_pct": percent(scroll.get("scrollPct")),
                "created_at": created_at,
            }


def _coerce_field(field: str, value: object) -> object:
    if field == "data":
        return json.dumps(value)
    if field == "timestamp":
        return whole(value)
    if field in ("lcp", "inp", "cls", "fcp", "ttfb"):
        return float(value)
    return value if isinstance(value, str) else None


def _is_valid_hit(hit: dict, website_ids: set[str]) -> bool:
    payload = hit.get("payload")
    if hit.get("type") not in ("event", "identify", "performance") or not isinstance(
        payload, dict
    ):
        return False
    source_ids = [
        payload[name] for name in ("website", "link", "pixel") if name in payload
    ]
    labels = [payload.get(name, "") for name in ("name", "tag")]
    vitals = [(payload.get(name, 0), 60_000) for name in ("lcp", "inp", "fcp", "ttfb")]
    vitals.append((payload.get("cls", 0), 100))
    return (
        len(source_ids) == 1
        and bool(
            re.fullmatch(
                "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", str(source_ids[0])
            )
        )
        and ("website" not in payload or source_ids[0].lower() in website_ids)
        and all(
            isinstance(text, str) and not text.startswith(tuple("=+-@\t\r"))
            for text in labels
        )
        and all(is_number(v) and 0 <= v <= max_value for v, max_value in vitals)
        and isinstance(payload.get("data", {}), dict)
    )


def _iter_recorder_posts(
    requests: list[dict],
    sources: list[dict],
    bot_rules: list[dict],
    post_type: str,
    config_key: str,
) -> Iterator[tuple[dict, datetime, dict]]:
    enabled_source_ids = [
        source["source_id"]
        for source in sources
        if source["recorder_enabled"]
        and get_nested(parse(source["replay_config"]), config_key) is True
    ]
    for request in distinct(requests, "request_id"):
        body = parse(request["body"])
        events = get_nested(body, "payload", "events")
        ids = {name: request[name] for name in ("request_id", "session_id", "visit_id")}
        ids["website_id"] = get_nested(body, "payload", "website")
        if (
            request["route"] == "/api/record"
            and None not in ids.values()
            and len(request["body"].encode()) <= 1_000_000
            and get_nested(body, "type") == post_type
            and isinstance(events, list)
            and 1 <= len(events) <= 200
            and ids["website_id"] in enabled_source_ids
            and not is_bot(header(request, "user-agent"), bot_rules)
        ):
            yield ids, request["received_at"], body["payload"]
