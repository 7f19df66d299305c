"""Event-by-event reference implementations of the session recording jobs."""

from collections import defaultdict
from collections.abc import Iterator

from tests.brute_force.json_values import (
    INVALID,
    get_nested,
    is_number,
    extract_url_path,
    parse,
    percent,
    to_pixels,
    whole,
)


def fragment(event: object) -> dict | None:
    data = get_nested(event, "data")
    types = [type(get_nested(data, name)) for name in ("id", "value", "index", "total")]
    is_fragment = get_nested(event, "type") == "event-fragment" and types == [
        str,
        str,
        int,
        int,
    ]
    return data if is_fragment and 0 <= data["index"] < data["total"] else None


def timelines(chunks: list[dict]) -> Iterator[dict]:
    for visit_key, elements in _group_recordings(chunks):
        rows = [
            e | {"timestamp_ms": whole(get_nested(parse(e["event"]), "timestamp"))}
            for e in elements
        ]
        timestamps = [e["timestamp_ms"] for e in rows if e["timestamp_ms"] is not None]
        is_reordered = timestamps != sorted(timestamps)
        if is_reordered:
            rows.sort(key=lambda row: row["timestamp_ms"] or 0)
        for seq, row in enumerate(rows):
            yield visit_key | row | {"seq": seq, "reordered": is_reordered}


def reassembled(chunks: list[dict]) -> Iterator[dict]:
    for visit_key, elements in _group_recordings(chunks):
        for seq, (text, num_fragments) in enumerate(_reassemble_fragments(elements)):
            yield visit_key | {"seq": seq, "event": text, "fragments": num_fragments}


def verdicts(chunks: list[dict]) -> Iterator[dict]:
    for visit_key, elements in _group_recordings(chunks):
        events = [
            e
            for text, _ in _reassemble_fragments(elements)
            if get_nested(e := parse(text), "type") is not None
        ]
        metas = [e.get("data") for e in events if e["type"] == 4]
        sizes = [
            (
                _float_or_zero(get_nested(meta, "width")),
                _float_or_zero(get_nested(meta, "height")),
            )
            for meta in metas
        ]
        width, height = next((size for size in sizes if min(size) > 0), (None, None))
        nodes = [get_nested(e, "data", "node") for e in events if e["type"] == 2]
        raw_times, filled_times = [whole(e.get("timestamp")) for e in events], []
        valid_times = [time for time in raw_times if time is not None]
        for time in raw_times if valid_times else []:
            filled_times.append(
                time
                if time is not None
                else filled_times[-1] + 1 if filled_times else valid_times[0]
            )
        yield visit_key | {
            "events": len(events),
            "has_meta": bool(metas),
            "playable": any(
                type(get_nested(n, "type")) is int
                and type(get_nested(n, "childNodes")) is list
                for n in nodes
            ),
            "viewport_w": width,
            "viewport_h": height,
            "repaired": raw_times.count(None),
            "first_ms": filled_times[0] if filled_times else None,
            "last_ms": filled_times[-1] if filled_times else None,
        }


def samples(chunks: list[dict]) -> Iterator[dict]:
    for visit_key, elements in _group_recordings(chunks):
        state = dict.fromkeys(
            ("url_path", "viewport_w", "viewport_h", "x", "y", "scroll_pct")
        )
        for element in elements:
            event = parse(element.pop("event"))
            event_type, data = get_nested(event, "type"), get_nested(event, "data")
            source, tag, payload = (
                get_nested(data, name) for name in ("source", "tag", "payload")
            )
            if event_type == 4:
                state |= _drop_nulls(
                    url_path=extract_url_path(get_nested(data, "href"))
                )
            if event_type == 4 or (event_type, source) == (3, 4):
                width = to_pixels(get_nested(data, "width"))
                height = to_pixels(get_nested(data, "height"))
                state |= _drop_nulls(viewport_w=width, viewport_h=height)
            if (event_type, tag) == (5, "url-change"):
                state |= _drop_nulls(
                    url_path=extract_url_path(get_nested(payload, "url"))
                )

            if (event_type, source, get_nested(data, "type")) == (3, 2, 2):
                event_fields = _drop_nulls(
                    event_type=1, x=to_pixels(data.get("x")), y=to_pixels(data.get("y"))
                )
            elif (event_type, tag) == (5, "scroll-progress") and payload is not None:
                event_fields = _drop_nulls(
                    event_type=2,
                    scroll_pct=percent(get_nested(payload, "scrollPct")),
                    url_path=extract_url_path(get_nested(payload, "url")),
                    viewport_w=to_pixels(get_nested(payload, "viewportW")),
                    viewport_h=to_pixels(get_nested(payload, "viewportH")),
                )
            else:
                continue
            if (state | event_fields)["url_path"]:
                yield visit_key | element | state | event_fields


def _group_recordings(chunks: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    recordings = defaultdict(list)
    unique_chunks = {
        (c["chunk_index"], c["created_at"], c["replay_id"]): c for c in chunks
    }
    for chunk in map(unique_chunks.get, sorted(unique_chunks)):
        recordings[chunk["website_id"], chunk["visit_id"]] += [
            {"replay_id": chunk["replay_id"], "event_index": index, "event": text}
            for index, text in enumerate(chunk["events"])
        ]
    for (website_id, visit_id), elements in recordings.items():
        yield {"website_id": website_id, "visit_id": visit_id}, elements


def _reassemble_fragments(elements: list[dict]) -> Iterator[tuple[str, int]]:
    pending = {}
    for element in elements:
        fragment_data = fragment(parse(element["event"]))
        if fragment_data is None:
            yield element["event"], 0
            continue
        total, parts = pending.pop(fragment_data["id"], (None, {}))
        parts = {fragment_data["index"]: fragment_data["value"]} | (
            parts if total == fragment_data["total"] else {}
        )
        if len(parts) < fragment_data["total"]:
            pending[fragment_data["id"]] = fragment_data["total"], parts
        elif (
            parse(text := "".join(parts[index] for index in sorted(parts)))
            is not INVALID
        ):
            yield text, len(parts)


def _float_or_zero(value: object) -> float:
    value = parse(value) if isinstance(value, str) else value
    return float(value) if is_number(value) else 0.0


def _drop_nulls(**values: object) -> dict:
    return {name: value for name, value in values.items() if value is not None}
