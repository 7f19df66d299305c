"""Batch reference implementations of the live views, computed over all events."""

from collections import defaultdict
from datetime import datetime, timedelta

HALF_HOUR = timedelta(minutes=30)
MINUTE = timedelta(minutes=1)


def is_on_time(event: dict, lateness: timedelta = HALF_HOUR) -> bool:
    return timedelta(0) <= event["received_at"] - event["created_at"] <= lateness


def frontier(events: list[dict], lateness: timedelta) -> datetime | None:
    event_times = [
        event["created_at"] for event in events if is_on_time(event, lateness)
    ]
    return max(event_times) - lateness if event_times else None


def minutes(events: list[dict], lateness: timedelta = HALF_HOUR) -> list[dict]:
    ids_by_minute = defaultdict(lambda: defaultdict(set))
    for event in events:
        website_id, start = event["website_id"], _truncate_to_minute(
            event["created_at"]
        )
        if not is_on_time(event, lateness):
            ids_by_minute[website_id, _truncate_to_minute(event["received_at"])][
                "set_aside"
            ].add(event["hit_id"])
            continue
        for offset in range(5):
            ids_by_minute[website_id, start + offset * MINUTE]["active_visitors"].add(
                event["session_id"]
            )
        if _is_view(event):
            ids_by_minute[website_id, start]["views"].add(event["hit_id"])
            ids_by_minute[website_id, start]["visitors"].add(event["session_id"])
    cutoff = frontier(events, lateness)
    return [
        {"website_id": website_id, "minute_start": start}
        | {"closed": bool(cutoff) and start + MINUTE <= cutoff}
        | {
            name: len(ids[name])
            for name in ("views", "visitors", "active_visitors", "set_aside")
        }
        for (website_id, start), ids in ids_by_minute.items()
    ]


def visits(events: list[dict], lateness: timedelta = HALF_HOUR) -> list[dict]:
    events_by_visit = defaultdict(list)
    last_seen = {}
    gap_starts = {}
    anchors = {}
    for event in sorted(events, key=lambda event: event["created_at"]):
        visitor = (event["website_id"], event["session_id"])
        event_time = event["created_at"]
        if not is_on_time(event, lateness):
            continue
        if visitor not in last_seen or event_time - last_seen[visitor] > HALF_HOUR:
            gap_starts[visitor] = event_time
        if visitor not in anchors or event_time - anchors[visitor] > HALF_HOUR:
            anchors[visitor] = event_time
        last_seen[visitor] = event_time
        events_by_visit["gap", *visitor, gap_starts[visitor]].append(event)
        events_by_visit[
            "token", *visitor, _truncate_to_minute(anchors[visitor]).replace(minute=0)
        ].append(event)

    cutoff, rows = frontier(events, lateness), []
    for (rule, website_id, session_id, start), visit_events in events_by_visit.items():
        first = visit_events[0]["created_at"]
        last = visit_events[-1]["created_at"]
        is_closed = (
            cutoff > last + HALF_HOUR
            if rule == "gap"
            else cutoff >= start + 3 * HALF_HOUR
        )
        rows.append(
            {
                "rule": rule,
                "website_id": website_id,
                "session_id": session_id,
                "closed": is_closed,
            }
            | {"visit_start": first, "visit_end": last}
            | {"events": len(visit_events), "views": sum(map(_is_view, visit_events))}
        )
    return rows


def _truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


def _is_view(event: dict) -> bool:
    return event["event_type"] not in (2, 5)
