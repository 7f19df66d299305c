"""Reference implementation of incremental sessionization by inactivity timeout."""

from collections import defaultdict
from datetime import datetime, timedelta


def compute_visit_starts(*batches: list[dict]) -> dict[int, datetime]:
    """Map each hit id to its visit's start time after ingesting ``batches`` in order."""
    events, visit_by_hit = [], {}
    for batch in batches:
        events += batch
        for run in _split_visitor_runs(events):
            assigned = [row for row in run if row["hit_id"] in visit_by_hit]
            for row in run:
                preceding = [
                    prev for prev in assigned if prev["created_at"] <= row["created_at"]
                ]
                anchor_id = (preceding[-1:] or assigned or run)[0]["hit_id"]
                visit_by_hit.setdefault(
                    row["hit_id"], visit_by_hit.get(anchor_id, anchor_id)
                )
    times_by_visit = defaultdict(list)
    for row in events:
        times_by_visit[visit_by_hit[row["hit_id"]]].append(row["created_at"])
    return {
        hit_id: min(times_by_visit[visit_id])
        for hit_id, visit_id in visit_by_hit.items()
    }


def _split_visitor_runs(events: list[dict]) -> list[list[dict]]:
    by_visitor = defaultdict(list)
    for row in sorted(events, key=lambda row: row["created_at"]):
        runs = by_visitor[row["website_id"], row["session_id"]]
        if not runs or row["created_at"] - runs[-1][-1]["created_at"] > timedelta(
            minutes=30
        ):
            runs.append([])
        runs[-1].append(row)
    return [run for runs in by_visitor.values() for run in runs]
