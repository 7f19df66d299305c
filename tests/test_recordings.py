"""Test session recording jobs against brute-force reference implementations."""

import json
import random
from datetime import timedelta

import pytest

from hitloom.operators.heatmaps.queries import heatmap_from_replay
from hitloom.operators.replays import queries
from hitloom.operators.replays.listing import list_recorded_visits
from hitloom.operators.replays.quality import PLAYABLE_RECORDINGS
from hitloom.operators.replays.timelines import build_timelines
from hitloom.sources.schemas import EVENTS, REPLAYS
from hitloom.sources.store import TableStore
from tests.brute_force import recordings as plain
from tests.support import (
    assert_same_rows,
    at,
    event,
    frame,
    read_table,
    values,
    write_table,
)

JOBS = {
    "timeline": (queries.replay_timeline, plain.timelines),
    "reassembly": (queries.replay_reassemble, plain.reassembled),
    "quality": (queries.replay_quality, plain.verdicts),
    "samples": (heatmap_from_replay, plain.samples),
}
SNAPSHOT = {"type": 2, "data": {"node": {"type": 0, "childNodes": []}}}

# Synthetic input: replay events mixed with malformed and non-event elements.
EDGE_CASE_ELEMENTS = [
    *(
        None,
        "",
        "null",
        '"ping"',
        "[1]",
        '{"type": 4',
        '{"type": 4} 1',
        '{"type": null}',
    ),
    '{"type": "event\\u002dfragment", "data": {"id": "e", "index": 0, "total": 1, "value": "7"}}',
    SNAPSHOT,
    {"type": 2, "data": {"node": {"type": 0.5, "childNodes": []}}},
    {"type": "4", "data": {"href": "/text-type", "width": 1, "height": 1}},
    {
        "type": 4,
        "data": {"href": "https://a.test?x=/y", "width": "1024", "height": 700.5},
    },
    {"type": 4, "data": {"href": "relative", "width": 0, "height": True}},
    {"type": 3, "data": {"source": 4, "width": 300}},
    {"type": 3, "data": {"source": 2, "type": 2, "x": -2.5, "y": "1"}},
    {"type": 5, "data": {"tag": "url-change", "payload": {"url": "/a%20b#c"}}},
    {
        "type": 5,
        "data": {
            "tag": "scroll-progress",
            "payload": {"scrollPct": 140, "viewportW": 9},
        },
    },
    {"type": 5, "data": {"tag": "scroll-progress", "payload": {"url": "//b.test/own"}}},
    {"type": 5, "data": {"tag": "scroll-progress", "payload": None}},
]


def chunk(index: int, *elements: object, visit: str = "a1", **overrides) -> dict:
    return {
        "replay_id": f"{visit}-{index}",
        "website_id": "site",
        "session_id": "a",
        "visit_id": visit,
        "chunk_index": index,
        "events": [
            json.dumps(item) if isinstance(item, dict) else item for item in elements
        ],
        "event_count": len(elements),
        **dict.fromkeys(("started_at", "ended_at", "created_at"), at("10:00")),
    } | overrides


def generate_random_chunks() -> list[dict]:
    rng = random.Random(7)

    def generate_element() -> object:
        if rng.random() < 0.55:
            total = rng.choice([2, 2, 2, 2, 2, 2, 3, 1])
            index = rng.randrange(total) if rng.random() < 0.95 else total
            value = ['{"type":', f"{rng.randrange(9)}}}", rng.choice(" x"), ""][index]
            data = {
                "id": rng.choice("ffg"),
                "index": index,
                "total": total,
                "value": value,
            }
            return {"type": "event-fragment", "data": data}
        element = rng.choice(EDGE_CASE_ELEMENTS)
        timestamp = rng.choice([None, 1.5, "12x", "40", rng.randrange(-5, 99)])
        return (
            element | {"timestamp": timestamp} if isinstance(element, dict) else element
        )

    chunks = [
        chunk(
            rng.randrange(6),
            *[generate_element() for _ in range(rng.randrange(12))],
            visit="busy" if i % 3 == 0 else f"v{rng.randrange(40)}",
            replay_id=f"chunk{i}",
        )
        for i in range(120)
    ]
    return [*chunks, *chunks[:9], chunk(0, visit="empty")]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force_on_sample_recordings(spark, sample, job):
    query, brute_force = JOBS[job]
    assert_same_rows(query(spark, sample), brute_force(read_table(sample, REPLAYS)))


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force_on_random_recordings(spark, tmp_path, job):
    query, brute_force = JOBS[job]
    write_table(tmp_path, REPLAYS, generate_random_chunks())
    assert_same_rows(query(spark, str(tmp_path)), brute_force(generate_random_chunks()))


def test_stores_only_playable_recordings_with_repaired_timestamps(spark, tmp_path):
    incremental_event = {"type": 3}
    chunks = [
        chunk(
            0,
            incremental_event,
            incremental_event,
            SNAPSHOT | {"timestamp": "50"},
            "null",
            incremental_event,
        ),
        chunk(0, incremental_event, visit="without snapshot"),
    ]
    write_table(tmp_path, REPLAYS, chunks)
    queries.replay_quality(spark, str(tmp_path), output=str(tmp_path))
    playable_df = TableStore(spark, str(tmp_path)).read(PLAYABLE_RECORDINGS)
    assert values(playable_df, "seq", "timestamp_ms") == [
        (0, 50),
        (1, 51),
        (2, 50),
        (3, 51),
    ]


def test_timeline_can_be_truncated_by_timestamp_or_position(spark):
    chunks = [
        chunk(1, {"timestamp": 1}, {"timestamp": 9}),
        chunk(2, {}, {"timestamp": 3}, {}),
    ]
    chunks = frame(spark, REPLAYS, chunks)
    columns = ("seq", "timestamp_ms", "reordered")
    expected_by_time = [
        (0, 1, False),
        (1, None, False),
        (2, 3, False),
        (3, None, False),
    ]
    assert values(build_timelines(chunks, until_ms=5), *columns) == expected_by_time
    expected_by_position = [(0, None, True), (1, 1, True), (2, 3, True), (3, 9, True)]
    assert values(build_timelines(chunks, end=(2, 1)), *columns) == expected_by_position


def test_recording_list_sums_chunk_durations_and_supports_search(spark):
    first = chunk(1, ended_at=at("10:00:02.0006"))
    second = chunk(2, started_at=at("11:00"), ended_at=at("11:00:03.0006"))
    chunks_df = frame(spark, REPLAYS, [first, first, second])
    events_df = frame(
        spark, EVENTS, [event("10:00", city="Oslo"), event("10:01", city="Bergen")]
    )
    visits_df = list_recorded_visits(
        chunks_df, events_df, min_duration=timedelta(seconds=5)
    )
    assert values(visits_df, "chunks", "duration_ms", "city") == [(2, 5001, "Bergen")]
    assert values(
        list_recorded_visits(chunks_df, events_df, search="oSL"), "visit_id"
    ) == ["a1"]
    assert list_recorded_visits(chunks_df, events_df, search="Rome").isEmpty()
