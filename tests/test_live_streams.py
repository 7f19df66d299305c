"""Live views match the reference implementation for on-time events and evict expired state."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from hitloom.operators.ingest.hits import deduplicate_hits
from hitloom.operators.ingest.loading import (
    validate_and_enrich_hits,
    select_accepted_events,
)
from hitloom.operators.ingest.queries import build_ingest_config
from hitloom.sources import schemas
from hitloom.sources.schemas import RAW_HITS
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from hitloom.streaming.arrivals import EXCLUDED_EVENTS
from hitloom.streaming.live import run_live_views
from hitloom.streaming.live_minutes import LIVE_MINUTES, MINUTE_VIEW, read_live_minutes
from hitloom.streaming.live_visits import VISIT_RULES
from hitloom.streaming.queries import stream_closed_visits, stream_live_traffic
from hitloom.streaming.sources import read_file_stream
from tests.brute_force import live as plain
from tests.odd_input import SOURCES, hit
from tests.support import assert_same_rows, at, records, settings, values, write_table

SECRET = "made up for the tests"
ALL_VIEWS = [MINUTE_VIEW, *(rule.view for rule in VISIT_RULES.values())]
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def arrival(
    created: str | datetime, who: str = "a", delay: float = 0, **payload
) -> dict:
    """Build a hit for an identified visitor, received ``delay`` seconds after its event time."""
    created = at(created) if isinstance(created, str) else created
    timestamp_field = {"timestamp": int(created.timestamp())} if delay else {}
    return hit(id=who, **timestamp_field, **payload) | {
        "received_at": created + timedelta(seconds=delay)
    }


def read_expected_events(spark, folder: str) -> list[dict]:
    tables = Tables(spark, folder)
    config = build_ingest_config(tables, SECRET)
    hits_df = validate_and_enrich_hits(
        deduplicate_hits(tables.raw_hits), config, tables.raw_hits
    )
    return records(select_accepted_events(hits_df).drop("refused"))


class LiveStreamHarness:
    """Writes hit files to a streaming source directory and runs the live views over it."""

    def __init__(self, spark, folder) -> None:
        self.spark = spark
        self.folder = folder
        self.root = str(folder / "out")
        self.files = 0
        write_table(folder, schemas.SOURCES, SOURCES)
        write_table(folder, schemas.RULES, [])

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.root)

    def deliver(self, hits: list[dict]) -> None:
        input_dir, self.files = self.folder / RAW_HITS.plain_name, self.files + 1
        write_table(input_dir, RAW_HITS, hits, name="_draft")
        (input_dir / "_draft.parquet").rename(input_dir / f"{self.files}.parquet")

    def run(self, views=ALL_VIEWS, **options) -> list:
        config = build_ingest_config(Tables(self.spark, str(self.folder)), SECRET)
        hits_df = read_file_stream(
            self.spark, RAW_HITS, str(self.folder / RAW_HITS.plain_name), True
        )
        return run_live_views(hits_df, config, self.root, views, **options)

    def visits(self) -> list[dict]:
        visits_by_rule = {
            name: records(rule.visits(self.store)) for name, rule in VISIT_RULES.items()
        }
        return [
            {"rule": name} | row
            for name, rows in visits_by_rule.items()
            for row in rows
        ]

    def assert_as_defined(self, lateness: timedelta = plain.HALF_HOUR) -> list[dict]:
        """Assert that the views match the reference for all hits so far, and return the closed rows."""
        events = read_expected_events(self.spark, str(self.folder))
        minutes = records(read_live_minutes(self.store))
        visits = self.visits()
        assert_same_rows(minutes, plain.minutes(events, lateness))
        assert_same_rows(visits, plain.visits(events, lateness))
        excluded_events = [
            event for event in events if not plain.is_on_time(event, lateness)
        ]
        assert values(self.store.read(EXCLUDED_EVENTS), "hit_id") == values(
            excluded_events, "hit_id"
        )
        return [row for row in minutes + visits if row["closed"]]


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield LiveStreamHarness(spark, tmp_path)


def state_rows(query) -> int:
    """Return a stopped query's state row count, asserting that the watermark dropped no rows."""
    progress = [p for p in query.recentProgress if "addBatch" in p.durationMs]
    assert not any(
        op.numRowsDroppedByWatermark for p in progress for op in p.stateOperators
    )
    return sum(op.numRowsTotal for op in progress[-1].stateOperators)


def test_live_minutes_and_visits_match_reference_on_sample_hits(
    spark, sample, tmp_path
):
    events = read_expected_events(spark, sample)
    options = {"output": str(tmp_path), "secret": SECRET}
    minutes = records(stream_live_traffic(spark, sample, **options))
    assert_same_rows(minutes, plain.minutes(events))
    assert_same_rows(
        stream_closed_visits(spark, sample, **options), plain.visits(events)
    )
    assert (
        sum(values(minutes, "set_aside"))
        == TableStore(spark, str(tmp_path)).read(EXCLUDED_EVENTS).count()
    )
    assert set(values(minutes, "closed")) == {False, True}


def test_batch_boundaries_restarts_and_duplicates_do_not_affect_results(feed):
    rng = random.Random(3)
    start = at("2026-03-01 22:00")
    hits = [
        arrival(
            start + timedelta(minutes=rng.randrange(0, 360, 5)),
            rng.choice("abcdefgh"),
            rng.choice([0, 0, 1, 600, 1799, 1800, 1800, 1801, -1, 9000]),
            name=rng.choice([None, None, "signup"]),
        )
        for _ in range(150)
    ]
    hits.sort(key=lambda row: row["received_at"])
    closed_rows = []
    for batch_start, batch_end in ((0, 40), (35, 100), (100, 150)):
        feed.deliver(
            rng.sample(hits[batch_start:batch_end], batch_end - batch_start) + hits[:3]
        )
        assert all(map(state_rows, feed.run(slice_events=35)))
        previously_closed, closed_rows = closed_rows, feed.assert_as_defined()
        assert all(row in closed_rows for row in previously_closed)


def test_inactivity_gap_token_and_watermark_boundaries(feed):
    feed.deliver(
        [
            *[
                arrival(time, "pauses")
                for time in ("10:00", "10:30", "11:00:00.000001")
            ],
            *[
                arrival(time, "tokens")
                for time in ("10:59:59.999999", "11:29:59.999999")
            ],
            *[arrival(time, "bridged") for time in ("10:59:59", "11:59:59")],
            arrival("11:00", "on the edge"),
        ]
    )
    feed.run()
    feed.assert_as_defined()
    # The first hit falls exactly on the watermark and merges two previously separate visits.
    feed.deliver(
        [arrival("11:29:59", "bridged", 1800), arrival("12:00:00.000001", "last")]
    )
    feed.run()
    feed.assert_as_defined()
    gap_visits = [row for row in feed.visits() if row["rule"] == "gap"]
    assert values([row for row in gap_visits if row["closed"]], "events") == [1, 2]
    assert values([row for row in gap_visits if not row["closed"]], "events") == [
        1,
        1,
        2,
        3,
    ]


def test_state_size_stays_bounded_as_history_grows(spark, feed):
    sizes = []
    for day in (1, 2, 3):
        times = [at(f"2026-03-0{day}") + timedelta(minutes=n) for n in range(1440)]
        feed.deliver(
            [
                arrival(t, visitor)
                for t in times
                for visitor in ("tireless", f"{t:%d %H}")
            ]
        )
        with settings(
            spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
        ):
            sizes.append(list(map(state_rows, feed.run())))
    assert (
        sizes[0] == sizes[1] == sizes[2]
        and sizes[0][0] < 200
        and max(sizes[0][1:]) <= 3
    )
    assert not list(feed.folder.glob("out/_inbox/*/*"))
    feed.assert_as_defined()
    # State keeps individual events for the last 30 minutes only; older ones compact to one run per token.
    runs_df = (
        VISIT_RULES["token"].view.state(feed.store).select("value.groupState.events")
    )
    assert (
        max(map(len, values(runs_df, "events")))
        <= 35
        < max(map(sum, values(runs_df, "events")))
    )


def test_file_arriving_after_window_close_is_stored_and_counted_as_excluded(feed):
    on_time_hits = [arrival("09:00"), arrival("12:00")]
    feed.deliver(on_time_hits)
    feed.run()
    closed_rows = feed.assert_as_defined()
    feed.deliver(
        [arrival("09:01", url="/lost"), arrival("08:00", delay=3600), *on_time_hits]
    )
    feed.run()
    excluded_events = values(feed.store.read(EXCLUDED_EVENTS), "reason", "url_path")
    assert excluded_events == [("late", "/"), ("overtaken", "/lost")]
    minutes = records(read_live_minutes(feed.store))
    assert_same_rows(
        [r for r in minutes if r["closed"]], [r for r in closed_rows if "visitors" in r]
    )
    assert values([r for r in minutes if r["set_aside"]], "minute_start") == [
        at("11:30")
    ]
    assert sum(values(feed.visits(), "events")) == 2 * len(on_time_hits)


def test_no_windows_close_before_first_on_time_event(feed):
    lateness = timedelta(seconds=90)
    feed.deliver([])
    feed.run(lateness=lateness)
    assert records(read_live_minutes(feed.store)) == feed.visits() == []
    feed.deliver([arrival("10:00", delay=91), arrival("15:00", delay=-1), hit(None)])
    feed.run(lateness=lateness)
    assert feed.assert_as_defined(lateness) == []
    feed.deliver([arrival("15:02", delay=90)])
    feed.run(lateness=lateness)
    assert len(feed.assert_as_defined(lateness)) == 2


@pytest.mark.parametrize(
    "failing", [EXCLUDED_EVENTS, LIVE_MINUTES, VISIT_RULES["token"].view.table]
)
def test_restart_after_post_commit_crash_writes_no_duplicates(
    feed, monkeypatch, failing
):
    def fail_compaction(store, table, _):
        if table == failing and store.dates(table):
            raise OSError("made to fail")

    feed.deliver(
        [arrival("08:00", delay=3000), *map(arrival, ("09:00", "09:20", "13:00"))]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "compact", fail_compaction)
        feed.run()
    feed.run()
    feed.assert_as_defined()


def test_running_stream_processes_new_files(spark, feed):
    def wait_for_pageviews(min_count: int) -> None:
        deadline = monotonic() + 120
        while sum(values(read_live_minutes(feed.store), "views")) < min_count:
            assert monotonic() < deadline and not future.done()
            sleep(0.5)

    feed.deliver([arrival("10:00")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feed.run, [MINUTE_VIEW], every="200 milliseconds")
        try:
            wait_for_pageviews(1)
            feed.deliver([arrival("10:01"), arrival("10:02")])
            wait_for_pageviews(3)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_bucketed_token_state_keeps_visits_separate_per_visitor(feed):
    rng = random.Random(5)
    start = at("10:00")
    rule = VISIT_RULES["token"]
    times = sorted(start + timedelta(minutes=rng.randrange(240)) for _ in range(9000))
    hits = [arrival(time, f"visitor {rng.randrange(3000)}") for time in times]
    for batch in (hits[:6000], hits[6000:]):
        feed.deliver(batch)
        assert state_rows(*feed.run([rule.view])) <= 1024
    expected = plain.visits(read_expected_events(feed.spark, str(feed.folder)))
    visits = [{"rule": "token"} | row for row in records(rule.visits(feed.store))]
    assert_same_rows(visits, [row for row in expected if row["rule"] == "token"])
    assert len({row["session_id"] for row in visits if not row["closed"]}) > 1500
