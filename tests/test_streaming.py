"""Test that streaming output matches batch despite out-of-order events, duplicates and restarts."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from hitloom.catalog import load_sql
from hitloom.operators.ingest.queries import ingest_hits
from hitloom.sources import schemas
from hitloom.sources.schemas import EVENTS
from hitloom.sources.store import TableStore
from hitloom.streaming import counts, queries, visits
from hitloom.streaming.jobs import StreamJob
from hitloom.streaming.queries import PATH_ROLLUP
from tests.odd_input import SOURCES, hit
from tests.support import (
    assert_same_rows,
    at,
    event,
    frame,
    open_tables,
    get_physical_plan,
    read_table,
    values,
    write_table,
)

JOBS = {
    "stream_hourly_rollup": (counts.build_rollup_job(PATH_ROLLUP), PATH_ROLLUP.table),
    "stream_realtime_series": (counts.MINUTE_JOB, counts.MINUTE_SERIES),
    "stream_active_visitors": (counts.ACTIVE_JOB, counts.ACTIVE_SERIES),
    "stream_gap_visits": (visits.GAP_JOB, visits.GAP_VISITS),
    "stream_token_visits": (visits.TOKEN_JOB, visits.TOKEN_VISITS),
}


def make_out_of_order_batches() -> list[list[dict]]:
    """Build three batches; the last merges two visits and shifts all tokens of a four-day visit."""
    rng = random.Random(5)
    start = at("2026-02-27 23:50")
    long_visit = [
        event(start + timedelta(minutes=20 * n), "tireless") for n in range(290)
    ]
    random_events = [
        event(
            start + timedelta(minutes=rng.randrange(300)),
            rng.choice("ab"),
            event_type=event_type,
        )
        for event_type in rng.choices([1, 2, 5], k=40)
    ]
    timestamp_outliers = [
        event("1970-01-01 00:00", "tireless"),
        event("2031-01-01 00:00", "tireless"),
    ]
    initial_events = (
        long_visit[1:3] + long_visit[4:] + random_events + timestamp_outliers
    )
    rng.shuffle(initial_events)
    return [
        initial_events[:200],
        initial_events[150:],
        [long_visit[0], long_visit[3], long_visit[3], *timestamp_outliers],
    ]


def read_stream(spark, input_dir):
    return spark.readStream.schema(EVENTS.schema).parquet(str(input_dir))


@pytest.mark.parametrize("name", JOBS)
def test_handles_late_and_duplicate_events_across_restarts(spark, tmp_path, name):
    job, table = JOBS[name]
    batches = make_out_of_order_batches()
    output_dir = str(tmp_path / "out")
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "inbox", EVENTS, rows, name=str(batch_id))
        compacting_job = replace(job, max_deliveries=1)
        compacting_job.start(
            read_stream(spark, tmp_path / "inbox"), output_dir
        ).awaitTermination()
    write_table(tmp_path, EVENTS, [row for rows in batches for row in rows])
    expected = open_tables(str(tmp_path)).sql(load_sql(name)).to_arrow_table()
    store = TableStore(spark, output_dir)
    actual_df = store.read(table)
    if table.name == PATH_ROLLUP.name:
        actual_df = PATH_ROLLUP.read(store).with_lists(PATH_ROLLUP.lists)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_batch_committed_before_crash_is_skipped_on_restart(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path / "inbox", EVENTS, [event("10:00"), event("10:00")])
    stream_df = read_stream(spark, tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "compact", Mock(side_effect=OSError("made to fail")))
        counts.MINUTE_JOB.start(stream_df, output_dir).awaitTermination()
    counts.MINUTE_JOB.start(stream_df, output_dir).awaitTermination()
    assert values(
        TableStore(spark, output_dir).read(counts.MINUTE_SERIES), "views", "visitors"
    ) == [(2, 1)]


def test_micro_batches_run_with_adaptive_execution(spark, tmp_path):
    def assert_adaptive_plan(batch_df, _):
        assert "AdaptiveSparkPlan" in get_physical_plan(batch_df.distinct())
        return {}

    write_table(tmp_path / "inbox", EVENTS, [event("10:00")])
    job = StreamJob("probe", ("event_id",), assert_adaptive_plan)
    output_dir = str(tmp_path / "out")
    job.start(read_stream(spark, tmp_path / "inbox"), output_dir).awaitTermination()
    assert TableStore(spark, output_dir).last_batch("probe") == 0


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, tmp_path):
    write_table(tmp_path / "inbox", EVENTS, [event("11:00")])
    counts.MINUTE_JOB.apply(frame(spark, EVENTS, [event("10:00")]), 0, str(tmp_path))
    with pytest.raises(RuntimeError, match="lost"):
        counts.MINUTE_JOB.start(read_stream(spark, tmp_path / "inbox"), str(tmp_path))


@pytest.mark.parametrize(
    "name", [*JOBS, "stream_session_properties", "stream_ingest_hits"]
)
def test_query_resumes_from_failed_batch(spark, tiny, tmp_path, monkeypatch, name):
    source_tables = {"stream_session_properties": schemas.SESSION_DATA}
    table = EVENTS if name in JOBS else source_tables.get(name, schemas.RAW_HITS)
    source_rows = read_table(tiny, table)
    batches = (
        make_out_of_order_batches()
        if name in JOBS
        else [source_rows[n::3] for n in range(3)]
    )
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "in" / table.plain_name, table, rows, name=str(batch_id))
    for lookup_table in (schemas.SOURCES, schemas.RULES):
        write_table(tmp_path / "in", lookup_table, read_table(tiny, lookup_table))
    original_apply = StreamJob.apply
    attempted_batch_ids = []

    def fail_once(job, batch_df, batch_id, root):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise OSError("made to fail")
        original_apply(job, batch_df, batch_id, root)

    monkeypatch.setattr(StreamJob, "apply", fail_once)
    run_query = partial(
        getattr(queries, name),
        spark,
        str(tmp_path / "in"),
        output=str(tmp_path / "out"),
    )
    with pytest.raises(StreamingQueryException):
        run_query()
    results = [run_query().toArrow() for _ in range(2)]
    assert attempted_batch_ids == [0, 1, 1, 2]
    if table == schemas.RAW_HITS:
        expected = queries.stream_ingest_hits(spark, tiny).toArrow()
    else:
        write_table(tmp_path, table, [row for rows in batches for row in rows])
        expected = open_tables(str(tmp_path)).sql(load_sql(name)).to_arrow_table()
    for rows in results:
        assert_same_rows(rows, expected)


def test_stream_reads_appends_and_fails_after_source_table_is_overwritten(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "in"))
    event_df = frame(spark, EVENTS, [event("10:00")])
    run_query = partial(
        queries.stream_realtime_series, spark, store.folder.root, output=str(tmp_path)
    )
    store.commit(append={EVENTS: event_df.limit(0)})
    assert values(run_query(), "views") == []
    for expected_views in (1, 2, 3):
        store.commit(append={EVENTS: event_df})
        store.compact(EVENTS, max_deliveries=1)
        assert values(run_query(), "views", "visitors") == [(expected_views, 1)]
    store.commit(replace={EVENTS: event_df})
    with pytest.raises(ValueError, match="rewritten"):
        run_query()


def test_streamed_session_properties_match_store_after_each_ingest(spark, tmp_path):
    store_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    write_table(tmp_path, schemas.SOURCES, SOURCES)
    write_table(tmp_path, schemas.RULES, [])
    for time, data in (
        ("10:00", '{"tier": 1, "team": "a"}'),
        ("11:00", '{"tier": 2, "seats": 5}'),
    ):
        write_table(
            tmp_path, schemas.RAW_HITS, [hit("identify", time=time, id="u", data=data)]
        )
        ingest_hits(spark, str(tmp_path), output=store_dir, secret="test")
        TableStore(spark, store_dir).compact(
            schemas.CURRENT_SESSION_DATA, max_deliveries=1
        )
        streamed_df = queries.stream_session_properties(
            spark, store_dir, output=output_dir
        )
        assert_same_rows(
            streamed_df, TableStore(spark, store_dir).read(schemas.CURRENT_SESSION_DATA)
        )
    assert values(streamed_df, "data_key") == ["seats", "team", "tier"]
